"""Streaming jobs over the topic log, each run to completion with ``availableNow``.

Every job takes ``(spark, tables_dir)``, reads the topic log as a stream from the earliest
offset, runs in a fresh folder under the shared checkpoint folder and returns what its target
holds after all input is consumed. Null or undecodable payloads are left out here (the
library's ingest fails on them by default; ``decode_quarantine`` lists them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.payloads import DROP
from eventflow.plans.messages import CLICK_TOPIC, TOPICS, topic_schema
from eventflow.session import path_exists, work_path
from eventflow.sources.tables import EVENT_SCHEMA, offset_log, table_path
from eventflow.sources.topics import read_topics, stream_path
from eventflow.streaming import stateful
from eventflow.streaming.enrich import enrich_stream, read_enriched
from eventflow.streaming.ingest import await_completion, ingest_stream, read_landed
from eventflow.streaming.totals import daily_totals_stream, read_totals

BOUNDED = {"availableNow": True}
PROFILE_TOPIC = "profiles"
POSITION_FIELDS = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]


def _stream(spark: SparkSession, tables_dir: str, topics) -> DataFrame:
    return read_topics(spark, table_path(tables_dir, "messages"), topics, stream=True)


def run_ingest(spark: SparkSession, tables_dir: str, workdir: str, *, exactly_once: bool = False, topic: str = CLICK_TOPIC) -> str:
    """Ingest one topic into ``workdir/target`` with offsets under ``workdir/offsets``; returns the target."""
    query = ingest_stream(
        _stream(spark, tables_dir, [topic]),
        topic_schema(spark, tables_dir, topic),
        f"{workdir}/target",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        offsets_log=f"{workdir}/offsets",
        exactly_once=exactly_once,
        on_error=DROP,
    )
    await_completion(query)
    return f"{workdir}/target"


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click-event ingest: decoded rows appended to a Parquet target with checkpointed progress."""
    target = run_ingest(spark, tables_dir, work_path(spark, "ingest"))
    return read_landed(spark, target, EVENT_SCHEMA)


def ingest_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click-event ingest in its crash-safe mode: each batch becomes visible once, with its commit."""
    workdir = work_path(spark, "ingest-once")
    target = run_ingest(spark, tables_dir, workdir, exactly_once=True)
    return read_landed(spark, target, EVENT_SCHEMA, f"{workdir}/checkpoint")


def ingest_from_offset_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click-event ingest restarted after its checkpoint is lost, from the offsets that earlier runs logged.

    Only messages that no run consumed land, with their partition and offset: those after the logged
    ranges, those in gaps between them and those of partitions never logged.
    """
    workdir = work_path(spark, "ingest-restarted")
    query = ingest_stream(
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/target",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        offsets_log=f"{workdir}/offsets",
        on_error=DROP,
        already_consumed=offset_log(spark, tables_dir).where(F.col("topic") == CLICK_TOPIC),
        keep=("partition", "offset"),
    )
    await_completion(query)
    return read_landed(spark, f"{workdir}/target", T.StructType(POSITION_FIELDS + EVENT_SCHEMA.fields))


def stream_enrich_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events landed with the profile that their user had when the event reached the log."""
    workdir = work_path(spark, "enriched")
    query = enrich_stream(
        _stream(spark, tables_dir, [CLICK_TOPIC, PROFILE_TOPIC]),
        CLICK_TOPIC,
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        PROFILE_TOPIC,
        topic_schema(spark, tables_dir, PROFILE_TOPIC),
        f"{workdir}/target",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return read_enriched(spark, f"{workdir}/target")


def stream_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset ranges the click-event ingest recorded per micro-batch, topic and partition.

    Each batch's ranges are written once; a replayed batch keeps them.
    Columns: batch_id, topic, partition, from_offset, until_offset (exclusive), messages.
    """
    workdir = work_path(spark, "ingest-offsets")
    run_ingest(spark, tables_dir, workdir)
    ranges = spark.read.schema(
        "topic string, partition int, from_offset long, until_offset long, messages long, batch_id long"
    ).parquet(f"{workdir}/offsets")
    return ranges.groupBy("batch_id", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"), F.sum("messages").alias("messages")
    )


def multi_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three topics ingested at once, each with its own schema, target and checkpoint."""
    workdir = work_path(spark, "multi-ingest")
    queries = {}
    for topic in TOPICS:
        queries[topic] = ingest_stream(
            _stream(spark, tables_dir, [topic]),
            topic_schema(spark, tables_dir, topic),
            f"{workdir}/{topic}/target",
            f"{workdir}/{topic}/checkpoint",
            trigger=BOUNDED,
            offsets_log=f"{workdir}/{topic}/offsets",
            on_error=DROP,
        )
    for query in queries.values():
        await_completion(query)
    parts = []
    for topic in TOPICS:
        target = f"{workdir}/{topic}/target"
        if path_exists(spark, target):
            rows = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
        else:
            rows = spark.createDataFrame([(0,)], "rows long")
        parts.append(rows.select(F.lit(topic).alias("topic"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event ingest diverting events logged more than a minute late into a side table."""
    workdir = work_path(spark, "late-split")
    query = stateful.ingest_with_late_side_output(
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/target",
        f"{workdir}/late",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return read_landed(spark, f"{workdir}/late", stateful.LATE_SCHEMA)


def stream_dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events landed once per event id, with the seen ids kept in checkpointed state."""
    workdir = work_path(spark, "dedup-stream")
    query = stateful.dedup_by_id_stream(
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/target",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return read_landed(spark, f"{workdir}/target", EVENT_SCHEMA)


def stream_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-user totals of click events, updated every batch."""
    workdir = work_path(spark, "user-state")
    query = stateful.user_totals_stream(
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/changes",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return stateful.current_rows(spark, f"{workdir}/changes", ["user_id"], stateful.USER_TOTALS_SCHEMA)


def stream_session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions with a thirty-minute gap, merged across batches in checkpointed state."""
    workdir = work_path(spark, "session-stream")
    query = stateful.session_stream(
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/changes",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return stateful.current_sessions(spark, f"{workdir}/changes")


def stream_windowed_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events per one-minute event-time window; events behind a ten-minute watermark are dropped."""
    workdir = work_path(spark, "window-stream")
    query = stateful.windowed_counts_stream(
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/changes",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return stateful.current_rows(spark, f"{workdir}/changes", ["window_start"], stateful.WINDOW_COUNT_SCHEMA)


def stream_dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and users per day, URL and type over the landed history and the live stream together."""
    workdir = work_path(spark, "dashboard")
    history = spark.readStream.schema(EVENT_SCHEMA).parquet(stream_path(spark, table_path(tables_dir, "landed_events")))
    query = daily_totals_stream(
        history,
        _stream(spark, tables_dir, [CLICK_TOPIC]),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        f"{workdir}/totals",
        f"{workdir}/checkpoint",
        trigger=BOUNDED,
        on_error=DROP,
    )
    await_completion(query)
    return read_totals(spark, f"{workdir}/totals")
