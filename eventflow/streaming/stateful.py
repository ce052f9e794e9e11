"""Stateful streaming operators over decoded click events.

Each operator takes a streaming message DataFrame, decodes it under one schema and keeps its
state in the query's checkpoint (Spark's state store), so a restart continues with the state
of the last committed batch. Operators whose result changes over time (running totals,
sessions, window counts) write the rows each batch changed into a change table, one folder
per query and batch written once; ``current_rows`` reads the latest row per key from it.

Stored copies of a message (same topic, partition and offset, as a Parquet message table can
hold) count once, however far apart they are. Pass ``drop_stored_copies=False`` for a Kafka
source, which never repeats an offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.dedup import merge_versions
from eventflow.operators.payloads import FAIL, decode_distinct, decode_messages
from eventflow.operators.sessions import bucket_number
from eventflow.operators.windows import as_timestamp
from eventflow.session import path_exists, write_once
from eventflow.sources.catalog import point_table_at, table_location
from eventflow.sources.tables import EVENT_COLUMNS, MESSAGE_KEY
from eventflow.streaming.ingest import (
    DEFAULT_TRIGGER,
    ConsumedOffsets,
    batch_folder,
    land_rows,
    query_id,
    without_stored_copies,
)

SESSION_GAP_MS = 1_800_000
LATE_AFTER_MS = 60_000

LATE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("lateness_ms", T.LongType()),
    ]
)
USER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("last_ts", T.LongType()),
    ]
)
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return df.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def write_changes(changes: str):
    """``foreachBatch`` step that stores a batch's changed rows once, with the time of writing (``written_at``)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("written_at", F.current_timestamp())
        write_once(rows, batch_folder(batch.sparkSession, changes, batch_id), keep_empty=False)

    return process


def current_rows(spark: SparkSession, changes: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Latest row per ``key`` in a change table: the one written last."""
    cols = [f.name for f in schema.fields]
    if not path_exists(spark, changes):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(changes)
    values = [c for c in cols if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "written_at").alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


# ---------------------------------------------------------------------------
# Ingest with a side output for late events


def ingest_with_late_side_output(
    messages: DataFrame,
    schema_json: str,
    target: str,
    late_target: str,
    checkpoint: str,
    *,
    late_after_ms: int = LATE_AFTER_MS,
    trigger: dict | None = None,
    on_error: str = FAIL,
    drop_stored_copies: bool = True,
) -> StreamingQuery:
    """Land on-time events in ``target`` and events logged more than ``late_after_ms`` late in ``late_target``.

    Lateness is broker time in epoch ms (rounded down) minus the event time; each message lands
    in exactly one of the two tables, each batch once.
    """

    consumed = ConsumedOffsets(f"{checkpoint.rstrip('/')}/consumed") if drop_stored_copies else None

    def process(batch: DataFrame, batch_id: int) -> None:
        if consumed is not None:
            batch, _ = consumed.take(batch, batch_id)
        rows = decode_distinct(
            batch, schema_json, on_error=on_error, keep=("partition", "offset", "msg_ts"), drop_copies=consumed is not None
        )
        lateness = F.floor(F.unix_micros("msg_ts") / F.lit(1000)).cast("long") - F.col("ts")
        rows = rows.withColumn("lateness_ms", lateness).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = F.col("lateness_ms") > late_after_ms
            land_rows(rows.where(late).select(*[f.name for f in LATE_SCHEMA.fields]), batch_id, late_target, True)
            land_rows(rows.where(~late).select(*EVENT_COLUMNS), batch_id, target, True)
        finally:
            rows.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


# ---------------------------------------------------------------------------
# Dedup by event id


def dedup_by_id_stream(
    messages: DataFrame, schema_json: str, target: str, checkpoint: str, *, trigger: dict | None = None, on_error: str = FAIL
) -> StreamingQuery:
    """Land each event id once; seen ids are kept in checkpointed state with no expiry.

    The file sink's commit log makes each batch's files visible exactly once.
    """
    events = decode_messages(messages, schema_json, on_error=on_error).dropDuplicates(["id"])
    writer = events.writeStream.format("parquet").option("path", target)
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Running per-user totals


def user_totals_stream(
    messages: DataFrame,
    schema_json: str,
    changes: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    on_error: str = FAIL,
    drop_stored_copies: bool = True,
) -> StreamingQuery:
    """Per user: events, purchases and last event time, updated rows written every batch."""
    source = without_stored_copies(messages) if drop_stored_copies else messages
    events = decode_messages(source, schema_json, on_error=on_error)
    totals = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("type") == "purchase", 1)).alias("purchases"),
        F.max("ts").alias("last_ts"),
    )
    return _start(totals.writeStream.foreachBatch(write_changes(changes)), checkpoint, trigger, "update")


# ---------------------------------------------------------------------------
# Sessions


def session_stream(
    messages: DataFrame,
    schema_json: str,
    changes: str,
    checkpoint: str,
    *,
    gap_ms: int = SESSION_GAP_MS,
    trigger: dict | None = None,
    on_error: str = FAIL,
    drop_stored_copies: bool = True,
) -> StreamingQuery:
    """Sessions per user (gap of more than ``gap_ms`` splits), merged across batches.

    Events at most ``gap_ms`` apart share a session, so all of a user's events within a stretch of
    that length do. The state is one row per user and stretch with events, and each batch writes the
    rows it changed; ``current_sessions`` puts them together, so a late event that bridges two
    sessions merges them. Events without a user have no session; one without a time fails the batch.
    A checkpoint keeps the ``gap_ms`` that it began with.
    """
    events = decode_messages(messages, schema_json, on_error=on_error, keep=tuple(MESSAGE_KEY)).select(*MESSAGE_KEY, "user_id", "ts")
    source = without_stored_copies(events) if drop_stored_copies else events  # payloads are not shuffled
    timed = source.where(F.col("user_id").isNotNull()).select(
        "user_id", F.coalesce("ts", F.raise_error(F.lit("event without a time")).cast("long")).alias("ts")
    )
    parts = timed.groupBy("user_id", bucket_number("ts", gap_ms + 1).alias("stretch")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")
    ).withColumn("gap_ms", F.lit(gap_ms).cast("long"))
    return _start(parts.writeStream.foreachBatch(write_changes(changes)), checkpoint, trigger, "update")


def current_sessions(spark: SparkSession, changes: str) -> DataFrame:
    """Sessions of each user, put together from its stretches of time.

    A stretch only gains events, so its row with the most events is its current state.
    """
    if not path_exists(spark, changes):
        return spark.createDataFrame([], SESSION_SCHEMA)
    along = Window.partitionBy("user_id").orderBy("stretch", "events")  # one shuffle and one sort serve all steps
    rows = spark.read.parquet(changes).withColumn("_next", F.lead("stretch").over(along))
    parts = rows.where(F.col("_next").isNull() | (F.col("_next") > F.col("stretch")))
    pause = F.try_subtract("session_start", F.lag("session_end").over(along))  # null before the first and beyond a long
    starts = parts.withColumn("_new", F.when(pause <= F.col("gap_ms"), 0).otherwise(1))
    numbered = starts.withColumn("_session", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("_session")


# ---------------------------------------------------------------------------
# Windowed counts with a watermark


def windowed_counts_stream(
    messages: DataFrame,
    schema_json: str,
    changes: str,
    checkpoint: str,
    *,
    width: str = "1 minute",
    delay: str = "10 minutes",
    trigger: dict | None = None,
    on_error: str = FAIL,
) -> StreamingQuery:
    """Events per event-time window; events arriving behind the watermark are dropped.

    Stored copies are dropped under the same event-time watermark, so one watermark governs
    the query.
    """
    decoded = decode_messages(messages, schema_json, on_error=on_error, keep=tuple(MESSAGE_KEY))
    timed = decoded.withColumn("event_time", as_timestamp(F.col("ts"))).withWatermark("event_time", delay)
    unique = timed.dropDuplicatesWithinWatermark(MESSAGE_KEY)
    counts = unique.groupBy(F.window("event_time", width)).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"
    )
    return _start(counts.writeStream.foreachBatch(write_changes(changes)), checkpoint, trigger, "update")


# ---------------------------------------------------------------------------
# Keyed upsert into a table


def upsert_batch_function(schema_json: str, table: str, versions: str, *, on_error: str = FAIL):
    """The per-batch step of ``upsert_stream``, usable with ``foreachBatch``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{versions}/v={batch_id}-{query_id(spark)}"
        if table_location(spark, table) == version:
            return
        # One version of an id survives the merge, so stored copies of it need no step of their own.
        updates = decode_messages(batch, schema_json, on_error=on_error, keep=("msg_ts", "partition", "offset"))
        spark.catalog.refreshTable(table)
        merged = merge_versions(spark.table(table), updates)
        write_once(merged, version)
        point_table_at(spark, table, version)

    return process


def upsert_stream(
    messages: DataFrame,
    schema_json: str,
    table: str,
    versions: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    on_error: str = FAIL,
) -> StreamingQuery:
    """Merge each batch's decoded events into catalog table ``table`` by event id.

    Each batch writes the merged table as a new version folder ``versions/v=<batch id>-<query id>``, once,
    and points the table at it, so readers switch versions in one step and a replayed batch
    finds its version already written and leaves the table as it is. A session that has read the
    table before sees the new version after ``spark.catalog.refreshTable``.
    """
    writer = messages.writeStream.foreachBatch(upsert_batch_function(schema_json, table, versions, on_error=on_error))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
