"""Jobs over the offset log and the partitions of the topic log.

The offset log (``batch_offsets``) holds one row per logged micro-batch, topic and partition of
earlier streaming runs; it is how a restart knows where to resume and how an audit finds
replays, gaps and overlaps. Every job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import offsets as ops
from eventflow.operators.payloads import decode_distinct
from eventflow.session import work_path
from eventflow.operators.rewrite import replace_ranges, select_ranges
from eventflow.plans.messages import CLICK_TOPIC, topic_schema
from eventflow.sources.tables import messages, offset_log, table_path
from eventflow.sources.topics import read_topics


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic log read as one batch: consumed range per topic and partition."""
    return ops.offset_ranges(messages(spark, tables_dir))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offsets, null keys, tombstones, payload bytes, time span."""
    return ops.partition_stats(messages(spark, tables_dir))


def topic_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic and minute of broker time."""
    return ops.throughput_per_minute(messages(spark, tables_dir))


def offset_for_time(
    spark: SparkSession, tables_dir: str, at: dt.datetime = dt.datetime(2025, 3, 30, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Per topic partition: first offset logged at or after ``at`` (UTC), for rewinding a restart."""
    return ops.offset_for_time(messages(spark, tables_dir), at)


def offset_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays, gaps, overlaps and empty batches per checkpoint, topic and partition."""
    return ops.audit_offset_log(offset_log(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each checkpoint's saved progress lags behind the end of each partition it reads."""
    return ops.consumer_lag(offset_log(spark, tables_dir), messages(spark, tables_dir))


def double_consumed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets consumed more than once by replayed batches or overlapping checkpoints."""
    return ops.coverage_overlaps(offset_log(spark, tables_dir))


def replay_logged_batches(spark: SparkSession, tables_dir: str, target: str) -> str:
    """Replay every logged batch and write its message count under ``target``.

    Output is partitioned by checkpoint and batch id, so each batch holding messages gets its
    own folder and a batch holding none writes no folder and no file. Returns ``target``.
    """
    counts = ops.batch_message_counts(offset_log(spark, tables_dir), messages(spark, tables_dir))
    counts.write.partitionBy("checkpoint", "batch_id").parquet(target)
    return target


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged batch holding at least one message: checkpoint, batch_id and its message count."""
    target = replay_logged_batches(spark, tables_dir, work_path(spark, "replayed-batches"))
    return spark.read.schema("rows long, checkpoint string, batch_id long").parquet(target).select(
        "checkpoint", "batch_id", "rows"
    )


def checkpoint_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each click-event checkpoint appends when restarted from its saved progress.

    A checkpoint resumes every partition at the greatest until_offset it logged; a partition it
    never logged starts at its earliest offset, so all of its messages are appended. Messages
    before the position of every checkpoint are dropped before anything is decoded. The others are
    offered to every click-event checkpoint (the checkpoint list is run metadata, a handful of
    names) and kept where they lie at or past that checkpoint's position. The positions, one row per
    checkpoint and partition however long the log is, go to every task, so messages stay where they are.
    """
    log = offset_log(spark, tables_dir)
    only_clicks = log.groupBy("checkpoint").agg(F.bool_and(F.col("topic") == CLICK_TOPIC).alias("_only"))
    click_log = log.join(only_clicks.where("_only").select("checkpoint"), "checkpoint", "left_semi")
    positions = ops.resume_positions(click_log).drop("topic")
    names = click_log.agg(F.collect_set("checkpoint")).scalar()
    # A partition that some checkpoint never logged has fewer positions than there are checkpoints.
    passed = positions.groupBy("partition").agg(F.min("resume_offset").alias("_least"), F.count("*").alias("_logged"))
    passed = passed.where(F.col("_logged") == F.size(names)).select("partition", "_least")
    stored = read_topics(spark, table_path(tables_dir, "messages"), [CLICK_TOPIC])
    decoded = decode_distinct(
        stored.join(F.broadcast(passed), "partition", "left").where(F.col("_least").isNull() | (F.col("offset") >= F.col("_least"))),
        topic_schema(spark, tables_dir, CLICK_TOPIC),
        keep=("partition", "offset"),
    )
    offered = decoded.withColumn("checkpoint", F.explode(names))
    appended = offered.join(F.broadcast(positions), ["checkpoint", "partition"], "left").where(
        F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    )
    return appended.select("checkpoint", "partition", "offset", "id", "ts", "user_id", "url", "type")


def backfill(
    spark: SparkSession,
    transport: str,
    topic: str,
    ranges: dict[int, tuple[int, int]],
    schema_json: str,
    target: str,
) -> str:
    """Re-ingest offsets ``[lo, hi)`` of each partition of ``topic`` into ``target``.

    Only the given ranges are decoded (their bounds reach the Parquet scan). Each range lands in
    its own folder, which replaces any earlier output of the same range, so running a backfill
    twice leaves every row once. One job writes all ranges. Null or undecodable payloads are left out.
    """
    msgs = select_ranges(read_topics(spark, transport, [topic]), ranges)
    rows = decode_distinct(msgs, schema_json, keep=("partition", "offset")).persist()
    try:
        replace_ranges(rows, ranges, target)
    finally:
        rows.unpersist()
    return target


def backfill_offset_range(spark: SparkSession, tables_dir: str, skip: int = 100, length: int = 200) -> DataFrame:
    """Click events re-ingested from offsets [first + 100, first + 300) of every partition.

    The ranges are derived from each partition's first stored offset (one small row per
    partition reaches the driver to build the range predicate).
    """
    transport = table_path(tables_dir, "messages")
    firsts = read_topics(spark, transport, [CLICK_TOPIC]).groupBy("partition").agg(F.min("offset").alias("first"))
    ranges = {r["partition"]: (r["first"] + skip, r["first"] + skip + length) for r in firsts.collect()}
    target = backfill(spark, transport, CLICK_TOPIC, ranges, topic_schema(spark, tables_dir, CLICK_TOPIC), work_path(spark, "backfill"))
    return spark.read.parquet(target).select("partition", "offset", "id", "ts", "user_id", "url", "type")


# ---------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables (registered as views under their names); the
# tests compare each job above with its statement.

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS messages
FROM messages
GROUP BY ALL
"""

TOPIC_PARTITION_STATS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM m
GROUP BY ALL
"""

TOPIC_THROUGHPUT_PER_MINUTE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
SELECT topic, date_trunc('minute', msg_ts) AS minute, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) / 60.0 AS per_second
FROM m
GROUP BY ALL
"""

OFFSET_FOR_TIME_SQL = """
SELECT topic, "partition",
       min("offset") FILTER (WHERE msg_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00') AS "offset",
       arg_min(msg_ts, "offset") FILTER (WHERE msg_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00') AS msg_ts
FROM messages
GROUP BY ALL
"""

OFFSET_LOG_AUDIT_SQL = """
WITH b AS (
  SELECT checkpoint, batch_id, topic, "partition",
         arg_max(from_offset, logged_at) AS from_offset, arg_max(until_offset, logged_at) AS until_offset,
         count(*) AS logged
  FROM batch_offsets GROUP BY ALL
),
s AS (
  SELECT *, lag(until_offset) OVER (PARTITION BY checkpoint, topic, "partition" ORDER BY batch_id) AS prev_until FROM b
)
SELECT checkpoint, topic, "partition", count(*) AS batches,
       count(*) FILTER (WHERE logged > 1) AS replayed,
       count(*) FILTER (WHERE from_offset > prev_until) AS gaps,
       count(*) FILTER (WHERE from_offset < prev_until) AS overlaps,
       count(*) FILTER (WHERE from_offset = until_offset) AS empty,
       arg_min(from_offset, batch_id) AS first_from,
       arg_max(until_offset, batch_id) AS last_until
FROM s
GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset FROM messages GROUP BY ALL
),
pos AS (SELECT checkpoint, topic, "partition", max(until_offset) AS resume FROM batch_offsets GROUP BY ALL),
reads AS (SELECT DISTINCT checkpoint, topic FROM batch_offsets)
SELECT r.checkpoint, e.topic, e."partition",
       coalesce(p.resume, e.earliest) AS resume_offset, e.end_offset,
       e.end_offset - coalesce(p.resume, e.earliest) AS lag
FROM reads r JOIN ends e ON e.topic = r.topic
LEFT JOIN pos p ON p.checkpoint = r.checkpoint AND p.topic = e.topic AND p."partition" = e."partition"
"""

DOUBLE_CONSUMED_MESSAGES_SQL = """
WITH covered AS (
  SELECT topic, "partition", unnest(range(from_offset, until_offset)) AS o FROM batch_offsets
),
coverage AS (SELECT topic, "partition", o, count(*) AS c FROM covered GROUP BY ALL)
SELECT topic, "partition",
       count(*) FILTER (WHERE c >= 2) AS repeated_offsets,
       max(c) AS max_coverage,
       CAST(sum(c - 1) AS BIGINT) AS extra_rows
FROM coverage
GROUP BY ALL
HAVING count(*) FILTER (WHERE c >= 2) > 0
"""

SKIP_EMPTY_BATCHES_SQL = """
WITH r AS (SELECT DISTINCT checkpoint, batch_id, topic, "partition", from_offset, until_offset FROM batch_offsets),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
hits AS (
  SELECT DISTINCT r.checkpoint, r.batch_id, m.topic, m."partition", m."offset"
  FROM r JOIN m ON r.topic = m.topic AND r."partition" = m."partition"
               AND m."offset" >= r.from_offset AND m."offset" < r.until_offset
)
SELECT checkpoint, batch_id, count(*) AS rows FROM hits GROUP BY ALL
"""
