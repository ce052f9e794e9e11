"""Offsets: what a batch consumed, what earlier runs logged, and where a restart should begin.

All of these aggregate per (topic, partition) or per logged batch. Stored copies of a message
are collapsed by an aggregation keyed on (topic, partition, offset) with map-side combining,
so only small partial rows are shuffled, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Consumed range per (topic, partition): from_offset, exclusive until_offset, messages."""
    per_offset = messages.select("topic", "partition", "offset").distinct()
    return per_offset.groupBy(*PARTITION).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offsets, null keys, tombstones, payload bytes, time span."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.first(F.col("key").isNull()).alias("_null_key"),
        F.first(F.col("value").isNull()).alias("_null_value"),
        F.first(F.length("value")).alias("_bytes"),
        F.first("msg_ts").alias("msg_ts"),
    )
    return per_offset.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.when(F.col("_null_key"), 1)).alias("null_keys"),
        F.count(F.when(F.col("_null_value"), 1)).alias("tombstones"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("msg_ts").alias("first_msg_ts"),
        F.max("msg_ts").alias("last_msg_ts"),
    )


def throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic and UTC minute of broker time."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.first("msg_ts").alias("msg_ts"), F.first(F.length("value")).alias("_bytes")
    )
    return per_offset.groupBy("topic", F.date_trunc("minute", "msg_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
    ).withColumn("per_second", F.col("messages") / F.lit(60.0))


def offset_for_time(messages: DataFrame, at) -> DataFrame:
    """Per (topic, partition): the smallest offset whose msg_ts >= ``at``, and that msg_ts."""
    late_enough = F.when(F.col("msg_ts") >= F.lit(at), F.struct("offset", "msg_ts"))
    first = messages.groupBy(*PARTITION).agg(F.min(late_enough).alias("_first"))
    return first.select(*PARTITION, F.col("_first.offset").alias("offset"), F.col("_first.msg_ts").alias("msg_ts"))


def latest_log_rows(offset_log: DataFrame) -> DataFrame:
    """One row per logged (checkpoint, batch, topic, partition): the one logged last."""
    return offset_log.groupBy("checkpoint", "batch_id", *PARTITION).agg(
        F.max_by(F.struct("from_offset", "until_offset"), "logged_at").alias("_r"),
        F.count(F.lit(1)).alias("logged"),
    ).select("checkpoint", "batch_id", *PARTITION, "_r.from_offset", "_r.until_offset", "logged")


def audit_offset_log(offset_log: DataFrame) -> DataFrame:
    """Per (checkpoint, topic, partition): batches, replays, gaps, overlaps, empty batches, span."""
    batches = latest_log_rows(offset_log)
    group = ["checkpoint", *PARTITION]
    w = Window.partitionBy(*group).orderBy("batch_id")
    step = batches.withColumn("_prev_until", F.lag("until_offset").over(w))
    return step.groupBy(*group).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("logged") > 1, 1)).alias("replayed"),
        F.count(F.when(F.col("from_offset") > F.col("_prev_until"), 1)).alias("gaps"),
        F.count(F.when(F.col("from_offset") < F.col("_prev_until"), 1)).alias("overlaps"),
        F.count(F.when(F.col("from_offset") == F.col("until_offset"), 1)).alias("empty"),
        F.min_by("from_offset", "batch_id").alias("first_from"),
        F.max_by("until_offset", "batch_id").alias("last_until"),
    )


def resume_positions(offset_log: DataFrame) -> DataFrame:
    """Where each checkpoint resumes per (topic, partition): the greatest logged until_offset."""
    return offset_log.groupBy("checkpoint", *PARTITION).agg(F.max("until_offset").alias("resume_offset"))


def consumer_lag(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per checkpoint and partition of its topics: resume offset, end offset and lag."""
    ends = messages.groupBy(*PARTITION).agg(
        F.min("offset").alias("_earliest"), (F.max("offset") + 1).alias("end_offset")
    )
    topics = offset_log.select("checkpoint", "topic").distinct()
    wanted = topics.join(ends, "topic")
    positions = resume_positions(offset_log)
    return (
        wanted.join(positions, ["checkpoint", *PARTITION], "left")
        .select(
            "checkpoint", *PARTITION,
            F.coalesce("resume_offset", "_earliest").alias("resume_offset"),
            "end_offset",
        )
        .withColumn("lag", F.col("end_offset") - F.col("resume_offset"))
    )


def coverage_overlaps(offset_log: DataFrame) -> DataFrame:
    """Per (topic, partition) with offsets consumed more than once: how many, how often, extra rows.

    Coverage is computed by a sweep over range boundaries (+1 at from_offset, -1 at
    until_offset) instead of expanding ranges into single offsets, so the work grows with the
    number of log rows, not with the number of offsets they cover.
    """
    ranges = offset_log.where(F.col("until_offset") > F.col("from_offset"))
    marks = ranges.select(*PARTITION, F.col("from_offset").alias("at"), F.lit(1).alias("d")).unionByName(
        ranges.select(*PARTITION, F.col("until_offset").alias("at"), F.lit(-1).alias("d"))
    ).groupBy(*PARTITION, "at").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*PARTITION).orderBy("at")
    segments = marks.select(
        *PARTITION,
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("coverage"),
        F.col("at").alias("start"),
        F.lead("at").over(w).alias("end"),
    ).where(F.col("end").isNotNull() & (F.col("coverage") > 0))
    length = F.col("end") - F.col("start")
    return (
        segments.groupBy(*PARTITION)
        .agg(
            F.sum(F.when(F.col("coverage") >= 2, length).otherwise(0)).alias("repeated_offsets"),
            F.max("coverage").alias("max_coverage"),
            F.sum(length * (F.col("coverage") - 1)).alias("extra_rows"),
        )
        .where(F.col("repeated_offsets") > 0)
        .select(*PARTITION, F.col("repeated_offsets").cast("long"), F.col("max_coverage").cast("long"), F.col("extra_rows").cast("long"))
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    key: list[str],
    point: str = "offset",
    lo: str = "from_offset",
    hi: str = "until_offset",
    bucket: int = 4096,
) -> DataFrame:
    """Pairs of a point and a range of the same ``key`` with ``lo <= point < hi``.

    Each range is expanded into the ids of the ``bucket``-wide blocks it touches and joined to
    the points on (key, block), so a point meets only the ranges near it rather than every
    range of its key; the range test then drops the few near misses.
    """
    blocks = ranges.where(F.col(hi) > F.col(lo)).withColumn(
        "_blk",
        F.explode(F.sequence(F.floor(F.col(lo) / bucket).cast("long"), F.floor((F.col(hi) - 1) / bucket).cast("long"))),
    )
    tagged = points.withColumn("_blk", F.floor(F.col(point) / bucket).cast("long"))
    return (
        tagged.join(blocks, [*key, "_blk"])
        .where((F.col(point) >= F.col(lo)) & (F.col(point) < F.col(hi)))
        .drop("_blk")
    )


def batch_message_counts(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages held by each logged batch (checkpoint, batch_id): rows, for batches holding any.

    A batch holds, for each of its log rows, the stored offsets of that partition inside the
    row's range; log rows repeated for the same batch and partition count once.
    """
    ranges = offset_log.select("checkpoint", "batch_id", *PARTITION, "from_offset", "until_offset").distinct()
    offsets = messages.select(*PARTITION, "offset").distinct()
    hits = range_join(offsets, ranges, PARTITION).select("checkpoint", "batch_id", *PARTITION, "offset").distinct()
    return hits.groupBy("checkpoint", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
