"""Deduplication, log compaction and keyed merges.

All of these pick one row per key with an aggregation (``min``/``max_by`` over a struct that
orders the candidates), which Spark combines map-side before the shuffle. A key that holds a
third of all rows therefore sends one partial row per task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.windows import utc_day
from eventflow.sources.tables import EVENT_COLUMNS


def compact_by_key(messages: DataFrame) -> DataFrame:
    """Latest message per (topic, key) by (msg_ts, partition, offset); tombstoned keys removed.

    Messages without a key are not compacted and are left out.
    """
    latest = (
        messages.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(
            F.max_by(
                F.struct("partition", "offset", "value", "msg_ts"), F.struct("msg_ts", "partition", "offset")
            ).alias("_m")
        )
    )
    return latest.where(F.col("_m.value").isNotNull()).select(
        "topic", "key", "_m.partition", "_m.offset", "_m.value", "_m.msg_ts"
    )


VERSION_COLUMNS = ["_msg_ts", "_partition", "_offset"]


def merge_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge decoded updates into a table that remembers which message version each row came from.

    ``current`` has the event columns and, when earlier merges ran, ``_msg_ts``, ``_partition``
    and ``_offset`` (null for rows that came from the landed table). Per id the row kept is the
    newest message version (greatest msg_ts, partition, offset); an id no message touched keeps
    its preferred landed row (greatest ts, then user_id, url, type). Merging the same updates
    twice gives the same table, and the result does not depend on how updates are batched.
    """
    if "_msg_ts" not in current.columns:
        current = current.select(
            *EVENT_COLUMNS,
            F.lit(None).cast("timestamp").alias("_msg_ts"),
            F.lit(None).cast("int").alias("_partition"),
            F.lit(None).cast("long").alias("_offset"),
        )
    incoming = updates.select(
        *EVENT_COLUMNS,
        F.col("msg_ts").alias("_msg_ts"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )
    rank = F.struct(
        F.col("_msg_ts").isNotNull(), "_msg_ts", "_partition", "_offset", "ts", "user_id", "url", "type"
    )
    return (
        current.select(*EVENT_COLUMNS, *VERSION_COLUMNS)
        .unionByName(incoming)
        .groupBy("id")
        .agg(F.max_by(F.struct(*EVENT_COLUMNS[1:], *VERSION_COLUMNS), rank).alias("_r"))
        .select("id", *[F.col(f"_r.{c}").alias(c) for c in EVENT_COLUMNS[1:] + VERSION_COLUMNS])
    )


def reconcile_ids(topic_events: DataFrame, landed: DataFrame) -> DataFrame:
    """Per UTC day: ids seen on the topic, ids landed, and ids found on only one side.

    Each id is dated by its earliest event time on its side (an id seen on both sides is dated
    by the earlier of the two). Both sides are first reduced to one row per id, then joined on
    the id; ids are random 63-bit numbers, so the join is balanced.
    """
    topic_ids = topic_events.groupBy("id").agg(F.min("ts").alias("_t_ts"))
    landed_ids = landed.groupBy("id").agg(F.min("ts").alias("_l_ts"))
    both = topic_ids.join(landed_ids, "id", "full_outer")
    day = utc_day(F.least("_t_ts", "_l_ts"))
    return both.groupBy(day.alias("day")).agg(
        F.count("_t_ts").alias("topic_ids"),
        F.count("_l_ts").alias("landed_ids"),
        F.count(F.when(F.col("_l_ts").isNull(), 1)).alias("not_landed"),
        F.count(F.when(F.col("_t_ts").isNull(), 1)).alias("not_on_topic"),
    )


#: How late an event may reach the log, in ms, to count under a name; the first one that fits counts.
LATENESS = {"minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def late_arrivals(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per UTC day of event time, how many events reached the log how late: ``day, bucket, events``.

    An event arrives with the first row of ``arrivals`` (``id``, ``msg_ts``) that has its id.
    Arrivals are reduced to one row per id in each task before they are shuffled, and events are
    shuffled once, by id. Rows equal in all columns are one event.
    """
    first = arrivals.groupBy("id").agg(F.min("msg_ts").alias("_arrival"))
    distinct = events.repartition("id").distinct().select("id", "ts")
    late = F.floor(F.unix_micros("_arrival") / F.lit(1000)).cast("long") - F.col("ts")
    bucket = F.when(late.isNull(), "unknown").when(late < 0, "early")
    for name, limit in LATENESS.items():
        bucket = bucket.when(late <= limit, name)
    return (
        distinct.join(first, "id", "left")
        .groupBy(utc_day("ts").alias("day"), bucket.otherwise("later").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
