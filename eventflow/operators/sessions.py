"""Ordered per-key operators that stay balanced when one key is hot.

A window partitioned by user alone would put every event of a hot user (a bot, a load test)
into one task. These operators partition by (key, time bucket) instead: each bucket is ordered
locally, and a small summary per (key, bucket) - a few rows per bucket, not one per event -
carries what crosses the bucket boundary. The results are the same as a window over the whole
key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000


def _bucket(time_col: str, bucket_ms: int) -> Column:
    """The start of the time bucket."""
    t = F.col(time_col)
    return t - F.pmod(t, F.lit(bucket_ms))


def bucket_number(time_col: str, bucket_ms: int) -> Column:
    """Which time bucket a time lies in, counted from the epoch; exact for every long."""
    return F.expr(f"{time_col} div {bucket_ms} - if({time_col} % {bucket_ms} < 0, 1, 0)")


def deal_out(rows: DataFrame, tasks: int | None, *keys: str | Column) -> DataFrame:
    """Rows of equal ``keys`` together, in ``tasks`` parts or as many as Spark chooses."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def sessions(
    events: DataFrame,
    key: str = "user_id",
    time_col: str = "ts",
    gap_ms: int = SESSION_GAP_MS,
    bucket_ms: int = HOUR_MS,
    purchase_type: str | None = "purchase",
    drop_copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events (and purchases).

    A session of a key ends where the next event's time exceeds the previous one by more than
    ``gap_ms``; events with equal times share a session. With ``drop_copies``, rows equal in all
    columns are one event.

    Sessions are first built per (key, time bucket) with Spark's session windows, so the
    shuffle is keyed by time as well as by key. With buckets at least ``gap_ms`` wide, a
    session can only continue into the next bucket from the last session of a bucket that
    ends within ``gap_ms`` of its end, into the first session of the next bucket that starts
    within ``gap_ms`` of its start. Only those boundary pieces - at most two per key and
    bucket, however many events the key has - are ordered per key and merged.

    One shuffle serves everything within a bucket, copies included. ``tasks`` sets how many tasks
    share each shuffle; choose it by the number of events to bound the memory of one task.
    """
    if bucket_ms < gap_ms:
        raise ValueError("time buckets must be at least as wide as the session gap")
    bucketed = deal_out(events.withColumn("_b", _bucket(time_col, bucket_ms)), tasks, key, "_b")
    bucketed = (bucketed.distinct() if drop_copies else bucketed).select(
        key,
        F.col(time_col).alias("_t"),
        "_b",
        (F.col("type") == purchase_type).alias("_buy") if purchase_type is not None else F.lit(False).alias("_buy"),
    )
    # session windows merge when one starts at or before the previous one's end, so a window of
    # exactly gap_ms joins events up to gap_ms apart; times count from the bucket's start, so that no
    # event time lies outside what a timestamp can hold
    window = F.session_window(F.timestamp_millis(F.col("_t") - F.col("_b")), f"{gap_ms} milliseconds")
    pieces = bucketed.groupBy(key, "_b", window).agg(
        F.min("_t").alias("_s"),
        F.max("_t").alias("_e"),
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_buy"), 1)).alias("_p"),
    ).drop("session_window")
    inner = None
    if bucket_ms > 2 * gap_ms:  # in narrower buckets every piece is near a boundary
        at_boundary = (F.col("_s") - F.col("_b") <= gap_ms) | (F.lit(bucket_ms) - (F.col("_e") - F.col("_b")) <= gap_ms)
        # Both branches below read the same pieces; a null-safe flag keeps the optimizer from
        # inferring different filters for them, so the shuffle feeding the pieces is computed once
        # and reused.
        pieces = pieces.withColumn("_edge", F.coalesce(at_boundary, F.lit(True)))
        inner = pieces.where(~F.col("_edge"))
        pieces = pieces.where(F.col("_edge"))
    edge = deal_out(pieces, tasks, key)
    order = Window.partitionBy(key).orderBy("_s", "_e")
    reach = F.max("_e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    edge = edge.withColumn("_new", F.when(reach.isNull() | (F.col("_s") - reach > gap_ms), 1).otherwise(0))
    edge = edge.withColumn("_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = edge.groupBy(key, "_sid").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"), F.sum("_p").alias("_p")
    )
    both = merged.select(key, "_s", "_e", "_n", "_p")
    if inner is not None:
        both = both.unionByName(inner.select(key, "_s", "_e", "_n", "_p"))
    cols = [
        key,
        F.col("_s").alias("session_start"),
        F.col("_e").alias("session_end"),
        F.col("_n").cast("long").alias("events"),
    ]
    if purchase_type is not None:
        cols.append(F.col("_p").cast("long").alias("purchases"))
    return both.select(*cols)


def transitions(
    events: DataFrame,
    key: str = "user_id",
    order: Sequence[str] = ("ts", "id", "url", "type"),
    node: str = "url",
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Counts of moves between consecutive events of a key: from_<node>, to_<node>, transitions.

    Moves inside a (key, time bucket) come from a window over that bucket. The move across a
    bucket boundary joins the last event of one non-empty bucket to the first event of the next;
    both come from a summary with one row per (key, bucket), so no event is joined back.
    """
    order = list(order)
    d = events.withColumn("_b", _bucket(order[0], bucket_ms))
    within = Window.partitionBy(key, "_b").orderBy(*order)
    inside = d.select(F.lag(node).over(within).alias("_from"), F.col(node).alias("_to")).where(F.col("_from").isNotNull())
    ends = d.groupBy(key, "_b").agg(
        F.min_by(node, F.struct(*order)).alias("_first"), F.max_by(node, F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_b")
    boundary = ends.select(F.lag("_last").over(across).alias("_from"), F.col("_first").alias("_to")).where(
        F.col("_from").isNotNull()
    )
    return (
        inside.unionByName(boundary)
        .groupBy(F.col("_from").alias(f"from_{node}"), F.col("_to").alias(f"to_{node}"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
