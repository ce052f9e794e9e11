"""The pages on which users reach a purchase.

Events are ordered per (user, time bucket). Paths that lie within a bucket are complete there; only
pieces so near a bucket's start or end that they may belong together are ordered per user, so a user
who holds a large part of all rows is still spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.sessions import HOUR_MS, SESSION_GAP_MS, bucket_number, deal_out

EVENT_ORDER = ("ts", "id", "url", "type")
#: Wide enough that most pieces lie more than the gap between sessions away from a bucket's ends.
PATH_BUCKET_MS = 3 * HOUR_MS


def _far(later: str, earlier: Column, gap_ms: int) -> Column:
    """Whether a time is more than the gap after an earlier one; also if the difference exceeds a long."""
    return F.coalesce(F.try_subtract(F.col(later), earlier) > gap_ms, F.lit(True))


def user_paths(
    events: DataFrame, goal: str = "purchase", gap_ms: int = SESSION_GAP_MS, bucket_ms: int = PATH_BUCKET_MS, tasks: int | None = None
) -> DataFrame:
    """``user_id`` and ``urls`` of every event of type ``goal``: the session's pages since the goal before it.

    A session ends where the next event is more than ``gap_ms`` later. A page directly repeated counts
    once. Rows equal in all columns are one event. ``tasks`` sets how many tasks share each shuffle;
    choose it by the number of events to bound the memory of one task.
    """
    dealt = deal_out(events.select("user_id", *EVENT_ORDER), tasks, "user_id", bucket_number("ts", bucket_ms))
    bucketed = dealt.withColumn("_b", bucket_number("ts", bucket_ms)).distinct()  # one shuffle serves everything within a bucket
    order = Window.partitionBy("user_id", "_b").orderBy(*EVENT_ORDER)
    starts = (F.lag("type").over(order) == goal) | _far("ts", F.lag("ts").over(order), gap_ms)
    marked = bucketed.withColumn("_new", starts).withColumn("_before", F.lag("url").over(order))
    marked = marked.withColumn("_piece", F.sum(F.col("_new").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    shown = F.when(F.col("_new") | (F.col("url") != F.col("_before")), F.struct(*EVENT_ORDER))
    pieces = marked.groupBy("user_id", "_b", "_piece").agg(
        F.transform(F.array_sort(F.collect_list(shown)), lambda e: e["url"]).alias("urls"),
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.max_by("url", F.struct(*EVENT_ORDER)).alias("last_url"),
        (F.count(F.when(F.col("type") == goal, 1)) > 0).alias("reached"),
    )
    # a piece near its bucket's start may go on from the bucket before, an open one near its end into the next
    goes_on = ~F.col("reached") & (F.pmod("end", F.lit(bucket_ms)) >= bucket_ms - gap_ms)
    whole = F.col("reached") & ((F.col("_piece") > 1) | (F.pmod("start", F.lit(bucket_ms)) >= gap_ms))
    pieces = pieces.where(F.col("reached") | goes_on)  # no other piece is part of a path
    pieces = deal_out(pieces.withColumn("_within", F.when(whole, F.col("_b"))), tasks, "user_id", "_within")
    along = Window.partitionBy("user_id", "_within").orderBy("_b", "_piece")
    edges = pieces.withColumn("_new", F.lag("reached").over(along) | _far("start", F.lag("end").over(along), gap_ms))
    repeats = ~F.col("_new") & (F.get("urls", F.lit(0)) == F.lag("last_url").over(along))
    edges = edges.withColumn("_urls", F.when(repeats, F.slice("urls", 2, F.size("urls"))).otherwise(F.col("urls")))
    edges = edges.withColumn("_path", F.sum(F.col("_new").cast("int")).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy("user_id", "_within", "_path").agg(
        F.array_sort(F.collect_list(F.struct("_b", "_piece", "_urls"))).alias("parts"), F.max("reached").alias("reached")
    )
    return joined.where("reached").select("user_id", F.flatten(F.transform("parts", lambda p: p["_urls"])).alias("urls"))


def path_counts(paths: DataFrame) -> DataFrame:
    """Per distinct path, its pages joined by `` > ``: ``purchases`` and distinct ``users``."""
    per_user = paths.groupBy(F.array_join("urls", " > ").alias("path"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("path").agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("users"))
