"""Visit, click, purchase funnel per URL in event-time order.

Per (user, url): the earliest visit; the earliest click at or after it; a purchase at or after
that click. Each step is an aggregation per (user, url) joined back to the next step's events;
the joined side has one row per (user, url), and the skew-join handling of adaptive execution
splits (user, url) keys that carry many events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["user_id", "url"]


def funnel(events: DataFrame, steps: tuple[str, str, str] = ("visit", "click", "purchase")) -> DataFrame:
    """Per url with a visitor: visitors, clickers, buyers, click_rate, buy_rate."""
    visit, click, buy = steps
    slim = events.select(*KEY, "type", "ts")

    def times(kind: str) -> DataFrame:
        return slim.where(F.col("type") == kind).select(*KEY, "ts")

    visited = times(visit).groupBy(*KEY).agg(F.min("ts").alias("_visit"))
    clicked = (
        times(click).join(visited, KEY).where(F.col("ts") >= F.col("_visit"))
        .groupBy(*KEY).agg(F.min("ts").alias("_click"))
    )
    bought = (
        times(buy).join(clicked, KEY).where(F.col("ts") >= F.col("_click"))
        .select(*KEY).distinct().withColumn("_buyer", F.lit(1))
    )
    per_user = (
        visited.join(clicked, KEY, "left").join(bought, KEY, "left")
        .select("url", F.col("_click").isNotNull().alias("_c"), F.col("_buyer").isNotNull().alias("_b"))
    )
    counts = per_user.groupBy("url").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("_c"), 1)).alias("clickers"),
        F.count(F.when(F.col("_b"), 1)).alias("buyers"),
    )
    return counts.withColumn("click_rate", F.col("clickers") / F.col("visitors")).withColumn(
        "buy_rate", F.col("buyers") / F.col("visitors")
    )
