"""Event-time counts over landed click events: days, tumbling and sliding windows, cubes.

Event times are epoch milliseconds; window and day boundaries are computed arithmetically in
UTC, so results do not depend on the session time zone. Counting per window runs as a
partial (map-side) aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
#: The first and last millisecond of the years 1 to 9999.
FIRST_MS, LAST_MS = -719_162 * DAY_MS, 2_932_897 * DAY_MS - 1


def floor_to(ts: Column | str, unit_ms: int) -> Column:
    """Epoch ms rounded down to a multiple of ``unit_ms`` (towards the past for negatives)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col - F.pmod(col, F.lit(unit_ms))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds; null outside the years 1 to 9999."""
    col = F.col(ts) if isinstance(ts, str) else ts
    dated = F.when(col.between(FIRST_MS, LAST_MS), col)
    return F.date_from_unix_date((floor_to(dated, DAY_MS) / F.lit(DAY_MS)).cast("int"))


def as_timestamp(ms: Column) -> Column:
    """UTC time of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(FIRST_MS, LAST_MS), ms))


def distinct_events(events: DataFrame) -> DataFrame:
    """Rows equal in every column are one event (replayed batches land rows twice)."""
    return events.distinct()


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: distinct users and distinct events."""
    return (
        distinct_events(events)
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def tumbling_counts(events: DataFrame, width_ms: int = MINUTE_MS, by: tuple[str, ...] = ("url", "type")) -> DataFrame:
    """Event counts per fixed window (start inclusive) and ``by`` columns."""
    return events.groupBy(as_timestamp(floor_to("ts", width_ms)).alias("window_start"), *by).agg(
        F.count(F.lit(1)).alias("events")
    )


def sliding_counts(
    events: DataFrame,
    width_ms: int = 10 * MINUTE_MS,
    slide_ms: int = MINUTE_MS,
    by: tuple[str, ...] = ("type",),
) -> DataFrame:
    """Event counts per sliding window: windows start at every multiple of ``slide_ms``.

    Events are first counted per slide step, then each step's count is added to the
    ``width_ms / slide_ms`` windows that cover it, so the expansion runs on aggregated rows.
    """
    if width_ms % slide_ms:
        raise ValueError("the window width must be a multiple of the slide")
    steps = width_ms // slide_ms
    per_step = events.groupBy(floor_to("ts", slide_ms).alias("_step"), *by).agg(F.count(F.lit(1)).alias("_n"))
    spread = per_step.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k")
    ).withColumn("_start", F.col("_step") - F.col("_k") * F.lit(slide_ms))
    return spread.groupBy("_start", *by).agg(F.sum("_n").alias("events")).select(
        as_timestamp(F.col("_start")).alias("window_start"),
        as_timestamp(F.col("_start") + F.lit(width_ms)).alias("window_end"),
        *by,
        "events",
    )


def hourly_cube(events: DataFrame) -> DataFrame:
    """Counts over every subset of (hour, url, type) with ``gid`` = 4*hour + 2*url + 1*type dropped."""
    hour = as_timestamp(floor_to("ts", HOUR_MS)).alias("hour")
    return events.cube(hour, "url", "type").agg(
        F.grouping_id().cast("int").alias("gid"), F.count(F.lit(1)).alias("events")
    ).select("hour", "url", "type", "gid", "events")
