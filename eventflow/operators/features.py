"""Per-user features from landed click events, for segmentation and propensity models.

Users are identified by their canonical hex id, so spellings that differ only in case, padding
or leading zeros count as one user; events whose user id has no canonical form are left out.
Features are aggregations per (user, day) or per user, combined map-side, so a hot user adds
one partial row per task rather than all of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.quality import canonical_user_id
from eventflow.operators.sessions import sessions
from eventflow.operators.windows import DAY_MS, HOUR_MS, distinct_events, floor_to

TYPES = ("visit", "click", "purchase")


def canonical_events(events: DataFrame) -> DataFrame:
    """Distinct events with ``user_id`` replaced by its canonical form (invalid ids dropped)."""
    return (
        distinct_events(events)
        .withColumn("user_id", canonical_user_id("user_id"))
        .where(F.col("user_id").isNotNull())
    )


def daily_activity_features(events: DataFrame, lookback_days: int = 7, as_of: int | None = None) -> DataFrame:
    """One row per (user, active day): that day's counts and trailing ``lookback_days`` counts.

    With ``as_of``, every user has a row for that day, active or not.

    ``day`` is the UTC day number (epoch ms // 86,400,000). The trailing window runs over the
    user's active days, one row each, not over events.
    """
    day = (floor_to("ts", DAY_MS) / F.lit(DAY_MS)).cast("long")
    per_day = events.groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("type") == t, 1)).alias(f"{t}s") for t in TYPES],
        F.count_distinct("url").alias("urls"),
    )
    if as_of is not None:
        idle = per_day.groupBy("user_id").agg(F.max((F.col("day") == as_of).cast("int")).alias("_here")).where("_here = 0")
        nothing = [F.lit(0).cast("long").alias(c) for c in per_day.columns[2:]]
        per_day = per_day.unionByName(idle.select("user_id", F.lit(as_of).cast("long").alias("day"), *nothing))
    trailing = Window.partitionBy("user_id").orderBy("day").rangeBetween(-(lookback_days - 1), 0)
    out = per_day
    for c in ("events", "visits", "clicks", "purchases"):
        out = out.withColumn(f"{c}_{lookback_days}d", F.sum(c).over(trailing))
    previous = Window.partitionBy("user_id").orderBy("day")
    return out.withColumn("days_since_active", F.col("day") - F.lag("day").over(previous))


def user_profile_features(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """One row per user: event mix shares, sessions, events per session, time-of-day shares, active days."""
    hour_of_day = (F.pmod(F.col("ts"), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")
    part_of_day = (
        F.when(hour_of_day < 6, "night").when(hour_of_day < 12, "morning").when(hour_of_day < 18, "afternoon").otherwise("evening")
    )
    counts = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("type") == t, 1)).alias(f"n_{t}") for t in TYPES],
        *[F.count(F.when(part_of_day == p, 1)).alias(f"n_{p}") for p in ("night", "morning", "afternoon", "evening")],
        F.count_distinct(floor_to("ts", DAY_MS)).alias("active_days"),
    )
    per_session = sessions(events, gap_ms=gap_ms).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    joined = counts.join(per_session, "user_id", "left")
    shares = [
        (F.col(f"n_{name}") / F.col("events")).alias(f"share_{name}")
        for name in (*TYPES, "night", "morning", "afternoon", "evening")
    ]
    return joined.select(
        "user_id",
        "events",
        "sessions",
        (F.col("events") / F.col("sessions")).alias("events_per_session"),
        "active_days",
        *shares,
    )
