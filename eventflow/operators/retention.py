"""Returning users: who is active again how many weeks after their first week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.windows import DAY_MS, LAST_MS

WEEK_MS = 7 * DAY_MS
#: The first Monday of the epoch, 5 January 1970, in days; weeks are counted from the Monday before.
FIRST_MONDAY = 4
WEEKS = 63  # in one bitmap


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per cohort and later week with an active user: ``cohort_week, weeks_later, users, share``.

    A user's active weeks are bits of whole numbers, combined in each task before the shuffle, so a
    user with any number of events sends a few rows. Events without a usable time (before the epoch
    or after the year 9999) are left out.
    """
    monday = F.lit(FIRST_MONDAY * DAY_MS - WEEK_MS)
    timed = events.where(F.col("ts").between(1, LAST_MS)).select(
        "user_id", F.floor((F.col("ts") - monday) / F.lit(WEEK_MS)).alias("_since")
    )
    span = F.floor(F.col("_since") / F.lit(WEEKS))
    bit = F.expr(f"shiftleft(1L, cast(_since % {WEEKS} as int))")
    active = timed.select("user_id", span.alias("span"), bit.alias("bit")).groupBy("user_id", "span").agg(F.bit_or("bit").alias("bits"))
    spans = active.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("span", "bits"))).alias("spans"))
    weeks = F.flatten(
        F.transform(
            "spans",
            lambda s: F.transform(
                F.filter(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda i: F.getbit(s["bits"], i) == 1),
                lambda i: s["span"] * WEEKS + i,
            ),
        )
    )
    seen = spans.select(weeks.alias("weeks")).select(F.col("weeks")[0].alias("cohort"), F.explode("weeks").alias("week"))
    counts = seen.groupBy("cohort", (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later")).agg(F.count("*").alias("users"))
    whole = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    start = F.date_from_unix_date((F.col("cohort") * 7 + (FIRST_MONDAY - 7)).cast("int"))
    return counts.select(start.alias("cohort_week"), "weeks_later", "users", (F.col("users") / whole).alias("share"))
