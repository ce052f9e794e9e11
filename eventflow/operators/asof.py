"""As-of joins: for each row the latest earlier record of the same key.

Rows and records are ordered together per (key, time bucket), and the latest record of all earlier
buckets comes from a summary with one row per key and bucket. A key that holds a large part of all
rows is thus spread over as many tasks as it has buckets, and no row is ever paired with more than
one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def latest_before(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    row_time: Column,
    record_time: Column,
    rank: list[Column],
    values: list[Column],
    bucket: int = HOUR_MS,
) -> DataFrame:
    """``rows`` with ``found``: a struct of ``values`` of the record with the greatest time not after the row's.

    Both tables hold ``key``; times are whole numbers and ``bucket`` is in their unit. Among records
    of equal time the greatest ``rank`` wins. ``found`` is null if no record is old enough.
    """
    row_type = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    record = F.struct(record_time.alias("time"), *[c.alias(f"rank{i}") for i, c in enumerate(rank)], F.struct(*values).alias("values"))
    left = rows.select(F.col(key).alias("_key"), row_time.alias("_time"), row_type.alias("_row"))
    right = records.select(F.col(key).alias("_key"), record_time.alias("_time"), record.alias("_record"))
    both = left.unionByName(right, allowMissingColumns=True)
    both = both.withColumn("_bucket", F.col("_time") - F.pmod("_time", F.lit(bucket)))
    # Null times are older than nothing, so they find no record.
    until_now = Window.partitionBy("_key", "_bucket").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_within", F.max("_record").over(until_now)).where("_row is not null")
    last = both.groupBy("_key", "_bucket").agg(F.max("_record").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_key", "_bucket", F.max("_last").over(before).alias("_carried")).where("_carried is not null")
    joined = within.join(carried, ["_key", "_bucket"], "left")
    return joined.select("_row.*", F.coalesce("_within", "_carried").getField("values").alias("found"))


def last_clicks(events: DataFrame) -> DataFrame:
    """Every purchase with the same user's latest click at or before it: ``click_id``, ``click_ts``, ``click_url``.

    Ties go to the greatest id, then the greatest url. Rows equal in all columns are one event.
    """
    kept = events.where(F.col("type").isin("click", "purchase")).distinct()
    time = F.col("ts")
    found = latest_before(
        kept.where("type = 'purchase'").select("id", "ts", "user_id", "url"),
        kept.where("type = 'click'"),
        "user_id", time, time, [F.col("id"), F.col("url")], [F.col("id"), F.col("ts"), F.col("url")],
    )
    return found.select(
        "id", "ts", "user_id", "url",
        F.col("found.id").alias("click_id"), F.col("found.ts").alias("click_ts"), F.col("found.url").alias("click_url"),
    )
