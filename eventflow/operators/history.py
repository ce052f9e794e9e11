"""Histories: the versions of a record with the time in which each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86_400


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, ahead: bool = False, bucket_s: int = DAY_S) -> DataFrame:
    """Add ``name``: the ``value`` (never null) of the same key's row before this one in time, or after it (``ahead``).

    Times are timestamps, distinct within a key. Rows are ordered per (key, time bucket); the row at a
    bucket's edge takes its neighbour from a summary with one row per bucket.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.unix_seconds(time) / F.lit(bucket_s)).cast("long")).withColumn("_value", value)
    place, edge = (F.col(time).desc(), F.min_by) if ahead else (F.col(time), F.max_by)
    near = F.lag("_value").over(Window.partitionBy(key, "_bucket").orderBy(place))
    ends = bucketed.groupBy(key, "_bucket").agg(edge("_value", time).alias("_end"))
    along = Window.partitionBy(key).orderBy(F.col("_bucket").desc() if ahead else F.col("_bucket"))
    ends = ends.select(key, "_bucket", F.lag("_end").over(along).alias("_far")).where("_far is not null")
    found = bucketed.withColumn("_near", near).join(ends, [key, "_bucket"], "left")
    return found.select(*[f"`{c}`" for c in rows.columns], F.coalesce("_near", "_far").alias(name))


def validity_periods(versions: DataFrame, key: str, time: str, rank: list[str], values: list[str]) -> DataFrame:
    """One row per period in which ``values`` of a key stayed the same: ``key, valid_from, valid_to, *values``.

    Of versions with equal time the one with the greatest ``rank`` counts. A version equal to the one
    before it (nulls and NaNs are equal to themselves) prolongs the period. The last period has no end.
    """
    single = versions.groupBy(key, F.col(time).alias("valid_from")).agg(F.max_by(F.struct(*values), F.struct(*rank)).alias("_now"))
    before = with_neighbour(single, key, "valid_from", F.col("_now"), "_before")
    starts = before.where(~F.col("_now").eqNullSafe(F.col("_before"))).drop("_before")
    ended = with_neighbour(starts, key, "valid_from", F.col("valid_from"), "valid_to", ahead=True)
    return ended.select(key, "valid_from", "valid_to", "_now.*")
