"""Approximate answers with bounded memory for very large event tables.

* distinct users per day from mergeable HLL sketches (relative error well under 1%);
* heavy hitters from Misra-Gries summaries built per task, then counted exactly: every key
  with at least ``share`` of the rows is found, and the reported counts are exact;
* lateness quantiles from Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.windows import utc_day


def distinct_per_day(events: DataFrame, value: str = "user_id", lg_k: int = 16) -> DataFrame:
    """Estimated distinct ``value`` per UTC day of ``ts``; lg_k=16 gives about 0.4% error.

    Sketches merge across tasks (and could be stored per day and unioned for longer ranges);
    repeated rows cannot change a sketch.
    """
    return events.groupBy(utc_day("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("users_est")
    )


def _misra_gries(column: str, capacity: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column)).to_pandas()
            counts = values.value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pa.RecordBatch.from_pydict(
            {"key": pa.array(list(counters.index), type=pa.string()), "weight": pa.array(counters.values, type=pa.int64())}
        )

    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their exact row counts.

    Each task keeps at most ``capacity`` counters (a Misra-Gries summary), which undercounts
    any value by at most the task's rows / (capacity + 1). Summed over tasks, every value with
    ``share`` of the rows keeps a weight of at least ``(share - 1/(capacity+1))`` of the rows, so
    the candidates above that weight contain every true heavy hitter and are few (at most
    ``1 / (share - 1/(capacity+1))``). The candidates are then counted exactly in a second pass
    with a broadcast join whose size that bound proves.
    """
    slack = 1.0 / (capacity + 1)
    if share <= slack:
        raise ValueError("capacity is too small for the requested share")
    total = df.select(F.count(F.lit(1))).scalar()
    summaries = df.select(column).mapInArrow(
        _misra_gries(column, capacity), T.StructType([T.StructField("key", T.StringType()), T.StructField("weight", T.LongType())])
    )
    candidates = (
        summaries.groupBy("key").agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") >= F.lit(share - slack) * total)
        .select(F.col("key").alias(column))
    )
    counted = df.join(F.broadcast(candidates), column, "left_semi").groupBy(column).agg(
        F.count(F.lit(1)).alias("events_est")
    )
    return counted.where(F.col("events_est") >= F.lit(share) * total)


def quantiles_by(df: DataFrame, key: str, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``; each is a value present in the group.

    The rank of each answer is within ``1/accuracy`` of the group's size of the exact rank.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return out.select(key, "messages", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
