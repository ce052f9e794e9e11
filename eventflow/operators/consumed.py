"""Which offsets were consumed, as merged ranges per topic partition.

A range stands for any number of consecutive offsets, so a record of everything a job ever
consumed stays as small as the number of gaps in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
RANGE_SCHEMA = "topic string, partition int, from_offset long, until_offset long"
#: Offsets ordered by one task at a time, as a power of two.
BLOCK_BITS = 20


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Overlapping, repeated and adjoining ranges ``[from_offset, until_offset)`` as one; empty ones go."""
    ordered = Window.partitionBy(*PARTITION).orderBy("from_offset", "until_offset")
    reach = F.max("until_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    held = ranges.where(F.col("until_offset") > F.col("from_offset")).select(*PARTITION, "from_offset", "until_offset")
    starts = held.withColumn("_new", F.when(reach.isNull() | (F.col("from_offset") > reach), 1).otherwise(0))
    numbered = starts.withColumn("_group", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*PARTITION, "_group").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")
    ).drop("_group")


def consumed_ranges(messages: DataFrame) -> DataFrame:
    """The exact ranges of offsets that ``messages`` holds; gaps between them stay gaps.

    Consecutive offsets are found block by block, so a large partition is spread over many tasks.
    """
    offsets = messages.select(*PARTITION, "offset", F.shiftright("offset", BLOCK_BITS).alias("_block")).distinct()
    ordered = Window.partitionBy(*PARTITION, "_block").orderBy("offset")
    runs = offsets.withColumn("_run", F.col("offset") - F.row_number().over(ordered))
    pieces = runs.groupBy(*PARTITION, "_block", "_run").agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
    return merge_ranges(pieces)


def not_consumed(messages: DataFrame, ranges: DataFrame, most_broadcast: int = 200_000) -> DataFrame:
    """The messages whose offset lies in none of the merged ``ranges``.

    Up to ``most_broadcast`` ranges go to every task, so messages are not shuffled. More of them are
    cut into blocks of offsets and joined on the block.
    """
    inside = (
        F.col("m.topic").eqNullSafe(F.col("r.topic")) & F.col("m.partition").eqNullSafe(F.col("r.partition"))
        & (F.col("m.offset") >= F.col("r.from_offset")) & (F.col("m.offset") < F.col("r.until_offset"))
    )
    if ranges.limit(most_broadcast + 1).count() <= most_broadcast:
        return messages.alias("m").join(F.broadcast(ranges).alias("r"), inside, "left_anti")
    first, last = (F.shiftright(c, BLOCK_BITS) for c in (F.col("from_offset"), F.col("until_offset") - 1))
    blocks = ranges.withColumn("_block", F.explode(F.sequence(first, last)))
    tagged = messages.withColumn("_block", F.shiftright("offset", BLOCK_BITS))
    near = F.col("m._block") == F.col("r._block")
    return tagged.alias("m").join(blocks.alias("r"), near & inside, "left_anti").drop("_block")
