"""Changing landed tables: appends, in-place rewrites and range backfills.

In-place rewrites (dedup, file compaction, keyed merge) go through a catalog table: the new
rows are written to a fresh version folder and the table is pointed at it in one step, so a
reader sees the old version or the new one, never a partial or doubled table. Backfills
replace whole range folders of their target; a replaced folder is moved aside into
``_replaced`` (ignored by readers) rather than deleted.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.dedup import merge_versions
from eventflow.operators.payloads import decode_report
from eventflow.operators.quality import bare_user_id
from eventflow.session import _fs_and_path, path_exists, rename_path
from eventflow.sources.catalog import point_table_at, table_location
from eventflow.streaming.ingest import land_rows

DEFAULT_FILE_BYTES = 128 * 1024 * 1024
#: Ranges whose bounds reach a scan one by one; more are merged for the scan.
PUSHED_RANGES = 32


def append_parquet(rows: DataFrame, target: str) -> bool:
    """Append rows to a Parquet target, keeping what is there; an empty input writes no file."""
    return land_rows(rows, 0, target, exactly_once=False)


def _new_version(versions: str) -> str:
    return f"{versions.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def rewrite_table(
    spark: SparkSession, table: str, versions: str, transform: Callable[[DataFrame], DataFrame]
) -> str:
    """Write ``transform(current rows)`` as a new version of ``table`` and switch the table to it."""
    version = _new_version(versions)
    transform(spark.table(table)).write.parquet(version)
    point_table_at(spark, table, version)
    return version


def dedup_table(spark: SparkSession, table: str, versions: str) -> str:
    """Replace ``table`` by its distinct rows (rows equal in every column collapse)."""
    return rewrite_table(spark, table, versions, lambda df: df.distinct())


def table_bytes(spark: SparkSession, location: str) -> int:
    fs, jpath = _fs_and_path(spark, location)
    return int(fs.getContentSummary(jpath).getLength())


def compact_table(spark: SparkSession, table: str, versions: str, file_bytes: int = DEFAULT_FILE_BYTES) -> str:
    """Rewrite ``table`` into files of about ``file_bytes`` each, rows unchanged.

    The number of output files comes from the table's size on disk; partitions are merged
    with ``coalesce``, so the rewrite reads and writes each row once without a shuffle.
    """
    files = max(1, math.ceil(table_bytes(spark, table_location(spark, table)) / file_bytes))
    return rewrite_table(spark, table, versions, lambda df: df.coalesce(files))


def upsert_table(spark: SparkSession, table: str, versions: str, updates: DataFrame) -> str:
    """Merge decoded updates (with msg_ts, partition, offset) into ``table`` by event id."""
    return rewrite_table(spark, table, versions, lambda df: merge_versions(df, updates))


def names_user(user_id: Column, user: str) -> Column:
    """Whether a raw user id names ``user``, however it is spelled; a null id names nobody."""
    return F.coalesce(bare_user_id(user_id) == user, F.lit(False))


def erase_user(spark: SparkSession, table: str, versions: str, user: str) -> bool:
    """Remove all events of ``user`` from catalog table ``table``, in one visible step.

    The other rows are copied once, without a shuffle. A table that holds no such event stays as it
    is. Earlier versions still hold the events until their owner removes them. Returns whether
    the table changed.
    """
    mine = names_user(F.col("user_id"), user)
    if spark.table(table).where(mine).isEmpty():
        return False
    rewrite_table(spark, table, versions, lambda df: df.where(~mine))
    return True


def erase_user_messages(spark: SparkSession, table: str, versions: str, user: str, topic: str, schema_json: str) -> bool:
    """Remove the messages of ``topic`` whose payload names ``user`` from the topic log ``table``, as ``erase_user`` does.

    Only that topic is decoded. Payloads that are null or cannot be decoded stay, as do all other topics.
    """

    def others(log: DataFrame) -> DataFrame:
        clicks = decode_report(log.where(F.col("topic") == topic), schema_json, keep=tuple(log.columns))
        kept = clicks.where(~names_user(F.col("record.user_id"), user)).select(*log.columns)
        return log.where(~F.col("topic").eqNullSafe(topic)).unionByName(kept)

    clicks = decode_report(spark.table(table).where(F.col("topic") == topic), schema_json)
    if clicks.where(names_user(F.col("record.user_id"), user)).isEmpty():
        return False
    rewrite_table(spark, table, versions, others)
    return True


def move_aside(spark: SparkSession, folder: str) -> None:
    """Move ``folder``, if it exists, into ``_replaced`` beside it."""
    parent, name = folder.rstrip("/").rsplit("/", 1)
    if path_exists(spark, folder) and not rename_path(spark, folder, f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:12]}"):
        raise OSError(f"could not move {folder} aside")


def replace_ranges(rows: DataFrame, ranges: dict[int, tuple[int, int]], target: str) -> None:
    """Write ``rows`` (with ``partition`` and ``offset``) into one folder per range, in place of earlier output of these ranges.

    One job writes all ranges, however many there are; a large range is shared by several tasks. A
    range without rows keeps no folder, unless no range has any: then the first one shows the columns.
    """
    spark = rows.sparkSession
    staging = f"{target}/_staging/{uuid.uuid4().hex[:12]}"
    named = rows.join(F.broadcast(range_table(spark, ranges)), "partition")
    folder = F.concat_ws("-", "partition", "_from", "_until")
    named = named.select(*rows.columns, folder.alias("range")).repartitionByRange("partition", "offset")
    named.write.partitionBy("range").parquet(staging)
    found = False
    for partition, (lo, hi) in sorted(ranges.items()):
        name = range_folder(partition, lo, hi)
        move_aside(spark, f"{target}/{name}")
        if path_exists(spark, f"{staging}/{name}"):
            found = True
            if not rename_path(spark, f"{staging}/{name}", f"{target}/{name}"):
                raise OSError(f"could not move {staging}/{name} to {target}")
    if ranges and not found:
        partition, (lo, hi) = min(ranges.items())
        rows.limit(0).write.parquet(f"{target}/{range_folder(partition, lo, hi)}")


def range_table(spark: SparkSession, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """The ranges as rows: ``partition``, ``_from`` and ``_until``."""
    return spark.createDataFrame([(p, lo, hi) for p, (lo, hi) in sorted(ranges.items())], "partition int, _from long, _until long")


def select_ranges(messages: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """The messages at offsets ``[lo, hi)`` of each partition.

    Up to ``PUSHED_RANGES`` ranges reach the Parquet scan as they are. Of more, the scan gets the bounds
    of groups of nearby ranges, and a join with the ranges leaves out the rest.
    """
    if len(ranges) <= PUSHED_RANGES:
        return messages.where(range_filter(ranges))
    nearby = sorted(ranges.values())
    size = math.ceil(len(nearby) / PUSHED_RANGES)
    near = F.lit(False)
    for at in range(0, len(nearby), size):
        group = nearby[at : at + size]
        near = near | ((F.col("offset") >= group[0][0]) & (F.col("offset") < max(hi for _, hi in group)))
    joined = messages.where(near).join(F.broadcast(range_table(messages.sparkSession, ranges)), "partition")
    return joined.where((F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_until"))).select(*messages.columns)


def range_filter(ranges: dict[int, tuple[int, int]]):
    """A predicate selecting offsets ``[lo, hi)`` of each partition; it reaches the Parquet scan."""
    cond = F.lit(False)
    for partition, (lo, hi) in sorted(ranges.items()):
        cond = cond | ((F.col("partition") == partition) & (F.col("offset") >= lo) & (F.col("offset") < hi))
    return cond


def range_folder(partition: int, lo: int, hi: int) -> str:
    return f"range={partition}-{lo}-{hi}"
