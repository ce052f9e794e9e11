"""Catalog tables whose location moves to a new version folder in one step.

Rewriting a Parquet table in place (dedup, compaction, keyed merge) writes the new rows to a
fresh version folder and then points the catalog table at it with ``ALTER TABLE ... SET
LOCATION``. Readers that go through the catalog see the old version or the new one, never a
mix; the old version folders stay where they are until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, table: str) -> str | None:
    """Current location of ``table`` (as the catalog stores it), or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    if not rows:
        return None
    location = rows[0]["data_type"]
    return location[len("file:") :] if location.startswith("file:") else location


def point_table_at(spark: SparkSession, table: str, location: str) -> None:
    """Create ``table`` over the Parquet folder ``location``, or move it there.

    Columns the new version adds are added to the table first (older versions read them as
    null), since moving a table keeps its declared columns.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{location}'")
        return
    known = {f.name for f in spark.table(table).schema.fields}
    added = [f for f in spark.read.parquet(location).schema.fields if f.name not in known]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS ({columns})")
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def register_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Point ``table`` at ``location`` and return it."""
    point_table_at(spark, table, location)
    return spark.table(table)
