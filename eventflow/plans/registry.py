"""Jobs over the schema registry and table schemas.

Every job takes ``(spark, tables_dir)``. Registry subjects are compared exactly, so a subject
registered with other case or surrounding spaces is a subject of its own.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.functions.struct_to_avro import avro_schema_for
from eventflow.sources.registry import latest_schemas, schema_types
from eventflow.sources.tables import read_table, schema_registry

EXPORTED_TABLES = ("landed_events", "messages", "batch_offsets", "avro_schemas")


def avro_schema_to_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration with the Spark row type its schema decodes to, or why it is unusable."""
    return schema_types(schema_registry(spark, tables_dir))


def schema_registry_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every subject, its registration id and count, and whether it is usable."""
    return latest_schemas(schema_registry(spark, tables_dir))


def struct_to_avro_schema(spark: SparkSession, tables_dir: str, tables=EXPORTED_TABLES) -> DataFrame:
    """An Avro record schema derived from each table's Spark schema, for export to topics.

    Schemas are metadata: they are derived on the driver from each table's Parquet footer, one
    small row per table.
    """
    rows = []
    for name in tables:
        schema = read_table(spark, tables_dir, name).schema
        rows.append((name, json.dumps(avro_schema_for(schema, name, "shop.export"))))
    out = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("avro_schema", T.StringType())])
    return spark.createDataFrame(rows, out)
