"""Table locations and schemas of the ingestion service.

A tables folder holds one Parquet table per name (``<folder>/<name>.parquet``): the topic log
``messages``, the landed target ``landed_events``, the schema registry ``avro_schemas`` and the
offset log ``batch_offsets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("msg_ts", T.TimestampType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("ts", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

OFFSET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("checkpoint", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("from_offset", T.LongType(), True),
        T.StructField("until_offset", T.LongType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_events")


def offset_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_offsets")


def schema_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "avro_schemas")
