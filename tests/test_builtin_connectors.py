"""Spark's own Avro functions and Kafka connector, where their packages are installed."""

from __future__ import annotations

import pytest

from eventflow.functions.avro_columns import builtin_avro_available, from_avro_payload, plain_schema_json, to_avro_payload
from eventflow.sources.topics import kafka_available, read_topics
from tests.test_avro_codec import EVENT, EVENT_VECTORS


def test_logical_types_are_stripped():
    schema = '{"type": "record", "name": "r", "fields": [{"name": "t", "type": {"type": "long", "logicalType": "timestamp-millis"}}]}'
    assert "logicalType" not in plain_schema_json(schema)


def test_builtin_avro_agrees_with_the_package_codec(spark):
    if not builtin_avro_available(spark):
        pytest.skip("the spark-avro package is not on the classpath")
    from pyspark.sql import functions as F

    rows = [(bytes.fromhex(h),) for _, h in EVENT_VECTORS]
    df = spark.createDataFrame(rows, "value binary")
    ours = df.select(from_avro_payload("value", EVENT).alias("r")).select("r.*").collect()
    theirs = df.select(from_avro_payload("value", EVENT, engine="builtin").alias("r")).select("r.*").collect()
    assert ours == theirs
    again = df.select(from_avro_payload("value", EVENT).alias("r")).select(to_avro_payload(F.col("r"), EVENT, engine="builtin"))
    assert [r[0] for r in again.collect()] == [r[0] for r in rows]


def test_kafka_source_builds_a_message_frame(spark):
    if not kafka_available(spark):
        pytest.skip("the spark-sql-kafka package is not on the classpath")
    df = read_topics(spark, "", ["test"], kafka_servers="localhost:9092")
    assert df.columns == ["topic", "partition", "offset", "key", "value", "msg_ts"]
