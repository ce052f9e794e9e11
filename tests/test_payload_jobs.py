"""Decoding and encoding as Spark columns: byte vectors, damaged payloads, binding rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.avro_columns import decode_with_status, from_avro_payload, to_avro_payload
from eventflow.functions.struct_to_avro import UnsupportedExport, avro_schema_for
from eventflow.operators.payloads import bind_by_position, decode_messages, encode_rows, export_table, key_messages
from tests.test_avro_codec import EVENT, EVENT_VECTORS

# Made-up payloads for the test: valid vectors, damaged ones and a tombstone.
DAMAGED = ["", "00000000", "000001", "ffffffffffffffffffffff"]


def messages_of(spark, hexes):
    rows = [(i, None if h is None else bytes.fromhex(h)) for i, h in enumerate(hexes)]
    return spark.createDataFrame(rows, "offset long, value binary")


def test_decode_vectors(spark):
    df = messages_of(spark, [h for _, h in EVENT_VECTORS])
    got = [tuple(r) for r in decode_messages(df, EVENT).collect()]
    assert got == [row for row, _ in EVENT_VECTORS]


def test_permissive_mode_drops_damaged_and_null_payloads(spark):
    good = [h for _, h in EVENT_VECTORS]
    df = messages_of(spark, good + DAMAGED + [None, "0000000000ff", "000002ff0000"])
    out = decode_messages(df, EVENT, on_error="drop", keep=("offset",)).orderBy("offset").collect()
    assert [r["offset"] for r in out] == [0, 1, 2, 3, 9, 10]
    assert out[-1]["user_id"] == "�"


def test_failfast_mode_fails_on_damaged_payload(spark):
    df = messages_of(spark, [EVENT_VECTORS[0][1], "000001"])
    with pytest.raises(Exception, match="negative length"):
        decode_messages(df, EVENT).collect()


def test_failfast_mode_fails_on_tombstone(spark):
    df = messages_of(spark, [None])
    with pytest.raises(Exception, match="null payload"):
        decode_messages(df, EVENT).collect()


def test_status_column_classifies_every_payload(spark):
    df = messages_of(spark, [EVENT_VECTORS[1][1], "0000000000ff", None, "000001"])
    out = df.select("offset", decode_with_status("value", EVENT).alias("d")).orderBy("offset").collect()
    assert [(r.d.status, r.d.trailing) for r in out] == [("ok", 0), ("ok", 1), ("null_value", None), ("decode_error", None)]


def test_encode_round_trips_and_matches_vectors(spark):
    rows = [row for row, _ in EVENT_VECTORS]
    df = spark.createDataFrame(rows, "a long, b long, c string, d string, e string")
    payloads = [r[0].hex() for r in df.select(encode_rows(df, EVENT)).collect()]
    assert payloads == [h for _, h in EVENT_VECTORS]
    back = messages_of(spark, payloads)
    assert [tuple(r) for r in decode_messages(back, EVENT).collect()] == rows


def test_columns_bind_by_position_and_counts_are_checked_before_running(spark):
    df = spark.createDataFrame([(1, 2, "u", "x", "t", "extra")], "a long, b long, c string, d string, e string, f string")
    with pytest.raises(ValueError, match="6 columns"):
        bind_by_position(df, EVENT)
    with pytest.raises(ValueError, match="required fields"):
        bind_by_position(df.select("a", "b"), EVENT)


def test_trailing_nullable_fields_are_padded(spark):
    schema = json.dumps(
        {"type": "record", "name": "r", "fields": [{"name": "a", "type": "long"}, {"name": "b", "type": ["null", "string"]}]}
    )
    df = spark.createDataFrame([(5,)], "x long")
    assert df.select(encode_rows(df, schema)).first()[0].hex() == "0a00"


def test_null_in_required_field_fails_naming_it(spark):
    df = spark.createDataFrame([(1, 2, None, "u", "t")], "a long, b long, c string, d string, e string")
    with pytest.raises(Exception, match="user_id"):
        df.select(encode_rows(df, EVENT)).collect()


def test_key_is_decimal_text_of_the_id(spark):
    df = spark.createDataFrame([(-5, 1, "a", "b", "c"), (9223372036854775807, 1, "a", "b", "c")], "id long, ts long, u string, l string, t string")
    keys = [r["key"] for r in key_messages(df, EVENT).collect()]
    assert keys == [b"-5", b"9223372036854775807"]


def test_export_derives_nullable_unions_and_lowers_values(spark):
    df = spark.sql(
        "SELECT CAST(1 AS TINYINT) AS t, CAST(12.50 AS DECIMAL(12,2)) AS d, TIMESTAMP'1970-01-01 00:00:01.0015' AS ts,"
        " DATE'1970-01-02' AS dt, array(1, 2) AS xs, map('k', 'v') AS m, named_struct('a', 1L) AS s"
    )
    schema_json, payload = export_table(df, "demo")
    schema = json.loads(schema_json)
    # literal columns are not nullable, so they export as plain types
    assert [f["type"] if isinstance(f["type"], str) else f["type"]["type"] for f in schema["fields"]] == [
        "int", "string", "long", "long", "array", "map", "record"
    ]
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    assert [f["type"][1] for f in avro_schema_for(nullable, "demo")["fields"]] == ["null"] * 7
    row = df.select(payload.alias("p")).select(from_avro_payload("p", schema_json).alias("r")).select("r.*").first()
    assert row["t"] == 1 and row["d"] == "12.50" and row["ts"] == 1001 and row["dt"] == 86_400_000
    assert row["xs"] == [1, 2] and row["m"] == {"k": "v"} and row["s"]["a"] == 1


@pytest.mark.parametrize(
    "dtype",
    [T.DayTimeIntervalType(), T.MapType(T.IntegerType(), T.StringType())],
)
def test_export_rejects_types_avro_cannot_carry(dtype):
    with pytest.raises(UnsupportedExport):
        avro_schema_for(T.StructType([T.StructField("x", dtype)]), "t")


def test_struct_column_encodes_with_nested_schema(spark):
    schema = json.dumps(
        {
            "type": "record",
            "name": "o",
            "fields": [
                {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "l", "fields": [{"name": "part", "type": "long"}]}}},
                {"name": "u", "type": ["int", "null", "string"]},
            ],
        }
    )
    df = spark.createDataFrame([([(1,), (2,)], (None, "s"))], "lines array<struct<part:long>>, u struct<member0:int,member1:string>")
    payload = df.select(to_avro_payload(F.struct("lines", "u"), schema).alias("p"))
    back = payload.select(from_avro_payload("p", schema).alias("r")).select("r.*").first()
    assert [x["part"] for x in back["lines"]] == [1, 2] and back["u"]["member1"] == "s"
