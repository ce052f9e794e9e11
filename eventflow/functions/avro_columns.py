"""Spark column functions for Avro payloads.

Spark's own ``from_avro``/``to_avro`` need the external Avro connector, which is not always on
the classpath. These functions give the same shape of API with Arrow-batched Python UDFs: each
task decodes whole Arrow batches, and everything around them (filters, projections, joins,
writes) stays in the JVM. Flat records of primitive fields - the click-event schema among them -
are decoded column by column with numpy (``avro_vector``); other schemas go through the codec
compiled once per schema (``avro_codec``). Column pruning and predicate pushdown on the message
columns keep working because the UDF is a scalar expression.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from eventflow.functions.avro_codec import (
    AvroDecodeError,
    AvroEncodeError,
    compile_reader,
    compile_writer,
    decode_datum,
)
from eventflow.functions.avro_schema import parse_schema, spark_type
from eventflow.functions.avro_vector import FlatEncodeError, as_text, decode_flat, encodable_flat, encode_flat, flat_fields

FAILFAST = "FAILFAST"
PERMISSIVE = "PERMISSIVE"

# Decode status values.
OK = "ok"
NULL_VALUE = "null_value"
DECODE_ERROR = "decode_error"


def decoded_type(schema_json: str) -> T.StructType:
    """Spark row type of records decoded with ``schema_json``."""
    return spark_type(parse_schema(schema_json))


def _status_type(record: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("record", record, True),
            T.StructField("status", T.StringType(), True),
            T.StructField("trailing", T.IntegerType(), True),
            T.StructField("error", T.StringType(), True),
        ]
    )


def _error_of(reader, payload) -> str:
    try:
        decode_datum(reader, payload)
    except AvroDecodeError as exc:
        return str(exc)
    return "undecodable payload"


def _flat_batch(values: pa.Array, fields, arrow_type: pa.StructType, mode: str, with_status: bool, reader) -> pa.Array:
    """Decode one Arrow batch of flat records column by column."""
    columns, present, ok, trailing = decode_flat(values, fields)
    bad = np.nonzero(~ok)[0]
    payloads = values.to_pylist() if len(bad) else None
    if mode == FAILFAST and len(bad):
        first = payloads[bad[0]]
        if first is None:
            raise AvroDecodeError("null payload (tombstone) in a batch decoded in FAILFAST mode")
        raise AvroDecodeError(f"undecodable payload {first[:64].hex()}: {_error_of(reader, first)}")
    record_type = arrow_type.field("record").type if with_status else arrow_type
    typed = []
    for (name, kind), column in zip(fields, columns):
        target = record_type.field(name).type
        typed.append((as_text(column) if kind == "string" else column).cast(target))
    record = pa.StructArray.from_arrays(typed, fields=list(record_type), mask=pa.array(~ok))
    if not with_status:
        return record
    status = np.where(ok, OK, np.where(present, DECODE_ERROR, NULL_VALUE))
    errors = [None] * len(ok)
    for i in bad:
        if present[i]:
            errors[i] = _error_of(reader, payloads[i])
    return pa.StructArray.from_arrays(
        [record, pa.array(status, pa.string()), pa.array(trailing.astype(np.int32), mask=~ok), pa.array(errors, pa.string())],
        fields=list(arrow_type),
    )


def _make_decoder(schema_json: str, mode: str, with_status: bool):
    record = decoded_type(schema_json)
    out_type = _status_type(record) if with_status else record
    arrow_type = to_arrow_type(out_type)
    fields = flat_fields(parse_schema(schema_json))
    state = {}

    def decode(values: pa.Array) -> pa.Array:
        reader = state.get("reader")
        if reader is None:
            reader = state["reader"] = compile_reader(parse_schema(schema_json))
        if fields is not None:
            return _flat_batch(values, fields, arrow_type, mode, with_status, reader)
        out = []
        append = out.append
        for payload in values.to_pylist():
            if payload is None:
                if mode == FAILFAST:
                    raise AvroDecodeError("null payload (tombstone) in a batch decoded in FAILFAST mode")
                append({"record": None, "status": NULL_VALUE, "trailing": None, "error": None} if with_status else None)
                continue
            try:
                value, trailing = decode_datum(reader, payload)
            except AvroDecodeError as exc:
                if mode == FAILFAST:
                    raise AvroDecodeError(f"undecodable payload {payload[:64].hex()}: {exc}") from None
                append({"record": None, "status": DECODE_ERROR, "trailing": None, "error": str(exc)} if with_status else None)
                continue
            append({"record": value, "status": OK, "trailing": trailing, "error": None} if with_status else value)
        return pa.array(out, type=arrow_type)

    # Declared non-deterministic so the optimizer neither duplicates the call nor pushes a
    # filter on its result below a repartition, either of which would decode twice.
    return arrow_udf(decode, out_type).asNondeterministic()


def builtin_avro_available(spark) -> bool:
    """Whether Spark's own Avro functions are on the classpath (the ``spark-avro`` package)."""
    try:
        from pyspark.sql.avro.functions import from_avro

        spark.range(1).select(from_avro(F.lit(None).cast("binary"), '"long"')).schema
        return True
    except Exception:
        return False


def plain_schema_json(schema_json: str) -> str:
    """The schema with every ``logicalType`` removed, so values are read as their base types."""

    def strip(js):
        if isinstance(js, dict):
            return {k: strip(v) for k, v in js.items() if k != "logicalType"}
        if isinstance(js, list):
            return [strip(v) for v in js]
        return js

    return json.dumps(strip(json.loads(schema_json)))


def from_avro_payload(value: Column | str, schema_json: str, mode: str = FAILFAST, engine: str = "python") -> Column:
    """Decode a binary column of bare Avro datums into a struct column.

    ``mode="FAILFAST"`` fails the task on a null or undecodable payload, so a streaming batch
    holding one is never committed; ``mode="PERMISSIVE"`` yields a null record instead.
    Bytes after the record are ignored and invalid UTF-8 becomes U+FFFD.

    ``engine="builtin"`` uses Spark's ``from_avro`` (needs the ``spark-avro`` package) with
    logical types removed from the schema, and fails on null payloads in FAILFAST mode as the
    Python engine does.
    """
    mode = mode.upper()
    if mode not in (FAILFAST, PERMISSIVE):
        raise ValueError(f"mode must be FAILFAST or PERMISSIVE, not {mode}")
    col = F.col(value) if isinstance(value, str) else value
    if engine == "builtin":
        from pyspark.sql.avro.functions import from_avro

        decoded = from_avro(col, plain_schema_json(schema_json), {"mode": mode})
        if mode == FAILFAST:
            return F.when(col.isNull(), F.raise_error(F.lit("null payload (tombstone) in a batch decoded in FAILFAST mode"))).otherwise(decoded)
        return decoded
    if engine != "python":
        raise ValueError(f"engine must be 'python' or 'builtin', not {engine!r}")
    return _make_decoder(schema_json, mode, with_status=False)(col)


def decode_with_status(value: Column | str, schema_json: str) -> Column:
    """Decode without failing: ``struct<record, status, trailing, error>``.

    ``status`` is ``ok``, ``null_value`` or ``decode_error``; ``trailing`` counts bytes left
    after a decoded record.
    """
    col = F.col(value) if isinstance(value, str) else value
    return _make_decoder(schema_json, PERMISSIVE, with_status=True)(col)


def _make_encoder(schema_json: str):
    state = {}
    fields = flat_fields(parse_schema(schema_json))

    def encode(rows: pa.Array) -> pa.Array:
        if isinstance(rows, pa.ChunkedArray):
            rows = rows.combine_chunks()
        if fields is not None and encodable_flat(fields, rows.type):
            try:
                return encode_flat(rows, fields)
            except FlatEncodeError as exc:
                raise AvroEncodeError(str(exc)) from None
        writer = state.get("writer")
        if writer is None:
            writer = state["writer"] = compile_writer(parse_schema(schema_json))
        return pa.array([writer(r) for r in rows.to_pylist()], type=pa.binary())

    return arrow_udf(encode, T.BinaryType())


def to_avro_payload(record: Column, schema_json: str, engine: str = "python") -> Column:
    """Encode a struct column whose fields follow the schema's fields, in order, to Avro bytes.

    A null in a field the schema does not declare nullable fails the task, naming the field.
    ``engine="builtin"`` uses Spark's ``to_avro`` (needs the ``spark-avro`` package).
    """
    if engine == "builtin":
        from pyspark.sql.avro.functions import to_avro

        return to_avro(record, plain_schema_json(schema_json))
    if engine != "python":
        raise ValueError(f"engine must be 'python' or 'builtin', not {engine!r}")
    return _make_encoder(schema_json)(record)
