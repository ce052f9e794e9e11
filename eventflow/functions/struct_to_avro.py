"""Derive an Avro record schema from a Spark schema, and lower column values to fit it.

Type rules: tinyint, smallint and int become ``int``; bigint ``long``; float, double and
boolean stay; string becomes ``string`` and binary ``bytes``; decimal becomes ``string``
(plain decimal text); timestamp and date become ``long`` epoch milliseconds (dates at UTC
midnight, timestamps without time zone read as UTC, sub-millisecond parts dropped towards
the past); arrays, string-keyed maps and structs map to array, map and record. A nullable
column becomes the union ``[T, "null"]`` with no default. Intervals and maps with non-string
keys have no Avro form and are rejected before any job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnsupportedExport(ValueError):
    pass


def _avro_type(dt: T.DataType, path: str, namespace: str):
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType)):
        return "int"
    if isinstance(dt, T.LongType):
        return "long"
    if isinstance(dt, T.FloatType):
        return "float"
    if isinstance(dt, T.DoubleType):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.StringType, T.DecimalType)):
        return "string"
    if isinstance(dt, T.BinaryType):
        return "bytes"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "long"
    if isinstance(dt, T.ArrayType):
        return {"type": "array", "items": _maybe_null(_avro_type(dt.elementType, path, namespace), dt.containsNull)}
    if isinstance(dt, T.MapType):
        if not isinstance(dt.keyType, T.StringType):
            raise UnsupportedExport(f"map column {path} has {dt.keyType.simpleString()} keys; Avro maps need string keys")
        return {"type": "map", "values": _maybe_null(_avro_type(dt.valueType, path, namespace), dt.valueContainsNull)}
    if isinstance(dt, T.StructType):
        name = path.rsplit(".", 1)[-1]
        return _record(dt, name, f"{namespace}.{path}".rsplit(".", 1)[0], path, namespace)
    raise UnsupportedExport(f"column {path} has type {dt.simpleString()}, which Avro cannot carry")


def _maybe_null(avro_type, nullable: bool):
    return [avro_type, "null"] if nullable else avro_type


def _record(struct: T.StructType, name: str, record_namespace: str, path: str, namespace: str) -> dict:
    fields = []
    for f in struct.fields:
        sub = f"{path}.{f.name}" if path else f.name
        fields.append({"name": f.name, "type": _maybe_null(_avro_type(f.dataType, sub, namespace), f.nullable)})
    return {"type": "record", "name": name, "namespace": record_namespace, "fields": fields}


def avro_schema_for(struct: T.StructType, name: str, namespace: str = "shop.export") -> dict:
    """Avro record schema (as a dict) named ``name`` with one field per column, in order."""
    return _record(struct, name, namespace, "", namespace)


def _micros_to_millis_floor(micros: Column) -> Column:
    return F.floor(micros.cast("decimal(21,0)") / F.lit(1000)).cast("long")


def epoch_millis(col: Column, dt: T.DataType) -> Column:
    """Epoch milliseconds of a timestamp or date column, rounded towards the past.

    A timestamp without time zone is read as UTC, whatever the session time zone.
    """
    if isinstance(dt, T.TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return _micros_to_millis_floor(F.timestamp_diff("MICROSECOND", epoch, col))
    if isinstance(dt, T.TimestampType):
        return _micros_to_millis_floor(F.unix_micros(col))
    return F.unix_date(col).cast("long") * F.lit(86_400_000)


def lower_for_avro(col: Column, dt: T.DataType) -> Column:
    """Convert a column's values to the representation ``avro_schema_for`` declares."""
    if isinstance(dt, (T.ByteType, T.ShortType)):
        return col.cast("int")
    if isinstance(dt, T.DecimalType):
        return col.cast("string")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return epoch_millis(col, dt)
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda x: lower_for_avro(x, dt.elementType))
    if isinstance(dt, T.MapType):
        return F.transform_values(col, lambda k, v: lower_for_avro(v, dt.valueType))
    if isinstance(dt, T.StructType):
        inner = F.struct(*[lower_for_avro(col.getField(f.name), f.dataType).alias(f.name) for f in dt.fields])
        return F.when(col.isNull(), F.lit(None)).otherwise(inner)
    return col
