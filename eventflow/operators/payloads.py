"""Turning messages into typed rows and rows into messages.

``decode_messages`` spreads each payload into the record's columns in schema order;
``encode_rows`` binds a table's columns to a schema's fields by position and produces
payloads; ``key_messages`` shapes click events into keyed messages; ``export_table`` derives a
schema from any supported table and encodes it under that schema.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.avro_columns import (
    FAILFAST,
    PERMISSIVE,
    decode_with_status,
    decoded_type,
    from_avro_payload,
    to_avro_payload,
)
from eventflow.functions.avro_schema import parse_schema, union_plan
from eventflow.functions.struct_to_avro import avro_schema_for, lower_for_avro

FAIL = "fail"
DROP = "drop"

#: Schemas that a topic's older messages were written with: ``(until, schema_json)`` in order of time.
EarlierSchemas = Sequence[tuple[datetime, str]]


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's cores before per-row Python work.

    Payload coding runs in Python workers, so its parallelism is the number of input tasks.
    A large table already scans as many splits; a table stored as one or a few Parquet row
    groups scans as that many tasks, so it is repartitioned (round robin, balanced) to the
    default parallelism. Streaming inputs and inputs with enough tasks are left as they are.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def as_reader_row(record: str, writer_json: str, reader_json: str) -> Column:
    """A decoded ``record`` column in the fields of a newer schema; fields it lacks take their defaults.

    Raises ``ValueError`` if the newer schema has a new field without a default, or with one that is not a
    plain value.
    """
    written = {f.name for f in decoded_type(writer_json).fields}
    defaults = {f["name"]: f["default"] for f in json.loads(reader_json)["fields"] if "default" in f}
    parts = []
    for field in decoded_type(reader_json).fields:
        if field.name in written:
            part = F.col(f"{record}.`{field.name}`")
        elif field.name in defaults and not isinstance(defaults[field.name], (dict, list)):
            part = F.lit(defaults[field.name])
        else:
            raise ValueError(f"new field {field.name!r} needs a plain default to read messages written before it")
        parts.append(part.cast(field.dataType).alias(field.name))
    return F.when(F.col(record).isNotNull(), F.struct(*parts))


def decode_evolved(
    messages: DataFrame, schema_json: str, earlier: EarlierSchemas, *, on_error: str = FAIL, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``decode_messages`` for a topic whose producers changed their schema: all rows come out under ``schema_json``.

    Payloads do not say which schema wrote them, so the broker time ``msg_ts`` decides: ``earlier`` lists
    ``(until, schema)`` in order of time, each schema holding for messages before ``until``. The messages are
    read once, however many schemas there are.
    """
    writers = [*earlier, (None, schema_json)]
    columns, since = [], F.lit(True)
    for n, (until, written) in enumerate(writers):
        now = since if until is None else since & (F.col("msg_ts") < F.lit(until))
        columns.append(from_avro_payload(F.when(now, F.col("value")), written, PERMISSIVE).alias(f"_record{n}"))
        since = F.lit(True) if until is None else F.col("msg_ts") >= F.lit(until)
    rows = messages.select(*keep, *columns)
    record = F.coalesce(*[as_reader_row(f"_record{n}", written, schema_json) for n, (_, written) in enumerate(writers)])
    if on_error == FAIL:
        record = F.coalesce(record, F.raise_error(F.lit("null or undecodable payload")).cast(decoded_type(schema_json)))
    return rows.select(*keep, record.alias("_record")).where(F.col("_record").isNotNull()).select(*keep, "_record.*")


def decode_messages(
    messages: DataFrame,
    schema_json: str,
    *,
    on_error: str = FAIL,
    keep: tuple[str, ...] = (),
    earlier: EarlierSchemas = (),
) -> DataFrame:
    """Decode the ``value`` of each message into the record's columns, after ``keep`` columns.

    ``on_error="fail"`` fails the job on a null or undecodable payload, as an ingest must;
    ``on_error="drop"`` leaves such messages out (``quarantine_messages`` keeps them aside).
    ``earlier`` names the schemas of older messages (see ``decode_evolved``).
    """
    if earlier:
        return decode_evolved(messages, schema_json, earlier, on_error=on_error, keep=keep)
    if on_error == FAIL:
        record = from_avro_payload("value", schema_json, FAILFAST)
        src = messages
    elif on_error == DROP:
        record = from_avro_payload("value", schema_json, PERMISSIVE)
        src = messages.where(F.col("value").isNotNull())
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    out = src.select(*keep, record.alias("_record"))
    if on_error == DROP:
        out = out.where(F.col("_record").isNotNull())
    return out.select(*keep, "_record.*")


def decode_distinct(
    messages: DataFrame,
    schema_json: str,
    *,
    keep: tuple[str, ...] = (),
    on_error: str = DROP,
    drop_copies: bool = True,
    earlier: EarlierSchemas = (),
) -> DataFrame:
    """Decode a batch of stored messages, counting copies of a (topic, partition, offset) once.

    Payloads are decoded in the scan stage, where the work is spread over the input splits,
    and copies are dropped afterwards with one shuffle keyed by (topic, partition, offset).
    Stored copies are identical, so which copy survives does not matter. A source that never
    repeats an offset (a Kafka topic), or whose copies are already gone, passes
    ``drop_copies=False`` and needs no shuffle.
    """
    key = ["topic", "partition", "offset"]
    carried = tuple(dict.fromkeys([*keep, *key])) if drop_copies else tuple(keep)
    decoded = decode_messages(
        spread_for_python(messages) if drop_copies else messages, schema_json, on_error=on_error, keep=carried, earlier=earlier
    )
    fields = [c for c in decoded.columns if c not in carried]
    if drop_copies:
        decoded = decoded.dropDuplicates(key)
    return decoded.select(*keep, *fields)


def decode_report(messages: DataFrame, schema_json: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode without failing: ``keep`` columns, ``record``, ``status``, ``trailing``, ``error``.

    ``status`` is ``ok``, ``null_value`` (tombstone) or ``decode_error``.
    """
    return messages.select(*keep, decode_with_status("value", schema_json).alias("_d")).select(
        *keep, "_d.record", "_d.status", "_d.trailing", "_d.error"
    )


def _nullable(node) -> bool:
    return node.kind == "union" and bool(union_plan(node).null_branches)


def bind_by_position(df: DataFrame, schema_json: str) -> Column:
    """A struct of ``df``'s columns renamed, in order, to the schema's field names.

    Checked before any job runs: more columns than fields, or too few columns for fields that
    are not nullable, raise ``ValueError``; missing trailing nullable fields are padded with null.
    """
    node = parse_schema(schema_json)
    fields = node.fields
    cols = df.columns
    if len(cols) > len(fields):
        raise ValueError(f"table has {len(cols)} columns but the schema has {len(fields)} fields")
    missing = fields[len(cols) :]
    required = [n for n, f in missing if not _nullable(f)]
    if required:
        raise ValueError(f"table has {len(cols)} columns; required fields {required} have no column")
    parts = [F.col(f"`{c}`").alias(name) for c, (name, _) in zip(cols, fields)]
    parts += [F.lit(None).alias(name) for name, _ in missing]
    return F.struct(*parts)


def encode_rows(df: DataFrame, schema_json: str) -> Column:
    """Avro payload of every row of ``df`` under ``schema_json``, columns bound by position."""
    return to_avro_payload(bind_by_position(df, schema_json), schema_json)


def decimal_key(id_col: Column | str = "id") -> Column:
    """UTF-8 bytes of an id in decimal, with a sign only when negative."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.encode(col.cast("string"), "UTF-8")


def key_messages(events: DataFrame, schema_json: str, topic: str = "test") -> DataFrame:
    """Keyed messages: the key is the event id as decimal text, the value its Avro payload."""
    return events.select(
        F.lit(topic).alias("topic"),
        decimal_key(events.columns[0]).alias("key"),
        encode_rows(events, schema_json).alias("value"),
    )


def export_table(df: DataFrame, name: str, namespace: str = "shop.export") -> tuple[str, Column]:
    """Schema derived from ``df``'s columns and the payload column encoding each row under it.

    Types the schema cannot carry (intervals, maps with non-string keys) raise ``ValueError``
    before any job runs.
    """
    schema_json = json.dumps(avro_schema_for(df.schema, name, namespace))
    struct = F.struct(*[lower_for_avro(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])
    return schema_json, to_avro_payload(struct, schema_json)
