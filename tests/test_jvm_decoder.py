"""The package's Avro decoder against the Avro Java library bundled with Spark, on stored payloads.

Every distinct payload of the three topics is decoded by both; values must agree field by field
(union branches resolved the same way) and so must the verdict on undecodable payloads.
"""

from __future__ import annotations

import os

import pytest

from eventflow.functions.avro_codec import AvroDecodeError, compile_reader, decode_datum
from eventflow.functions.avro_schema import parse_schema, union_plan
from eventflow.sources.registry import schema_text


def java_value(v, node, jvm, jschema):
    kind = node.kind
    if v is None:
        return None
    if kind in ("int", "long"):
        return int(v)
    if kind in ("float", "double"):
        return float(v)
    if kind == "boolean":
        return bool(v)
    if kind in ("string", "enum"):
        return v.toString()
    if kind == "bytes":
        return bytes(v.array())[v.position() : v.limit()]
    if kind == "fixed":
        return bytes(v.bytes())
    if kind == "record":
        return {name: java_value(v.get(name), f, jvm, jschema.getField(name).schema()) for name, f in node.fields}
    if kind == "array":
        return [java_value(x, node.items, jvm, jschema.getElementType()) for x in v]
    if kind == "map":
        return sorted((k.toString(), java_value(v.get(k), node.items, jvm, jschema.getValueType())) for k in v.keySet())
    if kind == "union":
        branch = jvm.org.apache.avro.generic.GenericData.get().resolveUnion(jschema, v)
        plan = union_plan(node)
        value = java_value(v, node.branches[branch], jvm, jschema.getTypes().get(branch))
        member = plan.member_of_branch[branch]
        if member < 0 or plan.style != "struct":
            return float(value) if plan.style == "double" else value
        out = {f"member{j}": None for j in range(len(plan.members))}
        out[f"member{member}"] = value
        return out
    raise AssertionError(kind)


def ours_normalised(value, node):
    if node.kind == "record":
        return {name: ours_normalised(value[name], f) for name, f in node.fields}
    if node.kind == "map":
        return sorted((k, ours_normalised(v, node.items)) for k, v in value)
    if node.kind == "array":
        return [ours_normalised(v, node.items) for v in value]
    return value


@pytest.mark.parametrize("topic", ["test", "orders", "profiles"])
def test_decoder_agrees_with_java_library(spark, topic):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jvm = spark.sparkContext._jvm
    registry = spark.read.parquet(os.path.join(tables_dir, "avro_schemas.parquet"))
    text = schema_text(registry, topic, 1)
    node = parse_schema(text)
    reader = compile_reader(node)
    jschema = jvm.org.apache.avro.Schema.Parser().parse(text)
    jreader = jvm.org.apache.avro.generic.GenericDatumReader(jschema)
    factory = jvm.org.apache.avro.io.DecoderFactory.get()
    rows = (
        spark.read.parquet(os.path.join(tables_dir, "messages.parquet"))
        .where(f"topic = '{topic}' AND value IS NOT NULL")
        .select("value").distinct().collect()
    )
    compared = failed = 0
    for (payload,) in rows:
        payload = bytes(payload)
        try:
            ours = ours_normalised(decode_datum(reader, payload)[0], node)
        except AvroDecodeError:
            ours = AvroDecodeError
        try:
            if not payload:
                raise ValueError("empty")
            theirs = java_value(jreader.read(None, factory.binaryDecoder(bytearray(payload), None)), node, jvm, jschema)
        except Exception:
            theirs = AvroDecodeError
        assert ours == theirs, payload.hex()
        compared += 1
        failed += ours is AvroDecodeError
    assert compared > 50 and failed < compared / 10
