"""Round trips of the Avro codec over randomly generated schemas and values."""

from __future__ import annotations

import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.functions.avro_codec import compile_reader, compile_writer, decode_datum
from eventflow.functions.avro_schema import parse_schema, spark_type

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)
PRIMITIVES = ["boolean", "int", "long", "float", "double", "string", "bytes"]
_names = itertools.count()


def fresh(prefix: str) -> str:
    return f"{prefix}{next(_names)}"


def leaf_schema():
    return st.one_of(
        st.sampled_from(PRIMITIVES),
        st.builds(lambda n: {"type": "enum", "name": fresh("e"), "symbols": [f"s{i}" for i in range(n)]}, st.integers(1, 4)),
        st.builds(lambda n: {"type": "fixed", "name": fresh("f"), "size": n}, st.integers(0, 3)),
    )


def extend(children):
    return st.one_of(
        st.builds(lambda s: {"type": "array", "items": s}, children),
        st.builds(lambda s: {"type": "map", "values": s}, children),
        st.builds(
            lambda fs: {"type": "record", "name": fresh("r"), "fields": [{"name": f"x{i}", "type": t} for i, t in enumerate(fs)]},
            st.lists(children, min_size=1, max_size=3),
        ),
        st.builds(lambda s: ["null", s], children.filter(lambda s: not isinstance(s, list))),
        st.just(["int", "long"]),
        st.just(["float", "double"]),
        st.just(["int", "null", "string"]),
    )


SCHEMAS = st.recursive(leaf_schema(), extend, max_leaves=6)


def values_for(schema):
    if isinstance(schema, str):
        return {
            "boolean": st.booleans(),
            "int": st.integers(-(2**31), 2**31 - 1),
            "long": st.integers(-(2**63), 2**63 - 1),
            "float": st.floats(width=32, allow_nan=False),
            "double": st.floats(allow_nan=False),
            "string": TEXT,
            "bytes": st.binary(max_size=6),
        }[schema]
    if isinstance(schema, list):
        if schema == ["int", "long"]:
            return st.integers(-(2**63), 2**63 - 1)
        if schema == ["float", "double"]:
            return st.floats(allow_nan=False)
        if schema == ["int", "null", "string"]:
            return st.one_of(
                st.none(),
                st.builds(lambda v: {"member0": v, "member1": None}, st.integers(-(2**31), 2**31 - 1)),
                st.builds(lambda v: {"member0": None, "member1": v}, TEXT),
            )
        return st.one_of(st.none(), values_for(schema[1]))
    kind = schema["type"]
    if kind == "enum":
        return st.sampled_from(schema["symbols"])
    if kind == "fixed":
        return st.binary(min_size=schema["size"], max_size=schema["size"])
    if kind == "array":
        return st.lists(values_for(schema["items"]), max_size=3)
    if kind == "map":
        return st.dictionaries(TEXT, values_for(schema["values"]), max_size=3).map(lambda d: list(d.items()))
    fields = schema["fields"]
    return st.tuples(*[values_for(f["type"]) for f in fields]).map(lambda vs: {f["name"]: v for f, v in zip(fields, vs)})


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_random_schemas_round_trip(data):
    inner = data.draw(SCHEMAS)
    schema = {"type": "record", "name": fresh("top"), "fields": [{"name": "v", "type": inner}]}
    node = parse_schema(json.dumps(schema))
    spark_type(node)
    value = {"v": data.draw(values_for(inner))}
    payload = compile_writer(node)(value)
    back, trailing = decode_datum(compile_reader(node), payload)
    assert trailing == 0
    assert back == value
