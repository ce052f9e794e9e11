"""Avro codec against byte vectors written from the Avro specification."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.functions.avro_codec import (
    AvroDecodeError,
    AvroEncodeError,
    compile_reader,
    compile_writer,
    decode_datum,
)
from eventflow.functions.avro_schema import AvroSchemaError, describe_schema, parse_schema

EVENT = json.dumps(
    {
        "type": "record",
        "name": "event",
        "fields": [
            {"name": "id", "type": "long"},
            {"name": "ts", "type": "long"},
            {"name": "user_id", "type": "string"},
            {"name": "url", "type": "string"},
            {"name": "type", "type": "string"},
        ],
    }
)

EVENT_VECTORS = [
    ((0, 0, "", "", ""), "0000000000"),
    (
        (1, 1704067200000, "f423f", "http://a.example", "visit"),
        "0280d08fa598630a663432336620687474703a2f2f612e6578616d706c650a7669736974",
    ),
    ((9223372036854775807, -1, "0", "u", "click"), "feffffffffffffffff0101023002750a636c69636b"),
    (
        (-9223372036854775808, 64, "a", "é€", "purchase"),
        "ffffffffffffffffff01800102610ac3a9e282ac107075726368617365",
    ),
]


def one_field(avro_type):
    return json.dumps({"type": "record", "name": "r", "fields": [{"name": "v", "type": avro_type}]})


def decode(schema, hexstr):
    value, trailing = decode_datum(compile_reader(parse_schema(schema)), bytes.fromhex(hexstr))
    return value, trailing


@pytest.mark.parametrize("row,hexstr", EVENT_VECTORS)
def test_event_vectors_round_trip(row, hexstr):
    node = parse_schema(EVENT)
    assert compile_writer(node)(row).hex() == hexstr
    value, trailing = decode(EVENT, hexstr)
    assert tuple(value.values()) == row
    assert trailing == 0


TYPE_VECTORS = [
    ("int", "8101", -65),
    ("boolean", "01", True),
    ("float", "0000c03f", 1.5),
    ("double", "00000000000002c0", -2.25),
    ("bytes", "046162", b"ab"),
    ({"type": "fixed", "name": "f", "size": 2}, "6162", b"ab"),
    ({"type": "enum", "name": "e", "symbols": ["visit", "click", "purchase"]}, "04", "purchase"),
    ({"type": "record", "name": "r2", "fields": [{"name": "n", "type": "int"}]}, "06", {"n": 3}),
    ({"type": "array", "items": "long"}, "04020400", [1, 2]),
    ({"type": "array", "items": "long"}, "00", []),
    ({"type": "array", "items": ["null", "long"]}, "0400020400", [None, 2]),
    ({"type": "map", "values": "int"}, "02026b8a0100", [("k", 69)]),
    (["null", "string"], "00", None),
    (["string", "null"], "02", None),
    (["null", "string"], "020261", "a"),
    (["string"], "000261", "a"),
    (["int", "long"], "0006", 3),
    (["null", "int", "long"], "0206", 3),
    (["float", "double"], "02000000000000f83f", 1.5),
    (["int", "string"], "020261", {"member0": None, "member1": "a"}),
    (["int", "null", "string"], "040261", {"member0": None, "member1": "a"}),
    (["int", "long"], "0206", 3),
    (["float", "double"], "000000c03f", 1.5),
    ({"type": "array", "items": "long"}, "0202020400", [1, 2]),
    ({"type": "array", "items": "long"}, "0304020400", [1, 2]),
]


@pytest.mark.parametrize("avro_type,hexstr,expected", TYPE_VECTORS)
def test_type_vectors_decode(avro_type, hexstr, expected):
    value, trailing = decode(one_field(avro_type), hexstr)
    assert value["v"] == expected
    assert trailing == 0


# Made-up damaged payloads: empty, last field missing, negative length, over-long varint.
@pytest.mark.parametrize(
    "hexstr",
    ["", "00000000", "000001", "ffffffffffffffffffffff"],
)
def test_damaged_payloads_fail(hexstr):
    with pytest.raises(AvroDecodeError):
        decode(EVENT, hexstr)


def test_trailing_byte_is_ignored_and_counted():
    value, trailing = decode(EVENT, "0000000000ff")
    assert tuple(value.values()) == (0, 0, "", "", "")
    assert trailing == 1


def test_invalid_utf8_becomes_replacement_character():
    value, _ = decode(EVENT, "000002ff0000")
    assert value["user_id"] == "�"


def test_union_and_enum_out_of_range_fail():
    with pytest.raises(AvroDecodeError):
        decode(one_field(["null", "string"]), "04")
    with pytest.raises(AvroDecodeError):
        decode(one_field({"type": "enum", "name": "e", "symbols": ["a"]}), "02")


def test_null_in_required_field_names_the_field():
    with pytest.raises(AvroEncodeError, match="user_id"):
        compile_writer(parse_schema(EVENT))((1, 2, None, "u", "t"))


def test_writer_round_trips_nested_values():
    schema = one_field(
        {
            "type": "record",
            "name": "o",
            "fields": [
                {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "l", "fields": [{"name": "part", "type": "long"}, {"name": "qty", "type": "double"}]}}},
                {"name": "attrs", "type": {"type": "map", "values": "string"}},
                {"name": "u", "type": ["int", "null", "string"]},
                {"name": "x", "type": ["float", "double"]},
            ],
        }
    )
    node = parse_schema(schema)
    value = {"v": {"lines": [{"part": 1, "qty": 2.5}], "attrs": [("k", "v")], "u": {"member0": None, "member1": "s"}, "x": math.pi}}
    back, trailing = decode_datum(compile_reader(node), compile_writer(node)(value))
    assert back == value and trailing == 0


@pytest.mark.parametrize(
    "text,reason",
    [
        ('"null"', "bare_null"),
        ('{"type": "record", "name": "node", "fields": [{"name": "next", "type": ["null", "node"]}]}', "recursive"),
        ('{"type": "array", "items": "long"}', "not_record"),
        ('{"type": "record", "name": "ev', "invalid_json"),
    ],
)
def test_unusable_schemas_are_named(text, reason):
    assert describe_schema(text) == (None, reason)
    with pytest.raises(AvroSchemaError):
        parse_schema(text)


def test_catalog_strings():
    assert describe_schema(EVENT)[0] == "struct<id:bigint,ts:bigint,user_id:string,url:string,type:string>"
    logical = one_field({"type": "long", "logicalType": "timestamp-millis"})
    assert describe_schema(logical)[0] == "struct<v:bigint>"
    unions = one_field(["int", "null", "string"])
    assert describe_schema(unions)[0] == "struct<v:struct<member0:int,member1:string>>"


# ---------------------------------------------------------------------------
# The column-at-a-time decoder must agree with the per-row decoder on any bytes.

FLAT = json.dumps(
    {
        "type": "record",
        "name": "flat",
        "fields": [
            {"name": "a", "type": "long"},
            {"name": "b", "type": "string"},
            {"name": "c", "type": "int"},
            {"name": "d", "type": "boolean"},
            {"name": "e", "type": "double"},
            {"name": "f", "type": "bytes"},
            {"name": "g", "type": "float"},
        ],
    }
)


def _agree(schema, payloads):
    import math

    import pyarrow as pa

    from eventflow.functions.avro_vector import as_text, decode_flat, flat_fields

    node = parse_schema(schema)
    reader = compile_reader(node)
    fields = flat_fields(node)
    columns, present, ok, trailing = decode_flat(pa.array(payloads, pa.binary()), fields)
    values = [(as_text(c) if k == "string" else c).to_pylist() for c, (_, k) in zip(columns, fields)]
    for i, p in enumerate(payloads):
        try:
            expected, rest = decode_datum(reader, p) if p is not None else (None, None)
        except AvroDecodeError:
            expected, rest = None, None
        if expected is None:
            assert not ok[i], p
            continue
        assert ok[i] and trailing[i] == rest, p
        got = [v[i] for v in values]
        for g, e in zip(got, expected.values()):
            assert g == e or (isinstance(e, float) and math.isnan(e) and math.isnan(g)), (p, got, expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=30))
def test_vector_decoder_agrees_on_random_bytes(payloads):
    _agree(FLAT, payloads)
    _agree(EVENT, payloads)


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_vector_decoder_agrees_on_mutated_records(data):
    rows = data.draw(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1), st.text(max_size=5), st.text(max_size=5), st.text(max_size=5)), min_size=1, max_size=10))
    writer = compile_writer(parse_schema(EVENT))
    payloads = []
    for r in rows:
        p = bytearray(writer(r))
        cut = data.draw(st.integers(0, len(p)))
        flip = data.draw(st.integers(0, len(p)))
        if flip < len(p):
            p[flip] ^= data.draw(st.integers(1, 255))
        payloads.append(bytes(p[:cut]) if data.draw(st.booleans()) else bytes(p) + data.draw(st.binary(max_size=3)))
    _agree(EVENT, payloads)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.text(max_size=8),
            st.integers(-(2**31), 2**31 - 1),
            st.booleans(),
            st.floats(allow_nan=False, width=64),
            st.binary(max_size=8),
            st.floats(allow_nan=False, width=32),
        ),
        min_size=0,
        max_size=25,
    )
)
def test_vector_encoder_matches_row_encoder(rows):
    import pyarrow as pa

    from eventflow.functions.avro_vector import encodable_flat, encode_flat, flat_fields

    node = parse_schema(FLAT)
    fields = flat_fields(node)
    types = [pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.float64(), pa.binary(), pa.float32()]
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
    struct = pa.StructArray.from_arrays(columns, names=[n for n, _ in fields])
    assert encodable_flat(fields, struct.type)
    writer = compile_writer(node)
    assert encode_flat(struct, fields).to_pylist() == [writer(r) for r in rows]


def test_huge_length_fails_in_both_decoders():
    from eventflow.functions.avro_codec import _zigzag

    # made-up damaged payload: id and ts, then a string length close to 2**63
    payload = b"\x00\x00" + _zigzag(2**62 + 12345) + b"abc"
    _agree(EVENT, [payload, b"\x00\x00" + _zigzag(2**63 - 1) + b"x"])
