"""Avro schema handling: parse registry JSON into a normalised tree and map it to Spark types.

Every payload decoder and encoder in the package is driven by the tree built here, so the
rules for unions, named types and unusable schemas live in one place:

* logical types are ignored; a field is read as its base type;
* ``["null", T]`` in either order is a nullable ``T``;
* a union of ``int`` and ``long`` widens to ``bigint``, of ``float`` and ``double`` to ``double``;
* any other union with several non-null members becomes ``struct<member0, member1, ...>``,
  numbered after ``null`` is dropped, with exactly one member set per row;
* a top level that is not a record, a bare ``null``, a record that contains itself and text
  that is not JSON are rejected with a short reason code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Reason codes reported for schemas that cannot be used.
INVALID_JSON = "invalid_json"
BARE_NULL = "bare_null"
RECURSIVE = "recursive"
NOT_RECORD = "not_record"
INVALID_SCHEMA = "invalid_schema"


class AvroSchemaError(ValueError):
    """A schema that cannot be turned into a Spark row type; ``reason`` is a short code."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


@dataclass(eq=False)
class Node:
    """One node of a normalised Avro schema.

    ``kind`` is a primitive name or one of record, enum, fixed, array, map, union.
    """

    kind: str
    name: str | None = None
    fields: list[tuple[str, "Node"]] = field(default_factory=list)
    symbols: list[str] = field(default_factory=list)
    size: int = 0
    items: "Node | None" = None
    branches: list["Node"] = field(default_factory=list)


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


class _Parser:
    def __init__(self) -> None:
        self.named: dict[str, Node] = {}
        self.open_records: set[str] = set()

    def parse(self, js, namespace: str | None) -> Node:
        if isinstance(js, str):
            return self._named_or_primitive(js, namespace)
        if isinstance(js, list):
            if not js:
                raise AvroSchemaError(INVALID_SCHEMA, "empty union")
            return Node("union", branches=[self.parse(b, namespace) for b in js])
        if not isinstance(js, dict) or "type" not in js:
            raise AvroSchemaError(INVALID_SCHEMA, f"not a schema: {js!r}")
        kind = js["type"]
        if isinstance(kind, (dict, list)):
            return self.parse(kind, namespace)
        if kind in PRIMITIVES:
            return Node(kind)
        if kind in ("record", "error"):
            return self._record(js, namespace)
        if kind == "enum":
            node = Node("enum", name=self._define_name(js, namespace), symbols=list(js.get("symbols", [])))
            self.named[node.name] = node
            return node
        if kind == "fixed":
            node = Node("fixed", name=self._define_name(js, namespace), size=int(js["size"]))
            self.named[node.name] = node
            return node
        if kind == "array":
            return Node("array", items=self.parse(js["items"], namespace))
        if kind == "map":
            return Node("map", items=self.parse(js["values"], namespace))
        return self._named_or_primitive(kind, namespace)

    def _define_name(self, js: dict, namespace: str | None) -> str:
        if "name" not in js:
            raise AvroSchemaError(INVALID_SCHEMA, "named type without a name")
        return _fullname(js["name"], js.get("namespace", namespace))

    def _record(self, js: dict, namespace: str | None) -> Node:
        name = self._define_name(js, namespace)
        inner_ns = name.rsplit(".", 1)[0] if "." in name else None
        node = Node("record", name=name)
        self.named[name] = node
        self.open_records.add(name)
        for f in js.get("fields", []):
            node.fields.append((f["name"], self.parse(f["type"], inner_ns)))
        self.open_records.discard(name)
        return node

    def _named_or_primitive(self, ref: str, namespace: str | None) -> Node:
        if ref in PRIMITIVES:
            return Node(ref)
        for candidate in (_fullname(ref, namespace), ref):
            if candidate in self.open_records:
                raise AvroSchemaError(RECURSIVE, f"record {candidate} contains itself")
            if candidate in self.named:
                return self.named[candidate]
        raise AvroSchemaError(INVALID_SCHEMA, f"unknown type {ref!r}")


def parse_schema(text: str) -> Node:
    """Parse Avro schema JSON text into a ``Node`` tree whose top level is a record."""
    try:
        js = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise AvroSchemaError(INVALID_JSON, str(exc)) from None
    if js == "null" or (isinstance(js, dict) and js.get("type") == "null"):
        raise AvroSchemaError(BARE_NULL, "the schema is a bare null")
    node = _Parser().parse(js, None)
    if node.kind != "record":
        raise AvroSchemaError(NOT_RECORD, f"top level is {node.kind}, not a record")
    spark_type(node)  # surfaces nested problems such as a null-only union
    return node


# ---------------------------------------------------------------------------
# Unions


@dataclass(frozen=True)
class UnionPlan:
    """How a union lands in Spark: which wire branches are null and how the rest convert."""

    null_branches: frozenset[int]
    members: tuple[Node, ...]  # non-null branches, numbered after dropping null
    member_of_branch: tuple[int, ...]  # wire branch index -> member number, -1 for null
    style: str  # "single", "long", "double" or "struct"


def union_plan(node: Node) -> UnionPlan:
    members = []
    member_of_branch = []
    nulls = set()
    for i, b in enumerate(node.branches):
        if b.kind == "null":
            nulls.add(i)
            member_of_branch.append(-1)
        else:
            member_of_branch.append(len(members))
            members.append(b)
    if not members:
        raise AvroSchemaError(BARE_NULL, "union holds only null")
    kinds = {m.kind for m in members}
    if len(members) == 1:
        style = "single"
    elif len(members) == 2 and kinds == {"int", "long"}:
        style = "long"
    elif len(members) == 2 and kinds == {"float", "double"}:
        style = "double"
    else:
        style = "struct"
    return UnionPlan(frozenset(nulls), tuple(members), tuple(member_of_branch), style)


# ---------------------------------------------------------------------------
# Spark types

_PRIMITIVE_TYPES = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
    "string": T.StringType(),
}


def spark_type(node: Node) -> T.DataType:
    """The Spark type a value of ``node`` decodes to."""
    kind = node.kind
    if kind in _PRIMITIVE_TYPES:
        return _PRIMITIVE_TYPES[kind]
    if kind == "null":
        raise AvroSchemaError(BARE_NULL, "a field of type null has no Spark type")
    if kind == "enum":
        return T.StringType()
    if kind == "fixed":
        return T.BinaryType()
    if kind == "record":
        return T.StructType([T.StructField(n, spark_type(f), True) for n, f in node.fields])
    if kind == "array":
        return T.ArrayType(spark_type(node.items), True)
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node.items), True)
    if kind == "union":
        plan = union_plan(node)
        if plan.style == "single":
            return spark_type(plan.members[0])
        if plan.style == "long":
            return T.LongType()
        if plan.style == "double":
            return T.DoubleType()
        return T.StructType(
            [T.StructField(f"member{i}", spark_type(m), True) for i, m in enumerate(plan.members)]
        )
    raise AvroSchemaError(INVALID_SCHEMA, f"unsupported type {kind}")


def record_type(text: str) -> T.StructType:
    """Spark row type for Avro schema JSON ``text``."""
    return spark_type(parse_schema(text))


def describe_schema(text: str) -> tuple[str | None, str | None]:
    """``(catalog string, None)`` for a usable schema, else ``(None, reason code)``."""
    try:
        return record_type(text).simpleString(), None
    except AvroSchemaError as exc:
        return None, exc.reason
    except (KeyError, TypeError, ValueError, AttributeError):
        return None, INVALID_SCHEMA


