"""Avro binary encoding of single datums (no container header, no schema id).

The codec is compiled once per schema into nested closures, then applied to every payload of
an Arrow batch by the column functions in ``eventflow.functions.avro_columns``. It follows the
Avro specification:

* ``int`` and ``long`` are zigzag variable-length integers of at most ten bytes;
* ``float`` and ``double`` are little-endian IEEE 754;
* ``string`` and ``bytes`` are a byte length followed by the bytes; strings are UTF-8 and
  invalid sequences decode to U+FFFD;
* arrays and maps are blocks of items ended by a zero count; a negative count is followed by
  the block's byte size;
* a union is the branch index followed by the branch value;
* bytes left after the record are ignored by the decoder.
"""

from __future__ import annotations

import struct

from eventflow.functions.avro_schema import Node, union_plan

_MASK64 = (1 << 64) - 1


class AvroDecodeError(ValueError):
    """A payload that does not hold a complete datum of the schema."""


# ---------------------------------------------------------------------------
# Decoding


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    end = len(buf)
    while True:
        if pos >= end:
            raise AvroDecodeError("payload ends inside a variable-length integer")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
        if shift >= 70:
            raise AvroDecodeError("variable-length integer longer than ten bytes")
    result &= _MASK64
    return (result >> 1) ^ -(result & 1), pos


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    value, pos = _read_varint(buf, pos)
    value &= 0xFFFFFFFF
    return (value - (1 << 32) if value >= (1 << 31) else value), pos


def _read_length(buf: bytes, pos: int) -> tuple[int, int]:
    n, pos = _read_varint(buf, pos)
    if n < 0:
        raise AvroDecodeError("negative length")
    if pos + n > len(buf):
        raise AvroDecodeError("payload ends inside a string or bytes value")
    return n, pos


def _read_string(buf: bytes, pos: int):
    n, pos = _read_length(buf, pos)
    return buf[pos : pos + n].decode("utf-8", "replace"), pos + n


def _read_bytes(buf: bytes, pos: int):
    n, pos = _read_length(buf, pos)
    return bytes(buf[pos : pos + n]), pos + n


def _read_float(buf: bytes, pos: int):
    if pos + 4 > len(buf):
        raise AvroDecodeError("payload ends inside a float")
    return struct.unpack_from("<f", buf, pos)[0], pos + 4


def _read_double(buf: bytes, pos: int):
    if pos + 8 > len(buf):
        raise AvroDecodeError("payload ends inside a double")
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def _read_boolean(buf: bytes, pos: int):
    if pos >= len(buf):
        raise AvroDecodeError("payload ends inside a boolean")
    return buf[pos] != 0, pos + 1


def _read_null(buf: bytes, pos: int):
    return None, pos


_PRIMITIVE_READERS = {
    "null": _read_null,
    "boolean": _read_boolean,
    "int": _read_int,
    "long": _read_varint,
    "float": _read_float,
    "double": _read_double,
    "bytes": _read_bytes,
    "string": _read_string,
}


def compile_reader(node: Node, _cache: dict | None = None):
    """Return ``read(buf, pos) -> (value, pos)`` for ``node``.

    Values come out shaped for Arrow: records as dicts, arrays as lists, maps as lists of
    key/value pairs, enums as their symbol and unions as described in ``avro_schema``.
    """
    cache = {} if _cache is None else _cache
    if id(node) in cache:
        return cache[id(node)]
    kind = node.kind
    if kind in _PRIMITIVE_READERS:
        reader = _PRIMITIVE_READERS[kind]
    elif kind == "record":
        names = [n for n, _ in node.fields]
        readers = [compile_reader(f, cache) for _, f in node.fields]
        pairs = list(zip(names, readers))

        def reader(buf, pos, pairs=pairs):
            out = {}
            for name, read in pairs:
                out[name], pos = read(buf, pos)
            return out, pos

    elif kind == "enum":
        symbols = list(node.symbols)

        def reader(buf, pos, symbols=symbols):
            i, pos = _read_int(buf, pos)
            if i < 0 or i >= len(symbols):
                raise AvroDecodeError(f"enum index {i} out of range")
            return symbols[i], pos

    elif kind == "fixed":
        size = node.size

        def reader(buf, pos, size=size):
            if pos + size > len(buf):
                raise AvroDecodeError("payload ends inside a fixed value")
            return bytes(buf[pos : pos + size]), pos + size

    elif kind in ("array", "map"):
        item = compile_reader(node.items, cache)
        is_map = kind == "map"

        def reader(buf, pos, item=item, is_map=is_map):
            out = []
            while True:
                count, pos = _read_varint(buf, pos)
                if count == 0:
                    return out, pos
                if count < 0:
                    count = -count
                    _, pos = _read_varint(buf, pos)  # block size in bytes, not needed
                if count > len(buf) - pos and not _may_be_empty(node.items):
                    raise AvroDecodeError("block count exceeds the remaining bytes")
                for _ in range(count):
                    if is_map:
                        k, pos = _read_string(buf, pos)
                        v, pos = item(buf, pos)
                        out.append((k, v))
                    else:
                        v, pos = item(buf, pos)
                        out.append(v)

    elif kind == "union":
        plan = union_plan(node)
        branch_readers = [compile_reader(b, cache) for b in node.branches]
        member_of = plan.member_of_branch
        style = plan.style
        width = len(plan.members)

        def reader(buf, pos, branch_readers=branch_readers, member_of=member_of, style=style, width=width):
            i, pos = _read_varint(buf, pos)
            if i < 0 or i >= len(branch_readers):
                raise AvroDecodeError(f"union branch {i} out of range")
            value, pos = branch_readers[i](buf, pos)
            m = member_of[i]
            if m < 0 or style != "struct":
                return value, pos
            out = {f"member{j}": None for j in range(width)}
            out[f"member{m}"] = value
            return out, pos

    else:
        raise ValueError(f"cannot read Avro type {kind}")
    cache[id(node)] = reader
    return reader


def _may_be_empty(node: Node) -> bool:
    """True when a value of ``node`` can take zero bytes, so counts cannot be bounded by length."""
    if node.kind == "null":
        return True
    if node.kind == "record":
        return all(_may_be_empty(f) for _, f in node.fields)
    if node.kind == "fixed":
        return node.size == 0
    return False


def decode_datum(reader, payload: bytes):
    """Decode one payload; returns ``(value, trailing byte count)`` or raises ``AvroDecodeError``.

    An empty payload fails unless the record needs no bytes at all.
    """
    try:
        value, pos = reader(payload, 0)
    except (IndexError, struct.error) as exc:
        raise AvroDecodeError(str(exc)) from None
    return value, len(payload) - pos


# ---------------------------------------------------------------------------
# Encoding


class AvroEncodeError(ValueError):
    """A value that the schema cannot hold, such as a null in a required field."""


def _zigzag(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & _MASK64
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _write_string(value) -> bytes:
    data = value.encode("utf-8") if isinstance(value, str) else bytes(value)
    return _zigzag(len(data)) + data


def _write_bytes(value) -> bytes:
    data = bytes(value)
    return _zigzag(len(data)) + data


_PRIMITIVE_WRITERS = {
    "null": lambda v: b"",
    "boolean": lambda v: b"\x01" if v else b"\x00",
    "int": lambda v: _zigzag(int(v)),
    "long": lambda v: _zigzag(int(v)),
    "float": lambda v: struct.pack("<f", v),
    "double": lambda v: struct.pack("<d", v),
    "bytes": _write_bytes,
    "string": _write_string,
}


def compile_writer(node: Node, path: str = "", _cache: dict | None = None):
    """Return ``write(value) -> bytes`` for ``node``; values are shaped as the reader returns them.

    A null given to a field that is not a union with null raises ``AvroEncodeError`` naming
    the field path.
    """
    kind = node.kind
    if kind in _PRIMITIVE_WRITERS:
        base = _PRIMITIVE_WRITERS[kind]
        if kind == "null":
            return base

        def writer(v, base=base, path=path):
            if v is None:
                raise AvroEncodeError(f"null value in required field {path or '<root>'}")
            return base(v)

        return writer
    if kind == "record":
        parts = [(n, compile_writer(f, f"{path}.{n}" if path else n)) for n, f in node.fields]

        def writer(v, parts=parts, path=path):
            if v is None:
                raise AvroEncodeError(f"null value in required field {path or '<root>'}")
            if isinstance(v, dict):
                return b"".join(w(v.get(n)) for n, w in parts)
            return b"".join(w(x) for (n, w), x in zip(parts, v))

        return writer
    if kind == "enum":
        index = {s: i for i, s in enumerate(node.symbols)}

        def writer(v, index=index, path=path):
            if v not in index:
                raise AvroEncodeError(f"{v!r} is not a symbol of enum field {path}")
            return _zigzag(index[v])

        return writer
    if kind == "fixed":
        size = node.size

        def writer(v, size=size, path=path):
            if v is None or len(v) != size:
                raise AvroEncodeError(f"fixed field {path} needs exactly {size} bytes")
            return bytes(v)

        return writer
    if kind in ("array", "map"):
        item = compile_writer(node.items, f"{path}[]")
        is_map = kind == "map"

        def writer(v, item=item, is_map=is_map, path=path):
            if v is None:
                raise AvroEncodeError(f"null value in required field {path}")
            entries = list(v.items()) if isinstance(v, dict) else list(v)
            if not entries:
                return b"\x00"
            if is_map:
                body = b"".join(_write_string(k) + item(x) for k, x in entries)
            else:
                body = b"".join(item(x) for x in entries)
            return _zigzag(len(entries)) + body + b"\x00"

        return writer
    if kind == "union":
        plan = union_plan(node)
        null_branch = min(plan.null_branches) if plan.null_branches else None
        branch_of_member = [plan.member_of_branch.index(m) for m in range(len(plan.members))]
        writers = [compile_writer(m, path) for m in plan.members]
        kinds = [m.kind for m in plan.members]
        style = plan.style

        def writer(v, path=path):
            if v is None:
                if null_branch is None:
                    raise AvroEncodeError(f"null value in required field {path}")
                return _zigzag(null_branch)
            if style == "struct":
                items = v if isinstance(v, dict) else {f"member{i}": x for i, x in enumerate(v)}
                for m in range(len(writers)):
                    if items.get(f"member{m}") is not None:
                        return _zigzag(branch_of_member[m]) + writers[m](items[f"member{m}"])
                if null_branch is not None:
                    return _zigzag(null_branch)
                raise AvroEncodeError(f"no member set in union field {path}")
            m = 0
            if style == "long":
                m = kinds.index("long")
            elif style == "double":
                m = kinds.index("double")
            return _zigzag(branch_of_member[m]) + writers[m](v)

        return writer
    raise ValueError(f"cannot write Avro type {kind}")
