"""Column-at-a-time decoding of flat Avro records over Arrow buffers.

A flat record (fields of type boolean, int, long, float, double, string or bytes) is decoded for
a whole Arrow batch at once: every field is read for all rows together with numpy, advancing
one read position per row. Variable-length integers take at most ten vector steps. Strings and
bytes come out as binary columns sliced from the batch's data buffer; ``as_text`` turns strings
into text, mapping invalid UTF-8 to U+FFFD exactly as the per-row decoder does.

Per row the result says whether the payload decoded and how many bytes followed the record;
the rules are those of ``avro_codec``: a payload fails when it ends early, a length is negative
or a variable-length integer runs past ten bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventflow.functions.avro_schema import Node

FLAT_KINDS = ("boolean", "int", "long", "float", "double", "string", "bytes")
_WIDTH = {"float": 4, "double": 8}


def flat_fields(node: Node) -> list[tuple[str, str]] | None:
    """``[(name, kind)]`` when ``node`` is a record of flat primitive fields, else None."""
    if node.kind != "record" or not node.fields:
        return None
    out = []
    for name, field in node.fields:
        if field.kind not in FLAT_KINDS:
            return None
        out.append((name, field.kind))
    return out


def _buffers(values: pa.Array):
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.type == pa.large_binary():
        offsets_dtype = np.int64
    else:
        values = values.cast(pa.binary())
        offsets_dtype = np.int32
    n = len(values)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=offsets_dtype)[values.offset : values.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None and len(bufs[2]) else np.zeros(1, np.uint8)
    present = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    return n, offsets, data, present


def _varint(data, pos, end, ok):
    """Read one variable-length integer per row where ``ok``; returns the zigzag-decoded int64."""
    n = len(pos)
    raw = np.zeros(n, np.uint64)
    active = ok.copy()
    for k in range(10):
        short = active & (pos >= end)
        ok &= ~short
        active &= ~short
        rows = np.nonzero(active)[0]
        if rows.size == 0:
            break
        b = data[pos[rows]]
        raw[rows] |= (b & 0x7F).astype(np.uint64) << np.uint64(7 * k)
        pos[rows] += 1
        cont = (b & 0x80) != 0
        active[rows[~cont]] = False
    ok &= ~active
    return (raw >> np.uint64(1)).astype(np.int64) ^ -((raw & np.uint64(1)).astype(np.int64))


def _binary_column(data, starts, lengths, ok) -> pa.Array:
    lengths = np.where(ok, lengths, 0)
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        gather = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
        body = data[gather]
    else:
        body = np.zeros(0, np.uint8)
    validity = pa.py_buffer(np.packbits(ok, bitorder="little"))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [validity, pa.py_buffer(offsets), pa.py_buffer(body.tobytes())], null_count=int((~ok).sum())
    ).cast(pa.binary())


def as_text(column: pa.Array) -> pa.Array:
    """A binary column as UTF-8 text; invalid sequences become U+FFFD, as the per-row decoder does.

    A column that is valid UTF-8 is cast as it is. Otherwise only the values holding non-ASCII
    bytes are decoded one by one and replaced; ASCII values are valid as they stand.
    """
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        pass
    n = len(column)
    bufs = column.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    body = np.frombuffer(bufs[2], dtype=np.uint8)
    high = np.zeros(len(body) + 1, np.int64)
    np.cumsum(body >= 0x80, out=high[1:])
    suspect = (high[offsets[1:]] - high[offsets[:-1]] > 0) & column.is_valid().to_numpy(zero_copy_only=False)
    rows = np.nonzero(suspect)[0]
    repaired = [column[int(i)].as_py().decode("utf-8", "replace").encode("utf-8") for i in rows]
    fixed = pc.replace_with_mask(column, pa.array(suspect), pa.array(repaired, pa.binary()))
    return fixed.cast(pa.string())


def decode_flat(values: pa.Array, fields: list[tuple[str, str]]):
    """Decode a binary column of flat records.

    Returns ``(columns, present, ok, trailing)``: one Arrow array per field (null where the
    payload did not decode), which rows had a payload, which decoded, and the bytes left after
    each decoded record.
    """
    n, offsets, data, present = _buffers(values)
    pos = offsets[:-1].copy()
    end = offsets[1:]
    ok = present.copy()
    raw: list[tuple[str, str, object]] = []
    for name, kind in fields:
        if kind in ("int", "long"):
            v = _varint(data, pos, end, ok)
            if kind == "int":
                v = v.astype(np.uint32).view(np.int32)
            raw.append((name, kind, v))
        elif kind in ("float", "double"):
            width = _WIDTH[kind]
            fits = ok & (pos + width <= end)
            ok &= fits
            idx = np.clip(pos[:, None] + np.arange(width), 0, len(data) - 1)
            chunk = np.ascontiguousarray(data[idx])
            v = chunk.view("<f4" if width == 4 else "<f8").reshape(n)
            pos[ok] += width
            raw.append((name, kind, v))
        elif kind == "boolean":
            fits = ok & (pos < end)
            ok &= fits
            v = data[np.clip(pos, 0, len(data) - 1)] != 0
            pos[ok] += 1
            raw.append((name, kind, v))
        else:
            length = _varint(data, pos, end, ok)
            ok &= length >= 0
            ok &= np.where(ok, length, 0) <= end - pos  # compared this way round, huge lengths cannot overflow
            starts = pos.copy()
            pos[ok] += length[ok]
            raw.append((name, kind, (starts, length)))
    columns = []
    for name, kind, v in raw:
        if kind in ("string", "bytes"):
            starts, length = v
            columns.append(_binary_column(data, starts, length, ok))
        else:
            arrow_type = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64(), "boolean": pa.bool_()}[kind]
            columns.append(pa.array(v, type=arrow_type, mask=~ok))
    trailing = np.where(ok, end - pos, 0)
    return columns, present, ok, trailing


# ---------------------------------------------------------------------------
# Encoding


class FlatEncodeError(ValueError):
    """A null in a required field of a flat record; ``field`` names it."""

    def __init__(self, field: str):
        super().__init__(f"null value in required field {field}")
        self.field = field


def _varint_bytes(values: np.ndarray):
    """Zigzag variable-length encoding of int64 values: (lengths, bytes in row order)."""
    v = values.astype(np.int64)
    zz = ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)
    lengths = np.ones(len(zz), np.int64)
    for k in range(1, 10):
        lengths += (zz >> np.uint64(7 * k)) > 0
    steps = np.arange(10, dtype=np.uint64)
    groups = ((zz[:, None] >> (np.uint64(7) * steps)) & np.uint64(0x7F)).astype(np.uint8)
    more = steps[None, :] < (lengths[:, None] - 1).astype(np.uint64)
    groups |= np.where(more, 0x80, 0).astype(np.uint8)
    keep = steps[None, :] < lengths[:, None].astype(np.uint64)
    return lengths, groups[keep]


def _ragged(column: pa.Array):
    """Lengths and contiguous bytes of a string or binary column."""
    column = column.cast(pa.large_binary())
    n = len(column)
    bufs = column.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return np.diff(offsets), data[offsets[0] : offsets[-1]]


def encodable_flat(fields: list[tuple[str, str]], struct_type: pa.StructType) -> bool:
    """Whether the columns of ``struct_type`` can be encoded column by column for ``fields``."""
    if struct_type.num_fields != len(fields):
        return False
    for (_, kind), field in zip(fields, struct_type):
        t = field.type
        if kind in ("int", "long") and not pa.types.is_integer(t):
            return False
        if kind in ("float", "double") and not (pa.types.is_floating(t) or pa.types.is_integer(t)):
            return False
        if kind == "boolean" and not pa.types.is_boolean(t):
            return False
        if kind in ("string", "bytes") and not (pa.types.is_string(t) or pa.types.is_binary(t) or pa.types.is_large_string(t) or pa.types.is_large_binary(t)):
            return False
    return True


def encode_flat(rows: pa.StructArray, fields: list[tuple[str, str]]) -> pa.Array:
    """Avro payloads of a struct column whose fields follow a flat record schema, in order."""
    n = len(rows)
    if rows.null_count:
        raise FlatEncodeError("<root>")
    segments = []
    for i, (name, kind) in enumerate(fields):
        column = rows.field(i)
        if column.null_count:
            raise FlatEncodeError(name)
        if kind in ("int", "long"):
            segments.append(_varint_bytes(column.to_numpy(zero_copy_only=False).astype(np.int64)))
        elif kind in ("float", "double"):
            dtype = "<f4" if kind == "float" else "<f8"
            raw = column.to_numpy(zero_copy_only=False).astype(dtype).view(np.uint8)
            segments.append((np.full(n, raw.size // max(n, 1), np.int64), raw))
        elif kind == "boolean":
            raw = column.to_numpy(zero_copy_only=False).astype(np.uint8)
            segments.append((np.ones(n, np.int64), raw))
        else:
            lengths, body = _ragged(column)
            segments.append(_varint_bytes(lengths))
            segments.append((lengths, body))
    total = np.zeros(n, np.int64)
    for lengths, _ in segments:
        total += lengths
    out_offsets = np.zeros(n + 1, np.int64)
    np.cumsum(total, out=out_offsets[1:])
    out = np.empty(int(out_offsets[-1]), np.uint8)
    before = np.zeros(n, np.int64)
    for lengths, body in segments:
        if body.size:
            seg_offsets = np.zeros(n, np.int64)
            np.cumsum(lengths[:-1], out=seg_offsets[1:])
            dest = np.repeat(out_offsets[:-1] + before - seg_offsets, lengths) + np.arange(body.size, dtype=np.int64)
            out[dest] = body
        before += lengths
    return pa.Array.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(out_offsets), pa.py_buffer(out.tobytes())]
    ).cast(pa.binary())
