"""Jobs over the topic log against brute-force Python over the same Parquet files.

The expected rows are computed here row by row with pyarrow and the per-row codec; the jobs
under test run on Spark with the column decoder.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventflow.functions.avro_codec import AvroDecodeError, compile_reader, decode_datum
from eventflow.functions.avro_schema import parse_schema
from eventflow.plans import messages, offsets

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def stored(name, topic):
    """Distinct stored messages of a topic, as dicts."""
    rows = pq.read_table(os.path.join(folder(name), "messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return list(seen.values())


def schema_of(name, subject):
    rows = [r for r in pq.read_table(os.path.join(folder(name), "avro_schemas.parquet")).to_pylist() if r["subject"] == subject and r["version"] == 1]
    return max(rows, key=lambda r: r["schema_id"])["schema_json"]


def decoded(name, topic):
    reader = compile_reader(parse_schema(schema_of(name, topic)))
    out = []
    for m in stored(name, topic):
        if m["value"] is None:
            continue
        try:
            value, _ = decode_datum(reader, m["value"])
        except AvroDecodeError:
            continue
        out.append((m, value))
    return out


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def epoch_ms(ts):
    import calendar

    return calendar.timegm(ts.utctimetuple()) * 1000 + ts.microsecond // 1000


@pytest.mark.parametrize("name", FOLDERS)
def test_avro_decode(spark, name):
    expect = Counter(
        (m["partition"], m["offset"], None if m["key"] is None else m["key"].decode("utf-8", "replace"), *v.values())
        for m, v in decoded(name, "test")
    )
    assert rows_of(messages.avro_decode(spark, folder(name))) == expect


@pytest.mark.parametrize("name", FOLDERS)
def test_late_events_and_key_mismatches(spark, name):
    events = decoded(name, "test")
    late = Counter()
    mismatched = Counter()
    for m, v in events:
        lateness = epoch_ms(m["msg_ts"]) - v["ts"]
        if lateness > 60_000:
            late[(m["partition"], m["offset"], v["id"], v["ts"], lateness)] += 1
        if m["key"] is None or m["key"] != str(v["id"]).encode():
            mismatched[(m["partition"], m["offset"], None if m["key"] is None else m["key"].decode("utf-8", "replace"), v["id"])] += 1
    got_late = Counter((r[0], r[1], r[2], r[3], r[5]) for r in messages.late_event_report(spark, folder(name)).collect())
    assert got_late == late
    assert rows_of(messages.key_id_mismatch(spark, folder(name))) == mismatched


@pytest.mark.parametrize("name", FOLDERS)
def test_message_dedup_keeps_first_copy(spark, name):
    first = {}
    for m, v in decoded(name, "test"):
        k = (m["key"], m["value"])
        if k not in first or (m["partition"], m["offset"]) < first[k][0]:
            first[k] = ((m["partition"], m["offset"]), v)
    expect = Counter((p, o, *v.values()) for (p, o), v in first.values())
    assert rows_of(messages.message_dedup(spark, folder(name))) == expect


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_error_summary(spark, name):
    expect = {}
    for topic in ("test", "orders", "profiles"):
        reader = compile_reader(parse_schema(schema_of(name, topic)))
        counts = [0, 0, 0, 0, 0]
        for m in stored(name, topic):
            counts[0] += 1
            if m["value"] is None:
                counts[1] += 1
                continue
            try:
                _, rest = decode_datum(reader, m["value"])
            except AvroDecodeError:
                counts[2] += 1
                continue
            counts[3] += 1
            counts[4] += rest > 0
        expect[topic] = tuple(counts)
    got = {r[0]: tuple(r[1:]) for r in messages.decode_error_summary(spark, folder(name)).collect()}
    assert got == expect


@pytest.mark.parametrize("name", FOLDERS)
def test_orders_lines_and_fanout(spark, name):
    lines = Counter()
    for m, v in decoded(name, "orders"):
        for i, line in enumerate(v["lines"]):
            lines[(m["partition"], m["offset"], v["key"], i, line["part"], line["qty"])] += 1
    assert rows_of(messages.orders_lines_explode(spark, folder(name))) == lines
    routed = Counter(
        (v["type"] if v["type"] in ("visit", "click", "purchase") else "test-other", m["key"], m["value"])
        for m, v in decoded(name, "test")
    )
    got = Counter((r[0], None if r[1] is None else bytes(r[1]), bytes(r[2])) for r in messages.topic_fanout_by_type(spark, folder(name)).collect())
    assert got == routed


@pytest.mark.parametrize("name", FOLDERS)
def test_checkpoint_resume_and_backfill(spark, name):
    log = pq.read_table(os.path.join(folder(name), "batch_offsets.parquet")).to_pylist()
    topics = {}
    for r in log:
        topics.setdefault(r["checkpoint"], set()).add(r["topic"])
    clicks = [c for c, t in topics.items() if t == {"test"}]
    events = decoded(name, "test")
    expect = Counter()
    for c in clicks:
        pos = {}
        for r in log:
            if r["checkpoint"] == c:
                pos[r["partition"]] = max(pos.get(r["partition"], r["until_offset"]), r["until_offset"])
        for m, v in events:
            if m["offset"] >= pos.get(m["partition"], -(2**63)):
                expect[(c, m["partition"], m["offset"], *v.values())] += 1
    assert rows_of(offsets.checkpoint_resume(spark, folder(name))) == expect
    first = {}
    for m in stored(name, "test"):
        first[m["partition"]] = min(first.get(m["partition"], m["offset"]), m["offset"])
    backfilled = Counter(
        (m["partition"], m["offset"], *v.values())
        for m, v in events
        if first[m["partition"]] + 100 <= m["offset"] < first[m["partition"]] + 300
    )
    assert rows_of(offsets.backfill_offset_range(spark, folder(name))) == backfilled
