"""Stateful streams across several batches, compared with brute-force results on built input."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from eventflow.functions.avro_codec import compile_writer
from eventflow.functions.avro_schema import parse_schema
from eventflow.session import path_exists
from eventflow.sources.tables import EVENT_SCHEMA
from eventflow.streaming import stateful
from eventflow.streaming.ingest import await_completion
from tests.test_avro_codec import EVENT
from tests.test_streaming_ingest import WRITE, Run, message, put_file

GAP = 1_800_000
T0 = 1_741_000_000_000


def click(offset, ev, partition=0):
    return dict(message(offset, partition=partition, value=WRITE(ev)), key=str(ev[0]).encode())


def batches():
    """Made-up click events in three files; the second bridges two sessions of user a."""
    b1 = [
        click(0, (1, T0, "a", "u", "visit")),
        click(1, (2, T0 + 2 * GAP, "a", "u", "purchase")),
        click(2, (3, T0, "b", "u", "click")),
        click(2, (3, T0, "b", "u", "click")),  # a stored copy of the same offset
    ]
    b2 = [
        click(3, (4, T0 + GAP, "a", "u", "click")),
        click(4, (1, T0 + 5, "c", "u", "visit")),  # id 1 again, other content
        click(5, (5, T0 + 10 * GAP, "b", "u", "purchase")),
    ]
    b3 = [click(6, (6, T0 + 3 * GAP + 1, "a", "u", "visit")), click(7, (3, T0, "b", "u", "click"))]
    return [b1, b2, b3]


def staged(spark):
    run = Run(spark)
    for n, rows in enumerate(batches()):
        put_file(run.transport, f"f{n}.parquet", rows)
    return run


def all_events():
    seen = {}
    for rows in batches():
        for m in rows:
            seen[(m["partition"], m["offset"])] = m
    from eventflow.functions.avro_codec import compile_reader, decode_datum
    from eventflow.functions.avro_schema import parse_schema

    reader = compile_reader(parse_schema(EVENT))
    return [tuple(decode_datum(reader, m["value"])[0].values()) for m in seen.values()]


def test_user_totals_match_batch_totals(spark):
    run = staged(spark)
    q = stateful.user_totals_stream(run.stream(), EVENT, run.target, run.checkpoint, trigger={"availableNow": True})
    await_completion(q, 300)
    got = {tuple(r) for r in stateful.current_rows(spark, run.target, ["user_id"], stateful.USER_TOTALS_SCHEMA).collect()}
    expect = defaultdict(lambda: [0, 0, None])
    for _, ts, user, _, kind in all_events():
        e = expect[user]
        e[0] += 1
        e[1] += kind == "purchase"
        e[2] = ts if e[2] is None else max(e[2], ts)
    assert got == {(u, *v) for u, v in expect.items()}


def test_a_batch_of_changes_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            computed.add(1)
            yield row

    changes = Run(spark).target
    write = stateful.write_changes(changes)
    write(spark.createDataFrame([], "user_id string, events long"), 0)
    assert not path_exists(spark, f"{changes}/query=none/batch_id=0")
    batch = spark.createDataFrame([(str(n), n) for n in range(20)], "user_id string, events long")
    write(batch.rdd.mapPartitions(count).toDF(batch.schema).repartition(2), 1)
    assert computed.value == 20
    assert spark.read.parquet(f"{changes}/query=none/batch_id=1").count() == 20


def test_dedup_by_id_keeps_one_row_per_id(spark):
    run = staged(spark)
    q = stateful.dedup_by_id_stream(run.stream(), EVENT, run.target, run.checkpoint, trigger={"availableNow": True})
    await_completion(q, 300)
    rows = spark.read.parquet(run.target).collect()
    ids = Counter(r["id"] for r in rows)
    assert set(ids) == {e[0] for e in all_events()} and set(ids.values()) == {1}
    first_of_id_1 = [r for r in rows if r["id"] == 1][0]
    assert first_of_id_1["user_id"] in {"a", "c"}


def test_sessions_merge_when_a_later_batch_bridges_them(spark):
    run = staged(spark)
    q = stateful.session_stream(run.stream(), EVENT, run.target, run.checkpoint, trigger={"availableNow": True})
    await_completion(q, 300)
    got = sorted(tuple(r) for r in stateful.current_sessions(spark, run.target).collect())
    by_user = defaultdict(list)
    for _, ts, user, _, _ in all_events():
        by_user[user].append(ts)
    expect = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > GAP:
                expect.append((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expect.append((user, start, prev, n))
    assert got == sorted(expect)
    assert ("a", T0, T0 + 3 * GAP + 1, 3) not in got and ("a", T0, T0 + 2 * GAP, 3) in got


def session_rows(spark, schema_json, events, gap_ms):
    """Sessions of made-up events, one message each, sent in two files."""
    run, write = Run(spark), compile_writer(parse_schema(schema_json))
    sent = [message(n, value=write({"user_id": user, "ts": ts})) for n, (user, ts) in enumerate(events)]
    put_file(run.transport, "f0.parquet", sent[::2])
    put_file(run.transport, "f1.parquet", sent[1::2])
    q = stateful.session_stream(run.stream(), schema_json, run.target, run.checkpoint, gap_ms=gap_ms, trigger={"availableNow": True})
    await_completion(q, 300)
    return q, sorted(tuple(r) for r in stateful.current_sessions(spark, run.target).collect())


VISIT = json.dumps({
    "type": "record", "name": "visit",
    "fields": [{"name": "user_id", "type": ["null", "string"]}, {"name": "ts", "type": ["null", "long"]}],
})


def test_sessions_of_any_time_are_kept_without_python_state(spark):
    low, high = -(2**63), 2**63 - 1
    times = [low, low + 10, low + 21, -11, -1, 0, 10, 21, 2**53 + 1, 2**53 + 12, high - 10, high, high]
    query, found = session_rows(spark, VISIT, [*[("a", t) for t in times], (None, 5), ("b", 5)], 10)
    assert found == [
        ("a", low, low + 10, 2), ("a", low + 21, low + 21, 1), ("a", -11, 10, 4), ("a", 21, 21, 1),
        ("a", 2**53 + 1, 2**53 + 1, 1), ("a", 2**53 + 12, 2**53 + 12, 1), ("a", high - 10, high, 3), ("b", 5, 5, 1),
    ]
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "InPandas" not in plan
    assert plan.index("StreamingDeduplicate") < plan.index("ArrowEvalPython")  # decoded before the first shuffle
    assert session_rows(spark, VISIT, [("a", 3), ("a", 3), ("a", 4)], 0)[1] == [("a", 3, 3, 2), ("a", 4, 4, 1)]


def test_an_event_without_a_time_fails_the_session_stream(spark):
    with pytest.raises(RuntimeError, match="event without a time"):
        session_rows(spark, VISIT, [("a", 1), ("a", None)], 10)


def test_windowed_counts_drop_events_behind_the_watermark(spark):
    from pyspark.sql import functions as F

    t0 = T0 - T0 % 60_000
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [click(i, (i, t0 + i * 60_000, "a", "u", "visit")) for i in range(30)])
    put_file(run.transport, "f1.parquet", [click(31, (31, t0 + 29 * 60_000 + 5, "a", "u", "visit"))])
    # made-up late event, 20 minutes behind the newest event time; Spark drops rows behind the
    # watermark of the previous batch, so it is sent after the watermark has moved
    put_file(run.transport, "f2.parquet", [click(30, (30, t0 + 9 * 60_000, "a", "u", "visit"))])
    q = stateful.windowed_counts_stream(run.stream(), EVENT, run.target, run.checkpoint, trigger={"availableNow": True})
    await_completion(q, 300)
    current = stateful.current_rows(spark, run.target, ["window_start"], stateful.WINDOW_COUNT_SCHEMA)
    counts = {r[0]: r[1] for r in current.select(F.unix_millis("window_start"), "events").collect()}
    assert counts[t0 + 9 * 60_000] == 1
    assert counts[t0 + 29 * 60_000] == 2
    assert sum(counts.values()) == 31


def test_messages_days_behind_the_newest_count(spark):
    """A log stored one file per partition: the second file starts days before the end of the first."""
    run = Run(spark)
    day = 86_400
    for partition in range(3):
        rows = []
        for n in range(4):
            row = click(n, (partition * 4 + n, T0 + n * day * 1000, "a", "u", "visit"), partition)
            rows.append(dict(row, msg_ts=row["msg_ts"] + dt.timedelta(days=n)))
        put_file(run.transport, f"f{partition}.parquet", rows)
    q = stateful.user_totals_stream(run.stream(), EVENT, f"{run.target}/totals", f"{run.checkpoint}/1", trigger={"availableNow": True})
    await_completion(q, 300)
    totals = stateful.current_rows(spark, f"{run.target}/totals", ["user_id"], stateful.USER_TOTALS_SCHEMA).collect()
    assert [tuple(r) for r in totals] == [("a", 12, 0, T0 + 3 * day * 1000)]
    q = stateful.session_stream(run.stream(), EVENT, f"{run.target}/sessions", f"{run.checkpoint}/2", trigger={"availableNow": True})
    await_completion(q, 300)
    found = sorted(tuple(r) for r in stateful.current_sessions(spark, f"{run.target}/sessions").collect())
    assert found == [("a", T0 + n * day * 1000, T0 + n * day * 1000, 3) for n in range(4)]


def test_upsert_with_a_new_checkpoint_adds_to_the_table(spark):
    run = Run(spark)
    table = "upsert_restarted"
    put_file(run.transport, "f0.parquet", [click(0, (1, T0, "a", "u", "visit"))])
    spark.createDataFrame([(9, T0, "z", "u", "visit")], EVENT_SCHEMA).write.parquet(f"{run.root}/first")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{run.root}/first'")
    try:
        for n in range(2):
            q = stateful.upsert_stream(
                run.stream(), EVENT, table, f"{run.root}/versions", f"{run.checkpoint}-{n}", trigger={"availableNow": True}
            )
            await_completion(q, 300)
            spark.catalog.refreshTable(table)
            assert {r["id"] for r in spark.table(table).collect()} == {9, *range(1, n + 2)}
            put_file(run.transport, f"g{n}.parquet", [click(n + 1, (n + 2, T0, "b", "u", "visit"))])
    finally:
        spark.sql(f"DROP TABLE {table}")
