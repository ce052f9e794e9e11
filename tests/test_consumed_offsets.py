"""Consumed offsets as merged ranges: flat state, restarts from a log, visibility with the commit.

The message files hold made-up click events.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators.consumed import RANGE_SCHEMA, consumed_ranges, merge_ranges, not_consumed
from eventflow.sources.tables import EVENT_SCHEMA
from eventflow.sources.topics import read_topics
from eventflow.streaming.ingest import await_completion, ingest_stream, read_landed
from tests.test_avro_codec import EVENT
from tests.test_streaming_ingest import event, message, put_file


def stream(spark, folder):
    return read_topics(spark, folder, ["test"], stream=True, max_files_per_trigger=1)


def ids(df) -> list[int]:
    return sorted(r["id"] - 1000 for r in df.select("id").collect())


def test_ranges_merge_and_skip(spark):
    rows = [("t", 0, 5, 9), ("t", 0, 9, 12), ("t", 0, 6, 7), ("t", 0, 20, 20), ("t", 0, 30, 31), ("t", 1, 0, 2), ("t", 0, 5, 9)]
    merged = merge_ranges(spark.createDataFrame(rows, RANGE_SCHEMA))
    assert sorted(tuple(r) for r in merged.collect()) == [("t", 0, 5, 12), ("t", 0, 30, 31), ("t", 1, 0, 2)]
    messages = spark.range(40).select(F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"))
    held = {("t", 0): {*range(5, 12), 30}, ("t", 1): {0, 1}}
    expected = {("t", i % 3, i) for i in range(40) if i not in held.get(("t", i % 3), ())}
    for limit in (100, 0):  # ranges sent to every task, and joined by blocks
        assert {tuple(r) for r in not_consumed(messages, merged, limit).collect()} == expected
    found = consumed_ranges(messages.where("partition = 0").union(messages.where("offset in (3, 31)")))
    assert sum(r["until_offset"] - r["from_offset"] for r in found.collect()) == 15


def test_copies_land_once_and_state_stays_flat(spark, tmp_path):
    source = str(tmp_path / "in")
    os.mkdir(source)
    for k in range(12):
        again = [message(i) for i in range(0, 10 * k, 17)]
        put_file(source, f"{k:02}.parquet", [*[message(i) for i in range(10 * k, 10 * k + 10)], *again])
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    await_completion(ingest_stream(stream(spark, source), EVENT, target, checkpoint, trigger={"availableNow": True}, offsets_log=str(tmp_path / "log")))
    assert ids(read_landed(spark, target, EVENT_SCHEMA)) == list(range(120))
    state = spark.read.parquet(f"{checkpoint}/consumed").select("batch_id", "from_offset", "until_offset").collect()
    assert {r["batch_id"]: (r["from_offset"], r["until_offset"]) for r in state} == {10: (0, 110), 11: (0, 120)} and len(state) == 2
    assert spark.read.parquet(str(tmp_path / "log")).agg(F.sum("messages")).first()[0] == 120


def test_restart_from_logged_offsets_fills_gaps_and_lands_nothing_twice(spark, tmp_path):
    source = str(tmp_path / "in")
    os.mkdir(source)
    put_file(source, "a.parquet", [message(i) for i in range(40)])
    put_file(source, "b.parquet", [message(i, partition=1) for i in range(40, 50)])
    target = str(tmp_path / "out")
    rows = [event(i) for i in (*range(10), *range(20, 30))]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(target)  # what the lost run had landed
    log = spark.createDataFrame([("test", 0, 0, 10), ("test", 0, 20, 30), ("test", 0, 25, 28), ("other", 1, 0, 99)], RANGE_SCHEMA)
    for k in range(2):
        new_log = str(tmp_path / f"log-{k}")
        query = ingest_stream(
            stream(spark, source), EVENT, target, str(tmp_path / f"checkpoint-{k}"), trigger={"availableNow": True}, offsets_log=new_log, already_consumed=log
        )
        await_completion(query)
        assert ids(spark.read.parquet(target)) == list(range(50))
        log = log.unionByName(spark.read.parquet(new_log).select(*log.columns))


def test_a_batch_is_visible_only_with_its_commit(spark, tmp_path):
    source = str(tmp_path / "in")
    os.mkdir(source)
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        await_completion(ingest_stream(stream(spark, source), EVENT, target, checkpoint, trigger={"availableNow": True}, exactly_once=True))

    def visible():
        return ids(read_landed(spark, target, EVENT_SCHEMA, checkpoint))

    put_file(source, "a.parquet", [message(i) for i in range(5)])
    run()
    put_file(source, "b.parquet", [message(i) for i in range(5, 9)])
    run()
    assert visible() == list(range(9))
    # As after a crash between writing the last batch and committing it.
    commits = os.path.join(checkpoint, "commits")
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert visible() == list(range(5)) and ids(read_landed(spark, target, EVENT_SCHEMA)) == list(range(9))
    run()
    assert visible() == list(range(9))


@pytest.mark.parametrize("order", ["events first", "profiles first", "mixed"])
def test_profiles_apply_as_of_broker_time_in_any_order_of_reading(spark, tmp_path, order):
    from eventflow.functions.avro_codec import compile_writer
    from eventflow.functions.avro_schema import parse_schema
    from eventflow.streaming.enrich import enrich_stream, read_enriched

    schema = (
        '{"type": "record", "name": "p", "fields": [{"name": "id", "type": "long"}, {"name": "note", "type": ["null", "string"]},'
        ' {"name": "one", "type": "string"}, {"name": "n", "type": "int"}, {"name": "x", "type": "float"}]}'
    )
    write = compile_writer(parse_schema(schema))
    # Made-up profiles: user 1 gets one at second 3 and another at second 20.
    profiles = [message(i, value=write((i, None, user, i, 0.5))) | {"topic": "profiles"} for i, user in ((3, "1"), (20, "1"), (4, "2"))]
    events = [message(i) for i in range(30)]
    files = {"events first": [events, profiles], "profiles first": [profiles, events], "mixed": [events[:10], profiles[:1], events[5:], profiles[1:], profiles]}
    source = str(tmp_path / "in")
    os.mkdir(source)
    for k, rows in enumerate(files[order]):
        put_file(source, f"{k}.parquet", rows)
    both = read_topics(spark, source, ["test", "profiles"], stream=True, max_files_per_trigger=1)
    target = str(tmp_path / "out")
    await_completion(enrich_stream(both, "test", EVENT, "profiles", schema, target, str(tmp_path / "checkpoint"), trigger={"availableNow": True}))
    got = {r["offset"]: r["profile_id"] for r in read_enriched(spark, target).collect()}
    assert got == {i: {1: 20 if i >= 20 else 3 if i >= 3 else None, 2: 4 if i >= 4 else None}.get(i % 7) for i in range(30)}
    assert read_enriched(spark, target).count() == 30
