"""Publishing a stream to a topic, and replaying a keyed-upsert batch."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

from eventflow.operators.dedup import VERSION_COLUMNS
from eventflow.sources.catalog import register_table, table_location
from eventflow.sources.topics import publish, read_published, read_topics
from eventflow.streaming.ingest import await_completion
from eventflow.streaming.stateful import upsert_batch_function
from tests.test_avro_codec import EVENT
from tests.test_streaming_ingest import WRITE, message, put_file


def test_stream_input_publishes_like_a_batch(spark):
    root = tempfile.mkdtemp(prefix="publish-stream-test-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    sent = []
    for n in range(3):
        rows = [message(i, partition=i % 3) for i in range(n * 20, n * 20 + 20)]
        rows[0]["key"] = None  # a message without key
        sent += rows
        put_file(source, f"f{n}.parquet", rows)
    stream = read_topics(spark, source, ["test"], stream=True, max_files_per_trigger=1).select("key", "value", "msg_ts")
    query = publish(stream, os.path.join(root, "out"), topic="copy", checkpoint=os.path.join(root, "cp"), trigger={"availableNow": True})
    await_completion(query, 300)
    out = read_published(spark, os.path.join(root, "out"), "copy").collect()
    assert Counter((None if r["key"] is None else bytes(r["key"]), bytes(r["value"])) for r in out) == Counter((m["key"], m["value"]) for m in sent)
    by_partition = {}
    for r in out:
        by_partition.setdefault(r["partition"], []).append(r["offset"])
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))


def test_replayed_upsert_batch_leaves_the_table_unchanged(spark):
    root = tempfile.mkdtemp(prefix="upsert-replay-test-")
    spark.createDataFrame([(1, 5, "a", "u", "visit"), (2, 6, "b", "u", "click")], "id long, ts long, user_id string, url string, type string").write.parquet(f"{root}/v0")
    table = f"t_{uuid.uuid4().hex[:8]}"
    register_table(spark, table, f"{root}/v0")
    step = upsert_batch_function(EVENT, table, root)
    schema = "topic string, partition int, offset long, key binary, value binary, msg_ts timestamp"
    batch0 = spark.createDataFrame([message(0, value=WRITE((1, 50, "a2", "u", "purchase")))], schema)
    step(batch0, 0)
    first = sorted(tuple(r) for r in spark.table(table).collect())
    location = table_location(spark, table)
    step(batch0, 0)  # the same batch again, as after a crash before its commit
    assert table_location(spark, table) == location
    assert sorted(tuple(r) for r in spark.table(table).collect()) == first
    earlier = dict(message(1, value=WRITE((1, 40, "old", "u", "visit"))))
    earlier["msg_ts"] = earlier["msg_ts"].replace(year=2024)  # an older version of id 1, arriving late
    newer = message(2, value=WRITE((2, 70, "b2", "u", "visit")))
    step(spark.createDataFrame([earlier, newer], schema), 1)
    rows = {r["id"]: r for r in spark.table(table).collect()}
    assert rows[1]["user_id"] == "a2" and rows[2]["user_id"] == "b2"
    assert set(VERSION_COLUMNS) <= set(spark.table(table).columns)
