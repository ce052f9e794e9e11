"""Generator, topic transport and schema registry."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from eventflow.functions.avro_schema import describe_schema
from eventflow.operators.payloads import decode_messages, key_messages
from eventflow.sources.generator import EVENT_TYPES, URLS, generate_events
from eventflow.sources.registry import latest_schemas, schema_text, schema_types
from eventflow.sources.topics import publish, read_published, read_topics
from tests.test_avro_codec import EVENT

# The seeded generator in DuckDB, for a run with the six shop URLs and 100 events per second.
GENERATOR_SQL = """
SELECT ('0x' || substr(md5('42:id:' || seq), 1, 15))::BIGINT * 8
         + ('0x' || substr(md5('42:idlow:' || seq), 1, 15))::BIGINT % 8 AS id,
       1704067200000 + seq * 1000 // 100 AS ts,
       printf('%x', ('0x' || substr(md5('42:user:' || seq), 1, 15))::BIGINT % 1000000) AS user_id,
       [{urls}][1 + ('0x' || substr(md5('42:url:' || seq), 1, 15))::BIGINT % 6] AS url,
       ['visit', 'click', 'purchase'][1 + ('0x' || substr(md5('42:type:' || seq), 1, 15))::BIGINT % 3] AS type
FROM range(2000) t(seq)
""".format(urls=", ".join(f"'{u}'" for u in URLS))


def test_generator_matches_seeded_sql_at_any_partition_count(spark):
    expected = Counter(duckdb.sql(GENERATOR_SQL).fetchall())
    for parts in (1, 7):
        got = Counter(tuple(r) for r in generate_events(spark, 2000, partitions=parts).collect())
        assert got == expected


def test_generator_is_roughly_uniform(spark):
    rows = generate_events(spark, 30000).select("url", "type", "id").collect()
    urls = Counter(r["url"] for r in rows)
    types = Counter(r["type"] for r in rows)
    assert set(urls) == set(URLS) and set(types) == set(EVENT_TYPES)
    assert all(abs(c - 5000) < 0.06 * 5000 for c in urls.values())
    assert all(abs(c - 10000) < 0.06 * 10000 for c in types.values())
    assert all(0 <= r["id"] < 2**63 for r in rows)


def test_publish_assigns_consecutive_offsets_and_keeps_bytes(spark):
    transport = tempfile.mkdtemp(prefix="transport-test-")
    events = generate_events(spark, 3000, partitions=5)
    # a hot key: many messages with one key land in one partition, as a broker would put them
    hot = generate_events(spark, 500).withColumn("id", F.lit(7))
    msgs = key_messages(events.unionByName(hot), EVENT)
    publish(msgs, transport, partitions=4)
    publish(key_messages(generate_events(spark, 100, seed=1), EVENT), transport, partitions=4)
    out = read_published(spark, transport, "test")
    rows = out.collect()
    assert len(rows) == 3600
    by_part = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    sent = Counter((r["key"], r["value"]) for r in msgs.unionByName(key_messages(generate_events(spark, 100, seed=1), EVENT)).collect())
    assert Counter((bytes(r["key"]), bytes(r["value"])) for r in rows) == sent
    decoded = decode_messages(out, EVENT, keep=("key",)).where(F.col("key") != F.encode(F.col("id").cast("string"), "UTF-8"))
    assert decoded.count() == 0
    assert os.path.isdir(os.path.join(transport, "topic=test"))


def test_read_topics_matches_names_exactly(spark, tables_dir):
    path = os.path.join(tables_dir, "messages.parquet")
    both = read_topics(spark, path, ["test", "orders", "test", "archive", "Test"]).groupBy("topic").count()
    assert {r["topic"] for r in both.collect()} == {"test", "orders"}


def test_registry_descriptions(spark, tables_dir):
    registry = spark.read.parquet(os.path.join(tables_dir, "avro_schemas.parquet"))
    errors = {r["schema_id"]: r["error"] for r in schema_types(registry).collect()}
    assert sorted(e for e in errors.values() if e) == ["bare_null", "invalid_json", "not_record", "recursive"]
    latest = {r["subject"]: r for r in latest_schemas(registry).collect()}
    assert latest["test"]["version"] == 2 and latest["test"]["registrations"] == 3
    assert " Orders " in latest and latest["broken-null"]["usable"] is False
    assert describe_schema(schema_text(registry, "test", 1))[1] is None


def test_missing_schema_is_reported(spark, tables_dir):
    registry = spark.read.parquet(os.path.join(tables_dir, "avro_schemas.parquet"))
    with pytest.raises(LookupError):
        schema_text(registry, "Orders", 1)


def test_publish_numbers_many_identical_copies(spark):
    transport = tempfile.mkdtemp(prefix="transport-copies-test-")
    many = spark.range(300).select(F.lit(b"k").alias("key"), F.lit(b"v").alias("value"))  # one message stored 300 times
    others = key_messages(generate_events(spark, 200), EVENT).select("key", "value")
    publish(many.unionByName(others), transport, topic="t", partitions=3)
    rows = read_published(spark, transport, "t").collect()
    assert len(rows) == 500
    by_part = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert sum(1 for r in rows if bytes(r["key"]) == b"k") == 300


def test_event_stream_emits_generated_events(spark):
    from eventflow.sources.generator import generate_event_stream
    from eventflow.streaming.ingest import await_completion

    root = tempfile.mkdtemp(prefix="event-stream-test-")
    stream = generate_event_stream(spark, rate=100, micro_batch_rows=250)
    query = (
        stream.writeStream.format("parquet").option("path", f"{root}/events").option("checkpointLocation", f"{root}/cp")
        .trigger(availableNow=True).start()
    )
    await_completion(query, 300)
    rows = spark.read.parquet(f"{root}/events").collect()
    assert len(rows) == 250
    assert {r["url"] for r in rows} <= set(URLS) and {r["type"] for r in rows} <= set(EVENT_TYPES)
    assert all(0 <= int(r["user_id"], 16) < 1_000_000 and r["user_id"] == r["user_id"].lower() for r in rows)
    assert len({r["id"] for r in rows}) == 250
