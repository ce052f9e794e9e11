"""Streaming jobs over the topic log agree with the batch jobs computing the same thing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventflow.operators.sessions import sessions
from eventflow.plans import messages, offsets, streams


@pytest.fixture(scope="module")
def clicks(spark, tables_dir):
    return messages.project_payload(spark, tables_dir).cache()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_lands_every_decodable_message_once(spark, tables_dir, clicks):
    expected = rows(clicks)
    assert rows(streams.stream_ingest(spark, tables_dir)) == expected
    assert rows(streams.ingest_exactly_once(spark, tables_dir)) == expected


def test_late_side_output_matches_late_report(spark, tables_dir):
    late = messages.late_event_report(spark, tables_dir).select("partition", "offset", "id", "ts", "lateness_ms")
    assert rows(streams.stream_late_side_output(spark, tables_dir)) == rows(late)


def test_dedup_keeps_one_row_per_id(spark, tables_dir, clicks):
    got = streams.stream_dedup_by_id(spark, tables_dir).collect()
    ids = Counter(r["id"] for r in got)
    assert set(ids.values()) == {1}
    assert set(ids) == {r["id"] for r in clicks.select("id").collect()}
    assert Counter(tuple(r) for r in got) <= rows(clicks)


def test_user_state_matches_batch_totals(spark, tables_dir, clicks):
    batch = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("type") == "purchase", 1)).alias("purchases"),
        F.max("ts").alias("last_ts"),
    )
    assert rows(streams.stream_user_state(spark, tables_dir)) == rows(batch)


def test_stream_sessions_match_batch_sessions(spark, tables_dir, clicks):
    batch = sessions(clicks, purchase_type=None)
    assert rows(streams.stream_session_windows(spark, tables_dir)) == rows(batch)


def test_multi_topic_counts_match_decoded_topics(spark, tables_dir):
    got = {r["topic"]: r["rows"] for r in streams.multi_topic_ingest(spark, tables_dir).collect()}
    assert got["test"] == messages.project_payload(spark, tables_dir).count()
    assert got["orders"] == messages.avro_decode_nested(spark, tables_dir).count()
    assert got["profiles"] == messages.avro_decode_unions(spark, tables_dir).count()


def test_stream_offset_ranges_cover_the_topic(spark, tables_dir):
    got = {(r["topic"], r["partition"]): (r["from_offset"], r["until_offset"], r["messages"]) for r in streams.stream_offset_ranges(spark, tables_dir).collect()}
    batch = {(r["topic"], r["partition"]): (r["from_offset"], r["until_offset"], r["messages"]) for r in offsets.offset_ranges(spark, tables_dir).where("topic = 'test'").collect()}
    assert got == batch
