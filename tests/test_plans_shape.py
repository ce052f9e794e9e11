"""Physical plans: filters reach the Parquet scan, only needed columns are read, decoding runs once."""

from __future__ import annotations

import os

from eventflow.operators.rewrite import range_filter
from eventflow.plans import landed, messages, offsets
from eventflow.sources.topics import read_topics


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_slice_pushes_bounds_into_the_scan(spark, tables_dir):
    text = plan_text(landed.landed_time_slice(spark, tables_dir))
    assert "GreaterThanOrEqual(ts,1741564800000)" in text and "LessThan(ts,1741651200000)" in text


def test_topic_read_pushes_topic_filter_and_prunes_columns(spark, tables_dir):
    df = read_topics(spark, os.path.join(tables_dir, "messages.parquet"), ["orders"]).select("partition", "offset")
    text = plan_text(df)
    assert "EqualTo(topic,orders)" in text or "In(topic, [orders])" in text
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in text


def test_offset_ranges_reach_the_scan(spark, tables_dir):
    df = read_topics(spark, os.path.join(tables_dir, "messages.parquet"), ["test"]).where(range_filter({0: (10, 20), 3: (5, 9)}))
    text = plan_text(df)
    pushed = text[text.index("PushedFilters") :]
    assert "Or(And(And(EqualTo(partition,0),GreaterThanOrEqual(offset" in pushed


def test_payloads_are_decoded_once_per_row(spark, tables_dir):
    for df in (messages.avro_decode(spark, tables_dir), messages.late_event_report(spark, tables_dir)):
        assert plan_text(df).count("ArrowEvalPython") == 1


def test_landed_scans_read_only_needed_columns(spark, tables_dir):
    text = plan_text(landed.approx_distinct_users(spark, tables_dir))
    assert "ReadSchema: struct<ts:bigint,user_id:string>" in text


def test_resumed_messages_are_not_shuffled_to_meet_their_positions(spark, tables_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the offset log were long
    try:
        text = plan_text(offsets.checkpoint_resume(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin") == 2 and "LeftOuter, BuildRight" in text
    assert not any("SortMergeJoin" in line and "LeftOuter" in line for line in text.splitlines())
