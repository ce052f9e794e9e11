"""Jobs deal larger tables out to more tasks, so the memory of one task stays the same."""

from __future__ import annotations

import tempfile

import pytest

from eventflow import session
from eventflow.plans import landed, messages
from tests.conftest import spark_rows
from tests.test_avro_codec import EVENT

MINUTE = 60_000


@pytest.fixture
def tables(spark):
    root = tempfile.mkdtemp(prefix="tasks-test-")
    rows = [(i, i * 7 * MINUTE, f"u{i % 3}", f"p{i % 4}", "purchase" if i % 5 == 0 else "click") for i in range(300)]
    rows += rows[:20]  # rows that landed twice, made up for the test
    spark.createDataFrame(rows, "id long, ts long, user_id string, url string, type string").write.parquet(f"{root}/landed_events.parquet")
    return root


@pytest.mark.parametrize("job", [landed.user_sessions, landed.purchase_paths])
def test_more_events_are_ordered_by_more_tasks(spark, tables, job, monkeypatch):
    few = spark_rows(job(spark, tables))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    result = job(spark, tables)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 64), REPARTITION_BY_NUM") >= 2
    assert spark_rows(result) == few


def test_more_generated_events_are_published_by_more_tasks(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(messages, "topic_schema", lambda *_: EVENT)
    assert messages.generate_events_like_landed(spark, tables).rdd.getNumPartitions() == 64
    published = messages.generate_and_publish(spark, tables)
    assert published.count() == published.select("partition", "offset").distinct().count() == 320
    assert len(published.inputFiles()) > 8
