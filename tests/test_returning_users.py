"""Attribution, retention, arrival times and erasure on small made-up events."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventflow.operators.asof import last_clicks
from eventflow.operators.retention import weekly_retention
from eventflow.operators.rewrite import erase_user
from eventflow.plans import messages
from eventflow.sources.catalog import register_table, table_location
from eventflow.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA, landed_events, read_table

HOUR = 3_600_000


def test_attribution_of_a_hot_user_equals_brute_force(spark):
    rng = random.Random(2)
    events = [
        (rng.randrange(50), rng.randrange(-2 * HOUR, 90 * HOUR) // 500_000 * 500_000, rng.choice(("hot",) * 9 + ("a", "b")), rng.choice("xyz"), rng.choice(("visit", "click", "purchase")))
        for _ in range(1500)
    ] + [(1, 2**62, "a", "x", "purchase"), (2, 5, "alone", "x", "purchase")]
    clicks: dict[str, list] = {}
    for i, ts, user, url, _ in {e for e in events if e[4] == "click"}:
        clicks.setdefault(user, []).append((ts, i, url))
    expected = Counter()
    for i, ts, user, url, _ in {e for e in events if e[4] == "purchase"}:
        best = max((c for c in clicks.get(user, []) if c[0] <= ts), default=(None, None, None))
        expected[(i, ts, user, url, best[1], best[0], best[2])] += 1
    df = spark.createDataFrame(events + events[:100], EVENT_SCHEMA)
    assert Counter(tuple(r) for r in last_clicks(df).collect()) == expected
    assert last_clicks(df.limit(0)).count() == 0


def test_retention_laws(spark, tables_dir):
    events = landed_events(spark, tables_dir)
    rows = weekly_retention(events.unionByName(spark.createDataFrame([(1, 2**62, "z", "", ""), (1, 0, "z", "", "")], EVENT_SCHEMA)))
    first = rows.where("weeks_later = 0")
    assert first.where("share <> 1").isEmpty()
    assert first.agg(F.sum("users")).first()[0] == events.where("ts > 0").select("user_id").distinct().count()


def test_late_arrivals_equal_brute_force(spark, odd_dir):
    first: dict[int, int] = {}
    decoded = messages.decoded_topic(spark, odd_dir, "test", keep=("msg_ts",)).select("id", "msg_ts")
    for r in read_table(spark, odd_dir, "message_arrivals").unionByName(decoded).select("id", F.unix_millis("msg_ts").alias("at")).collect():
        first[r["id"]] = min(r["at"], first.get(r["id"], r["at"]))
    expected = Counter()
    for r in landed_events(spark, odd_dir).select(*EVENT_COLUMNS).distinct().collect():
        late = first[r["id"]] - r["ts"] if r["id"] in first else None
        expected["unknown" if late is None else "early" if late < 0 else next((n for n, m in (("minute", 60_000), ("hour", HOUR), ("day", 24 * HOUR)) if late <= m), "later")] += 1
    got = messages.landed_late_arrival_profile(spark, odd_dir).groupBy("bucket").agg(F.sum("events")).collect()
    assert dict(map(tuple, got)) == expected


def test_erasing_a_user_once_is_enough(spark, tmp_path):
    users = ["2a7f1", " 02A7F1 ", "2a7f1 ", "12a7f1", "2a7f10", "", "0", None]
    rows = [(i, i, u, "x", "click") for i, u in enumerate(users)]
    spark.createDataFrame(rows + rows[3:], EVENT_SCHEMA).write.parquet(str(tmp_path / "v0"))
    register_table(spark, "erasure_test", str(tmp_path / "v0"))
    try:
        assert erase_user(spark, "erasure_test", str(tmp_path), "2a7f1")
        kept = table_location(spark, "erasure_test")
        assert sorted(r["id"] for r in spark.table("erasure_test").collect()) == sorted([*range(3, 8)] * 2)
        assert not erase_user(spark, "erasure_test", str(tmp_path), "2a7f1") and table_location(spark, "erasure_test") == kept
    finally:
        spark.sql("DROP TABLE erasure_test")
