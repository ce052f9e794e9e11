"""Sketches, PageRank, offset sweeps and range joins against exact or brute-force answers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventflow.operators.windows import utc_day
from eventflow.operators.graph import pagerank
from eventflow.operators.offsets import audit_offset_log, batch_message_counts, coverage_overlaps, range_join
from eventflow.operators.quality import chi_square_sf
from eventflow.operators.sketches import distinct_per_day, heavy_hitters, quantiles_by


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    users = ["hot"] * 4000 + ["warm"] * 700 + ["mild"] * 300 + [f"u{rng.randint(0, 5000)}" for _ in range(25000)]
    rng.shuffle(users)
    rows = [(i, 1_741_000_000_000 + rng.randint(0, 5) * 86_400_000 + i, u) for i, u in enumerate(users)]
    return rows, spark.createDataFrame(rows, "id long, ts long, user_id string").repartition(7)


def test_heavy_hitters_are_exact_for_every_key_above_the_share(skewed):
    rows, df = skewed
    counts = Counter(r[2] for r in rows)
    expected = {u: c for u, c in counts.items() if c >= 0.01 * len(rows)}
    got = {r["user_id"]: r["events_est"] for r in heavy_hitters(df, "user_id", share=0.01, capacity=200).collect()}
    assert got == expected


def test_distinct_per_day_within_two_percent(skewed):
    rows, df = skewed
    exact = defaultdict(set)
    for _, ts, u in rows:
        exact[ts // 86_400_000].add(u)
    for r in distinct_per_day(df).collect():
        true = len(exact[(r["day"].toordinal() - 719163)])
        assert abs(r["users_est"] - true) <= 0.02 * true


def test_quantiles_lie_within_rank_tolerance(spark):
    rng = random.Random(5)
    values = [rng.randint(-10_000, 10_000_000) for _ in range(20000)]
    df = spark.createDataFrame([("k", v) for v in values], "key string, v long")
    row = quantiles_by(df, "key", "v").first()
    ordered = sorted(values)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        rank = ordered.index(row[name])
        assert abs(rank - q * len(values)) <= 0.01 * len(values)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "c", 4), ("d", "a", 1)]
    nodes = ["a", "b", "c", "d", "e"]  # e has no edges at all, b and e are reached or jump
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        nr = np.zeros(n)
        for j in range(n):
            nr += (0.85 * m[:, j] / out[j] * r[j]) if out[j] else 0.85 * r[j] / n
        nr += 0.15 / n
        if np.abs(nr - r).sum() < 1e-12:
            r = nr
            break
        r = nr
    got = pagerank(
        spark.createDataFrame([(v,) for v in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight long"),
    ).collect()
    ranks = {row["node"]: row["rank"] for row in got}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert ranks[v] == pytest.approx(r[idx[v]], abs=1e-8)


def built_log():
    rng = random.Random(9)
    rows = []
    for cp in ("c1", "c2"):
        for p in range(3):
            at = 100 * p
            for b in range(12):
                step = rng.choice([0, 5, 17, 40])
                lo = at + rng.choice([0, 0, 0, -3, 4])  # overlaps and gaps, made up for the test
                rows.append((cp, b, "t", p, lo, lo + step, b))
                if rng.random() < 0.2:
                    rows.append((cp, b, "t", p, lo, lo + step, b + 100))  # a replayed batch
                at = lo + step
    return rows


LOG_SCHEMA = "checkpoint string, batch_id long, topic string, partition int, from_offset long, until_offset long, logged_at long"


def test_coverage_sweep_matches_offset_expansion(spark):
    rows = built_log()
    cover = Counter()
    for _, _, t, p, lo, hi, _ in rows:
        for o in range(lo, hi):
            cover[(t, p, o)] += 1
    expect = {}
    for (t, p, _), c in cover.items():
        e = expect.setdefault((t, p), [0, 0, 0])
        e[0] += c >= 2
        e[1] = max(e[1], c)
        e[2] += c - 1
    expect = {k: tuple(v) for k, v in expect.items() if v[0] > 0}
    got = {(r[0], r[1]): tuple(r[2:]) for r in coverage_overlaps(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == expect


def test_range_join_matches_nested_loops(spark):
    rows = built_log()
    points = [("t", p, o) for p in range(3) for o in range(-5, 400, 3)]
    expect = Counter()
    for t, p, o in points:
        for r in rows:
            if r[2] == t and r[3] == p and r[4] <= o < r[5]:
                expect[(r[0], r[1], p, o)] += 1
    ranges = spark.createDataFrame(rows, LOG_SCHEMA)
    pts = spark.createDataFrame(points, "topic string, partition int, offset long")
    got = Counter(
        (r["checkpoint"], r["batch_id"], r["partition"], r["offset"])
        for r in range_join(pts, ranges, ["topic", "partition"], bucket=16).collect()
    )
    assert got == expect


def test_batch_counts_and_audit_on_built_log(spark):
    rows = built_log()
    log = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("logged_at", spark_ts())
    msgs = spark.createDataFrame([("t", p, o) for p in range(3) for o in range(0, 500)], "topic string, partition int, offset long")
    counts = {(r[0], r[1]): r[2] for r in batch_message_counts(log, msgs).collect()}
    expect = defaultdict(set)
    for cp, b, _, p, lo, hi, _ in rows:
        for o in range(max(lo, 0), min(hi, 500)):
            expect[(cp, b)].add((p, o))
    assert counts == {k: len(v) for k, v in expect.items() if v}
    audit = audit_offset_log(log).collect()
    assert sum(r["batches"] for r in audit) == len({(r[0], r[1], r[3]) for r in rows})


def spark_ts():
    from pyspark.sql import functions as F

    return F.timestamp_seconds(F.col("logged_at"))


@pytest.mark.parametrize("x,dof,expected", [(0.0, 5, 1.0), (11.0705, 5, 0.05), (5.9915, 2, 0.05), (3.8415, 1, 0.05)])
def test_chi_square_tail(x, dof, expected):
    assert chi_square_sf(x, dof) == pytest.approx(expected, abs=1e-4)


def test_event_times_beyond_the_calendar_have_no_day(spark):
    times = [0, -1, 2**62, -(2**62), 253_402_300_799_999, 253_402_300_800_000]
    days = spark.createDataFrame([(t,) for t in times], "ts long").select(utc_day("ts").cast("string")).collect()
    assert [r[0] for r in days] == ["1970-01-01", "1969-12-31", None, None, "9999-12-31", None]
