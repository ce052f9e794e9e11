"""Approximate jobs on the test tables, within their stated tolerances of exact answers."""

from __future__ import annotations

import datetime as dt

from eventflow.plans import landed, messages


def test_heavy_hitters_are_exact_on_landed_events(spark, tables_dir, duck):
    total = duck.execute("SELECT count(*) FROM landed_events").fetchone()[0]
    exact = dict(duck.execute(f"SELECT user_id, count(*) FROM landed_events GROUP BY 1 HAVING count(*) >= {total} * 0.01").fetchall())
    got = {r["user_id"]: r["events_est"] for r in landed.approx_heavy_hitters(spark, tables_dir).collect()}
    assert got == exact


def test_distinct_users_within_two_percent(spark, tables_dir, duck):
    exact = dict(duck.execute(
        "SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER), count(DISTINCT user_id) FROM landed_events GROUP BY 1"
    ).fetchall())
    got = {r["day"]: r["users_est"] for r in landed.approx_distinct_users(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, true in exact.items():
        assert abs(got[day] - true) <= 0.02 * true, day


def test_lateness_quantiles_within_rank_tolerance(spark, tables_dir):
    decoded = messages.decoded_topic(spark, tables_dir, "test", keep=("msg_ts",)).collect()
    per_url = {}
    for r in decoded:
        ms = (r["msg_ts"].replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        per_url.setdefault(r["url"], []).append(ms - r["ts"])
    for row in messages.approx_lateness_quantiles(spark, tables_dir).collect():
        values = sorted(per_url[row["url"]])
        assert row["messages"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in values
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, (row["url"], name)
