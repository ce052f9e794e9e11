"""Sessions, transitions, funnels and day windows against brute-force Python on built rows.

The rows include a hot user spanning many time buckets, gaps of exactly the session gap and
one millisecond more, events on bucket boundaries, equal timestamps and odd spellings.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from eventflow.operators.funnel import funnel
from eventflow.operators.sessions import sessions, transitions
from eventflow.operators.windows import sliding_counts

GAP = 1_800_000
HOUR = 3_600_000


def built_events():
    rng = random.Random(7)
    rows = []
    t = 1_741_000_000_000 - (1_741_000_000_000 % HOUR)
    # a hot user: steady traffic over many hours, with exact-gap and gap+1 steps
    clock = t
    for i in range(3000):
        step = rng.choice([1, 1000, GAP, GAP + 1, 60_000, 0, HOUR])
        clock += step
        rows.append((i, clock, "2a7f1", rng.choice(["u1", "u2", "u3"]), rng.choice(["visit", "click", "purchase"])))
    # events on and around bucket boundaries
    for k in range(1, 6):
        b = t + k * HOUR
        for j, off in enumerate([-GAP, -1, 0, 1, GAP, GAP + 1]):
            rows.append((10_000 + k * 10 + j, b + off, "b0b00", "u1", "click"))
    # many small users, odd spellings included
    for i in range(2000):
        user = rng.choice(["a", "A", " a", "b", "c", "d", "e"]) + str(rng.randint(0, 40))
        rows.append((20_000 + i, t + rng.randint(0, 10 * HOUR), user, rng.choice(["u1", "u2", " u1"]), rng.choice(["visit", "click", "purchase", "Click"])))
    return rows


def brute_sessions(rows):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[2]].append(r)
    out = Counter()
    for user, evs in by_user.items():
        evs.sort(key=lambda r: r[1])
        start = prev = None
        n = buys = 0
        for r in evs:
            if prev is not None and r[1] - prev > GAP:
                out[(user, start, prev, n, buys)] += 1
                start, n, buys = None, 0, 0
            if start is None:
                start = r[1]
            n += 1
            buys += r[4] == "purchase"
            prev = r[1]
        out[(user, start, prev, n, buys)] += 1
    return out


def brute_transitions(rows):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[2]].append(r)
    out = Counter()
    for evs in by_user.values():
        evs.sort(key=lambda r: (r[1], r[0], r[3], r[4]))
        for a, b in zip(evs, evs[1:]):
            out[(a[3], b[3])] += 1
    return out


@pytest.fixture(scope="module")
def events(spark):
    rows = built_events()
    return rows, spark.createDataFrame(rows, "id long, ts long, user_id string, url string, type string").repartition(5)


@pytest.mark.parametrize("bucket_ms", [GAP, HOUR, 24 * HOUR])
def test_sessions_match_brute_force(events, bucket_ms):
    rows, df = events
    got = Counter(tuple(r) for r in sessions(df, bucket_ms=bucket_ms).collect())
    assert got == brute_sessions(rows)


def test_sessions_reject_buckets_narrower_than_the_gap(events):
    with pytest.raises(ValueError):
        sessions(events[1], bucket_ms=GAP - 1)


@pytest.mark.parametrize("bucket_ms", [60_000, HOUR])
def test_transitions_match_brute_force(events, bucket_ms):
    rows, df = events
    got = Counter({(r[0], r[1]): r[2] for r in transitions(df, bucket_ms=bucket_ms).collect()})
    assert got == brute_transitions(rows)


def test_funnel_matches_brute_force(events):
    rows, df = events
    per = defaultdict(list)
    for r in rows:
        per[(r[2], r[3])].append(r)
    expect = defaultdict(lambda: [0, 0, 0])
    for (user, url), evs in per.items():
        visits = [r[1] for r in evs if r[4] == "visit"]
        if not visits:
            continue
        v = min(visits)
        expect[url][0] += 1
        clicks = [r[1] for r in evs if r[4] == "click" and r[1] >= v]
        if clicks:
            expect[url][1] += 1
            c = min(clicks)
            if any(r[4] == "purchase" and r[1] >= c for r in evs):
                expect[url][2] += 1
    got = {r["url"]: [r["visitors"], r["clickers"], r["buyers"]] for r in funnel(df).collect()}
    assert got == dict(expect)


def test_sliding_counts_cover_each_event_ten_times(events):
    rows, df = events
    total = sum(r["events"] for r in sliding_counts(df).collect())
    assert total == 10 * len(rows)


def test_reconcile_ids_matches_brute_force(spark):
    from eventflow.operators.dedup import reconcile_ids

    day = 86_400_000
    topic = [(1, 5 * day + 3), (1, 4 * day), (2, 5 * day), (3, 6 * day)]
    landed = [(2, 3 * day), (4, 6 * day), (4, 6 * day + 1), (5, 7 * day)]
    t = spark.createDataFrame(topic, "id long, ts long")
    l_df = spark.createDataFrame(landed, "id long, ts long")
    got = {(r["day"].toordinal() - 719163,) + tuple(r)[1:] for r in reconcile_ids(t, l_df).collect()}
    tmin, lmin = {}, {}
    for i, ts in topic:
        tmin[i] = min(tmin.get(i, ts), ts)
    for i, ts in landed:
        lmin[i] = min(lmin.get(i, ts), ts)
    expect = defaultdict(lambda: [0, 0, 0, 0])
    for i in set(tmin) | set(lmin):
        d = min(x for x in (tmin.get(i), lmin.get(i)) if x is not None) // day
        e = expect[d]
        e[0] += i in tmin
        e[1] += i in lmin
        e[2] += i not in lmin
        e[3] += i not in tmin
    assert got == {(d, *v) for d, v in expect.items()}


def test_event_times_beyond_the_calendar_fail_no_job(spark):
    from eventflow.operators.windows import hourly_cube, sliding_counts, tumbling_counts
    from eventflow.sources.tables import EVENT_SCHEMA

    wild = [2**62, 2**62 + 5, -(2**61), 1000]
    events = spark.createDataFrame([(i, ts, "u", "x", "click") for i, ts in enumerate(wild)], EVENT_SCHEMA)
    found = {(r["session_start"], r["session_end"], r["events"]) for r in sessions(events).collect()}
    assert found == {(2**62, 2**62 + 5, 2), (-(2**61), -(2**61), 1), (1000, 1000, 1)}
    assert {r["window_start"] is None: r["events"] for r in tumbling_counts(events).collect()} == {True: 3, False: 1}
    for job in (sliding_counts, hourly_cube):
        assert job(events).count() > 0
