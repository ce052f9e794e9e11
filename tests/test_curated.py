"""Clean events, change feeds, purchase paths and profile histories against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventflow.operators.curated import clean_values, landed_changes
from eventflow.operators.dedup import merge_versions
from eventflow.operators.history import validity_periods
from eventflow.operators.paths import path_counts, user_paths
from eventflow.plans import messages
from eventflow.sources.generator import URLS
from eventflow.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA, landed_events

HOUR = 3_600_000


def newest(spark, folder) -> dict[int, tuple]:
    """The event of each id's newest message."""
    best: dict[int, tuple] = {}
    for r in messages.decoded_topic(spark, folder, "test", keep=("msg_ts", "partition", "offset")).collect():
        best[r["id"]] = max(best.get(r["id"], ((),)), (tuple(r[:3]), tuple(r[3:])))
    return {i: event for i, (_, event) in best.items()}


def preferred(spark, folder) -> dict[int, tuple]:
    """Each id's landed row with the greatest time, then user, URL and type."""
    best: dict[int, tuple] = {}
    for r in landed_events(spark, folder).select(*EVENT_COLUMNS).collect():
        best[r["id"]] = max(best.get(r["id"], tuple(r)), tuple(r), key=lambda e: (e[1], *(x.encode() for x in e[2:])))
    return best


def test_curated_events_equal_brute_force(spark, odd_dir):
    expected = {}
    for i, ts, user, url, kind in (preferred(spark, odd_dir) | newest(spark, odd_dir)).values():
        user, url, kind = user.strip().lower().lstrip("0") or "0" * bool(user.strip()), url.strip(), kind.strip().lower()
        shop = next((s for s in URLS if url.lower().startswith(s) and url[len(s) : len(s) + 1] in ("", "/", "?", "#")), None)
        if shop and 0 < ts < 253_402_300_800_000 and re.fullmatch("[0-9a-f]{1,5}", user) and int(user, 16) < 1_000_000 and kind in ("visit", "click", "purchase"):
            expected[i] = (ts, user, shop, url[len(shop) :], kind)
    got = messages.curated_events(spark, odd_dir).withColumn("event_time", F.unix_millis("event_time")).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_clean_values_of_odd_spellings(spark):
    rows = [
        (1, 1, " 002A7F1 ", " HTTP://www.Cartly.example?q=\n ", "\tCLICK"),  # white space of any kind goes
        (2, 1, "000", "http://www.cartly.example", "visit"),
        (3, 1, "1", "http://www.cartly.example.org/", "visit"),
        (4, 1, "1", "http://www.cartly.example/", "clicK"),  # a Kelvin sign is no k
        (5, 0, "1", "http://www.cartly.example/", "click"),
        (6, 2**62, "f4240", "", ""),
        (7, 1, "", "http://www.cartly.example/", "click"),
    ]
    got = {r["id"]: r["clean"] for r in clean_values(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert tuple(got[1][2:]) == ("2a7f1", "http://www.cartly.example", "?q=", "click")
    assert got[2]["user_id"] == "0" and got[2]["page"] == ""
    assert [i for i, clean in got.items() if clean is None] == [3, 4, 5, 6, 7]


def test_change_feed_equals_brute_force_and_settles(spark, odd_dir):
    new, old = newest(spark, odd_dir), preferred(spark, odd_dir)
    expected = {i: ("update" if i in old else "insert", *e[1:], *old.get(i, (None,) * 5)[1:]) for i, e in new.items() if old.get(i) != e}
    feed = messages.landed_change_feed(spark, odd_dir)
    got = feed.collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected
    updates = messages.decoded_topic(spark, odd_dir, "test", keep=("msg_ts", "partition", "offset"))
    applied = merge_versions(landed_events(spark, odd_dir), updates).select(*EVENT_COLUMNS)
    assert landed_changes(applied, updates).isEmpty()


def test_paths_of_a_hot_user_equal_brute_force(spark):
    rng = random.Random(5)
    events = [
        (rng.randrange(40), rng.randrange(-3 * HOUR, 60 * HOUR) // 300_000 * 300_000, rng.choice(("hot",) * 9 + ("a", "b")), rng.choice("xyz"), rng.choice(("visit",) * 6 + ("click", "purchase")))
        for _ in range(1500)
    ]
    events += [(1, -(2**62), "a", "x", "purchase"), (2, 2**62, "a", "x", "purchase"), (3, 2**62 + 1, "a", "x", "visit")]
    expected: dict[str, list[str]] = defaultdict(list)
    last: dict[str, tuple[int, list[str]]] = {}
    for i, ts, user, url, kind in sorted(set(events), key=lambda e: (e[2], e[1], e[0], e[3], e[4])):
        before, path = last.get(user, (ts, []))
        path = path if ts - before <= HOUR // 2 else []
        path = path if path and path[-1] == url else [*path, url]
        if kind == "purchase":
            expected[" > ".join(path)].append(user)
            path = []
        last[user] = (ts, path)
    df = spark.createDataFrame(events + events[:200], EVENT_SCHEMA)
    got = {r["path"]: (r["purchases"], r["users"]) for r in path_counts(user_paths(df)).collect()}
    assert got == {path: (len(users), len(set(users))) for path, users in expected.items()}
    assert path_counts(user_paths(df.limit(0))).isEmpty()


def test_paths_do_not_depend_on_bucket_width(spark):
    rng = random.Random(7)
    events = [
        (n % 50, rng.randrange(-20, 200) * 600_000 + rng.choice((-1, 0, 1)), rng.choice("ab"), rng.choice("xyz"), rng.choice(("visit", "visit", "visit", "purchase")))
        for n in range(400)
    ]
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    per_day, *others = (Counter(tuple(r) for r in path_counts(user_paths(df, bucket_ms=width)).collect()) for width in (24 * HOUR, HOUR // 6, HOUR, 3 * HOUR))
    assert per_day and all(other == per_day for other in others)


def test_paths_of_events_with_nulls(spark):
    events = [
        (1, 0, None, "x", "visit"), (2, 1, None, "y", "purchase"), (3, 2, "a", None, "visit"), (4, 3, "a", "z", "purchase"),
        (5, None, "a", "x", "visit"), (6, None, "a", "y", "purchase"), (7, 4, "a", "x", None), (7, 4, "a", "x", None), (8, 5, "a", "y", "purchase"),
    ]
    got = Counter((r["user_id"], *r["urls"]) for r in user_paths(spark.createDataFrame(events, EVENT_SCHEMA)).collect())
    assert got == Counter([(None, "x", "y"), ("a", "x", "y"), ("a", "y"), ("a", None)])


def test_paths_read_and_order_events_once(spark, odd_dir):
    plan = path_counts(user_paths(landed_events(spark, odd_dir)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_validity_periods_equal_brute_force(spark):
    rng = random.Random(3)
    start = datetime(1969, 12, 30, tzinfo=timezone.utc)
    rows = [
        (rng.choice(("hot",) * 5 + ("a", "b")), start + timedelta(hours=rng.randrange(200)), n, rng.choice((None, 1)), rng.choice((float("nan"), 0.5)))
        for n in range(300)
    ]
    latest = {(user, at): (str(a), str(x)) for user, at, _, a, x in rows}
    expected, previous = Counter(), {}
    for (user, at), values in sorted(latest.items(), reverse=True):
        earlier = max((k for k in latest if k[0] == user and k[1] < at), default=None)
        if earlier is None or latest[earlier] != values:
            expected[(user, at, previous.get(user), *values)] += 1
            previous[user] = at
    df = spark.createDataFrame(rows, "user string, at timestamp, n long, a int, x double")
    periods = validity_periods(df.unionByName(df), "user", "at", ["n"], ["a", "x"])
    times = [F.unix_seconds(c).alias(c) for c in ("valid_from", "valid_to")]
    got = Counter((r[0], r[1], r[2], str(r[3]), str(r[4])) for r in periods.select("user", *times, "a", "x").collect())
    def seconds(at):
        return at and int(at.timestamp())

    assert got == Counter({(u, seconds(a), seconds(b), *v): n for (u, a, b, *v), n in expected.items()})


def test_profile_history_has_no_gaps(spark, tables_dir):
    history = messages.profile_history(spark, tables_dir)
    assert history.groupBy("user_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).where("open <> 1").isEmpty()
    assert history.where("valid_to <= valid_from").isEmpty()
    assert history.select("user_id", "valid_from").distinct().count() == history.count()
