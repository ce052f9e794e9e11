"""In-place table rewrites, appends and backfills on tables the tests build themselves."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile
import uuid
from collections import Counter

from pyspark.sql import functions as F

from eventflow.operators.dedup import merge_versions
from eventflow.operators.rewrite import append_parquet, compact_table, dedup_table, upsert_table
from eventflow.plans.offsets import backfill
from eventflow.sources.catalog import register_table, table_location
from eventflow.sources.tables import EVENT_COLUMNS
from tests.test_avro_codec import EVENT
from tests.test_streaming_ingest import message, put_file

SCHEMA = "id long, ts long, user_id string, url string, type string"


def rows_with_replays():
    rng = random.Random(1)
    rows = [(rng.randint(0, 300), rng.randint(0, 10**12), rng.choice(["a", "b", " a"]), "u", rng.choice(["visit", "click"])) for _ in range(2000)]
    return rows + rows[:150]  # a replayed block, made up for the test


def staged_table(spark, rows, files):
    root = tempfile.mkdtemp(prefix="table-test-")
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.parquet(f"{root}/v0")
    name = f"t_{uuid.uuid4().hex[:8]}"
    register_table(spark, name, f"{root}/v0")
    return name, root


def parquet_files(location):
    return glob.glob(os.path.join(location, "*.parquet"))


def test_compaction_writes_fewer_files_and_keeps_every_row(spark):
    rows = rows_with_replays()
    table, root = staged_table(spark, rows, 40)
    before = len(parquet_files(table_location(spark, table)))
    compact_table(spark, table, root)
    assert len(parquet_files(table_location(spark, table))) < before
    assert Counter(tuple(r) for r in spark.table(table).collect()) == Counter(rows)


def test_dedup_in_place(spark):
    rows = rows_with_replays()
    table, root = staged_table(spark, rows, 3)
    old = table_location(spark, table)
    dedup_table(spark, table, root)
    assert table_location(spark, table) != old
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(set(rows))
    assert Counter(tuple(r) for r in spark.read.parquet(old).collect()) == Counter(rows)


def brute_merge(landed, updates):
    out = {}
    for r in landed:
        key = (r[1], r[2], r[3], r[4])
        if r[0] not in out or key > out[r[0]][1]:
            out[r[0]] = (r, key)
    best = {}
    for u in updates:
        rank = (u["msg_ts"], u["partition"], u["offset"])
        if u["id"] not in best or rank > best[u["id"]][1]:
            best[u["id"]] = (tuple(u[c] for c in EVENT_COLUMNS), rank)
    merged = {i: v[0] for i, v in out.items()}
    merged.update({i: v[0] for i, v in best.items()})
    return sorted(merged.values())


def test_upsert_matches_brute_force_in_one_go_and_in_batches(spark):
    rng = random.Random(2)
    landed = rows_with_replays()
    base = dt.datetime(2025, 3, 1)
    updates = [
        {"id": rng.randint(0, 600), "ts": rng.randint(0, 10**12), "user_id": "n", "url": "v", "type": "click",
         "msg_ts": base + dt.timedelta(seconds=rng.randint(0, 50)), "partition": rng.randint(0, 2), "offset": k}
        for k in range(400)
    ]
    expect = brute_merge(landed, updates)
    upd_schema = "id long, ts long, user_id string, url string, type string, msg_ts timestamp, partition int, offset long"
    table, root = staged_table(spark, landed, 2)
    upsert_table(spark, table, root, spark.createDataFrame(updates, upd_schema))
    assert sorted(tuple(r) for r in spark.table(table).select(*EVENT_COLUMNS).collect()) == expect
    current = spark.createDataFrame(landed, SCHEMA)
    for chunk in (updates[300:], updates[:100], updates[100:300], updates[:100]):
        current = merge_versions(current, spark.createDataFrame(chunk, upd_schema))
    assert sorted(tuple(r) for r in current.select(*EVENT_COLUMNS).collect()) == expect


def test_append_keeps_existing_rows_and_skips_empty_batches(spark):
    target = tempfile.mkdtemp(prefix="append-test-") + "/t"
    rows = rows_with_replays()
    append_parquet(spark.createDataFrame(rows, SCHEMA), target)
    files = len(parquet_files(target))
    assert not append_parquet(spark.createDataFrame([], SCHEMA), target)
    assert len(parquet_files(target)) == files
    append_parquet(spark.createDataFrame(rows[:10], SCHEMA), target)
    assert Counter(tuple(r) for r in spark.read.parquet(target).collect()) == Counter(rows + rows[:10])


def test_backfill_twice_leaves_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="backfill-test-")
    transport = f"{root}/topic"
    os.makedirs(transport)
    put_file(transport, "f0.parquet", [message(i, partition=i % 2) for i in range(40)] + [message(5, partition=1)])
    ranges = {0: (4, 20), 1: (5, 31)}
    for _ in range(2):
        backfill(spark, transport, "test", ranges, EVENT, f"{root}/target")
    got = spark.read.parquet(f"{root}/target").select("partition", "offset").collect()
    expect = sorted((i % 2, i) for i in range(40) if ranges[i % 2][0] <= i < ranges[i % 2][1])
    assert sorted((r[0], r[1]) for r in got) == expect
    assert spark.read.parquet(f"{root}/target").where(F.col("offset") == 5).count() == 1


def test_backfill_writes_many_ranges_in_one_job(spark):
    root = tempfile.mkdtemp(prefix="backfill-test-")
    transport = f"{root}/topic"
    os.makedirs(transport)
    put_file(transport, "f0.parquet", [message(i, partition=i % 60) for i in range(600)])
    ranges = {p: (p + 60, p + 240) for p in range(50)} | {70: (0, 9)}
    counted = []
    for turn in range(2):
        group = f"backfill-{uuid.uuid4().hex[:8]}"
        spark.sparkContext.setJobGroup(group, "backfill")
        backfill(spark, transport, "test", ranges, EVENT, f"{root}/target")
        counted.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/target").select("partition", "offset").collect())
    assert got == sorted((i % 60, i) for i in range(600) if i % 60 < 50 and i % 60 + 60 <= i < i % 60 + 240)
    assert max(counted) < 15
    backfill(spark, transport, "test", {0: (1, 3)}, EVENT, f"{root}/none")  # a range without messages
    assert spark.read.parquet(f"{root}/none").count() == 0
