"""The ingest job under restarts, crashes, empty input, retries and corrupt payloads.

Each test builds its own message files (made-up click events encoded with the event schema)
in a fresh folder and streams them one file per batch.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventflow.functions.avro_codec import compile_writer
from eventflow.functions.avro_schema import parse_schema
from eventflow.operators.payloads import decode_distinct
from eventflow.sources.tables import EVENT_SCHEMA
from eventflow.sources.topics import read_topics
from eventflow.streaming.ingest import await_completion, ingest_batch_function, ingest_stream, read_landed
from tests.test_avro_codec import EVENT

WRITE = compile_writer(parse_schema(EVENT))
ARROW_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("msg_ts", pa.timestamp("us", tz="UTC")),
    ]
)


def event(i: int):
    return (1000 + i, 1_741_000_000_000 + i * 1000, f"{i % 7:x}", "http://www.cartly.example", "visit")


def message(i: int, partition: int = 0, value: bytes | None = None):
    ev = event(i)
    return {
        "topic": "test",
        "partition": partition,
        "offset": i,
        "key": str(ev[0]).encode(),
        "value": WRITE(ev) if value is None else value,
        "msg_ts": dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i),
    }


def put_file(folder: str, name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)


class Run:
    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="ingest-test-")
        self.transport = os.path.join(self.root, "topic")
        os.makedirs(self.transport)
        self.target = os.path.join(self.root, "target")
        self.checkpoint = os.path.join(self.root, "checkpoint")
        self.offsets = os.path.join(self.root, "offsets")

    def stream(self):
        return read_topics(self.spark, self.transport, ["test"], stream=True, max_files_per_trigger=1)

    def ingest(self, **kwargs):
        query = ingest_stream(
            self.stream(), EVENT, self.target, self.checkpoint, trigger={"availableNow": True}, offsets_log=self.offsets, **kwargs
        )
        await_completion(query, 300)

    def landed(self):
        return sorted(tuple(r) for r in read_landed(self.spark, self.target, EVENT_SCHEMA).collect())

    def data_files(self):
        out = []
        for base, _, files in os.walk(self.target):
            out += [os.path.join(base, f) for f in files if f.endswith(".parquet") and "/_" not in base]
        return out


def test_backlog_restart_and_new_input(spark):
    run = Run(spark)
    for n in range(3):
        put_file(run.transport, f"f{n}.parquet", [message(i) for i in range(n * 10, n * 10 + 10)])
    run.ingest()
    assert run.landed() == sorted(event(i) for i in range(30))
    files = run.data_files()
    run.ingest()
    assert run.data_files() == files
    put_file(run.transport, "f3.parquet", [message(i) for i in range(30, 35)])
    run.ingest()
    assert run.landed() == sorted(event(i) for i in range(35))
    ranges = spark.read.parquet(run.offsets).orderBy("batch_id").collect()
    assert [(r.from_offset, r.until_offset) for r in ranges] == [(0, 10), (10, 20), (20, 30), (30, 35)]


def test_empty_batch_writes_no_file(spark):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(0)])
    put_file(run.transport, "f1.parquet", [])
    put_file(run.transport, "f2.parquet", [message(1)])
    run.ingest()
    assert run.landed() == [event(0), event(1)]
    files = run.data_files()
    assert all(pq.read_metadata(f).num_rows > 0 for f in files)
    write_jobs = {os.path.basename(f).split("-", 2)[2].rsplit("-", 1)[0] for f in files}
    assert len(write_jobs) == 2


def test_retries_and_late_events_land_unchanged(spark):
    run = Run(spark)
    retry = dict(message(3), offset=50)
    late = message(4, value=WRITE((77, 0, "a", "u", "visit")))
    put_file(run.transport, "f0.parquet", [message(3), retry, late, message(3)])
    run.ingest()
    assert run.landed() == sorted([event(3), event(3), (77, 0, "a", "u", "visit")])


def test_corrupt_payload_fails_without_commit(spark):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(0)])
    put_file(run.transport, "f1.parquet", [message(1, value=b"\x00\x00\x01")])  # made-up damaged payload
    with pytest.raises(RuntimeError, match="negative length"):
        run.ingest()
    assert run.landed() == [event(0)]
    commits = os.listdir(os.path.join(run.checkpoint, "commits"))
    assert sorted(c for c in commits if not c.startswith(".")) == ["0"]


@pytest.mark.parametrize("exactly_once,expected_copies", [(False, 2), (True, 1)])
def test_crash_after_write_before_commit(spark, exactly_once, expected_copies):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(i) for i in range(5)])
    land = ingest_batch_function(EVENT, run.target, exactly_once=exactly_once)

    def crash_after_write(batch, batch_id):
        land(batch, batch_id)
        raise RuntimeError("made-up crash after the write")

    query = (
        run.stream().writeStream.foreachBatch(crash_after_write).option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True).start()
    )
    with pytest.raises(RuntimeError):
        await_completion(query, 300)
    run.ingest(exactly_once=exactly_once)
    landed = run.landed()
    assert sorted(set(landed)) == sorted(event(i) for i in range(5))
    assert all(landed.count(e) == expected_copies for e in set(landed))


def test_ingest_without_copy_removal_keeps_every_stored_row(spark):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(0), message(1), message(1)])
    run.ingest(drop_stored_copies=False)
    assert run.landed() == [event(0), event(1), event(1)]


def test_second_run_with_a_new_checkpoint_lands_its_own_batches(spark):
    """Batch numbers start again from 0; the second run's rows must not count as already written."""
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(i) for i in range(3)])
    run.ingest(exactly_once=True)
    run.checkpoint += "-new"
    run.ingest(exactly_once=True)
    assert run.landed() == sorted([event(i) for i in range(3)] * 2)


def test_second_run_with_a_new_checkpoint_logs_its_own_offsets(spark):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(i) for i in range(3)])
    run.ingest()
    put_file(run.transport, "f1.parquet", [message(i) for i in range(3, 5)])
    run.checkpoint += "-new"
    run.ingest()
    ranges = spark.read.parquet(run.offsets).select("query", "batch_id", "from_offset", "until_offset").collect()
    assert sorted(r[1:] for r in ranges) == [(0, 0, 3), (0, 0, 3), (1, 3, 5)]
    assert len({r["query"] for r in ranges}) == 2


@pytest.mark.parametrize("exactly_once", [False, True])
def test_an_offset_stored_in_two_files_lands_once(spark, exactly_once):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(0), message(1)])
    put_file(run.transport, "f1.parquet", [message(1), message(2)])
    run.ingest(exactly_once=exactly_once)
    assert run.landed() == [event(i) for i in range(3)]


def test_batch_without_stored_copies_is_decoded_without_a_shuffle(spark):
    run = Run(spark)
    put_file(run.transport, "f0.parquet", [message(i) for i in range(3)])
    rows = decode_distinct(read_topics(spark, run.transport, ["test"]), EVENT, drop_copies=False)
    assert rows.count() == 3
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
