"""Streams whose producers change their schema, and daily totals over history and stream."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventflow.functions.avro_columns import to_avro_payload
from eventflow.operators.payloads import DROP, decode_messages
from eventflow.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from eventflow.sources.topics import read_topics
from eventflow.streaming.ingest import await_completion
from eventflow.streaming.totals import daily_totals_stream, read_totals

OLD = {"type": "record", "name": "event", "fields": [{"name": n, "type": t} for n, t in (("id", "long"), ("ts", "long"), ("user_id", "string"), ("url", "string"), ("type", "string"))]}
NEW = OLD | {"fields": [*OLD["fields"], {"name": "referrer", "type": ["null", "string"], "default": None}]}
SWITCH = datetime(2025, 3, 2, tzinfo=timezone.utc)
DAY = 86_400_000


def topic(spark, events, schema: dict, day: int, offset: int = 0):
    """The events as messages of topic ``t`` that reached the log on a day of March 2025."""
    rows = spark.createDataFrame([(offset + n, tuple(e)) for n, e in enumerate(events)], "offset long, e struct<id:long,ts:long,user_id:string,url:string,type:string,referrer:string>")
    fields = F.struct(*[F.col(f"e.{f['name']}") for f in schema["fields"]])
    at = F.lit(datetime(2025, 3, day, tzinfo=timezone.utc))
    return rows.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.lit(None).cast("binary").alias("key"),
        to_avro_payload(fields, json.dumps(schema)).alias("value"), at.alias("msg_ts"),
    )


def test_messages_of_both_schemas_decode_together(spark):
    old = topic(spark, [(1, 2, "u", "x", "click", None)], OLD, 1)
    new = topic(spark, [(2, 3, "u", "y", "click", "y"), (3, 3, "v", "y", "visit", None)], NEW, 2, offset=1)
    both = old.unionByName(new)
    earlier = [(SWITCH, json.dumps(OLD))]
    got = decode_messages(both, json.dumps(NEW), earlier=earlier, keep=("offset",))
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, 1, 2, "u", "x", "click", None), (1, 2, 3, "u", "y", "click", "y"), (2, 3, 3, "v", "y", "visit", None)
    ]
    broken = both.withColumn("value", F.when(F.col("offset") > 0, F.col("value")))
    assert decode_messages(broken, json.dumps(NEW), earlier=earlier, on_error=DROP).count() == 2
    with pytest.raises(Exception, match="undecodable"):
        decode_messages(broken, json.dumps(NEW), earlier=earlier).collect()
    needed = NEW | {"fields": [*OLD["fields"], {"name": "referrer", "type": "string"}]}
    with pytest.raises(ValueError, match="referrer"):
        decode_messages(both, json.dumps(needed), earlier=earlier)


def test_totals_do_not_depend_on_batches_or_copies(spark, tmp_path):
    events = [(n % 70, (n % 7) * DAY + 5, f"u{n % 5}", "xy"[n % 2], "click", None) for n in range(150)]
    events += [(1, 2**62, "u", "x", "click", None), (1, 0, "u", "x", "click", None)]
    spark.createDataFrame([e[:5] for e in events[:60]], EVENT_SCHEMA).write.parquet(str(tmp_path / "history"))
    folder = str(tmp_path / "topic")

    def run() -> None:
        history = spark.readStream.schema(EVENT_SCHEMA).parquet(str(tmp_path / "history"))
        stream = read_topics(spark, folder, ["t"], stream=True, max_files_per_trigger=1)
        await_completion(
            daily_totals_stream(history, stream, json.dumps(OLD), str(tmp_path / "totals"), str(tmp_path / "checkpoint"), trigger={"availableNow": True})
        )

    topic(spark, events[50:], OLD, 1).repartition(3).write.parquet(folder)
    run()
    topic(spark, events[:80], OLD, 2, offset=1000).coalesce(1).write.mode("append").parquet(folder)  # all sent again
    run()
    expected: dict[tuple, set] = {}
    for e in set(events):
        day = datetime.fromtimestamp(e[1] / 1000, timezone.utc).date() if e[1] < 2**60 else None
        expected.setdefault((day, e[3], e[4]), set()).add(e)
    got = read_totals(spark, str(tmp_path / "totals")).collect()
    assert Counter(tuple(r) for r in got) == Counter((*k, len(v), len({e[2] for e in v})) for k, v in expected.items())
    assert EVENT_COLUMNS == [f["name"] for f in OLD["fields"]]
