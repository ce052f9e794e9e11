"""Jobs over the topic log: decoding, checks on payloads and keys, dedup, routing, publishing.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Payloads are decoded
with the registered schema of the topic's subject (version 1). Stored copies of a message
(same topic, partition and offset) count once. Where a job's output is a decoded table, null
or undecodable payloads are left out; ``decode_quarantine`` shows what they were.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.avro_columns import DECODE_ERROR, NULL_VALUE, OK
from eventflow.operators.curated import CLEAN_COLUMNS, curate_events, landed_changes
from eventflow.operators.dedup import compact_by_key, late_arrivals, reconcile_ids
from eventflow.operators.history import validity_periods
from eventflow.operators.payloads import (
    decode_distinct,
    spread_for_python,
    decode_report,
    encode_rows,
    export_table,
    key_messages as shape_messages,
)
from eventflow.operators.sketches import quantiles_by
from eventflow.session import tasks_for, work_path
from eventflow.sources.generator import EVENT_TYPES, generate_event_stream, generate_events
from eventflow.sources.registry import schema_text
from eventflow.sources.tables import EVENT_COLUMNS, landed_events, read_table, schema_registry, table_path
from eventflow.sources.topics import distinct_messages, key_text, publish, read_published, read_topics
from eventflow.streaming.ingest import await_completion

CLICK_TOPIC = "test"
TOPICS = ("test", "orders", "profiles")


def topic_messages(spark: SparkSession, tables_dir: str, topics) -> DataFrame:
    """Distinct messages of ``topics`` from the tables folder's topic log."""
    return distinct_messages(read_topics(spark, table_path(tables_dir, "messages"), topics))


def topic_schema(spark: SparkSession, tables_dir: str, subject: str, version: int = 1) -> str:
    return schema_text(schema_registry(spark, tables_dir), subject, version)


def decoded_topic(
    spark: SparkSession, tables_dir: str, topic: str, keep: tuple[str, ...] = ("partition", "offset"), drop_copies: bool = True
) -> DataFrame:
    """Decodable messages of ``topic``: ``keep`` columns, then the record's fields.

    Stored copies count once unless ``drop_copies`` is false, for jobs that can drop them from fewer rows later.
    """
    msgs = read_topics(spark, table_path(tables_dir, "messages"), [topic])
    if not drop_copies:
        msgs = spread_for_python(msgs)
    if "key_text" in keep:
        msgs = msgs.withColumn("key_text", key_text("key"))
    return decode_distinct(msgs, topic_schema(spark, tables_dir, topic), keep=keep, drop_copies=drop_copies)


def lateness_ms() -> F.Column:
    """Broker time in epoch ms (rounded down) minus the event time."""
    return F.floor(F.unix_micros("msg_ts") / F.lit(1000)).cast("long") - F.col("ts")


# ---------------------------------------------------------------------------
# Decoding


def avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event messages as partition, offset, key text and the five typed event fields."""
    return decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("partition", "offset", "key_text"))


def project_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded click events with message metadata dropped: id, ts, user_id, url, type."""
    return decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=())


def avro_decode_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order payloads with enum, fixed, bytes, nested record, array of records and map fields."""
    return decoded_topic(spark, tables_dir, "orders")


def avro_decode_unions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile payloads whose union fields land as nullable, widened or member-struct columns."""
    return decoded_topic(spark, tables_dir, "profiles")


def orders_lines_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line: partition, offset, order_key, line_no (0-based), part, qty."""
    orders = decoded_topic(spark, tables_dir, "orders")
    return orders.select(
        "partition", "offset", F.col("key").alias("order_key"), F.posexplode("lines").alias("line_no", "line")
    ).select("partition", "offset", "order_key", F.col("line_no").cast("int"), "line.part", "line.qty")


# ---------------------------------------------------------------------------
# Checks on decoded click events


def key_id_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event messages whose key is missing or is not the decimal text of the payload id."""
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("partition", "offset", "key", "key_text"), drop_copies=False)
    expected = F.encode(F.col("id").cast("string"), "UTF-8")
    return decoded.where(F.col("key").isNull() | (F.col("key") != expected)).select(
        "partition", "offset", "key_text", "id"
    ).dropDuplicates(["partition", "offset"])


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events logged more than a minute after their event time."""
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("partition", "offset", "msg_ts"), drop_copies=False)
    late = decoded.select("partition", "offset", "id", "ts", "msg_ts", lateness_ms().alias("lateness_ms")).where(F.col("lateness_ms") > 60_000)
    return late.dropDuplicates(["partition", "offset"])


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of log lateness per URL, from mergeable summaries."""
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("msg_ts",))
    return quantiles_by(decoded.select("url", lateness_ms().alias("lateness_ms")), "url", "lateness_ms")


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event topic without producer retries: the first copy of each byte-equal message.

    Copies are messages with byte-equal key and value; the one with the smallest (partition,
    offset) is kept. The choice is a ``min`` per (key, value), combined map-side, so a message
    retried many times still sends one partial row per task. Stored copies fall together with it.
    """
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("partition", "offset", "key", "value"), drop_copies=False)
    first = decoded.groupBy("key", "value").agg(F.min(F.struct("partition", "offset", *EVENT_COLUMNS)).alias("_m"))
    return first.select("_m.partition", "_m.offset", *[F.col(f"_m.{c}") for c in EVENT_COLUMNS])


def payload_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event payloads that do not re-encode to the same bytes after decoding."""
    schema = topic_schema(spark, tables_dir, CLICK_TOPIC)
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("partition", "offset", "value"), drop_copies=False)
    again = decoded.select("partition", "offset", "value", encode_rows(decoded.select(*EVENT_COLUMNS), schema).alias("_again"))
    return again.where(F.col("value") != F.col("_again")).select(
        "partition", "offset", F.length("value").alias("value_len"), F.length("_again").alias("reencoded_len")
    ).dropDuplicates(["partition", "offset"])


def reconcile_landed_with_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: event ids on the click topic, ids landed, and ids missing on either side.

    An ingest that loses or invents events shows up as ids on one side only; days outside the
    topic's retention show landed ids only.
    """
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=())
    return reconcile_ids(decoded, landed_events(spark, tables_dir))


def landed_late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: how many landed events reached the log how late, for choosing watermarks.

    Arrival times come from the topic log and, for messages that it no longer holds, from the table
    that keeps their broker times. Repeated messages need no step of their own, as the first counts.
    """
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("msg_ts",), drop_copies=False)
    arrivals = read_table(spark, tables_dir, "message_arrivals").select("id", "msg_ts").unionByName(decoded.select("id", "msg_ts"))
    return late_arrivals(landed_events(spark, tables_dir).select(*EVENT_COLUMNS), arrivals)


# ---------------------------------------------------------------------------
# Decode outcomes per topic


def _reports(spark: SparkSession, tables_dir: str, keep) -> DataFrame:
    parts = []
    for topic in TOPICS:
        msgs = spread_for_python(read_topics(spark, table_path(tables_dir, "messages"), [topic]))
        report = decode_report(msgs, topic_schema(spark, tables_dir, topic), keep=("topic", "partition", "offset"))
        parts.append(report.drop("record", "error").dropDuplicates(["topic", "partition", "offset"]).select(*keep, "status", "trailing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, tombstones, failed, decoded and decoded-with-trailing-bytes counts."""
    reports = _reports(spark, tables_dir, keep=("topic",))
    return reports.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == NULL_VALUE, 1)).alias("tombstones"),
        F.count(F.when(F.col("status") == DECODE_ERROR, 1)).alias("failed"),
        F.count(F.when(F.col("status") == OK, 1)).alias("decoded"),
        F.count(F.when((F.col("status") == OK) & (F.col("trailing") > 0), 1)).alias("trailing"),
    )


def land_with_quarantine(
    spark: SparkSession, tables_dir: str, target: str, topics=TOPICS
) -> str:
    """Land each topic's decodable payloads under ``target/<topic>`` and the rest under ``target/quarantine``.

    Nothing fails on a bad payload: tombstones get reason ``null_value`` and undecodable
    payloads ``decode_error``. Each topic is decoded once; its report is kept on executors
    while both outputs are written. Returns the quarantine folder.
    """
    quarantine = f"{target}/quarantine"
    for topic in topics:
        msgs = spread_for_python(read_topics(spark, table_path(tables_dir, "messages"), [topic]))
        report = decode_report(msgs, topic_schema(spark, tables_dir, topic), keep=("topic", "partition", "offset", "key", "value"))
        report = report.dropDuplicates(["topic", "partition", "offset"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            report.where(F.col("status") == OK).select("record.*").write.mode("append").parquet(f"{target}/{topic}")
            report.where(F.col("status") != OK).select(
                "topic", "partition", "offset", "key", "value", F.col("status").alias("reason")
            ).write.mode("append").parquet(quarantine)
        finally:
            report.unpersist()
    return quarantine


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tombstones and undecodable payloads of every topic, set aside with a reason."""
    quarantine = land_with_quarantine(spark, tables_dir, work_path(spark, "quarantine"))
    return spark.read.parquet(quarantine).select("topic", "partition", "offset", "key", "value", "reason")


# ---------------------------------------------------------------------------
# The backlog and the landed table together


def _click_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded click messages with their place in the log; copies stay, as one version of an id survives."""
    return decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("msg_ts", "partition", "offset"), drop_copies=False)


def curated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean event table: landed events and the backlog, each valid event once and in canonical form.

    Invalid events are written, as received, to a table beside it.
    """
    landed = landed_events(spark, tables_dir).select(*EVENT_COLUMNS)
    events, _ = curate_events(landed, _click_versions(spark, tables_dir), work_path(spark, "curated"))
    return spark.read.parquet(events).select(*CLEAN_COLUMNS)


def landed_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the backlog changes in the landed table, written as a table of its own for downstream copies."""
    feed = work_path(spark, "change-feed")
    landed_changes(landed_events(spark, tables_dir), _click_versions(spark, tables_dir)).write.parquet(feed)
    return spark.read.parquet(feed)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiles of every user with the time in which each was valid."""
    decoded = decoded_topic(spark, tables_dir, "profiles", keep=("msg_ts", "partition", "offset"), drop_copies=False)
    versions = decoded.select("msg_ts", "partition", "offset", F.col("one").alias("user_id"), F.col("id").alias("profile_id"), "note", "n", "x", "either")
    return validity_periods(versions, "user_id", "msg_ts", ["partition", "offset"], ["profile_id", "note", "n", "x", "either"])


# ---------------------------------------------------------------------------
# Topics and encoding


def topic_read(spark: SparkSession, tables_dir: str, topics=("test", "orders", "test", "archive")) -> DataFrame:
    """Every stored message of the named topics, one row per (topic, partition, offset)."""
    return topic_messages(spark, tables_dir, topics)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiles topic published to ``profiles-copy`` and read back."""
    transport = work_path(spark, "transport")
    src = topic_messages(spark, tables_dir, ["profiles"]).select("key", "value", "msg_ts")
    publish(src, transport, topic="profiles-copy")
    return read_published(spark, transport, "profiles-copy").select("topic", "partition", "offset", "key", "value")


def topic_fanout_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-event messages routed to one topic per event type (others to ``test-other``)."""
    decoded = decoded_topic(spark, tables_dir, CLICK_TOPIC, keep=("key", "value", "msg_ts"))
    routed = decoded.select(
        F.when(F.col("type").isin(*EVENT_TYPES), F.col("type")).otherwise(F.lit("test-other")).alias("topic"),
        "key", "value", "msg_ts",
    )
    transport = work_path(spark, "fanout")
    publish(routed, transport)
    return read_topics(spark, transport, [*EVENT_TYPES, "test-other"]).select("topic", "key", "value")


def compact_topic_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic log compacted to the latest message per (topic, key), tombstoned keys removed."""
    compacted = compact_by_key(read_table(spark, tables_dir, "messages"))
    out = work_path(spark, "compacted")
    compacted.write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "key", "partition", "offset", "value", "msg_ts")


def avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event encoded under the click-event schema, columns bound by position."""
    events = spread_for_python(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))
    payload = encode_rows(events, topic_schema(spark, tables_dir, CLICK_TOPIC))
    return events.select("id", payload.alias("payload"))


def key_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events shaped into keyed click-event messages (topic, key, value)."""
    events = spread_for_python(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))
    return shape_messages(events, topic_schema(spark, tables_dir, CLICK_TOPIC), topic=CLICK_TOPIC)


def avro_export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table encoded under a schema derived from its own columns."""
    orders = spread_for_python(read_table(spark, tables_dir, "orders"))
    _, payload = export_table(orders, "orders")
    return orders.select("o_orderkey", payload.alias("payload"))


def generate_events_like_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many seeded click events as the landed table holds, spread over as many tasks as they need."""
    n = landed_events(spark, tables_dir).count()
    return generate_events(spark, n, partitions=tasks_for(spark, n))


def generate_event_stream_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bounded run of the endless generator stream, one micro-batch as large as the landed table.

    The stream comes from Spark's ``rate-micro-batch`` source; its rows land in a Parquet target
    through the file sink, which is read back.
    """
    n = landed_events(spark, tables_dir).count()
    work = work_path(spark, "generator-stream")
    stream = generate_event_stream(spark, rate=100, micro_batch_rows=max(n, 1))
    query = (
        stream.writeStream.format("parquet").option("path", f"{work}/events")
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    await_completion(query)
    return spark.read.parquet(f"{work}/events").select(*EVENT_COLUMNS)


def generate_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load generator: as many seeded click events as the landed table holds, published to ``test``."""
    n = landed_events(spark, tables_dir).count()
    events = generate_events(spark, n, partitions=tasks_for(spark, n))
    messages = shape_messages(events, topic_schema(spark, tables_dir, CLICK_TOPIC), topic=CLICK_TOPIC)
    transport = work_path(spark, "generated")
    publish(messages, transport)
    return read_published(spark, transport, CLICK_TOPIC).select("topic", "partition", "offset", "key", "value")


# ---------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables (registered as views under their names); the
# tests compare each job above with its statement.

TOPIC_READ_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, msg_ts
FROM messages
WHERE topic IN ('test', 'orders', 'archive')
"""

COMPACT_TOPIC_BY_KEY_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages WHERE key IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY msg_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM m
)
SELECT topic, key, "partition", "offset", value, msg_ts FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""
