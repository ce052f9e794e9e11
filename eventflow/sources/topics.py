"""Topics as message tables: read a set of topics, publish keyed messages, assign offsets.

A message table has Kafka's record columns (``topic, partition, offset, key, value, msg_ts``).
Stored as Parquet it is the transport when no broker is reachable: publishing appends to a
folder partitioned by ``topic`` and reading filters on ``topic``, so a topic read prunes to
its own folders. With a broker, ``read_topics(..., kafka_servers=...)`` and
``publish(..., kafka_servers=...)`` use Spark's Kafka source and sink instead (the
``spark-sql-kafka`` package must be on the classpath).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import is_file, path_exists, tasks_for
from eventflow.sources.tables import MESSAGE_COLUMNS, MESSAGE_KEY, MESSAGE_SCHEMA

#: Messages numbered together: small beside a task's share, so that tasks get about equal ones.
ROWS_PER_BUCKET = 10_000


def _topic_list(topics: Iterable[str]) -> list[str]:
    seen: list[str] = []
    for t in topics:
        if t not in seen:
            seen.append(t)
    return seen


def read_topics(
    spark: SparkSession,
    transport: str,
    topics: Iterable[str],
    *,
    stream: bool = False,
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """All messages of ``topics`` (names matched exactly, repeats ignored) from the earliest offset.

    ``transport`` is a message-table path (a Parquet file or folder). With ``stream=True`` the
    result is a streaming DataFrame whose progress a checkpoint records.
    """
    names = _topic_list(topics)
    if kafka_servers:
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        reader = reader.option("subscribe", ",".join(names)).option("startingOffsets", "earliest")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(
            "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("msg_ts")
        )
    if stream:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        for k, v in options.items():
            reader = reader.option(k, v)
        df = reader.parquet(stream_path(spark, transport))
    else:
        df = spark.read.schema(MESSAGE_SCHEMA).parquet(transport)
    return df.where(F.col("topic").isin(names)).select(*MESSAGE_COLUMNS)


def kafka_available(spark: SparkSession) -> bool:
    """Whether Spark's Kafka source and sink are on the classpath (the ``spark-sql-kafka`` package)."""
    try:
        jvm = spark.sparkContext._jvm
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            "kafka", spark._jsparkSession.sessionState().conf()
        )
        return True
    except Exception:
        return False


def stream_path(spark: SparkSession, transport: str) -> str:
    """The file stream source needs a folder; a single-file table is named by a glob matching only it."""
    path = transport.rstrip("/")
    if not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): stored copies of a message collapse to one."""
    return messages.dropDuplicates(MESSAGE_KEY)


def key_text(key: Column | str = "key") -> Column:
    """Message key bytes read as UTF-8; invalid sequences become U+FFFD and null stays null."""
    col = F.col(key) if isinstance(key, str) else key
    return F.make_valid_utf8(col.cast("string"))


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next offset to assign per (topic, partition): greatest stored offset + 1."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def assign_offsets(
    messages: DataFrame,
    partitions: int,
    existing: DataFrame | None = None,
    buckets: int = 64,
    tasks: int | None = None,
) -> DataFrame:
    """Give each message a partition and a consecutive offset, as a broker would on append.

    Keyed messages go to ``pmod(xxhash64(key), partitions)``, so one key stays in one
    partition; messages without a key are spread by a hash of their value. Offsets continue
    from ``existing`` end offsets.

    The numbering depends only on the data, never on how Spark happens to partition it, so a
    recomputed task numbers its rows the same way. Each topic partition is split into
    ``buckets`` by a hash of (key, value); identical messages are first collapsed to one row
    with a count, so a message stored many times is one row however often it repeats. Within a
    bucket the distinct messages are numbered by a window ordered by their content, and a small
    table of bucket sizes (topics x partitions x buckets rows, broadcast) gives each bucket its
    first offset. ``tasks`` sets how many tasks share the numbering; more messages need more buckets
    and tasks for the memory of one task to stay the same.
    """
    has_ts = "msg_ts" in messages.columns
    ts = F.col("msg_ts") if has_ts else F.current_timestamp()
    target = F.pmod(F.coalesce(F.xxhash64("key"), F.xxhash64("value")), F.lit(partitions)).cast("int")
    tagged = messages.select(
        "topic", "key", "value", ts.alias("msg_ts"), target.alias("partition"),
        F.pmod(F.xxhash64("key", "value"), F.lit(buckets)).cast("int").alias("_bucket"),
    )
    slot = ["topic", "partition", "_bucket"]
    sizes = tagged.groupBy(*slot).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("topic", "partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if existing is not None:
        bases = bases.join(end_offsets(existing), ["topic", "partition"], "left").withColumn(
            "_base", F.col("_base") + F.coalesce("end_offset", F.lit(0))
        )
    dealt = tagged.repartition(tasks, *slot) if tasks else tagged.repartition(*slot)
    copies = dealt.groupBy(*slot, "key", "value", "msg_ts").agg(F.count(F.lit(1)).alias("_m"))
    content = F.xxhash64("key", "value", "msg_ts")
    within = Window.partitionBy(*slot).orderBy(content, "key", "value", "msg_ts").rowsBetween(Window.unboundedPreceding, -1)
    numbered = copies.withColumn("_start", F.coalesce(F.sum("_m").over(within), F.lit(0)))
    numbered = numbered.join(F.broadcast(bases.select(*slot, "_base")), slot)
    out = numbered.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)))
    return out.select(
        "topic", "partition", (F.col("_base") + F.col("_start") + F.col("_k")).alias("offset"), "key", "value", "msg_ts"
    )


def publish(
    messages: DataFrame,
    transport: str,
    *,
    topic: str | None = None,
    partitions: int = 4,
    kafka_servers: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
):
    """Publish keyed messages (``key``, ``value`` and ``topic`` unless given) to a topic.

    A batch DataFrame is appended in one Spark job, which fails if any write fails. A streaming
    DataFrame starts a query (``checkpoint`` required) and the query is returned.
    """
    if topic is not None:
        messages = messages.withColumn("topic", F.lit(topic))
    if kafka_servers:
        out = messages.select("topic", "key", "value")
        if messages.isStreaming:
            return (
                out.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start()
            )
        out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return None
    if messages.isStreaming:
        if checkpoint is None:
            raise ValueError("publishing a stream needs a checkpoint folder")

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            publish(batch, transport, partitions=partitions)

        return (
            messages.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start()
        )
    spark = messages.sparkSession
    existing = None
    if path_exists(spark, transport):
        existing = spark.read.schema(MESSAGE_SCHEMA).parquet(transport).select("topic", "partition", "offset")
    # Offsets take three passes over the messages (count, bucket sizes, then numbering); keeping the
    # input on the executors spares computing it again. The numbering depends only on the
    # data, so a partition recomputed after a lost executor gets the same offsets.
    source = messages.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = source.count()
        buckets = max(64, math.ceil(rows / partitions / ROWS_PER_BUCKET))
        assign_offsets(source, partitions, existing, buckets, tasks_for(spark, rows)).write.mode("append").partitionBy("topic").parquet(transport)
    finally:
        source.unpersist()
    return None


def read_published(spark: SparkSession, transport: str, topic: str) -> DataFrame:
    """Messages of one topic of a Parquet transport, in message-table column order."""
    return read_topics(spark, transport, [topic])
