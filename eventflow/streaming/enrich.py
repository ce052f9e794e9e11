"""Click events landed together with their user's profile at the time the event reached the log.

Both topics are read as one stream. Each batch adds its profile messages to a history table and joins
its events with the whole history as of their broker times. A profile message that is read after an
event it should have applied to, as happens when one topic runs ahead, gives that event a new
revision; readers take the latest one. Neither batch boundaries nor the order of reading matter, and
a user with any number of events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.asof import latest_before
from eventflow.operators.payloads import FAIL, decode_distinct
from eventflow.session import path_exists, write_once
from eventflow.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from eventflow.streaming.ingest import DEFAULT_TRIGGER, ConsumedOffsets, batch_folder

HOUR_US = 3_600_000_000
BATCH = T.StructField("batch_id", T.LongType())
PROFILE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("msg_ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()), T.StructField("profile_id", T.LongType()), T.StructField("note", T.StringType()),
     T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())]
)
PROFILE_VALUES = ["profile_id", "note", "n", "x"]
ENRICHED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *EVENT_SCHEMA.fields,
     *[f for f in PROFILE_SCHEMA.fields if f.name in PROFILE_VALUES]]
)
LANDED_SCHEMA = T.StructType([*ENRICHED_SCHEMA.fields, T.StructField("msg_ts", T.TimestampType()), T.StructField("revision", T.LongType())])


def with_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """``events`` (with ``msg_ts``) and the values of their user's latest profile at that time."""
    time = F.unix_micros("msg_ts")
    rank, values = [F.col("partition"), F.col("offset")], [F.col(c) for c in PROFILE_VALUES]
    found = latest_before(events, profiles, "user_id", time, time, rank, values, HOUR_US)
    return found.select(*events.columns, *[F.col(f"found.{c}").alias(c) for c in PROFILE_VALUES])


def enrich_stream(
    messages: DataFrame,
    event_topic: str,
    event_schema: str,
    profile_topic: str,
    profile_schema: str,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    on_error: str = FAIL,
) -> StreamingQuery:
    """Land the events of ``event_topic`` with the profiles of ``profile_topic``; both are in ``messages``.

    A profile belongs to the user in its field ``one``. ``read_enriched`` reads ``target``, which grows
    by one folder per batch, written once. Progress, consumed offsets and the profile history are kept in
    ``checkpoint``.
    """
    root = checkpoint.rstrip("/")
    history, consumed = f"{root}/profiles", ConsumedOffsets(f"{root}/consumed")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch, _ = consumed.take(batch, batch_id)
        position = ("partition", "offset", "msg_ts")
        read = decode_distinct(batch.where(F.col("topic") == profile_topic), profile_schema, keep=position, on_error=on_error)
        new = read.select(
            F.col("one").alias("user_id"), "msg_ts", "partition", "offset", F.col("id").alias("profile_id"), "note",
            F.col("n").cast("long").alias("n"), F.col("x").cast("double").alias("x"),
        )
        here = batch_folder(spark, history, batch_id)
        write_once(new, here)
        # Later batches have not run yet, or belong to an attempt that this one repeats.
        profiles = spark.read.schema(T.StructType([*PROFILE_SCHEMA.fields, BATCH])).parquet(history).where(F.col("batch_id") <= batch_id)
        events = decode_distinct(batch.where(F.col("topic") == event_topic), event_schema, keep=position, on_error=on_error)
        landed = with_profiles(events.select(*position, *EVENT_COLUMNS), profiles)
        first = spark.read.schema(PROFILE_SCHEMA).parquet(here).agg(F.min("msg_ts")).first()[0]
        if batch_id and first is not None and path_exists(spark, target):
            # Events at or after the oldest new profile message, of its users only; the times prune files.
            old = spark.read.schema(T.StructType([*LANDED_SCHEMA.fields, BATCH])).parquet(target)
            old = old.where((F.col("batch_id") < batch_id) & (F.col("msg_ts") >= F.lit(first)))
            touched = old.join(spark.read.schema(PROFILE_SCHEMA).parquet(here).select("user_id").distinct(), "user_id", "left_semi")
            again = touched.select(*position, *EVENT_COLUMNS).dropDuplicates(["partition", "offset"])
            landed = landed.unionByName(with_profiles(again, profiles))
        write_once(landed.withColumn("revision", F.lit(batch_id).cast("long")), batch_folder(spark, target, batch_id))

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    """The latest revision of every event that ``enrich_stream`` landed in ``target``."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    rows = spark.read.schema(LANDED_SCHEMA).parquet(target)
    key, values = ["partition", "offset"], [f.name for f in ENRICHED_SCHEMA.fields[2:]]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "revision").alias("r")).select(*key, "r.*")
