"""Daily totals for dashboards, kept current from a landed history and a live stream.

History and stream are read as one stream. Spark's state keeps every event and every user of a total
that was counted, so copies, replays and the order of arrival do not matter and no event is too late.
Each batch stores only what it adds; readers sum these small rows up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.payloads import FAIL, decode_messages
from eventflow.operators.windows import utc_day
from eventflow.session import path_exists, write_once
from eventflow.sources.tables import EVENT_COLUMNS
from eventflow.streaming.ingest import DEFAULT_TRIGGER, batch_folder

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("users", T.LongType()),
    ]
)
GROUP = ["day", "url", "type"]


def daily_totals_stream(
    history: DataFrame,
    messages: DataFrame,
    schema_json: str,
    totals: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    on_error: str = FAIL,
) -> StreamingQuery:
    """Keep the number of events and distinct users per day, URL and type under ``totals``.

    ``history`` is a stream of landed events, ``messages`` one of click messages; events equal in all
    fields are one. The state grows with the events; on a cluster use Spark's RocksDB state store.
    """
    events = history.select(*EVENT_COLUMNS).unionByName(decode_messages(messages, schema_json, on_error=on_error).select(*EVENT_COLUMNS))
    none = F.lit(None).cast("long")
    seen = F.array(
        F.struct(F.lit(True).alias("event"), "id", "ts", "user_id"),
        F.struct(F.lit(False).alias("event"), none.alias("id"), none.alias("ts"), "user_id"),  # a user of the total
    )
    counted = events.select(utc_day("ts").alias("day"), "url", "type", F.explode(seen).alias("seen")).select(*GROUP, "seen.*").dropDuplicates()

    def add(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*GROUP).agg(F.count_if("event").alias("events"), F.count_if(~F.col("event")).alias("users"))
        write_once(added, batch_folder(batch.sparkSession, totals, batch_id))

    writer = counted.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The totals as of the last stored batch."""
    if not path_exists(spark, totals):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals).groupBy(*GROUP).agg(F.sum("events").alias("events"), F.sum("users").alias("users"))
