"""The ingest job: topics to a typed Parquet table in micro-batches with checkpointed progress.

``ingest_stream`` subscribes to a streaming message DataFrame (``sources.topics.read_topics``
with ``stream=True``), decodes each batch under one declared schema and appends the rows to a
Parquet target. Progress lives in the checkpoint folder, so a restart resumes after the last
committed batch and configuration changes take effect on restart.

Delivery modes:

* default (at least once): each non-empty batch is appended with a plain Parquet append. A
  crash after the append but before the commit repeats that batch on restart.
* ``exactly_once=True``: each batch is written to a staging folder and moved into
  ``target/batch_id=<n>-<query id>`` with one rename; a replayed batch finds its folder and writes
  nothing. Readers therefore see a batch completely or not at all, and never twice.

Either way an empty batch writes nothing, a null or undecodable payload fails the batch
before anything is committed (``on_error="fail"``), and the consumed offset ranges of each
batch are recorded once under ``offsets_log/query=<id>/batch_id=<n>``. Batch numbers restart with
every new checkpoint; the query id, which the checkpoint keeps, tells the runs apart.

What was consumed is kept as merged ranges of offsets beside the checkpoint, so copies of a message
land once at any distance while the record stays as small as the number of gaps. The same ranges let
an ingest whose checkpoint is lost go on from an offset log (``already_consumed``).
"""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.consumed import RANGE_SCHEMA, consumed_ranges, merge_ranges, not_consumed
from eventflow.operators.payloads import FAIL, EarlierSchemas, decode_distinct
from eventflow.session import delete_own_path, list_files, move_into_place, path_exists, rename_path, write_once
from eventflow.sources.tables import MESSAGE_KEY

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def query_id(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being processed; a restart from its checkpoint keeps it."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_folder(spark: SparkSession, root: str, batch_id: int) -> str:
    """Where a batch of the current streaming query stores its own rows under ``root``."""
    return f"{root}/query={query_id(spark)}/batch_id={batch_id}"


def without_stored_copies(messages: DataFrame) -> DataFrame:
    """Count repeated (topic, partition, offset) rows of a message stream once, however far apart they are.

    For streams with an aggregation of their own: the offsets seen so far are kept in the query's
    checkpoint. Steps for ``foreachBatch`` use ``ConsumedOffsets``, whose record stays small.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


class ConsumedOffsets:
    """The offsets that a streaming query has consumed, as one small table of merged ranges per batch.

    ``folder`` holds the tables. ``earlier`` are ranges that count as consumed before the first batch.
    A repeated batch reads its predecessor's table and so sees what its first attempt saw.
    """

    def __init__(self, folder: str, earlier: DataFrame | None = None):
        self.folder, self.earlier = folder, earlier
        self.written: list[str] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        path = batch_folder(spark, self.folder, batch_id - 1)
        if batch_id and path_exists(spark, path):
            return spark.read.schema(RANGE_SCHEMA).parquet(path)
        return self.earlier

    def take(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batch's messages that were never consumed, and their ranges; both count as consumed from now on."""
        spark = batch.sparkSession
        seen = self.before(spark, batch_id)
        new = batch if seen is None else not_consumed(batch, seen)
        ranges = consumed_ranges(new)
        path = batch_folder(spark, self.folder, batch_id)
        write_once((ranges if seen is None else merge_ranges(seen.unionByName(ranges))).coalesce(1), path)
        self.written.append(path)
        while len(self.written) > 2:  # a restart repeats the last batch at most
            delete_own_path(spark, self.written.pop(0))
        return new, ranges


def record_offsets(ranges: DataFrame, batch_id: int, offsets_log: str) -> None:
    """Write the ranges that a batch consumed once, with their numbers of messages."""
    rows = ranges.withColumn("messages", F.col("until_offset") - F.col("from_offset")).coalesce(1)
    write_once(rows, batch_folder(ranges.sparkSession, offsets_log, batch_id))


def land_rows(rows: DataFrame, batch_id: int, target: str, exactly_once: bool) -> bool:
    """Append a batch's rows to ``target``; nothing is written for an empty batch.

    The rows are computed once: they are written to a staging folder under ``target/_staging``
    (ignored by readers), rid of files without a row, and then either dropped (no rows),
    renamed to ``target/batch_id=<n>-<query id>`` in one step (``exactly_once``; a replayed batch finds
    that folder and computes nothing), or their files are moved into ``target`` (plain
    append, as a Parquet append commits its files). Returns whether rows were written.
    """
    spark = rows.sparkSession
    final = f"{target}/batch_id={batch_id}-{query_id(spark)}"
    if exactly_once and path_exists(spark, final):
        return False
    staging = f"{target}/_staging/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staging)
    held = {r[0] for r in spark.read.parquet(staging).select("_metadata.file_name").distinct().collect()}
    if not held:
        delete_own_path(spark, staging)
        return False
    for path in list_files(spark, staging, suffix=".parquet"):
        if path.rsplit("/", 1)[1] not in held:
            delete_own_path(spark, path)
    if exactly_once:
        return move_into_place(spark, staging, final)
    for path in list_files(spark, staging, suffix=".parquet"):
        if not rename_path(spark, path, f"{target}/{path.rsplit('/', 1)[1]}"):
            raise OSError(f"could not move {path} into {target}")
    delete_own_path(spark, staging)
    return True


def ingest_batch_function(
    schema_json: str,
    target: str,
    *,
    offsets_log: str | None = None,
    exactly_once: bool = False,
    on_error: str = FAIL,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    consumed: ConsumedOffsets | None = None,
    keep: tuple[str, ...] = (),
    earlier_schemas: EarlierSchemas = (),
) -> Callable[[DataFrame, int], None]:
    """The per-batch step of the ingest, usable with ``foreachBatch``.

    With ``consumed``, messages that an earlier batch or row holds already are left out. Without it
    the data path has no shuffle. ``keep`` names message columns that land before the decoded fields.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        ranges = None
        if consumed is not None:
            batch, ranges = consumed.take(batch, batch_id)
        if offsets_log:
            record_offsets(consumed_ranges(batch) if ranges is None else ranges, batch_id, offsets_log)
        rows = decode_distinct(batch, schema_json, keep=keep, on_error=on_error, drop_copies=consumed is not None, earlier=earlier_schemas)
        if transform is not None:
            rows = transform(rows)
        land_rows(rows, batch_id, target, exactly_once)

    return process


def ingest_stream(
    messages: DataFrame,
    schema_json: str,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    offsets_log: str | None = None,
    exactly_once: bool = False,
    on_error: str = FAIL,
    query_name: str | None = None,
    drop_stored_copies: bool = True,
    already_consumed: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    earlier_schemas: EarlierSchemas = (),
) -> StreamingQuery:
    """Start the ingest of a streaming message DataFrame into the Parquet ``target``.

    A Parquet message table may hold a (topic, partition, offset) more than once, also in different
    batches; such copies land once. Pass ``drop_stored_copies=False`` for a Kafka source, which never
    repeats an offset and then needs no shuffle.

    ``already_consumed`` (``topic, partition, from_offset, until_offset``; rows may overlap or repeat)
    lets a run without a checkpoint go on where earlier runs stopped: whatever the ranges cover is
    skipped, and gaps between them and partitions that they never name are ingested. Once the run has
    a checkpoint, that alone decides.

    When producers change to a new schema, restart with it as ``schema_json`` and the old one in
    ``earlier_schemas`` with the time of the change: a batch may hold both, and all rows land under the
    new schema. Rows landed before lack its new columns; readers that name the new schema see them as null.
    """
    consumed = None
    if drop_stored_copies or already_consumed is not None:
        earlier = None if already_consumed is None else merge_ranges(already_consumed)
        consumed = ConsumedOffsets(f"{checkpoint.rstrip('/')}/consumed", earlier)
    writer = messages.writeStream.foreachBatch(
        ingest_batch_function(
            schema_json, target, offsets_log=offsets_log, exactly_once=exactly_once, on_error=on_error,
            consumed=consumed, keep=keep, earlier_schemas=earlier_schemas,
        )
    ).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def await_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a bounded (``availableNow``) query to finish, at most ``timeout_s`` if given; re-raise its failure."""
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    try:
        while query.isActive and time.monotonic() < deadline:
            query.awaitTermination(5)
    except StreamingQueryException as exc:
        raise RuntimeError(f"streaming query failed: {exc}") from exc
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def last_commit(spark: SparkSession, checkpoint: str) -> tuple[str, int]:
    """The id of a checkpoint's query and its last committed batch, -1 before the first."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    if not path_exists(spark, path):
        return "none", -1
    name = spark.read.json(path).first()["id"]
    commits = f"{checkpoint.rstrip('/')}/commits"
    files = list_files(spark, commits) if path_exists(spark, commits) else []
    numbers = [f.rsplit("/", 1)[1] for f in files]
    return name, max((int(n) for n in numbers if n.isdigit()), default=-1)


def read_landed(spark: SparkSession, target: str, schema: T.StructType, checkpoint: str | None = None) -> DataFrame:
    """Rows of a landed target (empty when nothing was ever written), in ``schema``'s columns.

    With the ``checkpoint`` of an exactly-once ingest, a batch becomes visible with its commit: the
    folder of a batch that was written but not committed is left out.
    """
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(target)
    if checkpoint is not None and "batch_id" in rows.columns:
        name, last = last_commit(spark, checkpoint)
        number, run = F.substring_index("batch_id", "-", 1).cast("long"), F.expr("substring(batch_id, instr(batch_id, '-') + 1)")
        rows = rows.where((run != name) | (number <= last))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
