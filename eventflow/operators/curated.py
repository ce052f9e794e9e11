"""The clean event table for analysts, and the changes that a backlog brings to a landed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.dedup import merge_versions
from eventflow.operators.quality import canonical_user_id
from eventflow.operators.windows import LAST_MS
from eventflow.sources.generator import EVENT_TYPES, URLS
from eventflow.sources.tables import EVENT_COLUMNS

CLEAN_COLUMNS = ["id", "event_time", "user_id", "shop", "page", "type"]


def trimmed(text: Column) -> Column:
    """Text without surrounding Unicode white space."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clean_values(events: DataFrame, shops: tuple[str, ...] = URLS, types: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """The rows with ``clean``: a struct of ``CLEAN_COLUMNS`` in canonical form, null for an invalid event.

    An event is valid if its time lies between 1970 and 9999 (0 means unset), its user id and type are
    known ones in any spelling, and its URL belongs to one of ``shops``. ``page`` is what follows the shop.
    """
    url = trimmed(F.col("url"))
    pattern = r"(?is)\A(" + "|".join(s.replace(".", r"\.") for s in shops) + r")(?=[/?#]|\z)(.*)"
    user, kind = canonical_user_id("user_id"), ascii_lower(trimmed(F.col("type")))
    valid = F.col("ts").between(1, LAST_MS) & user.isNotNull() & kind.isin(*types) & url.rlike(pattern)
    clean = F.struct(
        "id",
        F.timestamp_millis(F.when(F.col("ts").between(1, LAST_MS), F.col("ts"))).alias("event_time"),
        user.alias("user_id"),
        ascii_lower(F.regexp_extract(url, pattern, 1)).alias("shop"),
        F.regexp_extract(url, pattern, 2).alias("page"),
        kind.alias("type"),
    )
    return events.withColumn("clean", F.when(valid, clean))


def curate_events(landed: DataFrame, updates: DataFrame, folder: str) -> tuple[str, str]:
    """Write one clean row per valid event to ``folder/events``, the others as received to ``folder/invalid``.

    ``updates`` are decoded messages with ``msg_ts, partition, offset``. The newest message of an id
    replaces its landed rows before any value is judged, so an invalid correction hides an older valid
    event. The merged rows are written once and both tables are made from them. Returns both folders.
    """
    merged, events, invalid = (f"{folder}/{name}" for name in ("merged", "events", "invalid"))
    clean_values(merge_versions(landed, updates).select(*EVENT_COLUMNS)).write.parquet(merged)
    rows = landed.sparkSession.read.parquet(merged)
    rows.where("clean is not null").select("clean.*").write.parquet(events)
    rows.where("clean is null").select(*EVENT_COLUMNS).write.parquet(invalid)
    return events, invalid


def landed_changes(landed: DataFrame, updates: DataFrame) -> DataFrame:
    """What ``updates`` change in the landed table: one row per new or differing id, with new and old values.

    Both sides are reduced to one row per id in each task before the shuffle, so retries and
    replayed rows cost little and change nothing. ``change`` is ``insert`` or ``update``.
    """
    values = EVENT_COLUMNS[1:]
    new = updates.groupBy("id").agg(F.max_by(F.struct(*values), F.struct("msg_ts", "partition", "offset")).alias("new"))
    old = landed.groupBy("id").agg(F.max(F.struct(*values)).alias("old"))
    changed = new.join(old, "id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(
        "id",
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        "new.*",
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in values],
    )
