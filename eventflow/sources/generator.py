"""Synthetic click events: the load generator as Spark jobs.

Each event draws an id, a user, a URL and a type independently and uniformly. Draws come from a
seeded hash of the row number, ``u(tag) = first 15 hex digits of md5("<seed>:<tag>:<seq>")``,
so a table is the same at any partition count and after task retries. A bounded table comes
from ``spark.range``; an endless stream comes from the ``rate`` source at a target rate, which
also catches up after a stall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The generator's configured value domains: six shop URLs, three event types, a million users.
URLS = (
    "http://www.shopfront.example",
    "http://www.cartly.example",
    "http://www.megamart.example",
    "http://www.buyhere.example",
    "http://www.dealbox.example",
    "http://www.marketly.example",
)
EVENT_TYPES = ("visit", "click", "purchase")
USERS = 1_000_000
START_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def seeded_draw(seed: int, tag: str, seq: Column) -> Column:
    """A 60-bit non-negative integer from the seeded hash of ``seq``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), seq.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def event_columns(
    seq: Column,
    ts: Column,
    seed: int,
    users: int,
    urls: Sequence[str],
    types: Sequence[str],
) -> list[Column]:
    """The five event columns for row number ``seq`` with event time ``ts`` (epoch ms)."""
    event_id = seeded_draw(seed, "id", seq) * 8 + seeded_draw(seed, "idlow", seq) % 8
    user = F.lower(F.hex(seeded_draw(seed, "user", seq) % users))
    url = F.element_at(F.array(*[F.lit(u) for u in urls]), (seeded_draw(seed, "url", seq) % len(urls) + 1).cast("int"))
    etype = F.element_at(F.array(*[F.lit(t) for t in types]), (seeded_draw(seed, "type", seq) % len(types) + 1).cast("int"))
    return [
        event_id.alias("id"),
        ts.cast("bigint").alias("ts"),
        user.alias("user_id"),
        url.alias("url"),
        etype.alias("type"),
    ]


def generate_events(
    spark: SparkSession,
    n: int,
    *,
    seed: int = 42,
    users: int = USERS,
    urls: Sequence[str] = URLS,
    types: Sequence[str] = EVENT_TYPES,
    start_ms: int = START_MS,
    rate: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` click events; event ``seq`` happens at ``start_ms + seq * 1000 // rate``."""
    seq = F.col("id")
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    ts = F.lit(start_ms) + F.floor(seq * 1000 / rate)
    return base.select(*event_columns(seq, ts, seed, users, urls, types))


def generate_event_stream(
    spark: SparkSession,
    rate: int,
    *,
    seed: int = 42,
    users: int = USERS,
    urls: Sequence[str] = URLS,
    types: Sequence[str] = EVENT_TYPES,
    micro_batch_rows: int | None = None,
) -> DataFrame:
    """An endless stream of click events at ``rate`` per second, stamped with their emit time.

    ``micro_batch_rows`` switches to the ``rate-micro-batch`` source, which emits that many
    rows per batch with logical timestamps, for repeatable runs.
    """
    if micro_batch_rows:
        src = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(micro_batch_rows))
            .option("startTimestamp", str(START_MS)).option("advanceMillisPerBatch", str(1000 * micro_batch_rows // rate)).load()
        )
    else:
        src = spark.readStream.format("rate").option("rowsPerSecond", str(rate)).load()
    ts = F.unix_millis(F.col("timestamp"))
    return src.select(*event_columns(F.col("value"), ts, seed, users, urls, types))
