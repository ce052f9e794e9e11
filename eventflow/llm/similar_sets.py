"""Connected groups of similar sets, found from keys that similar sets share.

Comparing all sets under a key with each other costs the square of their number. Here each key's
most central set is compared with the others, which leaves nearly every group of copies in one
piece. Sets that stay apart from their neighbours are ruled out by the elements that no other set
holds; the few that remain are compared exactly, in blocks. No link between sets under a common
key is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes

#: Elements of the sets that are compared with each other at once.
BLOCK = 200_000


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``label`` (the least id of its connected component) for every end of a link.

    Each round takes the least label among neighbours and then that label's own label, until
    nothing changes. Rounds are written under ``folder``.
    """
    spark = links.sparkSession
    links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select(
        "e.*"
    ).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("label"))
    turn = 0
    while True:
        turn += 1
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        stepped = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("next"))
        stepped.write.parquet(f"{folder}/steps-{turn}")
        stepped = spark.read.parquet(f"{folder}/steps-{turn}")
        if stepped.where(F.col("next") < F.col("label")).isEmpty():
            return labels
        jump = stepped.select(F.col("id").alias("next"), F.col("next").alias("far"))
        labels = stepped.join(jump, "next").select("id", F.least("next", "far").alias("label"))


def elements(packed: pa.Scalar) -> np.ndarray:
    """A stored set: sorted unsigned 32-bit elements."""
    return np.frombuffer(packed.as_buffer(), dtype="<u4")


def linked_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have at least this Jaccard similarity."""
    up, down = similarity.numerator, similarity.denominator

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                both = np.sort(np.concatenate([elements(x), elements(y)]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                held.append(down * shared >= up * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    # Sets grow with the documents, so they are never broadcast, at any size.
    left = sets.select(F.col("id").alias("a"), F.col("packed").alias("set_a")).hint("merge")
    right = sets.select(F.col("id").alias("b"), F.col("packed").alias("set_b")).hint("merge")
    return pairs.join(right, "b").join(left, "a").select("a", "b", "set_a", "set_b").mapInArrow(run, "a bigint, b bigint")


def unshared(sets: DataFrame) -> DataFrame:
    """``id`` and how many of its elements occur in no other of these sets (no row if none)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "packed", 2 << 20):
            held = [elements(x).view("<i4") for x in batch.column("packed")]
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(held)), [len(x) for x in held])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(held))], names=["id", "element"])

    single = sets.select("id", "packed").mapInArrow(run, "id bigint, element int")
    found = single.groupBy("element").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    return found.groupBy("id").agg(F.count("*").alias("own"))


def block_links(blocks: DataFrame, similarity: Fraction) -> DataFrame:
    """Links between the sets of ``left`` and of ``right`` (arrays of ``id``, ``label``, ``packed``) in each row.

    A set is linked to one set of each other label that it resembles, so links grow with the sets.
    """
    up, down = similarity.numerator, similarity.denominator

    def links(left: list[dict], right: list[dict]) -> Iterator[tuple[int, int]]:
        x, y = ([np.frombuffer(r["packed"], dtype="<u4") for r in side] for side in (left, right))
        sizes = [np.array([len(v) for v in side]) for side in (x, y)]
        owners = [np.repeat(np.arange(len(side)), n) for side, n in zip((x, y), sizes, strict=True)]
        flat = [np.concatenate(side) for side in (x, y)]
        common = np.intersect1d(*flat)
        shared = np.zeros((len(x), len(y)), dtype=np.float32)
        for at in range(0, len(common), 4096):
            part = common[at : at + 4096]
            held = []
            for owner, values, side in zip(owners, flat, (x, y), strict=True):
                place = np.searchsorted(part, values)
                found = part[np.minimum(place, len(part) - 1)] == values
                table = np.zeros((len(side), len(part)), dtype=np.float32)
                table[owner[found], place[found]] = 1
                held.append(table)
            shared += held[0] @ held[1].T
        shared = shared.astype(np.int64)
        labels = np.array([r["label"] for r in right])
        alike = down * shared >= up * (sizes[0][:, None] + sizes[1][None] - shared)
        alike &= np.array([r["label"] for r in left])[:, None] != labels[None]
        for i in np.flatnonzero(alike.any(axis=1)):
            to = np.flatnonzero(alike[i])
            for j in to[np.unique(labels[to], return_index=True)[1]]:
                yield left[i]["id"], right[j]["id"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                found = np.array(list(links(left.as_py(), right.as_py())), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return blocks.mapInArrow(run, "a bigint, b bigint")


def similar_groups(
    entries: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    similarity: Fraction,
    folder: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """``id`` and ``label`` (the least id of its group) of every set linked with another one.

    ``entries`` (``bucket``, ``id``, ``size``) says under which keys a set stands; rows may repeat.
    Sets are linked if they share a key and have at least the Jaccard ``similarity``. ``sets_of``
    gives the sets of the ids in its argument (``id``, ``packed``: sorted unsigned 32-bit
    elements), one row each. ``known`` holds links found elsewhere (``a``, ``b``). Every step is
    written under ``folder``.
    """
    spark = entries.sparkSession
    share = float(similarity / (1 + similarity))  # of both sizes together, that two linked sets have in common

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def alike(x: str, y: str) -> Column:
        return F.least(x, y) >= float(similarity) * F.greatest(x, y) - 1e-6

    keys = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    keys = keys.where("low < high").select("bucket", "n")
    members = stored(entries.join(keys.hint("merge"), "bucket").select("bucket", "id", "size", "n").distinct(), "members")
    # The set that most others resemble shares the largest buckets; it makes the best centre.
    weights = stored(members.groupBy("id", "size").agg(F.sum("n").alias("weight")), "weights")
    sets = stored(sets_of(weights.select("id")), "sets")
    centres = members.join(weights.select("id", "weight"), "id").groupBy("bucket").agg(
        F.max_by(F.struct("id", "size"), F.struct("weight", "id")).alias("centre")
    )
    stars = members.join(centres, "bucket").select(F.col("centre.id").alias("star"), F.col("centre.size").alias("star_size"), "id", "size")
    stars = stored(stars.distinct(), "stars")
    pairs = stars.where((F.col("star") != F.col("id")) & alike("size", "star_size")).select(F.col("star").alias("a"), F.col("id").alias("b"))
    links = linked_pairs(pairs, sets, similarity)
    links = stored(links if known is None else links.union(known.select("a", "b")), "links-0")
    labels = components(links, f"{folder}/components-0")

    # Sets outside the largest group of their star can still resemble one of its other members.
    named = stars.join(labels, "id", "left").select("star", "id", "size", F.coalesce("label", "id").alias("label"))
    parts = named.groupBy("star", "label").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    split = parts.groupBy("star").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("k"), F.min("least").alias("least"))
    apart = stored(named.join(split.where("k > 1"), "star"), "apart")
    own = unshared(sets.join(apart.select("id").distinct().hint("merge"), "id", "left_semi"))
    apart = apart.join(own, "id", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
    apart = apart.where(F.col("common") >= share * (F.col("size") + F.col("least")) - 1e-6)
    outside = F.col("label") != F.col("main")
    dealt = apart.groupBy("star").agg(F.ceil(F.sum("size") / BLOCK).alias("blocks"), F.max(outside).alias("open")).where("open")
    rows = stored(
        apart.select("star", "id", "label", outside.alias("outside")).join(dealt, "star")
        .select("star", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id", "label", "outside")
        .join(sets.hint("merge"), "id"),
        "open",
    )
    held = F.collect_list(F.struct("id", "label", "packed"))
    left = rows.where("outside").groupBy("star", "block").agg(held.alias("left")).drop("block")
    right = rows.groupBy("star", "block").agg(held.alias("right")).drop("block")
    more = stored(block_links(left.join(right.hint("merge"), "star").select("left", "right"), similarity), "links-1")
    return labels if more.isEmpty() else components(links.union(more), f"{folder}/components-1")
