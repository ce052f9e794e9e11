"""Documents whose sets of word shingles are nearly equal, by a size-aware join.

Two sets with a high Jaccard similarity hold each other but for a few elements. For a small set it
is cheap to enumerate every subset that a similar set can share with it: sets meeting in such a
subset are linked, and no set is ever compared. The subsets of a large set are too many. Its elements
are dealt to more parts than the elements in which a similar set can differ, so similar sets agree in
a whole part; each part has an inverted list, and the lists are scanned for links. Where small ends
and large begins is chosen by the cost of both ways over the sizes at hand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, table
from eventflow.llm.near_duplicates import BASE, SLICE, U, mix, shingles
from eventflow.llm.similar_sets import similar_groups
from eventflow.session import work_path

SHINGLE = 3
#: Sizes up to this one may be handled by their subsets.
MOST_SMALL = 40


def spaced_words() -> np.ndarray:
    """Words are whatever stands between ASCII white space; ASCII case does not count."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A") : ord("Z") + 1] += 32
    kept[0] = ord("A")  # free, as capitals are lower-cased; 0 stands between words
    kept[[0x20, *range(0x09, 0x0E)]] = 0
    return kept


SPACED_WORDS = spaced_words()


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``name`` (the document's id), ``id`` (a fingerprint of its set), ``size`` and the set, ``packed``.

    Equal sets have equal fingerprints; a document without a word has no ``id``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", SLICE):
            owner, element, _ = shingles(batch.column("text"), SHINGLE, SPACED_WORDS)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, dtype=U)
            np.add.at(total, owner, mix(element * BASE + BASE))
            ids = pa.array(mix(total + sizes.astype(U)).view(np.int64), mask=sizes == 0)
            short = (element >> U(16)).astype("<u4")
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            packed = [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), ids, pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["name", "id", "size", "packed"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"name {kind}, id bigint, size bigint, packed binary")


class Sizes:
    """Which sizes can be linked at a similarity, and under how many keys sets of a size stand."""

    def __init__(self, similarity: Fraction):
        self.up, self.down = similarity.numerator, similarity.denominator
        self.starts = [1]  # a set is linked with sets of its own and the neighbouring classes only
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.largest(self.starts[-1]) + 1)

    def largest(self, size: int) -> int:
        """The largest set that a set of this size can be linked with."""
        return size * self.down // self.up

    def spare(self, size: int) -> int:
        """How many elements of a set of this size a linked set can lack."""
        return size * (self.down - self.up) // self.down

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.spare(size) + 1))

    def parts(self, group: int) -> int:
        """More parts than elements in which a set of class ``group`` can differ from one not smaller."""
        return (self.starts[group + 1] - 1) * (self.down - self.up) // self.up + 1

    def boundary(self, counts: dict[int, int]) -> int:
        """The largest size handled by subsets, at the least total cost for these ``counts`` by size.

        A key costs one row; a set among the large ones also has its elements read.
        """

        def listed(size: int) -> int:
            group = int(np.searchsorted(self.starts, size, side="right")) - 1
            return self.parts(group) + self.parts(max(group - 1, 0)) + size

        costs = [sum(n * (self.subsets(s) if s <= limit else listed(s)) for s, n in counts.items()) for limit in range(MOST_SMALL + 1)]
        return int(np.argmin(costs))


def subset_keys(sets: DataFrame, sizes: Sizes, limit: int) -> DataFrame:
    """Every subset that a linked set can share with a set of at most ``limit`` elements: ``bucket``, ``id``, ``size``, ``held``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, size = batch.column("id").to_numpy(), batch.column("size").to_numpy()
            for n in np.unique(size).tolist():
                rows = np.flatnonzero(size == n)
                flat = b"".join(batch.column("packed")[int(i)].as_py() for i in rows)
                values = mix(np.frombuffer(flat, dtype="<u4").reshape(len(rows), n).astype(U) * BASE + BASE)
                whole = values.sum(axis=1, dtype=U)
                for lacking in range(sizes.spare(n) + 1):
                    chosen = np.array(list(combinations(range(n), lacking)), dtype=np.int64).reshape(comb(n, lacking), lacking)
                    keys = mix(whole[:, None] - values[:, chosen].sum(axis=2, dtype=U) + U(n - lacking))
                    count = keys.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys.reshape(-1).view(np.int64)),
                            pa.array(np.repeat(ids[rows], count)),
                            pa.array(np.full(keys.size, n, dtype=np.int64)),
                            pa.array(np.full(keys.size, n - lacking, dtype=np.int64)),
                        ],
                        names=["bucket", "id", "size", "held"],
                    )

    small = sets.where(F.col("size").between(1, limit)).select("id", "size", "packed")
    return small.mapInArrow(run, "bucket bigint, id bigint, size bigint, held bigint")


def subset_links(keys: DataFrame, sizes: Sizes) -> DataFrame:
    """Links (``a``, ``b``) that connect what the shared subsets connect.

    If two sets are linked through what they have in common, then each is linked with the smallest
    set that holds it too, so one link for each set and subset is enough.
    """
    least = keys.groupBy("bucket").agg(F.min(F.struct("size", "id")).alias("least"), F.max("id").alias("high"), F.min("id").alias("low"))
    least = least.where("low < high").select("bucket", "least")
    met = keys.join(least.hint("merge"), "bucket").where("id <> least.id")
    union = F.col("size") + F.col("least.size") - F.col("held")
    return met.where(sizes.down * F.col("held") >= sizes.up * union).select(F.col("least.id").alias("a"), F.col("id").alias("b")).distinct()


def part_keys(sets: DataFrame, sizes: Sizes, above: int) -> DataFrame:
    """The inverted lists in which a set stands (``bucket``, ``id``, ``size``), for links with a set of more than ``above`` elements."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "packed", SLICE):
            ids, size = batch.column("id").to_numpy(), batch.column("size").to_numpy()
            values = np.frombuffer(b"".join(batch.column("packed").to_pylist()), dtype="<u4").astype(U)
            own = np.searchsorted(sizes.starts, size, side="right") - 1
            parts_of = np.array([sizes.parts(g) for g in range(int(own.max()) + 1)])
            for group in (own, own - 1):  # with sets not smaller, and with sets not larger
                used = group >= 0
                parts = np.where(used, parts_of[np.maximum(group, 0)], 0)
                first = np.cumsum(parts) - parts
                owner = np.repeat(np.arange(len(ids)), size)
                kept = used[owner]
                who, held = owner[kept], values[kept]
                part = (mix(held + U(1)) >> U(32)) * parts[who].astype(U) >> U(32)
                sums = np.zeros(int(parts.sum()), dtype=U)
                np.add.at(sums, first[who] + part.astype(np.int64), mix(held * BASE + BASE))
                row = np.repeat(np.arange(len(ids)), parts)
                place = np.arange(len(row)) - first[row]
                keys = mix(sums + mix((group[row].astype(U) << U(40)) + place.astype(U)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[row]), pa.array(size[row])], names=["bucket", "id", "size"]
                )

    near = F.floor(F.col("size") * sizes.down / sizes.up) > above
    return sets.where((F.col("size") > 0) & near).select("id", "size", "packed").mapInArrow(run, "bucket bigint, id bigint, size bigint")


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: Fraction = Fraction(9, 10)) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``.

    Two documents are linked if the Jaccard similarity of their sets of three-word shingles is at
    least ``similarity``, one half or more. A text of one or two words is one shingle; one without a
    word (null, empty, white space) has none and is linked with nothing. ``component_id`` is the least id reachable by links, the
    document's own included. Rows may repeat; a null id is never the least one unless all are null.
    Other columns are not read. Shingles are compared by hashes of 32 bits, and sets are equal if
    their 64-bit fingerprints are.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "shingle-join")
    sizes = Sizes(similarity)
    shingle_sets(docs, id_col, text_col).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    counts = sets.where(F.col("size").between(1, MOST_SMALL)).groupBy("size").count().collect()
    limit = sizes.boundary({r["size"]: r["count"] for r in counts})
    links = None
    if limit:
        subset_links(subset_keys(sets, sizes, limit), sizes).write.parquet(f"{folder}/small")
        links = spark.read.parquet(f"{folder}/small")

    def sets_of(ids: DataFrame) -> DataFrame:
        return sets.select("id", "packed").join(ids.hint("merge"), "id", "left_semi").dropDuplicates(["id"])

    labels = similar_groups(part_keys(sets, sizes, limit), sets_of, similarity, f"{folder}/large", links)
    named = sets.select("name", "id", "size").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    least = named.where("id is not null").groupBy("label").agg(F.min("name").alias("least"))
    return named.join(least, "label", "left").select(
        F.col("name").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "name").alias("component_id")
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    return linked_documents(table(spark, tables_dir, "documents"))
