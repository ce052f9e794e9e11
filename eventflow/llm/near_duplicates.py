"""Near-duplicate documents by weighted MinHash, banding and exact verification.

Every text is a set of five-word shingles weighted by how often they occur. ProbMinHash lets each
shingle arrive at signature positions as a Poisson process with its weight as the rate and stops
once no later arrival can matter; two signatures then agree as often as the texts' probability
Jaccard similarity says. Documents that agree in a band of the signature are compared exactly.

Copies are collapsed before banding, and ``similar_sets`` finds the links within a band's buckets at a
cost in proportion to their size, losing none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, spaced_bytes, table
from eventflow.llm.similar_sets import similar_groups
from eventflow.session import work_path

SHINGLE, BANDS, ROWS = 5, 20, 6
ROW_KEY = "_row_key"
SLICE = 2 << 20
U = np.uint64
#: Odd multipliers for polynomial hashes modulo 2^64; the second undoes the first.
BASE = U(0x9E3779B97F4A7C15)
UNBASE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
ROTATE = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(1, 9)], dtype=U)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def plain_words() -> np.ndarray:
    """Words are runs of letters, digits and any non-ASCII characters; ASCII case does not count."""
    kept = np.zeros(256, dtype=np.uint8)
    for first, last, to in (("0", "9", "0"), ("a", "z", "a"), ("A", "Z", "a")):
        kept[ord(first) : ord(last) + 1] = np.arange(ord(to), ord(to) + ord(last) - ord(first) + 1)
    kept[0x80:] = np.arange(0x80, 0x100)
    return kept


PLAIN_WORDS = plain_words()


def word_hashes(texts: pa.Array, kept: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and the number of words of each text.

    ``kept`` gives each byte's place in a word; 0 stands between words.
    """
    data, ends = spaced_bytes(texts)
    data = kept[data]
    inside = np.concatenate([[False], data != 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # every text ends with a gap, so edges pair up
    starts, stops = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), BASE, dtype=U), dtype=U)
    sums = np.concatenate([[U(0)], np.cumsum(powers * data, dtype=U)])
    undo = np.cumprod(np.full(len(data), UNBASE, dtype=U), dtype=U)
    hashes = mix((sums[stops] - sums[starts]) * undo[starts])
    return hashes, np.diff(np.searchsorted(starts, ends))


def shingles(
    texts: pa.Array, width: int = SHINGLE, kept: np.ndarray = PLAIN_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of each text: text number, 48-bit hash (in order), occurrences.

    A text of fewer words has one shingle of all its words; a text without a word has none.
    """
    words, sizes = word_hashes(texts, kept)
    count = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    gap = width - 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(len(words) + gap * (len(sizes) + 1), dtype=U)
    padded[np.arange(len(words)) + gap * row] = words
    first = np.concatenate([[0], np.cumsum(sizes + gap)[:-1]])
    owner = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    total = padded[at] * ROTATE[0]
    for k in range(1, width):
        total += padded[at + k] * ROTATE[k]
    keys = np.sort((owner.astype(U) << U(48)) | (mix(total) >> U(16)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    held = keys[new]
    return (held >> U(48)).astype(np.int64), held & U((1 << 48) - 1), np.diff(np.append(new, len(keys)))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures (texts x size): at each position the element that arrives first."""
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, dtype=U)
    time = np.zeros(len(element))
    arrival = 0
    while len(element):
        arrival += 1
        drawn = mix(element * U(0xA24BAED4963EE407) + U(arrival * int(BASE) % 2**64))
        time = time - np.log(((drawn >> U(12)).astype(np.float64) + 0.5) / 2.0**52) / weight
        cell = owner * size + ((drawn & U(0xFFF)) * U(size) >> U(12)).astype(np.int64)
        np.minimum.at(earliest, cell, time)
        won = earliest[cell] == time
        winner[cell[won]] = element[won]
        latest = earliest.reshape(texts, size).max(axis=1)
        alive = np.flatnonzero(time < latest[owner])  # an element whose next arrival is later than all is done
        owner, element, weight, time = owner[alive], element[alive], weight[alive], time[alive]
    return winner.reshape(texts, size)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (the row key), ``name`` (the document's own id), number of distinct ``shingles``, a 128-bit
    fingerprint of their set and a key per band."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", SLICE):
            owner, element, times = shingles(batch.column("text"))
            texts = batch.num_rows
            found = signatures(owner, element, 1.0 + np.log(times), texts, BANDS * ROWS).reshape(texts, BANDS, ROWS)
            keys = mix((found * ROTATE[:ROWS]).sum(axis=2, dtype=U) + np.arange(1, BANDS + 1, dtype=U) * BASE)
            prints = []
            for salt in (U(0x632BE59BD9B4E019), U(0xE7037ED1A0B428DB)):
                total = np.zeros(texts, dtype=U)
                np.add.at(total, owner, mix(element * salt + salt))
                prints.append(pa.array(total.view(np.int64)))
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("name"),
                    pa.array(np.bincount(owner, minlength=texts), pa.int64()),
                    *prints,
                    bands.cast(pa.list_(pa.int64())),
                ],
                names=["id", "name", "shingles", "print_a", "print_b", "bands"],
            )

    texts = docs.select(F.col(ROW_KEY).alias("id"), F.col(id_col).alias("name"), F.lower(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(run, f"id bigint, name {id_type}, shingles bigint, print_a bigint, print_b bigint, bands array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and the sorted 32-bit hashes of the distinct shingles of ``text``, packed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", SLICE):
            owner, element, _ = shingles(batch.column("text"))
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            short = (element >> U(16)).astype("<u4")
            packed = [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "packed"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, packed binary")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, written once so that every later read sees the same keys."""
    path = work_path(docs.sparkSession, "keyed-documents")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def group_rows(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """``ROW_KEY``, ``id_col``, ``class_id`` and ``first`` for every row of ``with_row_keys``."""
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs, id_col, text_col), "sketches")
    worded = sketches.where("shingles > 0")
    prints = ["print_a", "print_b"]
    order = F.struct(F.col("name").isNull().alias("unnamed"), "name", "id")  # a row without an id comes last
    copies = worded.groupBy(*prints).agg(F.min(F.struct(order.alias("lead"), "id", "shingles", "bands")).alias("least"))
    copies = stored(copies.select(*prints, "least.*"), "copies")

    texts = docs.select(F.col(ROW_KEY).alias("id"), F.lower(text_col).alias("text"))
    entries = copies.select(F.explode("bands").alias("bucket"), "id", F.col("shingles").alias("size"))
    labels = similar_groups(
        entries,
        lambda ids: shingle_sets(texts.join(ids.hint("merge"), "id", "left_semi")),
        Fraction(str(similarity)),
        f"{folder}/groups",
    )

    # Only texts that are linked to another one need the first row of their component.
    linked = stored(copies.select(*prints, "id", "lead").join(labels, "id"), "linked")
    leads = linked.groupBy("label").agg(F.min("lead").alias("lead"))
    moved = linked.select(*prints, "label").join(leads, "label").select(*prints, F.col("lead").alias("top"))
    classes = copies.select(*prints, "lead").join(moved, prints, "left").select(*prints, F.coalesce("top", "lead").alias("lead"))
    out = sketches.select("id", "name", *prints, "shingles").join(classes, prints, "left")
    worded = F.col("shingles") > 0
    return out.select(
        F.col("id").alias(ROW_KEY),
        F.col("name").alias(id_col),
        F.when(worded, F.col("lead.name")).otherwise(F.col("name")).alias("class_id"),
        F.when(worded, F.col("lead.id") == F.col("id")).otherwise(True).alias("first"),
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``class_id`` (the least id of its group of duplicates) and ``first``.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at
    least ``similarity``; groups are the connected components. Texts that differ only in ASCII
    punctuation, white space or case are equal. A text without a word (null, empty, punctuation)
    is alone in its group. Ids may be null or repeated: rows are told apart by a key of their own,
    and ``first`` is true for exactly one row of each group, one with the least id. ``class_id`` is
    null only if no row of the group has an id. Other columns are not read.
    """
    keyed = with_row_keys(docs.select(*dict.fromkeys([id_col, text_col])))
    return group_rows(keyed, id_col, text_col, similarity).drop(ROW_KEY)


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Exactly one whole row of every group of ``near_duplicates``, the one that is ``first`` there."""
    keyed = with_row_keys(docs)
    first = group_rows(keyed, id_col, text_col, similarity).where("first").select(ROW_KEY)
    return keyed.join(first, ROW_KEY, "left_semi").select(docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
