"""Alignment of two tokenizers over a corpus: which tokens of one cover the text of which of the other.

Both tokenizers cut a text's bytes. Two tokens whose bytes overlap are linked, and places where both
end cut the text into groups. How often two ids are linked in the whole corpus is counted outside
memory: each task turns its documents into runs of (pair, document) records, sorted by the second
tokenizer's id and compressed. Only a run's pairs and their totals are dealt by ranges of bits of that
id and merged; as all partners of an id come together there, its highest count is known at once. The
counts then stream back to their runs, so no document's records leave their run, and a pair that
every document holds is as light as any other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, shared, table
from eventflow.session import work_path

U = np.uint64
#: Bits of an id of either tokenizer and of a document's place in its run; together they fill a record.
ID_BITS, DOC_BITS = 20, 24
PART_BITS = 6
#: A run ends with the slice that brings it to this many links, and holds this many documents at most.
RUN_LINKS, RUN_DOCS = 2_000_000, 1 << 16
#: Runs merged by one task.
FAN = 512
#: Neither tokenizer has a token across a single space between other characters.
UNIT = re.compile(r"(?<=\S) (?=\S)")


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (count[i] of them) for every i in a row."""
    return np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count - first, count)


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokens, groups and links of units of text; each repeated unit is worked out once.

    ``first`` is the definition of a byte-level tokenizer, ``second`` the bytes of a SentencePiece
    model. About ``most_bytes`` are spent on remembered units.
    """

    def __init__(self, first: str, second: bytes, most_bytes: int = 128 << 20):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second)
        alphabet = byte_alphabet()
        named = self.first.get_vocab()
        self.spelled_a = [b""] * (max(named.values()) + 1)
        for token, i in named.items():
            self.spelled_a[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.spelled_b = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = [np.array([len(t) for t in spelled]) for spelled in (self.spelled_a, self.spelled_b)]
        #: How ids are written in groups: within one side, and at its end.
        self.names = [f"{i}{mark}" for spelled, marks in ((self.spelled_a, ",|"), (self.spelled_b, ",;")) for i in range(len(spelled)) for mark in marks]
        self.most_bytes = most_bytes
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.groups: list[str] = []
        #: Per unit: tokens of both kinds, groups, links, whether its bytes are kept; then the start of its links.
        self.facts = np.zeros((0, 5), dtype=np.int64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.links = np.zeros(0, dtype=U)

    def learn(self, units: list[str]) -> None:
        """Align new units, all in one line of bytes."""
        whole = [" " + u for u in units]
        coded = [[x.ids for x in self.first.encode_batch_fast(whole, add_special_tokens=False)], self.second.encode(units, num_threads=1)]
        line = "".join(whole).encode()
        size = np.array([len(u) if u.isascii() else len(u.encode()) for u in whole])
        counts = [np.array([len(x) for x in side]) for side in coded]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip(coded, counts, strict=True)]
        owners = [np.repeat(np.arange(len(units)), n) for n in counts]
        lengths = [self.lengths[k][i] for k, i in enumerate(ids)]
        exact = np.ones(len(units), dtype=bool)
        for owner, length in zip(owners, lengths, strict=True):
            exact &= np.bincount(owner, weights=length, minlength=len(units)) == size
        unit_of_byte = np.repeat(np.arange(len(units)), size)
        read = np.frombuffer(line, dtype=np.uint8)[exact[unit_of_byte]]
        unit_of_byte = unit_of_byte[exact[unit_of_byte]]
        wrong = []
        for spelled, owner, found in zip((self.spelled_a, self.spelled_b), owners, ids, strict=True):
            written = b"".join(map(spelled.__getitem__, found[exact[owner]].tolist()))
            wrong.append(unit_of_byte[np.frombuffer(written, dtype=np.uint8) != read])
        exact[np.concatenate(wrong)] = False
        kept = [exact[owner] for owner in owners]
        ids, lengths, owners = ([x[k] for x, k in zip(side, kept, strict=True)] for side in (ids, lengths, owners))
        counts = [np.where(exact, n, 0) for n in counts]
        ends = [np.cumsum(n) for n in lengths]
        starts = [e - n for e, n in zip(ends, lengths, strict=True)]
        # Token i of the first overlaps those of the second that end after its start and start before its end.
        low = np.searchsorted(ends[1], starts[0], side="right")
        many = np.searchsorted(starts[1], ends[0], side="left") - low
        links = (ids[1][ragged(low, many)].astype(U) << U(ID_BITS)) | np.repeat(ids[0], many).astype(U)
        n_links = np.bincount(owners[0], weights=many, minlength=len(units)).astype(np.int64)
        cuts = np.intersect1d(ends[0], ends[1], assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        last = [cuts[g] == e for g, e in zip(group, ends, strict=True)]
        n_groups = np.bincount(owners[0][last[0]], minlength=len(units))
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        codes = np.concatenate([2 * ids[0] + last[0], 2 * (ids[1] + len(self.spelled_a)) + last[1]])[order]
        names = list(map(self.names.__getitem__, codes.tolist()))
        stops = np.cumsum(counts[0] + counts[1]).tolist()
        self.groups += ["".join(names[i:j]) for i, j in zip([0, *stops[:-1]], stops, strict=True)]
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units)), strict=True))
        self.facts = np.concatenate([self.facts, np.stack([*counts, n_groups, n_links, exact], axis=1)])
        self.starts = np.concatenate([self.starts, len(self.links) + np.cumsum(n_links) - n_links])
        self.links = np.concatenate([self.links, links])
        self.held += 350 * len(units) + 4 * sum(map(len, units))  # objects, table entry, facts and links of each

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its tokens of both kinds, groups and links (n x 4) and the digest of its groups; then
        the text number and the pair of every link."""
        if self.held > self.most_bytes:
            self.forget()
        split = [UNIT.split(t) if t else [] for t in texts]
        if new := set(chain.from_iterable(split)) - self.known.keys():
            self.learn(list(new))
        sizes = np.array([len(s) for s in split])
        units = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(texts)), sizes)
        kept = np.bincount(owner, weights=1 - self.facts[units, 4], minlength=len(texts)) == 0
        groups, numbers, stops = self.groups, units.tolist(), np.cumsum(sizes).tolist()
        inside = kept[owner]
        units, owner = units[inside], owner[inside]
        totals = [np.bincount(owner, weights=self.facts[units, k], minlength=len(texts)).astype(np.int64) for k in range(4)]
        digests = [
            hashlib.sha256("".join(map(groups.__getitem__, numbers[i:j]))[:-1].encode()).hexdigest() if j > i and k else ""
            for i, j, k in zip([0, *stops[:-1]], stops, kept.tolist(), strict=True)
        ]
        many = self.facts[units, 3]
        return np.stack(totals, axis=1), digests, np.repeat(owner, many), self.links[ragged(self.starts[units], many)]


def turned(pairs: np.ndarray) -> np.ndarray:
    """Pairs with the low bits of the second id in front, which deal frequent ids evenly."""
    low = (pairs >> U(ID_BITS)) & U((1 << PART_BITS) - 1)
    high = pairs >> U(ID_BITS + PART_BITS)
    return (((low << U(ID_BITS - PART_BITS)) | high) << U(ID_BITS)) | (pairs & U((1 << ID_BITS) - 1))


def aligned_runs(docs: DataFrame, first: str, second: bytes, id_col: str, text_col: str) -> DataFrame:
    """Runs of aligned documents: one row with ``docs`` and ``records``, and one for each ``part`` of its pairs."""
    kind = docs.schema[id_col].dataType
    fields = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"
    schema = f"run bigint, part int, pairs binary, totals binary, records binary, docs array<struct<doc: {kind.simpleString()}, {fields}>>"
    shape = pa.schema([("run", pa.int64()), ("part", pa.int32()), *((c, pa.binary()) for c in ("pairs", "totals", "records"))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared("aligner", (first, second), lambda: Aligner(first, second))
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def close(doc_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            nonlocal number
            sizes = [len(names) for names, *_ in held]
            shift = np.repeat(np.cumsum([0, *sizes[:-1]]), [len(o) for _, _, _, o, _ in held])
            owner = np.concatenate([o for _, _, _, o, _ in held]) + shift
            records = np.sort((turned(np.concatenate([p for *_, p in held])) << U(DOC_BITS)) | owner.astype(U))
            at = np.flatnonzero(np.concatenate([[True], records[1:] != records[:-1]])) if len(records) else np.zeros(0, np.int64)
            times = np.diff(np.append(at, len(records)))
            records = records[at]
            pairs = records >> U(DOC_BITS)
            new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
            totals = np.add.reduceat(times, new) if len(new) else new
            pairs = pairs[new]
            doc = (records & U(RUN_DOCS - 1)).astype("<u2")
            steps = np.diff(doc, prepend=doc.dtype.type(0))  # wraps around, as the sum of the steps does
            per_pair = np.diff(np.append(new, len(records))).astype("<u4")
            parts = (pairs >> U(2 * ID_BITS - PART_BITS)).astype(np.int64)
            cuts = np.searchsorted(parts, np.arange((1 << PART_BITS) + 1))
            rows = [
                {"run": number, "part": k, "pairs": pack(np.diff(pairs[a:b], prepend=U(0))), "totals": pack(totals[a:b].astype("<i8")), "records": None}
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if b > a
            ]
            body = [pack(x) for x in (per_pair, steps, times.astype("<u4"))]
            sizes_of = np.array([len(x) for x in body[:2]], dtype="<i8").tobytes()
            rows.append({"run": number, "part": None, "pairs": None, "totals": None, "records": sizes_of + b"".join(body)})
            facts = np.concatenate([f for _, f, *_ in held])
            columns = [pa.concat_arrays([n for n, *_ in held]), *(pa.array(facts[:, k]) for k in range(4)), pa.array(list(chain.from_iterable(d for _, _, d, *_ in held)), pa.string())]
            inner = pa.StructArray.from_arrays(columns, names=["doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            ends = np.zeros(len(rows) + 1, dtype=np.int32)
            ends[-1] = len(inner)
            lists = pa.ListArray.from_arrays(pa.array(ends), inner)
            plain = pa.RecordBatch.from_pylist(rows, schema=shape)
            yield pa.RecordBatch.from_arrays([*plain.columns, lists], names=[*plain.schema.names, "docs"])
            number += 1
            held.clear()

        links = docs_held = 0
        for batch in by_bytes(batches, "text", 2 << 20, RUN_DOCS // 2):
            if held and (links >= RUN_LINKS or docs_held + batch.num_rows > RUN_DOCS):
                yield from close(batch.column("doc").type)
                links = docs_held = 0
            held.append((batch.column("doc"), *aligner.align(batch.column("text").to_pylist())))
            links, docs_held = links + len(held[-1][-1]), docs_held + batch.num_rows
        if held:
            yield from close(held[0][0].type)

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, schema)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sorted runs in order with the sums of their totals.

    A heap names the run that ends first; up to there every run's next pairs are summed at once.
    """
    heap = [(int(pairs[-1]), i) for i, (pairs, _) in enumerate(runs) if len(pairs)]
    heapify(heap)
    place, found = [0] * len(runs), []
    while heap:
        bound = heap[0][0]
        going, pairs, totals = [], [], []
        for end, i in heap:
            stop = int(np.searchsorted(runs[i][0], U(bound), side="right"))
            pairs.append(runs[i][0][place[i] : stop])
            totals.append(runs[i][1][place[i] : stop])
            place[i] = stop
            if end > bound:
                going.append((end, i))
        keys, which = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.zeros(len(keys), dtype=np.int64)
        np.add.at(sums, which, np.concatenate(totals))
        found.append((keys, sums))
        heap = going
        heapify(heap)
    if not found:
        return np.zeros(0, dtype=U), np.zeros(0, dtype=np.int64)
    return np.concatenate([k for k, _ in found]), np.concatenate([s for _, s in found])


def opened(group: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (np.cumsum(unpack(p.as_py(), "<u8"), dtype=U), unpack(t.as_py(), "<i8")) for p, t in zip(group["pairs"], group["totals"], strict=True)
    ]


def pair_counts(runs: DataFrame, salts: int) -> DataFrame:
    """``part``, its ``pairs`` and their ``totals`` in all runs."""

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        pairs, totals = merge_runs(opened(group))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "pairs": [pack(np.diff(pairs, prepend=U(0)))], "totals": [pack(totals)]})

    schema = "part int, pairs binary, totals binary"
    some = runs.groupBy("part", F.pmod("run", F.lit(salts)).alias("salt")).applyInArrow(merge, schema)
    return some.groupBy("part").applyInArrow(merge, schema)


def counts_back(runs: DataFrame, counts: DataFrame, salts: int) -> DataFrame:
    """For each ``run`` and ``part`` the corpus-wide ``counts`` of its pairs, and which are the ``best`` of their second id."""

    def give(key: tuple, group: pa.Table, merged: pa.Table) -> pa.Table:
        (pairs, totals), = opened(merged)
        second = pairs >> U(ID_BITS)
        new = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1]]))
        highest = np.repeat(np.maximum.reduceat(totals, new), np.diff(np.append(new, len(pairs))))
        places = [np.searchsorted(pairs, own) for own, _ in opened(group)]
        return pa.table(
            {
                "run": group["run"],
                "part": group["part"],
                "counts": pa.array([pack(totals[p]) for p in places], pa.binary()),
                "best": pa.array([pack((totals == highest)[p]) for p in places], pa.binary()),
            }
        )

    salted = runs.withColumn("salt", F.pmod("run", F.lit(salts)))
    spread = counts.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.groupBy("part", "salt").cogroup(spread.groupBy("part", "salt")).applyInArrow(
        give, "run bigint, part int, counts binary, best binary"
    )


def document_sums(runs: DataFrame, id_col: str) -> DataFrame:
    """One row per document of ``runs`` (``docs``, ``records``, ``parts`` with the counts of its pairs)."""
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, records, parts in zip(batch.column("docs"), batch.column("records"), batch.column("parts"), strict=True):
                data = records.as_py()
                ends = 16 + np.cumsum(np.frombuffer(data[:16], dtype="<i8"))
                per_pair, steps, times = unpack(data[16 : ends[0]], "<u4"), unpack(data[ends[0] : ends[1]], "<u2"), unpack(data[ends[1] :], "<u4")
                found = sorted(parts.as_py() or [], key=lambda p: p["part"])
                sums = np.zeros((2, len(docs.values)), dtype=np.int64)
                if found:
                    doc = np.cumsum(steps, dtype="<u2")
                    for k, (column, kind) in enumerate((("best", "?"), ("counts", "<i8"))):
                        values = np.concatenate([unpack(p[column], kind) for p in found]).astype(np.int64)
                        np.add.at(sums[k], doc, np.repeat(values, per_pair) * times)
                columns = docs.values.flatten()
                yield pa.RecordBatch.from_arrays(
                    [*columns[:5], pa.array(sums[0]), pa.array(sums[1]), columns[5]], names=[id_col, *names, "groups_sha256"]
                )

    kind = runs.schema["docs"].dataType.elementType["doc"].dataType.simpleString()
    counts = ", ".join(f"{n} bigint" for n in names)
    return runs.select("docs", "records", "parts").mapInArrow(run, f"`{id_col}` {kind}, {counts}, groups_sha256 string")


def align_tokenizers(docs: DataFrame, first: str, second: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers cover each whole text, one row per row of ``docs``.

    ``first`` defines a byte-level tokenizer that reads a space and the text, ``second`` a SentencePiece
    model that adds the space itself. Returns ``id_col``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups between common ends and of links, ``n_best`` (links whose corpus-wide count is the highest of
    their second id, ties included), ``count_sum`` (the counts of all links) and the SHA-256 of the
    groups, written ``a1,a2|b1;a3|b2``. A text that is null, empty or not kept byte for byte by both has
    zeros and an empty digest. Ids may be null or repeated; other columns are not read.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "alignment")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    runs = stored(aligned_runs(docs, first, second, id_col, text_col), "runs")
    whole, parts = runs.where("part is null"), runs.where("part is not null").select("run", "part", "pairs", "totals")
    salts = max(1, -(-whole.count() // FAN))
    counts = stored(pair_counts(parts, salts), "counts")
    back = stored(counts_back(parts, counts, salts), "back")
    held = back.groupBy("run").agg(F.collect_list(F.struct("part", "counts", "best")).alias("parts"))
    return document_sums(whole.select("run", "docs", "records").join(held.hint("merge"), "run", "left"), id_col)


def read_files(folder: str | None = None, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Both tokenizers' definitions; the folder defaults to the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, first), encoding="utf-8") as a, open(os.path.join(folder, second), "rb") as b:
        return a.read(), b.read()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a SentencePiece model align on every document."""
    return align_tokenizers(table(spark, tables_dir, "documents"), *read_files())
