"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised where they are read; only piece lengths and checksums are shuffled. Each
task then packs its pieces by bounded-space best fit: a fixed number of sequences is open, a piece
goes to the open sequence it fills best, and when no more may be opened the fullest is closed.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, shared, table

WORD_END = "</w>"
#: A full stop or comma between a word and white space is a token of its own.
STOP = r"([\pL\pN])([.,])(\s)"
#: White space to Arrow but not to the tokenizer's pattern, and the one letter that becomes two in lower case.
UNLIKE = "[\x1c-\x1f\u0130]"


class WordTokenizer:
    """Ids of whole texts, equal to the tokenizer's own, with each repeated word encoded once.

    For byte-pair tokenizers that lower-case, drop white space and mark word ends (``</w>``): there
    the ids of a text are the ids of its space-separated parts in a row. Parts are remembered up to
    ``most_bytes``.
    """

    def __init__(self, definition: str, most_bytes: int = 64 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.most_bytes = most_bytes
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unlike = "|".join([UNLIKE, *special])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids = np.zeros(0, dtype="<u4")
        self.ends = np.zeros(1, dtype=np.int64)  # part i has the ids between ends i and i + 1

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts; those of letters only end with one word-end piece and go many to a call."""
        words = [p for p in parts if p.isalpha()]
        others = [p for p in parts if not p.isalpha()]
        groups = [words[i : i + 64] for i in range(0, len(words), 64)]
        order, ids, sizes = [], [], []
        for group, found in zip(groups, self._encode([" ".join(g) for g in groups]), strict=True):
            cuts = np.flatnonzero(self.ends_word[found]) + 1
            if len(cuts) != len(group):
                others += group
                continue
            order += group
            ids.append(found)
            sizes.append(np.diff(cuts, prepend=0))
        single = self._encode(others)
        order += others
        self.known.update(zip(order, range(len(self.known), len(self.known) + len(order)), strict=True))
        self.ids = np.concatenate([self.ids, *ids, *single])
        sizes = np.concatenate([*sizes, np.array([len(x) for x in single], dtype=np.int64)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.held += 130 * len(order) + sum(map(len, order))  # an object and a table entry each

    def _is_unlike(self, texts: pa.Array) -> np.ndarray:
        """Texts that the tokenizer must read itself: their parts are not what it would see."""
        found = pc.match_substring_regex(texts, self.unlike, ignore_case=True).to_numpy(zero_copy_only=False).copy()
        for i in np.flatnonzero(~pc.string_is_ascii(texts).to_numpy(zero_copy_only=False)):
            found[i] |= not unicodedata.is_normalized("NFC", texts[int(i)].as_py())
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        if self.held > self.most_bytes:
            self.forget()
        texts = pc.fill_null(texts, "")
        unlike = self._is_unlike(texts)
        plain = pc.if_else(pa.array(unlike), "", texts)
        parts = pc.utf8_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(plain), STOP, r"\1 \2\3"))
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        first, count = self.ends[number], self.ends[number + 1] - self.ends[number]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)]
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
        data, cuts = ids.tobytes(), (4 * ends[cuts]).tolist()
        found = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for i in np.flatnonzero(unlike):
            found[i] = self._encode([texts[int(i)].as_py()])[0].tobytes()
        return found


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    length: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    ``tokenizer_json`` is the tokenizer's definition as text. Returns ``id_col``, ``piece`` (from
    0), ``start`` (ids of the document before the piece), ``length`` and ``ids_crc32``, with the
    ids themselves as ``ids`` if asked for. A null or empty text is one piece holding ``end_id``
    alone. Repeated rows are packed as often as they occur; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if with_ids else ""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared("word tokenizer", tokenizer_json, lambda: WordTokenizer(tokenizer_json))
        for batch in by_bytes(batches, text_col, 2 << 20):
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, data in enumerate(tokenizer.encode(batch.column(text_col))):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * length)):
                    part = data[at : at + 4 * length]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            columns = [
                batch.column(id_col).take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(sums, pa.int64()),
            ]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


class OpenBins:
    """At most ``limit`` open sequences; a bitset of their free space finds the best fit."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.free = 0  # bit f is set while a sequence with f free places is open
        self.bins: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        same = self.bins[free]
        found = same.pop()
        if not same:
            del self.bins[free]
            self.free &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it that a piece of ``length`` gets."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            free, number = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.bins.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - free


def pack_best_fit(pieces: DataFrame, capacity: int = 4096, open_bins: int = 2048, length_col: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` at which it lies there, without gaps.

    All columns of ``pieces`` are kept (columns already named ``sequence_id`` or ``offset`` are
    replaced). Pieces are dealt to tasks by a hash of the row, packed in hash order, and no
    sequence spans two tasks, so a task that runs again gives the same result. A null length or
    one outside 1..``capacity`` fails the job.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for batch in batches:
            lengths = batch.column(length_col).to_pylist()
            if any(n is None or not 0 < n <= capacity for n in lengths):
                raise ValueError(f"piece lengths must lie between 1 and {capacity}")
            placed = [bins.place(n) for n in lengths]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([p[0] for p in placed], pa.int64()), pa.array([p[1] for p in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    keys = [f.name for f in pieces.schema.fields if f.dataType.typeName() not in ("array", "map", "variant")]
    order = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    dealt = pieces.repartition(order).sortWithinPartitions(order)
    return dealt.mapInArrow(run, schema + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack their pieces, with their ids if asked for, into sequences of ``length`` ids."""
    return pack_best_fit(tokenize_pieces(docs, tokenizer_json, length, end_id, with_ids=with_ids), length)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), read_tokenizer())
