"""SentencePiece encoding and decoding of whole texts.

A text is split into the pieces of a vocabulary so that the sum of their log scores is greatest
(Viterbi). Matching pieces are found in a double-array trie; a character that no piece covers
becomes byte pieces. White space is written as a marker before the word, so decoding gives the
text back. No piece spans the start of a word, so each distinct word is searched once per task,
and all new words of a slice are searched together.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, table

MARKER = "▁"
STOPS = (".", ",")


class DoubleArrayTrie:
    """A trie over bytes in three arrays: the child of node s by byte c is t = base[s] + c + 1 if check[t] = s."""

    def __init__(self, words: dict[bytes, int]):
        root: dict = {}
        for word, number in words.items():
            node = root
            for c in word:
                node = node.setdefault(c, {})
            node[-1] = number
        size = 512 + 2 * sum(map(len, words))
        self.base, self.check, self.value = (np.full(size, fill, dtype=np.int64) for fill in (0, -1, -1))
        taken = bytearray(size)
        taken[0] = 1
        queue, start = deque([(0, root)]), 0
        while queue:
            at, node = queue.popleft()
            self.value[at] = node.pop(-1, -1)
            if not node:
                self.base[at] = 0
                continue
            codes = sorted(node)
            base = max(0, taken.find(0, start) - codes[0] - 1)
            while any(taken[base + c + 1] for c in codes):
                base += 1
            if len(codes) == 1:
                start = max(start, base + codes[0] - 256)
            self.base[at] = base
            for c in codes:
                taken[base + c + 1] = 1
                self.check[base + c + 1] = at
                queue.append((base + c + 1, node[c]))
        used = taken.rfind(1) + 257  # a child is looked up within one byte's reach of any state
        self.base, self.check, self.value = (x[:used].astype(np.int32) for x in (self.base, self.check, self.value))

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """All words found at ``starts`` and ending by ``ends``: indexes into starts, length, word numbers."""
        at, state, length = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64), 0
        while len(at):
            inside = starts[at] + length < ends[at]
            at, state = at[inside], state[inside]
            child = self.base[state] + data[starts[at] + length] + 1
            real = self.check[child] == state
            at, state, length = at[real], child[real], length + 1
            found = self.value[state] >= 0
            yield at[found], length, self.value[state[found]]


class PieceCoder:
    """Encodes and decodes with a vocabulary of (piece, log score); byte pieces are named <0x00> to <0xFF>."""

    def __init__(self, vocabulary: list[tuple[str, float]], most_words: int = 400_000):
        self.scores = np.array([s for _, s in vocabulary])
        self.bytes_at = {int(p[3:5], 16): i for i, (p, _) in enumerate(vocabulary) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        if len(self.bytes_at) != 256:
            raise ValueError("the vocabulary lacks byte pieces")
        plain = {p: i for i, (p, _) in enumerate(vocabulary) if p and i not in self.bytes_at.values() and p not in ("<unk>", "<s>", "</s>")}
        if any(MARKER in p.lstrip(MARKER) for p in plain):
            raise ValueError("pieces that hold the start of a word after other characters are not supported")
        self.trie = DoubleArrayTrie({p.encode(): i for p, i in plain.items()})
        self.unknown = float(self.scores.min()) - 10.0
        self.byte_ids = np.array([self.bytes_at[c] for c in range(256)])
        self.spanned = {p[i : i + 2] for p in plain for i in range(len(p) - 1)}
        if any("\n" in p for p in plain):
            raise ValueError("pieces that hold a line end are not supported")
        self.known: dict[str, bytes] = {}
        self.most_words = most_words
        self.spelled = [b"" for _ in vocabulary]
        for p, i in plain.items():
            self.spelled[i] = p.replace(MARKER, " ").encode()
        for c, i in self.bytes_at.items():
            self.spelled[i] = bytes([c])

    def search(self, words: list[str]) -> list[bytes]:
        """The best pieces of each word, as packed 32-bit ids; all words are searched side by side."""
        coded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(c) for c in coded])
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        owner, ends = word[leads], (first + sizes)[word[leads]]
        width = np.diff(np.append(leads, len(data)))
        # Node p + w stands before byte p of word w; a word's last node stands after its last byte.
        froms, tos, ids = [leads + owner], [leads + width + owner], [np.full(len(leads), -1)]
        for at, length, number in self.trie.matches(data, leads, ends):
            froms.append(leads[at] + owner[at])
            tos.append(froms[-1] + length)
            ids.append(number)
        source, target, piece = map(np.concatenate, (froms, tos, ids))
        gain = np.where(piece < 0, self.unknown, self.scores[piece])
        nodes = len(data) + len(words)
        begins = first + np.arange(len(words))
        depth = target - np.repeat(begins, sizes + 1)[target]
        order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 1 << 16 else depth, kind="stable")
        source, target, piece, gain = source[order], target[order], piece[order], gain[order]
        best = np.full(nodes, -np.inf)
        best[begins] = 0.0
        via = np.zeros(nodes, dtype=np.int64)
        cuts = np.flatnonzero(np.diff(depth[order], prepend=0, append=np.iinfo(np.int64).max)).tolist()
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            to = target[low:high]
            reached = best[source[low:high]] + gain[low:high]
            np.maximum.at(best, to, reached)
            won = np.flatnonzero(reached == best[to])
            via[to[won]] = won + low
        ends, used = begins + sizes, np.zeros(nodes, dtype=bool)
        while len(ends):  # walk all words back along their best pieces
            used[ends] = True
            ends = source[via[ends]]
            going = ends > begins
            ends, begins = ends[going], begins[going]
        used = np.flatnonzero(used)
        edge, owner = via[used], np.repeat(np.arange(len(words)), sizes + 1)[used]
        count = np.where(piece[edge] < 0, target[edge] - source[edge], 1)
        ids = np.repeat(piece[edge], count)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(source[edge] - owner, count)
        ids[ids < 0] = self.byte_ids[data[place[ids < 0]]]
        packed = ids.astype("<i4").tobytes()
        stops = 4 * np.cumsum(np.bincount(owner, weights=count, minlength=len(words)).astype(np.int64))
        return [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Search new words; a final stop is searched apart where no piece can span it."""
        stopped = [w for w in words if w[-1:] in STOPS and len(w) > 1 and w[-2:] not in self.spanned]
        new = words.difference(stopped)
        new.update(w[:-1] for w in stopped)
        new.update(STOPS)
        new = list(new - self.known.keys())
        for at in range(0, len(new), 4_000):
            some = new[at : at + 4_000]
            self.known.update(zip(some, self.search([w if w[:1] in (MARKER, "\n") else MARKER + w for w in some]), strict=True))
        stops = dict(zip(STOPS, self.search(list(STOPS)), strict=True))
        self.known.update((w, self.known[w[:-1]] + stops[w[-1]]) for w in stopped)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the text gets a marker in front, and each space becomes one."""
        split = []
        for text in texts:
            if MARKER in text or "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append(re.findall(f"{MARKER}+[^{MARKER}]*", MARKER + text.replace(" ", MARKER)))
            else:  # no piece holds a line end, so a new line starts a part too, one without a marker
                split.append(text.replace("\n", " \n").split(" ") if text else [])
        if len(self.known) > self.most_words:
            self.known.clear()
        if missing := set(chain.from_iterable(split)) - self.known.keys():
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: markers become spaces, the first one goes; broken UTF-8 is replaced."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def read_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """Pieces and log scores of a SentencePiece model; the folder defaults to TOKENIZER_DIR.

    A model built by merging scores its pieces by minus their rank. Ranks become log
    probabilities by Zipf's law; other scores are log probabilities already.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    found = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    if all(s == int(s) for _, s in found):
        total = np.log(np.sum(1.0 / (np.arange(len(found)) + 2.7)))
        found = [(p, float(-np.log(2.7 - s) - total)) for p, s in found]
    return found


def encode_texts(docs: DataFrame, coder: PieceCoder, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the piece ids of every whole text as ``ids_col`` (replaced if it exists).

    A null text has null ids, an empty one none. All other columns are kept.
    """
    docs = docs.drop(ids_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text_col):
            texts = batch.column(text_col)
            coded = coder.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends), ids, mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, `{ids_col}` array<int>")


def decode_texts(coded: DataFrame, coder: PieceCoder, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of piece ids as ``text_col`` (replaced if it exists); null ids have a null text.

    Gives the encoded text back exactly, except that a literal marker character returns as a space.
    """
    coded = coded.drop(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if not x.is_valid else coder.decode(x.values.to_numpy(zero_copy_only=False)) for x in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in coded.schema.fields)
    return coded.mapInArrow(run, f"{schema}, `{text_col}` string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    coder = PieceCoder(read_vocabulary())
    coded = encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), coder)
    back = decode_texts(coded, coder)
    return back.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
