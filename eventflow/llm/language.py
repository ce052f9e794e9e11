"""Language identification by a mixture of languages per document.

Every word of a text gets a likelihood under each learned language from its character n-grams.
Expectation-maximisation then estimates which share of the words each language wrote, and the set
of languages is the one with the best likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, spaced_bytes, table

BUCKETS = 1 << 16
UNDETERMINED = "und"


def _word_bytes() -> np.ndarray:
    """Each byte as it counts in n-grams: letters of any script stay, all other ASCII is a gap."""
    kept = np.full(256, 0x20, dtype=np.uint8)
    kept[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    kept[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    kept[0x80:] = np.arange(0x80, 0x100)
    return kept


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the words of all texts, in a row.

    Returns the trigram bucket of each byte that lies in a word, the first position of each word
    in that row, and the number of words of each text.
    """
    data, ends = spaced_bytes(texts)
    data = _word_bytes()[data]
    padded = np.concatenate([np.full(2, 0x20, np.uint8), data]).astype(np.uint32)
    inside = data != 0x20
    first = inside & (padded[1:-1] == 0x20)
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    codes = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16))[inside]
    starts = np.cumsum(inside)[first] - 1
    words = np.concatenate([[0], np.cumsum(first)])[ends]
    return codes, starts, np.diff(words)


def mixture(loglik: np.ndarray, sizes: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each document's language shares among its ``allowed`` languages.

    ``loglik``: words x languages, documents in a row; ``sizes``: words per document, none empty.
    Returns the shares (documents x languages) and each document's log likelihood.
    """
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    held = np.where(np.repeat(allowed, sizes, axis=0), loglik, -np.inf)
    best = held.max(axis=1)
    like = np.exp(held - best[:, None])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = like * np.repeat(share, sizes, axis=0)
        weight /= weight.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(weight, starts) / sizes[:, None]
        share = np.maximum(share, 1e-12 * allowed)
    total = np.log((like * np.repeat(share, sizes, axis=0)).sum(axis=1) + 1e-300) + best
    return share, np.add.reduceat(total, starts)


def select_languages(loglik: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Language shares of each document after choosing its language set by penalised likelihood.

    Sets of up to three languages are always tried, larger ones for as long as the likelihood rises.
    """
    everyone = np.ones((len(sizes), loglik.shape[1]), dtype=bool)
    shares, _ = mixture(loglik, sizes, everyone, 8)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    chosen, best = np.zeros_like(shares), np.full(len(sizes), -np.inf)
    going = np.ones(len(sizes), dtype=bool)
    for count in range(1, loglik.shape[1] + 1):
        at = np.flatnonzero(going)
        if not len(at):
            break
        share, total = mixture(loglik[np.repeat(going, sizes)], sizes[at], rank[at] < count, 4 if count > 1 else 1)
        value = total - penalty * count * np.log(sizes[at] + 1.0)
        better = value > best[at]
        chosen[at[better]], best[at[better]] = share[better], value[better]
        if count >= 3:
            going[at[~better]] = False
    return chosen


class LanguageModel:
    """Log probabilities of n-gram buckets for each learned language."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.3):
        self.languages = languages
        smooth = counts + smoothing
        self.log_p = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()

    def shares(self, texts: pa.Array, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Shares (documents x languages; all 0 without a word) and words per document."""
        codes, starts, sizes = ngrams(texts)
        out = np.zeros((len(sizes), len(self.languages)))
        if len(starts) and self.languages:
            loglik = np.add.reduceat(self.log_p[codes], starts, axis=0).astype(np.float64)
            some = sizes > 0
            out[some] = select_languages(loglik, sizes[some], penalty)
        return out, sizes


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 3000,
    max_languages: int = 200,
) -> LanguageModel:
    """Learn n-gram probabilities from labelled documents.

    About ``docs_per_language`` whole texts of each label are used (a sample by hash of the id,
    so its size does not grow with the table), for the ``max_languages`` most frequent labels.
    Rows without a label or a text teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    languages = sorted(r["lang"] for r in sizes)
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.where(draw < rates[F.col("lang")]).select("lang", "text").repartition(8)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in by_bytes(batches, "text"):
            for label in batch.column("lang").unique():
                codes, _, _ = ngrams(batch.column("text").filter(pc.equal(batch.column("lang"), label)))
                found[languages.index(label.as_py())] += np.bincount(codes, minlength=BUCKETS)
        rows = [i for i in range(len(languages)) if found[i].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array([found[i].tobytes() for i in rows], pa.binary())], names=["lang", "counts"]
        )

    counts = np.zeros((len(languages), BUCKETS))
    for row in sample.mapInArrow(count, "lang int, counts binary").toLocalIterator():
        counts[row["lang"]] += np.frombuffer(row["counts"], dtype=np.int64)
    return LanguageModel(languages, counts)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    penalty: float = 2.0,
    keep: list[str] | None = None,
) -> DataFrame:
    """The languages of every whole text.

    Returns one row per row of ``docs``: ``id_col``, ``lang_pred`` (the language of most words),
    ``score`` (its share of the words) and ``languages``, a map of every language in the chosen
    set to its share. A text that is null or has no letter is ``und`` with score 0 and no
    languages, as is every text if the model learned from no document. The columns named in
    ``keep`` come along; others are not read.
    """
    kept = [id_col, *(c for c in keep or [] if c != id_col)]
    kept_schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(4, len(model.languages))
        for batch in by_bytes(batches, text_col, (8 << 20) // width):
            shares, _ = model.shares(batch.column(text_col), penalty)
            shares[~batch.column("_lettered").to_numpy(zero_copy_only=False)] = 0
            known = shares.any(axis=1) if model.languages else np.zeros(len(shares), dtype=bool)
            top = np.where(known, shares.argmax(axis=1) if model.languages else 0, len(model.languages))
            held = shares > 1e-3
            keys = names[np.nonzero(held)[1]]
            offsets = np.concatenate([[0], np.cumsum(held.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    pa.array(names[top], pa.string()),
                    pa.array(np.minimum(shares.max(axis=1, initial=0.0), 1.0), pa.float64()),
                    pa.MapArray.from_arrays(offsets, pa.array(keys, pa.string()), pa.array(shares[held], pa.float64())),
                ],
                names=[*kept, "lang_pred", "score", "languages"],
            )

    texts = docs.select(*dict.fromkeys([*kept, text_col]), has_letter(F.col(text_col)).alias("_lettered"))
    return texts.mapInArrow(run, f"{kept_schema}, lang_pred string, score double, languages map<string,double>")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on: a quarter, by checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
