"""Similarity links, spelling variants and tokenizer alignment against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np

from eventflow.llm import alignment, near_duplicates, shingle_join, similar_sets, spelling

DOCS = "doc_id long, text string, n_shingles string, word string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], DOCS)


def shingles(text: str, width: int) -> frozenset:
    held = text.lower().split()
    return frozenset(tuple(held[i : i + width]) for i in range(max(1, len(held) - width + 1))) if held else frozenset()


def least_reachable(sets: list[frozenset], similarity: float) -> list[int]:
    groups = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and len(x & sets[j]) >= similarity * len(x | sets[j]) - 1e-9:
                old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                groups = [new if g == old else g for g in groups]
    return groups


def edited(base: list[str], rng: random.Random, edits: int) -> str:
    out = list(base)
    for _ in range(edits):
        out[rng.randrange(len(out))] = rng.choice("xyz") + str(rng.randrange(10**6))
    return " ".join(out)


def test_links_equal_brute_force_at_all_sizes(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "one", "One", "one two", "a\x00b c d"]
    for size in (9, 11, 12, 22, 23, 33, 60, 200):  # from sets joined by their subsets to those joined by lists
        base = words(size, size)
        texts += [edited(base, rng, k % 4) for k in range(12)] + [" ".join(base[: size - k]) for k in range(4)]
    sets = [shingles(t or "", 3) for t in texts]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.linked_documents(documents(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, least_reachable(sets, 0.9), strict=True))}
    assert shingle_join.linked_documents(documents(spark, texts).limit(0)).count() == 0


def test_links_with_repeated_and_null_ids(spark):
    a, b = " ".join(words(1, 40)), " ".join(words(2, 40))
    rows = [(None, a), (4, a), (2, a), (2, a), (None, b), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in shingle_join.linked_documents(docs).collect()), key=str)
    assert got == sorted([(None, 38, 2), (4, 38, 2), (2, 38, 2), (2, 38, 2), (None, 38, None), (9, 0, 9)], key=str)


def test_boundary_between_small_and_large_follows_cost():
    sizes = shingle_join.Sizes(Fraction(9, 10))
    assert [sizes.subsets(n) for n in (9, 10, 20)] == [1, 11, 211]
    assert sizes.boundary({12: 100}) >= 12 and sizes.boundary({12: 5, 39: 100}) < 39
    for a in range(1, 400):
        group = np.searchsorted(sizes.starts, a, side="right") - 1
        assert sizes.largest(a) < sizes.starts[group + 2] and sizes.parts(group) > sizes.largest(a) - a


def test_members_apart_from_the_centre_are_still_linked(spark, tmp_path):
    """One key holds two clusters, whose members resemble only their own."""
    rng = np.random.default_rng(1)
    base = np.arange(100, dtype="<u4")
    other = np.concatenate([base[:70], np.arange(1000, 1030, dtype="<u4")])
    rows = []
    for i in range(60):
        x = (base if i % 3 else other).copy()
        x[rng.integers(0, 70, 4)] = 5000 + 10 * i + np.arange(4)
        rows.append((i, np.unique(x)))
    held = [frozenset(x.tolist()) for _, x in rows]
    sets = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in rows], "id long, packed binary")
    entries = spark.createDataFrame([(7, i, len(x)) for i, x in rows], "bucket long, id long, size long")
    labels = similar_sets.similar_groups(entries, lambda ids: sets.join(ids, "id", "left_semi"), Fraction(4, 5), str(tmp_path / "groups"))
    got = {r["id"]: r["label"] for r in labels.collect()}
    assert [got.get(i, i) for i in range(60)] == least_reachable(held, 0.8)


def test_near_copies_of_one_text_fall_into_their_groups(spark):
    rng = random.Random(3)
    base = words(4, 150)
    texts = [edited(base, rng, k % 9) for k in range(90)]
    expected = least_reachable([shingles(t, 5) for t in texts], 0.8)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert np.mean([got[i] == g for i, g in enumerate(expected)]) > 0.97  # signatures miss a link now and then


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(8)
    counts = Counter({w: rng.choice((1, 1, 30, 400)) for w in {"".join(rng.choice("ab") for _ in range(rng.randint(3, 6))) for _ in range(60)}})
    counts |= Counter({"address": 500, "adress": 30, "adres": 2, "café": 20, "cafe": 2, "a$b": 3})
    usual = {}
    for w, n in counts.items():
        best = min((v for v in counts if near(v, w)), key=lambda v: (-counts[v], v), default=None)
        usual[w] = best if best and counts[best] >= 10 * n else None

    def root(w: str) -> str:
        return root(usual[w]) if usual[w] else w

    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert got == {w: (usual[w], root(w), n, sum(near(v, w) for v in counts), counts.get(usual[w])) for w, n in counts.items()}
    assert got["adres"][:2] == ("adress", "address")
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    docs = documents(spark, ["Straße überraschung, ÜBERRASCHUNG überraschunG", None, "", "x" * 20_000 + " Address address2 addresses"])
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, damage=0).collect()}
    assert got == {"überraschung": 2, "Überraschung": 1, "x" * 20_000: 1, "address": 2, "addresses": 1}
    shorter = {r["word"]: r["n"] for r in spelling.count_words(docs, damage=1).where("length(word) < 100").collect()}
    assert all(len(w) >= 7 and w not in got for w in shorter) and sum(shorter.values()) == 4


def test_alignment_equals_a_walk_along_both_tokenizers(spark):
    first, second = alignment.read_files()
    aligner = alignment.Aligner(first, second)
    texts = [
        None, "", " ", "a  b\n\n c \n", "It's naïve, 梦想 𝔘!  end ", "x▁y", "<|endoftext|> <s>", "tab\t x\x1c y", *(" ".join(words(i, 60)) + "." for i in range(12)), "word " * 5000,
    ]
    expected, links = [], []
    for text in texts:
        a = aligner.first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = aligner.second.encode(text or "")
        spelled = [[table[i] for i in ids] for table, ids in ((aligner.spelled_a, a), (aligner.spelled_b, b))]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            expected.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        groups, held, at, i, j = [], [], (0, 0), 0, 0
        while i < len(a):
            held.append((a[i], b[j]))
            x, y = ends[0][i], ends[1][j]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append(f"{','.join(map(str, a[at[0]:i]))}|{','.join(map(str, b[at[1]:j]))}")
                at = (i, j)
        expected.append((len(a), len(b), len(groups), len(held), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(held)
    count = Counter(p for held in links for p in held)
    highest = {y: max(n for (_, z), n in count.items() if z == y) for _, y in count}
    docs = documents(spark, texts).withColumnRenamed("word", "run").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, first, second).collect()}
    for i, (facts, held) in enumerate(zip(expected, links, strict=True)):
        assert got[i] == (*facts[:4], sum(count[p] == highest[p[1]] for p in held), sum(count[p] for p in held), facts[4]), texts[i]
    assert sum(f[0] == 0 for f in expected) >= 3
    assert alignment.align_tokenizers(docs.limit(0), first, second).count() == 0


def test_runs_merge_in_order():
    rng = np.random.default_rng(2)
    runs = []
    for n in (0, 1, 50, 400, 400):
        pairs = np.unique(rng.integers(0, 600, n)).astype(np.uint64)
        runs.append((pairs, rng.integers(1, 9, len(pairs))))
    count = Counter()
    for pairs, totals in runs:
        count.update(dict(zip(pairs.tolist(), totals.tolist(), strict=True)))
    pairs, totals = alignment.merge_runs(runs)
    assert list(zip(pairs.tolist(), totals.tolist(), strict=True)) == sorted(count.items())
