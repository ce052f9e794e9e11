"""The corpus pipeline on a few texts made up for this test, stage by stage and as a whole."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from eventflow.llm import packing


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    known = "the of and to in is was for on that with as it at by from his her which were are this but had not their one all".split()
    return " ".join(rng.choice(known) if rng.random() < 0.5 else "".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(3)) for _ in range(count)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    # The address is made up.
    texts = [*(prose(i, 120) for i in range(30)), prose(3, 120), prose(4, 120) + " More.", prose(50, 6000), f"Write to jo.doe7@mail.example.com. {prose(51, 100)}"]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(90, None, None, None, None), (91, "", "en", "web", 0), (92, "12 34 !", "en", "web", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), tables).count() == 0
        kept[name] = {r["doc_id"]: r["text"] for r in out.collect()}
    assert set(range(34)) <= set(kept["language"]) and not {90, 91, 92} & set(kept["language"])
    assert set(range(30)) <= set(kept["quality"])
    assert not {30, 31} & set(kept["near duplicates"]) and set(range(30)) <= set(kept["near duplicates"])
    assert "jo.doe7" not in kept["personal data"][33] and kept["personal data"][5] == prose(5, 120)


def test_sequences_decode_to_the_texts(spark, tables):
    tokenizer = packing.WordTokenizer(packing.read_tokenizer()).tokenizer
    found: dict[int, list] = {}
    filled: dict[int, int] = {}
    for r in corpus_pipeline.run(spark, tables).collect():
        found.setdefault(r["doc_id"], []).append((r["piece"], r["ids"]))
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
        assert r["length"] == len(r["ids"])
    assert set(range(30)) <= set(found) and not {30, 31, 90, 91} & set(found) and max(filled.values()) <= 4096
    assert len(found[32]) > 1
    for doc, seed, count in ((5, 5, 120), (32, 50, 6000)):
        ids = np.concatenate([ids for _, ids in sorted(found[doc])]).tolist()
        assert ids[-1] == 1
        # Each word ends with a piece of its own, so the words come back with single spaces.
        vocabulary = {i: p for p, i in tokenizer.get_vocab().items()}
        assert "".join(vocabulary[i] for i in ids[:-1]).replace("</w>", " ").split() == prose(seed, count).replace(".", " .").split()
