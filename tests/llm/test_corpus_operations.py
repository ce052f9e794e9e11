"""Corpus operations on small rows made up for these tests, against brute force, round trips or known answers."""

from __future__ import annotations

import html
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import language, main_text, near_duplicates, packing, pieces, pii, quality, tool_calls, url_filter, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None) for i, t in enumerate(texts)], DOCS)


def test_vector_search_equals_brute_force_with_ties_copies_and_nulls(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (400, 8)).tolist()
    vectors[50:120] = [vectors[50]] * 70  # more copies than places in a result
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1, None] + [0] * 6, "x"), (902, [5, 5], "x"), (903, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    got = {}
    for r in vector_search.top_k(df, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    matrix = np.array(vectors)
    for q in range(0, 400, 50):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got[q] == [(i, scores[i]) for i in best]
    assert set(got) == set(range(0, 400, 50))
    assert vector_search.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vector_search_meets_slice_by_slice_and_sends_no_side_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_SLICE", 320)
    matrix = np.random.default_rng(4).integers(-300, 300, (400, 8))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], "vec_id long, vector array<long>")
    result = vector_search.top_k(df, F.col("vec_id") % 4 == 0, 5)
    rows = result.collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    assert len(got) == len(rows) == 500
    for q in range(0, 400, 4):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [got[q, place] for place in range(1, 6)] == [(i, scores[i]) for i in best]
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_link_copies_and_edits_and_leave_others_alone(spark):
    base = words(1, 120)
    edited = [" ".join(base[:60] + ["changed"] + base[61:]), " ".join(base).upper() + "!"]
    texts = [" ".join(base), *edited, " ".join(base[:60] + words(2, 60)), " ".join(words(5, 80)), None, "", "...", "one two", "One, two"]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}


def test_near_duplicates_of_a_chain_without_a_common_centre(spark):
    """Each text is like the next one, the ends are not alike: one group."""
    base = words(7, 200)
    texts = [" ".join(["new"] * 0 + words(100 + i, 3 * i) + base[3 * i :]) for i in range(8)]

    def shingles(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    sets = [shingles(t) for t in texts]
    groups = list(range(8))
    for _ in range(8):
        for i in range(8):
            for j in range(8):
                if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    groups[i] = groups[j] = min(groups[i], groups[j])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(8)] == groups
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(words(i, 80)) for i in range(20, 24))
    edited = " ".join(["changed", *a.split()[1:]])
    rows = [(None, a), (7, a), (3, edited), (3, edited), (3, b), (None, c), (None, c), (None, d), (None, None), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", None) for i, t in rows], DOCS)
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, edited), (3, b), (None, c), (None, d), (None, None), (5, None), (5, None)], key=str)
    groups = near_duplicates.near_duplicates(docs).collect()
    assert len(groups) == len(rows) and sum(r["first"] for r in groups) == 7
    assert [r["class_id"] for r in groups if r["doc_id"] == 7] == [3]


def test_weighted_signatures_estimate_the_probability_jaccard_similarity():
    a, b = {1: 4.0, 2: 1.0, 3: 1.0}, {1: 2.0, 3: 1.0, 4: 1.0}
    size = 4000
    found = [
        near_duplicates.signatures(np.zeros(3, np.int64), np.array(list(x), np.uint64), np.array(list(x.values())), 1, size)[0] for x in (a, b)
    ]
    every = set(a) | set(b)
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in every) for i in set(a) & set(b))
    assert abs(np.mean(found[0] == found[1]) - exact) < 0.04


def test_language_mixture_on_held_out_documents(spark, tables_dir):
    found = language.document_languages(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_mixed_and_odd_texts(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = language.train(docs)
    en, de = (docs.where(f"lang = '{x}' and n_chars > 1500").orderBy("doc_id").first()["text"][:1500] for x in ("en", "de"))
    rows = {r["doc_id"]: r for r in language.identify(documents(spark, [f"{en} {de}", None, "", "12 345 !", "é"]), model).collect()}
    assert set(rows[0]["languages"]) == {"en", "de"} and 0.3 < rows[0]["languages"]["de"] < 0.7
    assert [rows[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and rows[4]["lang_pred"] in model.languages
    assert {r["lang_pred"] for r in language.identify(documents(spark, [en]), language.train(docs.limit(0))).collect()} == {"und"}


def test_a_text_in_four_languages_names_them_all(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = language.train(docs)
    some = [docs.where((F.col("lang") == x) & (F.col("n_chars") > 1500)).orderBy("doc_id").first()["text"][:1500] for x in model.languages[:4]]
    found = language.identify(documents(spark, [" ".join(some)]), model).first()["languages"]
    assert set(found) == set(model.languages[:4]) and all(0.1 < share < 0.4 for share in found.values())


def test_quality_counts_and_outliers(spark):
    clean = [" ".join(words(i, 60)) for i in range(150)]
    junk = " ".join(w + "###$$" for w in words(999, 60))
    texts = [*clean, junk, None, "too short", "a b c d e f " * 10, "x y\n\nx y\n \nx z " + clean[0], "a b c"]
    got = {r["doc_id"]: r for r in quality.judge(quality.measure(documents(spark, texts))).collect()}
    assert all(got[i]["kept"] for i in range(150)) and not got[150]["kept"] and not got[150]["base_failed"]
    assert (got[151]["n_words"], got[151]["base_failed"]) == (0, True) and got[152]["base_failed"]
    assert got[153]["n_repeat_words"] == 60 and not got[153]["kept"]
    assert got[154]["n_dup_lines"] == 1 and got[155]["n_words"] == 2 and got[155]["word_chars"] == 4
    assert quality.judge(quality.measure(documents(spark, texts).limit(0))).count() == 0


def test_clean_texts_of_a_rare_language_are_kept_at_any_count(spark):
    """Words of a language written without spaces are as long as sentences."""
    rng = random.Random(4)
    latin = [(" ".join(words(i, 60)), "en", "web") for i in range(300)]
    # Random characters stand for sentences here.
    unspaced = [(" ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randint(10, 40))) for _ in range(20)), "zh") for _ in range(130)]
    rare = [(t, "zh", "few" if i < 6 else "many") for i, (t, _) in enumerate(unspaced)]
    alone = [(t, "ja", "web") for t, _ in unspaced[:5]]
    junk = [(" ".join(w + "###$$" for w in words(999, 60)), "en", "new")]
    rows = [(i, *r, None) for i, r in enumerate([*latin, *rare, *alone, *junk])]
    got = {r["doc_id"]: r["kept"] for r in quality.judge(quality.measure(spark.createDataFrame(rows, DOCS))).collect()}
    assert [i for i in range(len(rows)) if not got[i]] == [len(rows) - 1]


def test_pieces_have_the_best_score_and_give_the_text_back(spark):
    vocabulary = pieces.read_vocabulary()
    coder = pieces.PieceCoder(vocabulary)
    scores = {p: s for p, s in vocabulary if not p.startswith("<")}

    def best(word: str) -> float:
        top = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                score = scores.get(word[start:end], coder.unknown if end - start == 1 else -np.inf)
                top[end] = max(top[end], top[start] + score)
        return top[-1]

    for word in ["▁the", "▁internationalisation", "▁ouélle", "▁梦想", "▁x𝔘y", "▁a.b,c"]:
        ids = np.frombuffer(coder.search([word])[0], "<i4")
        found = sum(vocabulary[i][1] for i in ids if not vocabulary[i][0].startswith("<0x"))
        assert found + coder.unknown * sum(c not in scores for c in word) == pytest.approx(best(word))
    texts = ["", " ", "a  b ", "\n", "line one.\nLine two,\n\n end.", "𝔘 é\t\x00z", "word " * 3000, None]
    coded = pieces.encode_texts(documents(spark, texts), coder)
    assert [r["decoded"] for r in pieces.decode_texts(coded, coder).orderBy("doc_id").collect()] == texts


def test_main_text_leaves_out_what_surrounds_an_article(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    reader = main_text.train_reader(pages)
    made_up = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
        '<div class="cookie notice"><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First  <b>part</b><br>goes\non.'
        '<p>Second part.</article><div id="comments" class="comments"><p>Nice one!</p></div><footer>&copy; us</footer></body></html>'
    )
    rows = spark.createDataFrame([(1, made_up, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text.extract(rows, reader).collect()}
    assert got == {1: "A & B\nFirst part goes on.\nSecond part.", 2: "", 3: ""}
    rng, texts = np.random.default_rng(77), [" ".join(words(i, 25)) for i in range(50)]
    unseen = [main_text.blocks(main_text.training_page(texts, rng)) for _ in range(100)]
    labels = reader.label([main_text.features(p, main_text.Hashes()) for p in unseen])
    assert np.mean([x == b.main for p, held in zip(unseen, labels, strict=True) for b, x in zip(p, held, strict=True)]) > 0.97


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<html><head><title>t</title><meta charset=utf-8><body><p>One<p>Two", ["One", "Two"]),
        ("<head><style>p {}</style><p>One</p>", ["One"]),
        ('<p>One <svg width="1"/> more</p><p>Two</p><svg><text>no</text></svg>', ["One more", "Two"]),
        ("<p>One<svg><svg><text>no</text></svg><text>no</text></svg></p><p>Two</p>", ["One", "Two"]),
        ("<p>One<svg><path d='M0'></p><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><select><option>no<option>no</div><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><script>a = '<p>no</p>'", ["One"]),
    ],
)
def test_hidden_elements_end_where_the_page_goes_on(html, texts):
    assert [b.text for b in main_text.blocks(html)] == texts


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    texts = [None, "", "It's A test, isn't it?", "tab\tand\x1cseparator É 梦 <|endoftext|>", "ΟΔΟΣ ΟΔΟΣ, <|EndOfText|> İzmir E\u0301a x_. y.. z. 5.", *(" ".join(words(i, 40 * i)) for i in range(1, 30))]
    got = packing.pack_best_fit(packing.tokenize_pieces(documents(spark, texts), definition, 256), 256, 8).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for at in range(0, len(ids), 256)
        ]
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256


def test_fullest_sequence_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n)[0] for n in (8, 5, 6, 5, 2)] == [0, 1, 2, 1, 2]


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = ["http://a.net/x", "https://B.example.net/en/1?q", "http://example.com/de/", "ftp://x.org/fr/#a", "http://bad.org/p/", "http://ok.org/p", "http://a.net", None, "net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    listed = spark.createDataFrame([("https://www.bad.org/p.html",), (None,)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got[0] == ("a.net", "/x", "net/", "block") and got[1] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][2:] == ("example.com/de/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4] == ("bad.org", "/p/", None, "block") and got[5][2:] == (None, "allow")
    assert got[6] == ("a.net", "", None, "allow") and got[7] == got[8] == ("", "", None, "allow")


def test_surrogates_keep_format_identity_and_difference(spark):
    # Every person, number and secret here is made up for the test.
    text = "Mail jo.doe7@mail.example.com, +1 (988) 555-2485, 4111 1111 1111 1111, 10.1.2.3, password=ab12cd34ef. Mrs Anna Kowalska left. Kowalska wrote."
    rows = pii.pseudonymise(documents(spark, [text, f"Again jo.doe7@mail.example.com and jo.doe8@mail.example.com", "version 3.0, nothing here", None]), "key")
    got = {r["doc_id"]: r for r in rows.collect()}
    assert [e["kind"] for e in got[0]["entities"]] == ["email", "phone", "card", "ip", "secret", "name"]
    for secret in ("jo.doe7", "988", "4111 1111 1111 1111", "10.1.2.3", "ab12cd34ef", "Anna", "Kowalska"):
        assert secret not in got[0]["text"]
    first, second = (e["surrogate"] for e in got[1]["entities"])
    assert first == got[0]["entities"][0]["surrogate"] != second
    surname = got[0]["entities"][5]["surrogate"].split()[1]
    assert got[0]["text"].count(surname) == 2 and got[0]["entities"][5]["surrogate"].split()[0] in pii.GIVEN_NAMES["female, latin"]
    digits = [int(c) for c in got[0]["entities"][2]["surrogate"] if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert got[2]["text"] == "version 3.0, nothing here" and got[3]["text"] is None and pii.collisions(rows).isEmpty()


def test_phone_numbers_in_any_grouping_ipv6_and_later_given_names():
    # Every person, number and address here is made up for the test.
    surrogates = pii.Surrogates(b"key")
    phones = ["+15551234567", "+49 30 1234567", "030 1234567", "+33 6 12 34 56 78", "06 12 34 56 78", "(030) 1234567", "0049 30 1234567", "1-800-555-0199"]
    addresses = ["2001:db8::8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    for kind, values in (("phone", phones), ("ip", addresses)):
        for value in values:
            text, found = surrogates.replace(f"Reach {value}, or not.")
            new = found[0][1]
            assert [f[0] for f in found] == [kind] and text == f"Reach {new}, or not." and new != value and len(new) == len(value)
            assert [c for c in new if not c.isalnum()] == [c for c in value if not c.isalnum()]
    assert surrogates.replace("+15551234567")[0].startswith("+1") and surrogates.replace("030 1234567")[0].startswith("0")
    _, found = surrogates.replace("+49 30 1234567 4111 1111 1111 1111")
    assert [f[0] for f in found] == ["phone", "card"]
    for plain in ("On 01.02.2024 10:30 and 2024-01-15 12:30:45.", "0.123456789 of std::sort", "a::b", "05/06/2024 1234"):
        assert surrogates.replace(plain) == (plain, [])
    text, found = surrogates.replace("Anna Kowalska met Jennifer Lopes. Anna left, Jennifer stayed.")
    anna, jennifer = (f[1].split()[0] for f in found)
    assert text == f"{found[0][1]} met {found[1][1]}. {anna} left, {jennifer} stayed." and anna != "Anna" and jennifer != "Jennifer"


def test_permutations_map_no_two_values_to_one():
    surrogates = pii.Surrogates(b"key")
    assert sorted(surrogates.permute(i, 1000, "x") for i in range(1000)) == list(range(1000))


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # The calls and results are made up for the test.
    calls = [
        ("c", 1, "a", "search", '{"limit": 5, "query": "x"}', []),
        ("c", 2, "b", "search", '{"query": 7}', ["a"]),
        ("c", 3, "d", "search", '{"query": "y", "more": 1}', ["b", "a"]),
        ("c", 4, "e", "search", "not json", ["f"]),
        ("c", 5, "f", "other", "{}", ["e"]),
        ("c", 6, "g", "search", "[]", ["lost"]),
        ("c", 7, None, "search", '{"query": "z"}', None),
    ]
    calls = spark.createDataFrame(calls + calls[:1], "conv_id string, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("a", "found"), ("zz", "nobody asked")], "call_id string, content string")
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)], "name string, parameter string, type string, required boolean")
    got = {r["turn"]: r for r in tool_calls.link_calls(calls, results, schemas).collect()}
    assert [got[i]["step"] for i in range(1, 8)] == [0, 1, 2, None, None, 0, 0]
    assert got[1]["errors"] == [] and got[1]["json"] == '{"arguments":{"limit":5,"query":"x"},"id":"a","name":"search","result":"found"}'
    assert got[2]["errors"] == ["not of type string: query"] and got[3]["errors"] == ["unknown: more"]
    assert got[4]["errors"] == ["needs form a circle", "arguments are not a JSON object"] and "unknown tool" in got[5]["errors"]
    assert got[6]["errors"][0] == "needs an unknown call: lost" and got[7]["errors"] == ["no id"]


def test_broken_pages_are_read_in_linear_time():
    pages = ("<a " * 50_000, "<p x='" * 50_000, "<svg><p>x" * 20_000 + "</svg>", "<!x" * 50_000, "<div>" * 50_000 + "x", "<script" * 50_000)
    started = time.perf_counter()
    for page in pages:
        main_text.blocks(page)
    assert time.perf_counter() - started < 20  # a quadratic reader needs minutes
    assert [b.text for b in main_text.blocks("<p title='a > b' class=x>one<p title=it's>two<b three</p><p>four")] == ["one", "two", "four"]


def test_urls_that_differ_in_their_query_are_different_pages(spark):
    listed = spark.createDataFrame([("http://shop.example/item?id=1",)], "url string")
    urls = ["https://www.shop.example/item?id=1#top", "http://shop.example/item?id=2", "http://shop.example/item", "http://shop.example/item?", None]
    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls + urls], "url string"), listed, rules=())
    assert judged.count() == 10
    assert {r["url"] for r in judged.where("listed").collect()} == {urls[0]} and judged.where("listed").count() == 2


def test_bounds_from_cells_are_never_below_the_exact_scores():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-(2**20), 2**20, (500, 96))
    low = vectors.min(axis=0)
    step = 1 << max(0, int((vectors.max(axis=0) - low).max()).bit_length() - 8)
    asked = rng.integers(-(2**20), 2**20, (40, 96)).astype(np.float64)
    bounds = vector_search.upper_bounds(asked, ((vectors - low) // step).astype(np.uint8), low, step)
    exact = asked @ vectors.T
    assert (bounds >= exact).all() and (bounds - exact).mean() < np.abs(exact).max()


def test_main_text_of_a_page_without_telling_names(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = [b.text for r in pages.orderBy("page_id").limit(50).collect() for b in main_text.blocks(r["html"] or "") if 150 < len(b.text) < 600][:4]
    article = "".join(f"<p>{html.escape(t)}</p>" for t in texts)
    page = f"<div><a href='/'>Home</a> <a href='/'>World</a></div><div>{article}</div><div><div>Popular stories</div><a href='/x'>Ten tips</a></div><div>All rights reserved</div>"
    own = spark.createDataFrame([(1, page)], "page_id int, html string")
    assert main_text.extract(own, main_text.train_reader(pages)).first()["text"].split("\n") == texts
