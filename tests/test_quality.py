"""User-id canonicalisation and domain checks on made-up spellings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.operators.quality import canonical_user_id, validation_flags

CASES = [
    ("2a7f1", "2a7f1", True),
    ("2A7F1", "2a7f1", False),
    ("  2a7f1 ", "2a7f1", False),
    ("\t2a7f1\n", "2a7f1", False),
    ("02a7f1", "2a7f1", False),
    ("0", "0", True),
    ("0000", "0", False),
    ("f423f", "f423f", True),
    ("f4240", None, False),
    ("100000", None, False),
    ("xyz", None, False),
    ("", None, False),
    ("   ", None, False),
    ("é", None, False),
]


@pytest.mark.parametrize("raw,canonical,valid", CASES)
def test_canonical_and_validity(spark, raw, canonical, valid):
    row = spark.createDataFrame([(raw,)], "user_id string").select(canonical_user_id("user_id")).first()[0]
    assert row == canonical
    events = spark.createDataFrame([(1, 2, raw, "http://www.cartly.example", "visit")], "id long, ts long, user_id string, url string, type string")
    flagged = validation_flags(events).collect()
    assert (len(flagged) == 0) == valid


def test_url_and_type_must_match_exactly(spark):
    rows = [
        (1, 1, "1", "http://www.cartly.example", "visit"),
        (2, 1, "1", "HTTP://WWW.CARTLY.EXAMPLE", "visit"),
        (3, 1, "1", " http://www.cartly.example", "Click"),
        (4, 1, "1", "http://www.cartly.example/x", "refund"),
    ]
    df = spark.createDataFrame(rows, "id long, ts long, user_id string, url string, type string")
    got = {r["id"]: (r["bad_url"], r["bad_type"]) for r in validation_flags(df).orderBy("id").collect()}
    assert got == {2: (True, False), 3: (True, True), 4: (True, True)}
    assert df.where(F.col("id") == 1).count() == 1


def test_uniformity_matches_counts_from_duckdb(spark, tables_dir, duck):
    from eventflow.operators.quality import chi_square_sf
    from eventflow.plans import landed
    from eventflow.sources.generator import EVENT_TYPES, URLS

    got = {r["field"]: r for r in landed.generator_uniformity_check(spark, tables_dir).collect()}
    for field, domain in (("url", URLS), ("type", EVENT_TYPES)):
        counts = dict(duck.execute(
            f"SELECT {field}, count(*) FROM (SELECT DISTINCT id, ts, user_id, url, type FROM landed_events) GROUP BY 1"
        ).fetchall())
        kept = [counts.get(v, 0) for v in domain]
        n = sum(kept)
        expected = n / len(domain)
        chi = sum((c - expected) ** 2 / expected for c in kept)
        assert got[field]["n"] == n
        assert got[field]["chi_square"] == pytest.approx(chi, rel=1e-9)
        assert got[field]["p_value"] == pytest.approx(chi_square_sf(chi, len(domain) - 1), rel=1e-9, abs=1e-300)


def test_user_id_with_a_final_line_end_is_not_valid(spark):
    rows = spark.createDataFrame([("2a7f1",), ("2a7f1\n",)], "user_id string")
    from eventflow.operators.quality import user_id_ok

    assert [r[0] for r in rows.select(user_id_ok("user_id")).collect()] == [True, False]
