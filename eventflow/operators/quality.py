"""Data-quality checks on landed click events.

The generator draws users from ``[0, 1,000,000)`` written as lower-case hex without padding,
one of six configured URLs and one of three event types. Events outside those domains come
from other producers, manual replays or text mangled on the way (case, padding, spaces).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from eventflow.sources.generator import EVENT_TYPES, URLS, USERS

CANONICAL_USER = r"\A(0|[1-9a-f][0-9a-f]{0,4})\z"
HEX_DIGITS = r"\A[0-9a-f]{1,5}\z"


def _below_users(hex_col: Column) -> Column:
    return F.conv(hex_col, 16, 10).cast("long") < F.lit(USERS)


def user_id_ok(col: Column | str = "user_id") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(CANONICAL_USER) & _below_users(c)


def validation_flags(events: DataFrame) -> DataFrame:
    """Every event breaking a domain rule, with ``bad_user``, ``bad_url`` and ``bad_type``."""
    flagged = events.select(
        "*",
        (~F.coalesce(user_id_ok("user_id"), F.lit(False))).alias("bad_user"),
        (~F.coalesce(F.col("url").isin(*URLS), F.lit(False))).alias("bad_url"),
        (~F.coalesce(F.col("type").isin(*EVENT_TYPES), F.lit(False))).alias("bad_type"),
    )
    return flagged.where(F.col("bad_user") | F.col("bad_url") | F.col("bad_type"))


def bare_user_id(raw: Column) -> Column:
    """A user id without surrounding white space of any kind and leading zeros, in lower case; all zeros give ``0``."""
    cleaned = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    return F.regexp_replace(cleaned, "^0+(?=.)", "")


def canonical_user_id(raw: Column | str = "user_id") -> Column:
    """Canonical hex user id of a raw spelling, or null when it is not a valid user id.

    Surrounding white space is removed, letters are lower-cased and leading zeros dropped
    (all zeros give ``0``); the rest must be one to five hex digits below 1,000,000.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    value = bare_user_id(c)
    return F.when(value.rlike(HEX_DIGITS) & _below_users(value), value)


def user_id_spellings(events: DataFrame) -> DataFrame:
    """One row per raw user id: raw, canonical, rows."""
    return events.groupBy(F.col("user_id").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", canonical_user_id("raw").alias("canonical"), "rows"
    )


def chi_square_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution: Q(dof/2, x/2) by its closed forms."""
    if x <= 0:
        return 1.0
    y = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= y / i
            total += term
        return math.exp(-y) * total
    total = math.erfc(math.sqrt(y))
    term = math.exp(-y) / math.sqrt(math.pi * y)
    for i in range(1, (dof + 1) // 2):
        term *= y / (i - 0.5)
        total += term
    return min(1.0, total)


@pandas_udf(T.DoubleType())
def _chi_square_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else chi_square_sf(float(a), int(b)) for a, b in zip(x, dof)], dtype="float64")


def uniformity(events: DataFrame, field: str, domain: tuple[str, ...]) -> DataFrame:
    """Chi-square statistic of ``field`` against a uniform choice over ``domain``.

    Values outside the domain are left out; one row: field, n, chi_square, p_value.
    """
    k = len(domain)
    kept = events.where(F.col(field).isin(*domain))
    counts = kept.groupBy(field).agg(F.count(F.lit(1)).alias("c"))
    domain_rows = events.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in domain])).alias("v"))
    full = domain_rows.join(counts, domain_rows.v == counts[field], "left").select(
        "v", F.coalesce("c", F.lit(0)).alias("c")
    )
    stats = full.agg(F.sum("c").alias("n"), F.collect_list("c").alias("cs"))
    expected = F.col("n") / F.lit(k)
    chi = F.aggregate("cs", F.lit(0.0), lambda acc, c: acc + (c - expected) * (c - expected) / expected)
    return stats.select(
        F.lit(field).alias("field"),
        F.col("n").cast("long").alias("n"),
        F.when(F.col("n") > 0, chi).alias("chi_square"),
    ).select("field", "n", "chi_square", _chi_square_sf(F.col("chi_square"), F.lit(k - 1)).alias("p_value"))
