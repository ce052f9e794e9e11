"""URL filtering by a list of canonical URLs and by rules on host and path.

A blocked Bloom filter of the listed URLs is one small table: a row per block of 64 bits. Each
page's URL looks up its one block; only URLs whose bits are all set go on to an exact join with
the list, which removes the false positives. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict): a rule holds for its host, all subdomains, and paths that start with its own.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BITS_PER_URL, BITS_SET = 16, 4
#: At most this many blocks are kept, so the filter stays small enough to send to every executor.
MOST_BLOCKS = 1 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.`` or ``m.``, default port, trailing slash,
    page suffix or fragment. The query stays, as it may name the page."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(path_of(url), r"(\.html?|/+)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.when(host_of(url) != "", F.concat(host, path, query))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of a URL within its block, as a mask."""
    drawn = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(BITS_SET):
        place = F.shiftrightunsigned(drawn, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(listed: DataFrame, key_col: str) -> tuple[DataFrame, int]:
    """The filter of distinct keys as rows (``block``, ``bits``), and its number of blocks."""
    count = listed.select(F.approx_count_distinct(key_col)).first()[0]
    blocks = min(MOST_BLOCKS, max(1, count * BITS_PER_URL // 64))
    rows = listed.select(_block(F.col(key_col), blocks).alias("block"), _bits(F.col(key_col)).alias("bits"))
    return rows.groupBy("block").agg(F.bit_or("bits").alias("bits")), blocks


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` (host and path) and ``verdict``; null if none fits."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", listed_col: str = "url", rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to every page (replacing such columns).

    ``verdict`` is that of the longest fitting rule; without one it is ``block`` if the canonical
    form of the URL is among those of ``listed``, else ``allow``. A null URL or one without
    ``://`` has an empty host and path and is allowed. Repeated rows stay repeated. The filter has
    at most ``MOST_BLOCKS`` rows of 16 bytes, and only URLs that it does not rule out are joined with the list; a list too long for that passes more URLs on to the
    exact join and changes no verdict.
    """
    keys = listed.select(canonical(F.col(listed_col)).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    bloom, blocks = bloom_filter(keys, "_key")
    bloom = bloom.select(F.col("block").alias("_block"), F.col("bits").alias("_bits"))
    own = pages.drop("host", "path", "rule", "listed", "verdict")
    own = own.withColumn("_page_key", canonical(F.col(url_col))).withColumn("_page_block", _block(F.col("_page_key"), blocks))
    looked = own.join(F.broadcast(bloom), F.col("_page_block") == F.col("_block"), "left")
    wanted = _bits(F.col("_page_key"))
    possible = F.coalesce(F.col("_bits").bitwiseAND(wanted) == wanted, F.lit(False))
    hits = looked.where(possible).join(keys, F.col("_page_key") == F.col("_key"), "left")
    found = hits.unionByName(looked.where(~possible).withColumn("_key", F.lit(None).cast("string")))  # certainly not listed
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = found.select(
        *own.columns, host.alias("host"), path.alias("path"), F.col("_key").isNotNull().alias("listed")
    ).withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    other = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(
        *[c for c in own.columns if not c.startswith("_page_")],
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        "listed",
        F.coalesce("_rule.verdict", other).alias("verdict"),
    )
