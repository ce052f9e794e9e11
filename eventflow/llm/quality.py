"""Quality rules for documents: fixed limits on text statistics, then robust multivariate outliers.

For each language and source the minimum-covariance-determinant estimate of centre and spread is
found by concentration steps: keep the share of documents nearest to the current estimate,
estimate again from those, until the determinant stops falling. Documents far from the estimate
by Mahalanobis distance are rejected. The fewer documents a source has, the more its estimate leans
on that of its language, and a language with few documents on a wide prior. Everything is built-in column functions and aggregates that
combine before they shuffle, so one source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import let, table
from eventflow.session import work_path

#: White space between words: the space and the control characters tab to carriage return.
GAPS = " \t\n\x0b\x0c\r"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Transformed statistics and the least standard deviation that counts as spread in each.
FEATURES = {"word_length": 0.12, "symbol_share": 0.05, "dup_line_share": 0.06, "repeat_share": 0.12}
#: Standard deviations to expect in a language before any text is seen. Words differ most: where they
#: are written without spaces, a "word" is a phrase or a sentence.
PRIOR = {"word_length": 0.6, "symbol_share": 0.05, "dup_line_share": 0.06, "repeat_share": 0.12}
#: An estimate from so many documents counts as much as what it leans on.
LEAN_SOURCE, LEAN_LANGUAGE = 100.0, 20.0
#: For the nearest 75% of normal data in four dimensions, the covariance falls short by this factor.
NEAREST, CONSISTENCY = 0.75, 1.486


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more in the array."""

    def covered(windows: Column) -> Column:
        """The windows' positions in order of their hashes; equal neighbours are repeats."""
        keyed = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def repeats(keyed: Column) -> Column:
            def twice(k: Column, i: Column) -> Column:
                return F.get(keyed, i - 1)["x"].eqNullSafe(k["x"]) | F.get(keyed, i + 1)["x"].eqNullSafe(k["x"])

            return F.array_sort(F.transform(F.filter(keyed, twice), lambda k: k["i"]))

        def total(starts: Column) -> Column:
            added = F.transform(starts, lambda s, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - s, F.lit(size))))
            return F.aggregate(added, F.lit(0), lambda a, b: a + b)

        return let(keyed, lambda k: let(repeats(k), total))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)]))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count)).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words`` (words in repeated 5-word windows).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, GAP_PATTERN), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.translate(x, GAPS, "") != ""), lambda x: F.xxhash64(x))
    solid = F.length(F.translate(text, GAPS, ""))
    return {
        "words": words,
        "word_chars": solid.cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def measure(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id", "lang", "source")) -> DataFrame:
    """The statistics of every text with the columns ``keep``, and ``base_failed``.

    A document fails the fixed limits with fewer than 10 words, or with more than a fifth of its
    words in repeated 5-word windows.
    """
    found = text_statistics(F.col(text_col))
    counts = let(found["words"], lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    out = docs.select(
        *keep,
        counts.alias("_counts"),
        *[found[c].alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
    ).select(*keep, "_counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "_counts.n_repeat_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def features() -> list[Column]:
    """The transformed statistics, without the text's length, which says nothing about quality."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))).alias("symbol_share"),
        F.sqrt(F.col("n_dup_lines") / words).alias("dup_line_share"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeat_share"),
    ]


def _factor(spread: dict[tuple[str, str], Column]) -> list[Column]:
    """The lower Cholesky factor of a covariance matrix, as one array column per row of it."""
    names = list(FEATURES)
    low: dict[tuple[int, int], Column] = {}
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = spread[b, a]
            for k in range(j):
                rest = rest - low[i, k] * low[j, k]
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(FEATURES[a] ** 2 / 100))) if i == j else rest / low[j, j]
    return [F.array(*[low[i, j] for j in range(i + 1)]).alias(f"low_{i}") for i in range(len(names))]


def estimate(rows: DataFrame, held: Column) -> DataFrame:
    """Centre and factored covariance of each group from the rows where ``held`` is true."""
    names = list(FEATURES)
    pairs = [(a, b) for i, b in enumerate(names) for a in names[: i + 1]]
    sums = rows.where(held).groupBy("cell").agg(
        *[F.avg(n).alias(f"mean_{n}") for n in names],
        *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs],
    )
    spread = {
        (a, b): CONSISTENCY * F.col(f"`{a}*{b}`") + (FEATURES[a] ** 2 if a == b else 0.0) for a, b in pairs
    }
    low = _factor(spread)
    out = sums.select(
        "cell", F.array(*[F.col(f"mean_{n}") for n in names]).alias("centre"), F.array(*spread.values()).alias("spread"), *low
    )
    log_det = sum((F.log(F.col(f"low_{i}")[i]) for i in range(len(names))), F.lit(0.0))
    return out.withColumn("log_det", 2 * log_det)


def distance() -> Column:
    """The squared Mahalanobis distance of a row from its group's estimate."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col("centre")[i]
        for k, value in enumerate(solved):
            rest = rest - F.col(f"low_{i}")[k] * value
        solved.append(rest / F.col(f"low_{i}")[i])
    return sum((x * x for x in solved), F.lit(0.0))


#: Tables of groups with at most this many rows (under 1 KB each) are sent to every executor.
MOST_SENT = 20_000


def with_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with the written table ``groups`` by ``cell``.

    The rows of a source, which may be any share of all, stay where they are unless there are very many groups.
    """
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_SENT else groups, "cell", how)


def minimum_covariance(rows: DataFrame, folder: str, most_steps: int = 30) -> DataFrame:
    """The minimum-covariance-determinant estimate of every ``cell`` of ``rows``.

    Starts from the rows nearest to the medians and concentrates until no determinant falls by
    more than a hundredth. Raises if that takes more than ``most_steps``. Each step's estimates, one
    small row per cell, are written under ``folder``, so a lost executor costs one step at most.
    """
    spark, names = rows.sparkSession, list(FEATURES)
    medians = rows.groupBy("cell").agg(*[F.percentile_approx(n, 0.5).alias(f"mid_{n}") for n in names])
    medians.write.parquet(f"{folder}/medians")
    centred = with_groups(rows, spark.read.parquet(f"{folder}/medians")).withColumn(
        "d", sum((((F.col(n) - F.col(f"mid_{n}")) / s) ** 2 for n, s in FEATURES.items()), F.lit(0.0))
    )
    last = None
    for step in range(most_steps):
        near = centred.groupBy("cell").agg(F.percentile_approx("d", NEAREST).alias("reach"))
        near.write.parquet(f"{folder}/reach-{step}")
        path = f"{folder}/estimate-{step}"
        estimate(with_groups(centred, spark.read.parquet(f"{folder}/reach-{step}")), F.col("d") <= F.col("reach")).write.parquet(path)
        found = spark.read.parquet(path)
        if last is not None:
            fall = last.select("cell", F.col("log_det").alias("before")).join(found, "cell").agg(F.max(F.col("before") - F.col("log_det")))
            if (fall.first()[0] or 0.0) < 0.01:
                return found
        last = found
        centred = with_groups(rows, found).withColumn("d", distance())
    raise RuntimeError(f"the covariance estimates did not settle in {most_steps} steps")


def leaning(found: DataFrame, cells: DataFrame) -> DataFrame:
    """The estimate to judge each (``lang``, ``source``) by, from those of sources and of languages.

    ``cells`` has the ``cell``, the ``language`` cell and the number ``n`` of documents of each source.
    What separates the sources of a language is part of the language's spread.
    """
    names = list(FEATURES)
    pairs = [(i, j) for j in range(len(names)) for i in range(j + 1)]
    sizes = cells.groupBy("language").agg(F.sum("n").alias("total"))
    own = found.select("cell", F.col("centre").alias("c"), F.col("spread").alias("s"))
    wider = found.select(F.col("cell").alias("language"), F.col("centre").alias("c_lang"), F.col("spread").alias("s_lang"))
    both = cells.join(sizes, "language").join(own, "cell").join(wider, "language")
    share, known = F.col("n") / (F.col("n") + LEAN_SOURCE), F.col("total") / (F.col("total") + LEAN_LANGUAGE)

    def mixed(k: int, i: int, j: int) -> Column:
        prior = PRIOR[names[i]] ** 2 if i == j else 0.0
        language = known * F.col("s_lang")[k] + (1 - known) * prior
        # A source of few documents shows as little of its spread as a language of few.
        source = F.col("n") / (F.col("n") + LEAN_LANGUAGE) * F.col("s")[k] + LEAN_LANGUAGE / (F.col("n") + LEAN_LANGUAGE) * language
        return share * source + (1 - share) * language

    centre = F.array(*[share * F.col("c")[i] + (1 - share) * F.col("c_lang")[i] for i in range(len(names))])
    spread = {(names[i], names[j]): F.col("mixed")[k] for k, (i, j) in enumerate(pairs)}
    held = both.select("cell", centre.alias("centre"), F.array(*[mixed(k, i, j) for k, (i, j) in enumerate(pairs)]).alias("mixed"))
    return held.select("cell", "centre", *_factor(spread))


def judge(measured: DataFrame, cutoff: float = 30.0) -> DataFrame:
    """Add ``distance`` and ``kept`` to measured documents.

    Estimates are made per (``lang``, ``source``), a null counting as a value of its own, from
    documents that pass the fixed limits, and lean on the estimate of the same language by a weight
    that falls smoothly with the number of documents. A document is kept if it passes the fixed
    limits and its squared distance is at most ``cutoff`` (30: five in a million of normal data lie
    beyond).
    """
    spark = measured.sparkSession
    folder = work_path(spark, "quality")
    group, language = F.to_json(F.struct("lang", "source", F.lit(1).alias("by"))), F.to_json(F.struct("lang"))
    measured.select("*", *features(), group.alias("cell"), language.alias("language")).write.parquet(f"{folder}/measured")
    rows = spark.read.parquet(f"{folder}/measured")
    passed = rows.where(~F.col("base_failed"))
    passed.groupBy("cell", "language").agg(F.count("*").alias("n")).write.parquet(f"{folder}/cells")
    found = minimum_covariance(passed.select(F.explode(F.array("cell", "language")).alias("cell"), *FEATURES), folder)
    leaning(found, spark.read.parquet(f"{folder}/cells")).write.parquet(f"{folder}/leaning")
    judged = with_groups(rows, spark.read.parquet(f"{folder}/leaning"), "left").withColumn("distance", distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return judged.select(*measured.columns, "distance", kept.alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = judge(measure(table(spark, tables_dir, "documents")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
