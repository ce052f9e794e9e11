"""Spelling variants of words, grouped with the usual form by permuterm rotations.

A word with an end mark is entered under all of its rotations, in which the place of an edit comes
last. Words that differ by one replaced character there agree in all but the last character, and the
word without that character is the rest itself. Equal rests therefore stand side by side once the
rotations are sorted, and a group holds at most one word for each letter of the alphabet and one
shorter word, whatever the number of words.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import table
from eventflow.session import work_path

#: Latin letters, and the two signs that lie between them in Unicode.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 7, damage: int = 31) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, for words of at least ``least_length`` characters.

    Words are runs of Latin letters, in lower case where ASCII has one. To have known misspellings to
    find, a word loses one character wherever the CRC-32 of ``<id>:<word>`` is divisible by
    ``damage``; 0 leaves all words as they are.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    words = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))
    words = words.select("id", F.translate("word", UPPER, LOWER).alias("word"))
    if damage:
        code = F.crc32(F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("")), "word").cast("binary"))
        cut = (F.col("code") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), cut), F.substring("word", cut + 2, F.length("word")))
        words = words.withColumn("code", code).select(F.when(F.col("code") % damage == 0, shorter).otherwise(F.col("word")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two different words one edit apart, in both directions.

    An edit inserts, deletes or replaces one character. Each pair comes from one group only: a
    character is dropped from a run of equal ones at its first place.
    """
    length = F.length("word")

    def rest(i, skipped: int):
        """The rotation that starts after place ``i``, without the ``skipped`` characters there."""
        return F.concat(F.expr("word").substr(i + 1 + skipped, length), F.lit(END), F.expr("word").substr(F.lit(1), i))

    def entry(i, edited: bool):
        at = F.expr("word").substr(i + 1, F.lit(1))
        first = (i == 0) | (at != F.expr("word").substr(i, F.lit(1)))
        return F.struct(
            rest(i, int(edited)).alias("rest"),
            F.lit(edited).alias("edited"),
            (first if edited else F.lit(True)).alias("first"),
        )

    places = F.sequence(F.lit(0), length - 1)
    entries = F.concat(
        F.transform(places, lambda i: entry(i, True)),
        F.transform(F.sequence(F.lit(0), length), lambda i: entry(i, False)),
    )
    rotations = words.select("word", "n", F.explode(entries).alias("e")).select("word", "n", "e.*")
    groups = rotations.groupBy("rest").agg(F.collect_list(F.struct("word", "n", "edited", "first")).alias("held")).where(F.size("held") > 1)
    pairs = groups.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b"))
    replaced = F.col("a.edited") & F.col("b.edited")
    moved = (F.col("a.edited") != F.col("b.edited")) & F.col("a.first") & F.col("b.first")
    return pairs.where((F.col("a.word") != F.col("b.word")) & (replaced | moved)).select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")
    )


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word in ``words`` (``word``, ``n``): ``word, form, root, n, n_near, form_n``.

    A word's ``form`` is the most frequent word one edit away (ties: the first in code-point order) if
    it is at least ``times`` as frequent, else null. ``root`` is where the forms end, the word itself if
    it has none; ``n_near`` counts the words one edit away. Words must be distinct and not null.
    """
    spark, folder = words.sparkSession, work_path(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )
    usual = F.col("near_n") >= times * F.col("n")
    found = found.select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n"))
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")

    # Frequencies grow along the forms, so a chain is short; each turn doubles the distance.
    most = found.agg(F.max("form_n")).first()[0] or 1
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(ceil(log(max(2.0, log(most, max(times, 2)) + 1), 2))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("far"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("far", "root").alias("root"))
        steps.write.parquet(f"{folder}/roots-{turn}")
        steps = spark.read.parquet(f"{folder}/roots-{turn}")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents that occur at least twice."""
    return group_variants(count_words(table(spark, tables_dir, "documents")).where("n >= 2"))
