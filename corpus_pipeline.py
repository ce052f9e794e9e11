"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents its predecessor kept, and is
written as Parquet before the next one starts, so a lost executor repeats one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import language, near_duplicates, packing, pii, quality
from eventflow.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and label the others with theirs."""
    found = language.identify(docs, language.train(docs), keep=docs.columns)
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.judge(quality.measure(docs, keep=docs.columns)).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the least id."""
    return near_duplicates.keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    replaced = pii.pseudonymise(docs, pii.release_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, as token ids, into training sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.read_tokenizer(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_sound_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``; returns the packed pieces."""
    folder = work_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
