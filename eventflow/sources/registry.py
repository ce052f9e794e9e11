"""The Avro schema registry: one row per registration of a schema under a subject and version.

A job that decodes a topic looks its schema up once, on the driver, because the Spark row type
of the decoded column has to be known when the plan is built; the lookup reads a handful of
registry rows, never payload data. Subject names are compared exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from eventflow.functions.avro_schema import describe_schema


class SchemaNotFound(LookupError):
    pass


def schema_text(registry: DataFrame, subject: str, version: int | None = None) -> str:
    """Schema JSON registered under ``subject`` (exact match) and ``version``, else its latest.

    When a version was registered more than once, the registration with the greatest id wins.
    """
    rows = registry.where(F.col("subject") == subject)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    found = rows.orderBy(F.col("version").desc(), F.col("schema_id").desc()).select("schema_json").limit(1).collect()
    if not found:
        raise SchemaNotFound(f"no schema registered under subject {subject!r} version {version}")
    return found[0][0]


_DESCRIPTION = T.StructType(
    [T.StructField("spark_type", T.StringType(), True), T.StructField("error", T.StringType(), True)]
)


@arrow_udf(_DESCRIPTION)
def _describe(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        spark_type, error = describe_schema(text) if text is not None else (None, "invalid_json")
        out.append({"spark_type": spark_type, "error": error})
    return pa.array(out, type=pa.struct([("spark_type", pa.string()), ("error", pa.string())]))


def describe_schema_column(schema_json: Column | str) -> Column:
    """``struct<spark_type, error>``: the Spark catalog type a schema decodes to, or why it cannot be used."""
    col = F.col(schema_json) if isinstance(schema_json, str) else schema_json
    return _describe(col)


def schema_types(registry: DataFrame) -> DataFrame:
    """Every registration with the Spark row type it decodes to, or the reason it is unusable."""
    return registry.select(
        "schema_id", describe_schema_column("schema_json").alias("d")
    ).select("schema_id", "d.spark_type", "d.error")


def latest_schemas(registry: DataFrame) -> DataFrame:
    """Latest version per subject, its registration id, registration count and usability."""
    per_subject = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema_json"), F.struct("version", "schema_id")).alias("latest"),
        F.count(F.lit(1)).alias("registrations"),
    )
    return per_subject.select(
        "subject",
        F.col("latest.version").alias("version"),
        F.col("latest.schema_id").alias("schema_id"),
        "registrations",
        describe_schema_column(F.col("latest.schema_json")).getField("error").isNull().alias("usable"),
    )
