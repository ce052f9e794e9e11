"""Models over landed click events: behaviour segments and next-day purchase propensity.

Both train with Spark MLlib, whose estimators aggregate over partitions (k-means assignment
sums, logistic-regression gradients) so training data never gathers in one place; only model
coefficients and centers reach the driver. Every job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.features import canonical_events, daily_activity_features, user_profile_features
from eventflow.operators.windows import DAY_MS
from eventflow.session import work_path
from eventflow.sources.tables import EVENT_COLUMNS, landed_events

SEGMENT_FEATURES = [
    "log_events",
    "log_sessions",
    "events_per_session",
    "active_days",
    "share_visit",
    "share_click",
    "share_purchase",
    "share_night",
    "share_morning",
    "share_afternoon",
    "share_evening",
]

PROPENSITY_FEATURES = [
    "events",
    "visits",
    "clicks",
    "purchases",
    "urls",
    "events_7d",
    "visits_7d",
    "clicks_7d",
    "purchases_7d",
    "gap_days",
]


def segment_users(profiles: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments over standardised profile features: user_id, segment and the features."""
    prepared = profiles.fillna(0.0).withColumn("log_events", F.log1p("events")).withColumn(
        "log_sessions", F.log1p("sessions")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def user_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into behaviour segments from event mix, session counts and activity times.

    The profiles are written once to the shared work folder before k-means passes over them.
    """
    events = canonical_events(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))
    path = work_path(spark, "user-profiles")
    user_profile_features(events).write.parquet(path)
    return segment_users(spark.read.parquet(path))


def labelled_days(events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Daily features with ``label`` = 1 when the user purchases on the following day."""
    daily = daily_activity_features(events, as_of=as_of).withColumn("gap_days", F.coalesce("days_since_active", F.lit(0)).cast("double"))
    buyers = daily.where(F.col("purchases") > 0).select("user_id", (F.col("day") - 1).alias("day"), F.lit(1.0).alias("label"))
    return daily.join(buyers, ["user_id", "day"], "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def train_propensity(labelled: DataFrame, last_day: int, holdout_days: int = 3):
    """Fit on days before the holdout, measure area under ROC on the holdout days.

    The last day has no known next day and is never used for training.
    """
    known = labelled.where(F.col("day") < last_day)
    train = known.where(F.col("day") < last_day - holdout_days)
    holdout = known.where(F.col("day") >= last_day - holdout_days)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(holdout))
    return model, auc


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's chance to purchase on the day after the last day with events.

    Columns: user_id, day (UTC day number of the features), score, holdout_auc (the model's
    area under ROC on the held-out days, for judging the scores). The labelled daily rows are
    written once to the shared work folder, since training passes over them many times.
    """
    events = canonical_events(landed_events(spark, tables_dir).select(*EVENT_COLUMNS))
    path = work_path(spark, "propensity-days")
    last_day = events.agg(F.floor(F.max("ts") / F.lit(DAY_MS))).first()[0]
    labelled_days(events, last_day).fillna(0.0, subset=PROPENSITY_FEATURES).write.parquet(path)
    labelled = spark.read.parquet(path)
    model, auc = train_propensity(labelled, last_day)
    return model.transform(labelled.where(F.col("day") == last_day)).select(
        "user_id", "day", vector_to_array("probability")[1].alias("score"), F.lit(auc).alias("holdout_auc")
    )
