"""Purchase propensity: learn from earlier sessions, score later ones.

A logistic regression (Spark ML, trained with distributed L-BFGS over the
session rows) on session behaviour: funnel step counts before purchase,
engagement, new-user flag, duration and lifetime-value history. The fitted
pipeline is saved below the shared folder and loaded again for scoring, so
later days are scored with the stored model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.operators.sessions import FUNNEL_EVENTS

# Funnel counts usable as features (the purchase step itself is the label).
FUNNEL_FEATURES = [f"session_{n}_count" for n in FUNNEL_EVENTS if n != "purchase"]
FEATURES = FUNNEL_FEATURES + ["first_visit", "engaged", "duration_s", "has_ltv", "ltv_revenue"]


def session_features(sessions: DataFrame) -> DataFrame:
    """Numeric features and the label of each session."""
    duration = (F.unix_micros("session_end_timestamp") - F.unix_micros("session_start_timestamp")) / 1e6
    return sessions.select(
        "unique_session_id",
        "session_date",
        (F.col("session_purchase_count") > 0).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FUNNEL_FEATURES],
        F.col("session_first_visit").cast("double").alias("first_visit"),
        F.col("session_engaged").cast("double").alias("engaged"),
        duration.alias("duration_s"),
        F.col("user_ltv_revenue").isNotNull().cast("double").alias("has_ltv"),
        F.coalesce(F.col("user_ltv_revenue"), F.lit(0.0)).alias("ltv_revenue"),
    )


def train_propensity(sessions: DataFrame, train_until: dt.date, model_path: str) -> bool:
    """Fit on sessions with ``session_date <= train_until`` and save the pipeline; False if there are none."""
    data = session_features(sessions).where(F.col("session_date") <= F.lit(train_until))
    data = data.withColumn("y", F.col("label").cast("double"))
    if data.isEmpty():
        return False
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100),
        ]
    )
    pipeline.fit(data).write().overwrite().save(model_path)
    return True


# What is said of every session as long as there is nothing to learn from.
UNKNOWN_PROBABILITY = 0.5


def score_propensity(sessions: DataFrame, score_from: dt.date, model_path: str | None) -> DataFrame:
    """Purchase probability of sessions with ``session_date >= score_from`` from the saved model.

    Without a model every session has ``UNKNOWN_PROBABILITY``.
    """
    data = session_features(sessions).where(F.col("session_date") >= F.lit(score_from))
    if model_path is None:
        return data.select("unique_session_id", "label", F.lit(UNKNOWN_PROBABILITY).alias("probability"))
    scored = PipelineModel.load(model_path).transform(data)
    return scored.select(
        "unique_session_id", "label", vector_to_array("probability")[1].alias("probability")
    )
