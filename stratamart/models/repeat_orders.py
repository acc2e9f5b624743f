"""Predict each customer's probability of placing a repeat order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, lit, log, log1p, when

from stratamart.functions.times import date_of
from stratamart.operators.frames import union_all
from stratamart.sources.extracts import read_input
from stratamart.storage.scratch import materialize, scratch_folder

CUTOFF = date(2024, 3, 11)
HORIZON = timedelta(days=14)

# Half-life of the exponential decay used to weight each day with an order.
HALF_LIFE_DAYS = 21

_FEATURES = ["activity", "silence"]


def build_customer_features(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build features from orders before `cutoff` and the `ordered_again` label for customers with such orders."""
    age = datediff(lit(cutoff), date_of("datetime_order_placed"))
    order_days = (
        orders.select("customer_id", age.alias("age"))
        .dropna()
        .filter(col("age") > -HORIZON.days)
        .distinct()
    )
    past_age = when(col("age") > 0, col("age"))
    # Scale and round the weights to integers so that the sum doesn't depend on row order.
    weight = F.round(F.pow(0.5, past_age / HALF_LIFE_DAYS) * 1e9)
    return (
        order_days.groupBy("customer_id")
        .agg(
            log1p(F.sum(weight) / 1e9).alias("activity"),
            log(F.min(past_age)).alias("silence"),
            bool_or(col("age") <= 0).alias("ordered_again"),
        )
        .filter("silence IS NOT NULL")
    )


def train(orders: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit and save a logistic regression, using a training cutoff one horizon before `cutoff`.

    Orders on or after `cutoff` are not used. One synthetic example per class is added as a prior, so that training
    succeeds even if the history is empty or contains only one class.
    """
    training_df = build_customer_features(orders, cutoff - HORIZON).selectExpr(
        *_FEATURES, "double(ordered_again) AS label"
    )
    classes = orders.sparkSession.range(2, numPartitions=1)
    prior_df = classes.selectExpr(
        "1D AS activity", "2D AS silence", "double(id) AS label"
    )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(
        materialize(union_all([training_df, prior_df]), "examples")
    ).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to the output of `build_customer_features`, adding the repeat order `probability`."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        *features.columns,
        F.round(vector_to_array(col("probability"))[1], 6).alias("probability"),
    )


def repeat_order_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering within two weeks, to identify churn risk.

    The prediction window starts at `cutoff`, and `ordered_again` holds the actual outcome.
    """
    orders = read_input(spark, data_dir, "order_feed")
    model_path = (scratch_folder(spark, "repeat-orders") / "model").path
    train(orders, cutoff, model_path)
    return score(build_customer_features(orders, cutoff), model_path).drop(*_FEATURES)
