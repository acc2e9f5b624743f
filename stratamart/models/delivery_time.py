"""Delivery lead time prediction."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    expr,
    lit,
    log1p,
    percentile_approx,
    when,
)

from stratamart.facts.orders import read_orders_with_state
from stratamart.functions.text import last_word
from stratamart.functions.times import date_of, epoch_micros, timestamp_literal
from stratamart.operators.frames import union_all
from stratamart.storage.scratch import materialize, scratch_folder

SCORING_START_DATE = date(2024, 3, 18)

# Fallback prediction when there are no deliveries to train on.
DEFAULT_HOURS = 48

_FEATURES = ["state_id", "item_kind", "weekday"]


def with_lead_hours(orders: DataFrame) -> DataFrame:
    """Add `actual_hours` from placement to delivery; null if either time is missing or the duration is negative."""
    hours = (
        epoch_micros("delivered_on") - epoch_micros("datetime_order_placed")
    ) / 3_600_000_000
    return orders.withColumn("actual_hours", when(hours >= 0, hours))


def train(orders: DataFrame, model_path: str) -> None:
    """Train and save a model that predicts `actual_hours` from state, item category and weekday.

    Orders are aggregated to the median per feature combination, which is robust to outlier dates. Ridge regression on
    the log-transformed label then fits one multiplier per feature value. Feature hashing avoids collecting a
    vocabulary, and unseen values get a multiplier of about 1.
    """
    training_data = (
        _with_features(orders.filter("actual_hours IS NOT NULL"))
        .groupBy(*_FEATURES)
        .agg(
            log1p(percentile_approx("actual_hours", 0.5, 200)).alias("label"),
            count("*").alias("weight"),
        )
    )
    fallback_row = orders.sparkSession.range(1, numPartitions=1).select(
        lit(math.log1p(DEFAULT_HOURS)).alias("label"), lit(1e-6).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=_FEATURES,
            categoricalCols=_FEATURES,
            outputCol="features",
            numFeatures=2**14,
        ),
        LinearRegression(
            weightCol="weight", regParam=0.001, solver="l-bfgs", maxIter=20, tol=1e-4
        ),
    ]
    Pipeline(stages=stages).fit(
        materialize(union_all([training_data, fallback_row]), "lead-times")
    ).save(model_path)


def predict(orders: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_hours` from the saved model, which uses only `state_id`, `item_name` and the placement time."""
    predictions = PipelineModel.load(model_path).transform(_with_features(orders))
    return predictions.select(
        *orders.columns,
        expr("round(greatest(expm1(prediction), 0), 6) AS predicted_hours"),
    )


def _with_features(orders: DataFrame) -> DataFrame:
    weekday = dayofweek(date_of("datetime_order_placed"))
    return orders.withColumns({"item_kind": last_word("item_name"), "weekday": weekday})


def delivery_time_model(
    spark: SparkSession, data_dir: str, first_day: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the lead time of each new order using a saved model trained on historical deliveries.

    The model is trained on deliveries before `first_day` and scores orders placed on or after it.
    """
    columns = ("order_id", "item_name", "delivered_on", "datetime_order_placed")
    orders = with_lead_hours(read_orders_with_state(spark, data_dir, *columns))
    model_path = (scratch_folder(spark, "delivery-time") / "model").path
    train(orders.filter(col("delivered_on") < timestamp_literal(first_day)), model_path)
    new_orders = orders.filter(
        col("datetime_order_placed") >= timestamp_literal(first_day)
    )
    return predict(new_orders, model_path).select(
        "order_id", "actual_hours", "predicted_hours"
    )
