"""Customer segmentation by order recency, order frequency and item variety."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from stratamart.functions.times import date_of
from stratamart.sources.extracts import read_input
from stratamart.storage.scratch import materialize

AS_OF = date(2024, 4, 1)

_MEASURES = ("recency_days", "order_count", "item_count")


def compute_customer_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days and distinct order and item counts from orders before `as_of`."""
    return (
        orders.withColumn("age", datediff(lit(as_of), date_of("datetime_order_placed")))
        .filter("customer_id IS NOT NULL AND age > 0")
        .groupBy("customer_id")
        .agg(
            F.min("age").alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("item_id").alias("item_count"),
        )
    )


def with_segments(measures: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` column by running k-means on the log-transformed, standardized measures.

    The measures are small integers that many customers share. Clustering the distinct combinations weighted by
    customer count is equivalent and makes each iteration cheaper.
    """
    customers = materialize(measures, "customers")
    log_cols = [log1p(name) for name in _MEASURES]
    stats = customers.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols)), F.count("*")
    ).first()
    means, stddevs, count = stats
    if not count:
        return customers.withColumn("segment", lit(0))
    scaled = [
        (col - mean) / std if std > 1e-12 else lit(0.0)
        for col, mean, std in zip(log_cols, means, stddevs)
    ]
    features = array_to_vector(array(*scaled))

    combinations = materialize(
        customers.groupBy(*_MEASURES).count().sortWithinPartitions(*_MEASURES), "points"
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments, weightCol="count", solver="row", seed=1, maxIter=60, tol=0.005
    )
    model = k_means.setPredictionCol("segment").fit(
        combinations.withColumn("features", features)
    )
    return model.transform(customers.withColumn("features", features)).drop("features")


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by order recency, order frequency and item variety."""
    return with_segments(
        compute_customer_measures(read_input(spark, data_dir, "order_feed"), as_of)
    )
