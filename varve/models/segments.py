"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import business_day
from varve.functions.revenue import is_revenue_status, revenue
from varve.sources.workspace import materialize

BUYERS_PER_TASK = 500_000
MIN_TASKS = 8


def compute_buyer_activity(orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency, order count and revenue from revenue-generating orders.

    Recency is the number of days from the buyer's last purchase to the latest order overall.
    """
    day = business_day("ordered_at")
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max(day).alias("last_order_day"),
            F.max(F.when(is_revenue_status(), day)).alias("last_purchase_day"),
            F.count_if(is_revenue_status()).alias("orders"),
            F.sum(revenue()).alias("revenue_cents"),
        )
    )
    as_of_day = customers.agg(F.max("last_order_day")).scalar()
    return customers.filter("customer_id IS NOT NULL AND orders > 0").select(
        "customer_id",
        F.datediff(as_of_day, "last_purchase_day").alias("recency_days"),
        "orders",
        "revenue_cents",
    )


def segment_buyers(
    orders: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return buyer activity with a k-means ``segment``, numbered by descending spend.

    K-means samples its initial centroids per partition. Partitioning and row order therefore depend
    only on the customer IDs and buyer count, which makes the segments reproducible on any cluster.
    """
    buyers = compute_buyer_activity(orders)
    features = [
        F.col("recency_days").cast("double"),
        F.log1p("orders"),
        F.log1p(F.greatest("revenue_cents", F.lit(0))),
    ]
    num_buyers, *feature_stats = buyers.agg(
        F.count("*"), *map(_mean_and_stddev, features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", F.lit(0))
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    )
    points = buyers.withColumn("features", array_to_vector(F.array(*scaled)))

    num_partitions = max(MIN_TASKS, math.ceil(num_buyers / BUYERS_PER_TASK))
    repartitioned = points.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(repartitioned)
    negated_spend = [-centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(range(len(negated_spend)), key=negated_spend.__getitem__)
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(points).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )


def _mean_and_stddev(feature: Column) -> Column:
    """Return the mean and population standard deviation as an array.

    Both are rounded to nine decimals because their low-order bits depend on summation order.
    """
    return F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))
