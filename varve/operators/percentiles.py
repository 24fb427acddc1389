"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute ``row_count`` and each named percentile of an integer column, per group.

    Uses the nearest-rank method: the value at rank ``ceil(n * percent / 100)`` in ascending order,
    ignoring nulls. Rows are aggregated into a histogram, then into buckets of ``2 ** bucket_bits``
    values. Bucket totals identify the bucket holding each rank, and only those buckets are sorted.
    """
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("copies"))
        .select(F.struct(*group_cols).alias("group"), "value", "copies")
        .withColumn("band", F.shiftright("value", bucket_bits))
    )

    def nearest_rank(percent: int) -> Column:
        return F.call_function("div", F.col("row_count") * percent + 99, F.lit(100))

    group_window = Window.partitionBy("group")
    buckets = histogram.groupBy("group", "band").agg(F.sum("copies").alias("size"))
    buckets = buckets.withColumns(
        {
            "row_count": F.sum("size").over(group_window),
            "below": F.sum("size").over(group_window.orderBy("band")) - F.col("size"),
        }
    )
    ranks = F.array(*map(nearest_rank, percentiles.values()))
    target_buckets = buckets.filter(
        F.exists(ranks, lambda rank: (rank - buckets.below).between(1, buckets.size))
    )

    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    cumulative_counts = histogram.join(target_buckets, ["group", "band"]).withColumn(
        "reached", F.col("below") + F.sum("copies").over(bucket_window)
    )
    percentile_exprs = [
        F.min(F.when(F.col("reached") >= nearest_rank(percent), F.col("value"))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    result = cumulative_counts.groupBy("group", "row_count").agg(*percentile_exprs)
    return result.select("group.*", "row_count", *percentiles)
