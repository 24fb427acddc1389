"""Approximate aggregations using sketches whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.aggregates import task_group_key
from varve.functions.business_time import business_month, month_of
from varve.functions.lineage import payload_columns
from varve.functions.revenue import is_revenue_status
from varve.operators.skew import find_frequent_values

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
HLL_PRECISION = 14


def order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate order total percentiles for revenue-generating orders per month and channel.

    Each result is an actual total from its group, with relative rank error up to ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "total_cents", [p / 100 for p in percentiles], accuracy
    )
    aggregated = (
        orders.filter(is_revenue_status())
        .groupBy(business_month("ordered_at").alias("month"), "channel")
        .agg(F.count("*").alias("orders"), estimates.alias("value_cents"))
        .withColumn("percent", F.lit(list(percentiles)))
    )
    exploded = aggregated.select(
        "month", "channel", "orders", F.inline(F.arrays_zip("percent", "value_cents"))
    )
    return exploded.select("month", "channel", "percent", "orders", "value_cents")


def column_profile(log: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per arrival month and column.

    All sketches are built in one scan. Values are hashed first, so any primitive type is supported.
    """

    def build_column_stats(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), HLL_PRECISION
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count_if(F.isnull(name)).alias("nulls"),
            sketch.alias("sketch"),
        )

    partial_stats = log.groupBy(
        F.trunc("arrival_day", "month").alias("month"), task_group_key()
    ).agg(F.array(*map(build_column_stats, payload_columns(log))).alias("columns"))
    return (
        partial_stats.select(
            month_of("month").alias("arrival_month"), F.inline("columns")
        )
        .groupBy("arrival_month", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def hot_keys(
    tables_by_key: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find the values of each key column that occur in at least ``min_share`` of its table's rows.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives.
    """
    return union_all(
        find_frequent_values(df, key, 0.75 * min_share).select(
            F.lit(key).alias("key_name"), "*"
        )
        for key, df in tables_by_key.items()
    )
