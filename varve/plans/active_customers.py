"""Approximate distinct counts of ordering customers over any period, from daily HLL sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import business_day, month_of
from varve.lake import Lake
from varve.reports.estimates import HLL_PRECISION
from varve.shop import CUSTOMER_SKETCHES


def update_customer_sketches(lake: Lake, order_versions_df: DataFrame) -> None:
    """Merge the customers in the given order versions into the HLL sketch for each order day.

    Sketch unions are idempotent, so late, out-of-order and replayed data can be added safely.
    """
    table = lake.gold(CUSTOMER_SKETCHES)
    new_sketches_df = (
        order_versions_df.filter(F.isnotnull("customer_id"))
        .groupBy(business_day("ordered_at").alias("day"))
        .agg(F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"))
    )
    combined_df = table.rows().unionByName(new_sketches_df)
    table.replace(
        combined_df.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_customers(lake: Lake) -> DataFrame:
    """Estimate distinct customers per day, per month and overall, using only the sketches."""
    levels = {
        "day": F.col("day").cast("string"),
        "month": month_of("day"),
        "total": F.lit("all"),
    }
    periods = F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    return (
        lake.gold(CUSTOMER_SKETCHES)
        .rows()
        .select(F.explode(periods).alias("level", "period"), "sketch")
        .groupBy("level", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )
