"""Sales by day, month and channel. Orders are attributed to the business day they were placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.aggregates import total
from varve.functions.business_time import (
    MICROS_PER_SECOND,
    business_day,
    business_month,
    micros_between,
    whole_units,
)
from varve.functions.revenue import is_revenue_status, revenue
from varve.operators.diff import compare_totals
from varve.operators.percentiles import exact_percentiles
from varve.operators.ranking import top_n
from varve.operators.series import fill_missing_days_global

SALES_MEASURES = ("orders", "revenue_cents", "canceled", "returned")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, cancellations and returns by day and channel."""
    day = business_day("ordered_at").alias("day")
    return orders.groupBy(day, "channel").agg(*_sales_measures())


def latest_daily_sales(daily_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recent daily sales rows."""
    return top_n(daily_df, [F.desc("day"), F.asc_nulls_last("channel")], limit)


def daily_sales_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the daily sales rows that were added, changed or removed, with their new values."""
    diff_df = compare_totals(before_df, after_df, ["day", "channel"], SALES_MEASURES)
    change_type = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    revenue_delta = F.zeroifnull("after.revenue_cents") - F.zeroifnull(
        "before.revenue_cents"
    )
    return diff_df.select(
        "day",
        "channel",
        *(F.zeroifnull(f"after.{name}").alias(name) for name in SALES_MEASURES),
        change_type.otherwise("changed").alias("change_type"),
        revenue_delta.alias("revenue_change_cents"),
    )


def total_revenue(orders: DataFrame) -> DataFrame:
    """Return total ``revenue_cents`` as a single row; null if no order has a revenue status."""
    return orders.filter(is_revenue_status()).agg(
        F.sum("total_cents").alias("revenue_cents")
    )


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Return sales and exact buyer counts by month and channel, with subtotals and a grand total.

    Orders are pre-aggregated per buyer, so the cube expands buyer rows rather than order rows.
    """
    month = business_month("ordered_at").alias("month")
    per_buyer_df = orders.groupBy(month, "channel", "customer_id").agg(
        *_sales_measures()
    )
    level = F.lit(["month_channel", "month", "channel", "total"])[
        F.grouping_id().cast("int")
    ]
    cube_df = per_buyer_df.cube("month", "channel").agg(
        level.alias("level"),
        F.count_distinct("customer_id").alias("buyers"),
        *(F.sum(name).alias(name) for name in SALES_MEASURES),
    )
    return cube_df.select(
        "level", "month", "channel", "orders", "buyers", *SALES_MEASURES[1:]
    )


def revenue_series(daily_df: DataFrame) -> DataFrame:
    """Return daily revenue per channel over the full date range, filling missing days with 0."""
    return fill_missing_days_global(daily_df, ["channel"], "day", ["revenue_cents"])


def rolling_revenue(daily_df: DataFrame) -> DataFrame:
    """Return the revenue series with trailing 7-day and month-to-date totals."""
    channel_window = Window.partitionBy("channel").orderBy("day")
    month_window = Window.partitionBy("channel", F.trunc("day", "month")).orderBy("day")
    return revenue_series(daily_df).select(
        "day",
        "channel",
        "revenue_cents",
        F.sum("revenue_cents")
        .over(channel_window.rowsBetween(-6, 0))
        .alias("week_cents"),
        F.sum("revenue_cents").over(month_window).alias("month_to_date_cents"),
    )


def delivery_times(orders: DataFrame) -> DataFrame:
    """Return the exact median, 95th percentile and maximum delivery time per month and channel."""
    delivery_seconds = whole_units(
        micros_between("ordered_at", "delivered_at"), MICROS_PER_SECOND
    )
    deliveries_df = orders.filter("delivered_at >= ordered_at").select(
        business_month("ordered_at").alias("month"),
        "channel",
        delivery_seconds.alias("seconds"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    percentiles_df = exact_percentiles(
        deliveries_df, ["month", "channel"], "seconds", percentiles
    )
    return percentiles_df.withColumnRenamed("row_count", "deliveries")


def _sales_measures() -> list[Column]:
    return [
        F.count("*").alias("orders"),
        total(revenue()).alias("revenue_cents"),
        F.count_if(F.col("status") == "canceled").alias("canceled"),
        F.count_if(F.col("status") == "returned").alias("returned"),
    ]
