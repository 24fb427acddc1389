"""Approximate aggregation and ML model queries over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.functions.business_time import month_bounds
from varve.models.forecast import forecast_revenue
from varve.models.return_risk import score_return_risk
from varve.models.segments import segment_buyers
from varve.models.settlement import estimate_settled_revenue
from varve.plans.active_customers import (
    estimate_active_customers,
    update_customer_sketches,
)
from varve.queries.replay import create_empty_lake
from varve.queries.sales import daily_sales
from varve.reports import estimates
from varve.sources.feed import Feed
from varve.sources.workspace import materialize


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ordering customers per day, per month and overall from stored sketches."""
    feed = Feed(spark, data_dir)
    lake = create_empty_lake(feed)
    update_customer_sketches(lake, feed.log("orders"))
    return estimate_active_customers(lake)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and channel."""
    return estimates.order_value_percentiles(Feed(spark, data_dir).current("orders"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts per order column and arrival month."""
    return estimates.column_profile(Feed(spark, data_dir).log("orders"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, order and product keys that each account for at least 1% of the feed."""
    feed = Feed(spark, data_dir)
    orders = feed.log("orders")
    items = feed.log("order_items")
    return estimates.hot_keys(
        {"customer_id": orders, "order_id": orders, "product_id": items}
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily revenue per channel from trend and weekly seasonality."""
    return forecast_revenue(materialize(daily_sales(spark, data_dir)))


def return_risk_model(
    spark: SparkSession, data_dir: str, first_scored_month: str = "2025-05"
) -> DataFrame:
    """Score the return risk of delivered orders with a model trained on earlier months."""
    train_before, _ = month_bounds(first_scored_month)
    return score_return_risk(Feed(spark, data_dir).current("orders"), train_before)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(Feed(spark, data_dir).current("orders"))


def settled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final settled revenue for each of the last 30 days."""
    return estimate_settled_revenue(Feed(spark, data_dir).log("orders"))
