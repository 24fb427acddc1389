"""Customer lifetime value and cohort analysis.

Orders are pre-aggregated by customer so that a high-volume account cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import business_day, month_of
from varve.functions.revenue import is_revenue_status, revenue


def customer_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute orders, returns and lifetime revenue per customer, including those with no orders."""
    order_day = business_day("ordered_at")
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("status") == "returned").alias("returned"),
        F.sum(revenue()).alias("revenue_cents"),
        F.min(order_day).alias("first_order_day"),
        F.max(order_day).alias("last_order_day"),
    )
    all_customers = customers.select(
        "customer_id", business_day("signup_at").alias("signup_day")
    )
    joined = all_customers.join(order_stats, "customer_id", "left")
    return joined.fillna(0, ["orders", "returned", "revenue_cents"])


def signup_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyer counts and revenue by signup cohort and months since signup."""
    customer_cohorts = customers.select(
        "customer_id", _truncate_to_month("signup_at").alias("cohort")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_spend = (
        orders.filter(is_revenue_status())
        .groupBy("customer_id", _truncate_to_month("ordered_at").alias("month"))
        .agg(F.sum("total_cents").alias("cents"))
    )
    cohort_activity = (
        monthly_spend.join(customer_cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("buyers"), F.sum("cents").alias("revenue_cents"))
    )
    return cohort_activity.join(cohort_sizes, "cohort").select(
        month_of("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_after"),
        "cohort_size",
        "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("buyer_share"),
        "revenue_cents",
    )


def _truncate_to_month(timestamp_col: str) -> Column:
    return F.trunc(business_day(timestamp_col), "month")
