"""Estimates of the final, settled revenue of recent order days.

A day's revenue keeps changing for weeks: pending orders ship, shipped orders are returned, and some
orders arrive late in the lake. As in an insurance loss development triangle, settled days are used
to estimate the change: for each status and order age, they give the share of the observed value
that ended up as revenue. The median across those days is used, so the estimate is robust to a
mistyped amount that distorts a single day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.aggregates import total
from varve.functions.business_time import business_day
from varve.functions.lineage import ARRIVAL_COLUMNS
from varve.functions.revenue import is_revenue_status, revenue
from varve.operators.versions import get_latest_records_per_period
from varve.sources.workspace import materialize

SETTLING_DAYS = 30


def estimate_settled_revenue(
    order_log: DataFrame, settling_days: int = SETTLING_DAYS
) -> DataFrame:
    """Estimate the final revenue of each order day in the last ``settling_days`` of an order log.

    A combination of status and age that never occurs in the settled days keeps its current revenue.
    Days after the last arrival get no estimate, since their few early rows are not representative.

    Returns:
        ``day``, its ``age_days`` at the last arrival, the current ``booked_cents``, the expected
        ``to_ship_cents`` from orders not yet counted as revenue, ``to_lose_cents`` from those that
        are, ``unseen_cents`` from late-arriving orders, and the net total ``settled_cents``.
    """
    intervals = materialize(_status_value_intervals(order_log))
    ages = F.explode(F.sequence(F.lit(0), F.lit(settling_days - 1)))
    settled = intervals.filter(F.col("age_days") >= settling_days).withColumn(
        "age_days", ages
    )
    is_valid_at_age = F.expr(
        "age_days >= from_age AND (until_age IS NULL OR age_days < until_age)"
    )
    is_before_arrival = F.expr("is_first AND age_days < from_age")
    realization_rates = (
        settled.filter(is_valid_at_age)
        .groupBy("status", "age_days", "day")
        .agg(F.try_divide(F.sum("final_cents"), F.sum("cents")).alias("ratio"))
        .groupBy("status", "age_days")
        .agg(F.median("ratio").alias("share"))
    )
    late_revenue = F.zeroifnull(_sum_if(is_before_arrival, "final_cents"))
    late_arrival_rates = (
        settled.groupBy("age_days", "day")
        .agg(
            F.try_divide(late_revenue, _sum_if(is_valid_at_age, "cents")).alias("ratio")
        )
        .groupBy("age_days")
        .agg(F.median("ratio").alias("unseen_share"))
    )

    recent = (
        intervals.filter(
            F.col("age_days").between(0, settling_days - 1) & F.isnull("until_age")
        )
        .join(realization_rates, ["status", "age_days"], "left")
        .join(late_arrival_rates, "age_days", "left")
        .withColumn(
            "expected",
            F.col("cents") * F.coalesce("share", is_revenue_status().cast("double")),
        )
    )
    daily_estimates = recent.groupBy("day", "age_days").agg(
        total(revenue(amount="cents")).alias("booked_cents"),
        _round_to_cents(_sum_if(~is_revenue_status(), "expected")).alias(
            "to_ship_cents"
        ),
        _round_to_cents(_sum_if(is_revenue_status(), "cents - expected")).alias(
            "to_lose_cents"
        ),
        _round_to_cents(F.sum(F.expr("cents * unseen_share"))).alias("unseen_cents"),
    )
    settled_revenue = F.expr(
        "booked_cents + to_ship_cents - to_lose_cents + unseen_cents"
    )
    return daily_estimates.withColumn("settled_cents", settled_revenue)


def _status_value_intervals(order_log: DataFrame) -> DataFrame:
    """Sum order value by order day, status and the age interval in which the lake showed it."""
    versions = get_latest_records_per_period(
        order_log, ["order_id"], ("updated_at", *ARRIVAL_COLUMNS), "arrival_day"
    )
    arrival_window = Window.partitionBy("order_id").orderBy("arrival_day")
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = versions.withColumns(
        {
            "day": F.last(business_day("ordered_at")).over(full_window),
            "final_cents": F.last(revenue()).over(full_window),
            "replaced_on": F.lead("arrival_day").over(arrival_window),
            "is_first": F.row_number().over(arrival_window) == 1,
        }
    )
    intervals = versions.groupBy(
        "day",
        F.datediff("arrival_day", "day").alias("from_age"),
        F.datediff("replaced_on", "day").alias("until_age"),
        "status",
        "is_first",
    ).agg(
        F.sum("total_cents").alias("cents"), F.sum("final_cents").alias("final_cents")
    )
    return intervals.withColumn(
        "age_days", F.datediff(order_log.agg(F.max("arrival_day")).scalar(), "day")
    )


def _sum_if(condition: Column, amount_expr: str) -> Column:
    return F.sum(F.when(condition, F.expr(amount_expr)))


def _round_to_cents(amount: Column) -> Column:
    return F.zeroifnull(F.rint(amount)).cast("bigint")
