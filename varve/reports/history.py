"""Order history reports built from the order change log.

``updated_at`` is the event time and ``arrival_day`` is the ingestion date. An order can have an
unbounded number of versions, so before applying a window they are deduplicated to one per day or
month, or split into slices of bounded size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.business_time import (
    MICROS_PER_HOUR,
    business_day,
    business_month,
    micros_between,
    month_of,
)
from varve.functions.lineage import ARRIVAL_COLUMNS, payload_columns
from varve.functions.revenue import revenue
from varve.operators.periods import (
    add_suffix_min,
    estimate_slice_rows,
    build_state_periods,
)
from varve.operators.series import fill_missing_days_per_group
from varve.operators.versions import get_latest_records, get_latest_records_per_period
from varve.shop import PRECEDING_STATUS

_VERSION_COLUMNS = ("updated_at", *ARRIVAL_COLUMNS)
_OPEN_STATUSES = ("pending", "shipped")


def orders_as_of(log_df: DataFrame, as_of_day: date) -> DataFrame:
    """Return each order as of an arrival day, flagging whether status or total changed since."""
    output_columns = ("ordered_at", "status", "total_cents", "delivered_at")
    version = F.struct(*_VERSION_COLUMNS, *output_columns)
    latest_df = log_df.groupBy("order_id").agg(
        F.max(F.when(F.col("arrival_day") <= as_of_day, version)).alias("known"),
        F.max(version).alias("final"),
    )
    is_unchanged = F.expr(
        "known.status <=> final.status AND known.total_cents <=> final.total_cents"
    )
    return latest_df.filter("known IS NOT NULL").select(
        "order_id",
        *(f"known.{name}" for name in (*output_columns, "updated_at")),
        (~is_unchanged).alias("changed_since"),
    )


def order_status_history(log_df: DataFrame) -> DataFrame:
    """Return each order's SCD Type 2 status history; the current period has a null ``valid_to``."""
    return _status_periods(log_df).select(
        "order_id", "valid_from", "valid_to", "status", "versions"
    )


def status_transitions(log_df: DataFrame) -> DataFrame:
    """Return each status transition's count, mean duration and whether the lifecycle allows it."""
    hours = micros_between("valid_from", "valid_to") / MICROS_PER_HOUR
    initial_transition = F.struct(
        F.lit(None).cast("string").alias("from_status"),
        F.col("status").alias("to_status"),
        F.lit(None).cast("double").alias("hours"),
    )
    next_transition = F.struct(
        F.col("status").alias("from_status"),
        F.col("next_status").alias("to_status"),
        hours.alias("hours"),
    )
    transitions = F.array(
        F.when(F.col("is_first"), initial_transition),
        F.when(F.isnotnull("valid_to"), next_transition),
    )
    transitions_df = (
        _status_periods(log_df)
        .select(F.inline(F.array_compact(transitions)))
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("moves"), F.avg("hours").alias("mean_hours"))
    )
    transition_checks = (
        F.when(
            F.col("to_status") == status,
            F.col("from_status").eqNullSafe(preceding_status),
        )
        for status, preceding_status in PRECEDING_STATUS.items()
    )
    return transitions_df.withColumn(
        "allowed", F.coalesce(*transition_checks, F.lit(False))
    )


def open_order_backlog(log_df: DataFrame) -> DataFrame:
    """Return the end-of-day counts and total value of pending and shipped orders.

    The backlog is a running sum of per-order deltas, so the cost scales with the number of
    versions rather than the number of days that orders stay open.
    """
    dated_df = log_df.withColumn("day", business_day("updated_at"))
    end_of_day_df = get_latest_records(dated_df, ["order_id", "day"], _VERSION_COLUMNS)
    status = F.col("status")
    measures = {name: F.when(status == name, 1).otherwise(0) for name in _OPEN_STATUSES}
    measures["open_cents"] = F.when(
        status.isin(*_OPEN_STATUSES), F.col("total_cents")
    ).otherwise(0)
    order_window = Window.partitionBy("order_id").orderBy("day")
    deltas_df = end_of_day_df.withColumns(
        {
            name: measure - F.lag(measure, 1, 0).over(order_window)
            for name, measure in measures.items()
        }
    )
    daily_df = deltas_df.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    running_window = Window.orderBy("day")
    return fill_missing_days_per_group(daily_df, [], "day", list(measures)).select(
        "day", *(F.sum(name).over(running_window).alias(name) for name in measures)
    )


def change_feed(log_df: DataFrame) -> DataFrame:
    """Return the net insert or update that each daily batch applied to each order."""
    payload = F.struct(*payload_columns(log_df))
    previous_payload = F.lag(payload).over(
        Window.partitionBy("order_id").orderBy("arrival_day")
    )
    states_df = get_latest_records_per_period(
        log_df, ["order_id"], _VERSION_COLUMNS, period="arrival_day"
    )
    changes_df = states_df.select(
        "order_id", "arrival_day", payload.alias("new"), previous_payload.alias("old")
    )
    revenue_delta = revenue("new.status", "new.total_cents") - revenue(
        "old.status", "old.total_cents"
    )
    return changes_df.filter("NOT old <=> new").select(
        "order_id",
        "arrival_day",
        F.when(F.isnull("old"), "insert").otherwise("update").alias("change_type"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        "new.updated_at",
        revenue_delta.alias("revenue_change_cents"),
    )


def revenue_restatements(log_df: DataFrame) -> DataFrame:
    """Return each order month's revenue as of the end of every month with arrivals."""
    dated_df = log_df.withColumn("known_from", F.trunc("arrival_day", "month"))
    states_df = get_latest_records_per_period(
        dated_df, ["order_id"], _VERSION_COLUMNS, period="known_from"
    )
    replaced_in = F.lead("known_from").over(
        Window.partitionBy("order_id").orderBy("known_from")
    )
    intervals_df = (
        states_df.withColumn("replaced_in", replaced_in)
        .groupBy(
            "known_from",
            "replaced_in",
            business_month("ordered_at").alias("order_month"),
        )
        .agg(F.count("*").alias("orders"), F.sum(revenue()).alias("revenue_cents"))
        .withColumn("months", dated_df.agg(F.collect_set("known_from")).scalar())
    )
    as_of_df = (
        intervals_df.withColumn("month", F.explode("months"))
        .filter("month >= known_from AND (replaced_in IS NULL OR month < replaced_in)")
        .groupBy(month_of("month").alias("as_of_month"), "order_month")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    previous_revenue = F.lag("revenue_cents").over(
        Window.partitionBy("order_month").orderBy("as_of_month")
    )
    return as_of_df.withColumn(
        "restated_cents", F.col("revenue_cents") - previous_revenue
    )


def out_of_order_orders(log_df: DataFrame) -> DataFrame:
    """Find orders with versions that arrived after a newer version, with the maximum lag."""
    versions_df = log_df.groupBy("order_id", "updated_at").agg(
        F.min("arrival_day").alias("arrived")
    )
    arrivals_df = add_suffix_min(
        versions_df,
        "order_id",
        "updated_at",
        "arrived",
        "superseded",
        estimate_slice_rows(log_df),
    )
    lag_days = F.datediff("arrived", "superseded")
    orders_df = arrivals_df.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.count_if(lag_days > 0).alias("overtaken"),
        F.max(lag_days).alias("max_lag_days"),
    )
    return orders_df.filter("overtaken > 0")


def _status_periods(log_df: DataFrame) -> DataFrame:
    versions_df = get_latest_records(
        log_df, ["order_id", "updated_at"], ARRIVAL_COLUMNS
    )
    periods_df = build_state_periods(
        versions_df, "order_id", "updated_at", "status", estimate_slice_rows(log_df)
    )
    return periods_df.withColumnRenamed("next_state", "next_status")
