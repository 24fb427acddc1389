"""Feed health reports: volumes, late arrivals, duplicates and their impact on merge cost.

Unpartitioned windows are used only after aggregating to one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.business_time import business_day, business_month, month_of
from varve.functions.lineage import ARRIVAL_COLUMNS, batch_id, payload_columns
from varve.functions.revenue import revenue
from varve.operators.batching import pack_days
from varve.operators.equal_groups import find_duplicate_groups
from varve.operators.percentiles import exact_percentiles
from varve.operators.series import fill_missing_days_per_group
from varve.spec import Entity


def arrival_calendar(listing_df: DataFrame) -> DataFrame:
    """Number the arrival days in a landing file listing and count the entities on each day."""
    days_df = listing_df.groupBy("arrival_day").agg(
        F.count_distinct("entity").alias("entities")
    )
    day_number = F.row_number().over(Window.orderBy("arrival_day")).cast("bigint")
    return days_df.select("arrival_day", day_number.alias("day_number"), "entities")


def batch_summary(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return file and row counts per daily batch and entity, with each batch's total row count."""
    files_df = (
        _union_arrivals(logs)
        .groupBy("entity", *ARRIVAL_COLUMNS)
        .count()
        .repartition("arrival_day")
    )
    daily_df = files_df.groupBy("arrival_day", "entity").agg(
        F.count("*").alias("files"), F.sum("count").alias("row_count")
    )
    return daily_df.select(
        batch_id("arrival_day").alias("batch_id"),
        "entity",
        "files",
        "row_count",
        F.sum("row_count").over(Window.partitionBy("arrival_day")).alias("batch_rows"),
    )


def touched_partitions(
    logs: Mapping[str, DataFrame], entities: Mapping[str, Entity]
) -> DataFrame:
    """Return the silver partitions each daily batch would rewrite, with incoming row counts."""
    partitions_df = union_all(
        log_df.select(
            "arrival_day",
            F.lit(name).alias("entity"),
            entities[name].partitioning.value().alias("partition_name"),
        )
        for name, log_df in logs.items()
    )
    return partitions_df.groupBy(*partitions_df.columns).agg(
        F.count("*").alias("batch_rows")
    )


def status_totals(log_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per status across all order versions."""
    return log_df.groupBy("status").agg(
        F.count("*").alias("row_count"), F.sum("total_cents").alias("total_cents")
    )


def late_arrivals(log_df: DataFrame) -> DataFrame:
    """Summarize, per arrival day, the order versions that arrived after their business day."""
    days_late = _days_late()
    return log_df.groupBy("arrival_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(days_late > 0).alias("late_rows"),
        F.sum(days_late).alias("late_days"),
        F.max(days_late).alias("max_late_days"),
    )


def lateness_cutoff_cost(log_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Measure the errors in silver if versions later than each cutoff, in days, were rejected.

    A single aggregation finds each order's latest version under every cutoff. For each
    ``cutoff_days``, returns ``rows_refused``, ``orders_missing`` (no version accepted),
    ``orders_wrong`` (incorrect status or total) and ``revenue_error_cents``.
    """
    version = F.struct("updated_at", *ARRIVAL_COLUMNS, "status", "total_cents")
    cutoff_aggs = (
        F.struct(
            F.lit(days).alias("cutoff_days"),
            F.count_if(_days_late() > days).alias("refused"),
            F.max(F.when(_days_late() <= days, version)).alias("kept"),
        )
        for days in cutoffs
    )
    orders_df = log_df.groupBy("order_id").agg(
        F.max(version).alias("right"), F.array(*cutoff_aggs).alias("outcomes")
    )
    is_mismatch = F.expr(
        "kept.status != right.status OR kept.total_cents != right.total_cents"
    )
    cutoff_revenue, expected_revenue = (
        revenue(f"{side}.status", f"{side}.total_cents") for side in ("kept", "right")
    )
    return (
        orders_df.select("right", F.inline("outcomes"))
        .groupBy("cutoff_days")
        .agg(
            F.sum("refused").alias("rows_refused"),
            F.count_if(F.isnull("kept")).alias("orders_missing"),
            F.count_if(is_mismatch).alias("orders_wrong"),
            F.sum(cutoff_revenue - expected_revenue).alias("revenue_error_cents"),
        )
    )


def month_close_profile(log_df: DataFrame) -> DataFrame:
    """Return the days from each order month's end until 90%, 99% and 100% of its rows arrived.

    This shows how long a monthly partition keeps being rewritten. Values are negative if the
    threshold was reached before month end, and may still increase for recent months.
    """
    order_day = business_day("ordered_at")
    arrivals_df = log_df.select(
        month_of(order_day).alias("order_month"),
        F.datediff("arrival_day", F.last_day(order_day)).alias("days"),
    )
    percentiles = {
        "days_to_90_percent": 90,
        "days_to_99_percent": 99,
        "days_to_last_row": 100,
    }
    return exact_percentiles(arrivals_df, ["order_month"], "days", percentiles)


def volume_alerts(logs: Mapping[str, DataFrame], baseline_days: int = 14) -> DataFrame:
    """Flag daily volumes that are missing, or under half or over twice the trailing median."""
    counts_df = (
        _union_arrivals(logs)
        .groupBy("entity", "arrival_day")
        .agg(F.count("*").alias("row_count"))
    )
    daily_df = fill_missing_days_per_group(
        counts_df, ["entity"], "arrival_day", ["row_count"]
    )
    baseline_window = (
        Window.partitionBy("entity")
        .orderBy("arrival_day")
        .rowsBetween(-baseline_days, -1)
    )
    has_history = F.count("*").over(baseline_window) == baseline_days
    median = F.percentile("row_count", 0.5).over(baseline_window)
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    alert = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return daily_df.withColumn("baseline", F.when(has_history, median)).withColumn(
        "alert", alert
    )


def backfill_plan(
    logs: Mapping[str, DataFrame], row_budget: int | Callable[[Column], Column]
) -> DataFrame:
    """Batch consecutive days within a row budget, given as a count or a function of total rows."""
    plan_df = pack_days(_union_arrivals(logs), "arrival_day", F.lit(1), row_budget)
    return plan_df.withColumnRenamed("size", "row_count")


def write_amplification(log_df: DataFrame) -> DataFrame:
    """Compare the silver rows rewritten by each daily merge with the rows a rebuild would read."""
    month = business_month("ordered_at").alias("month")
    order_days_df = log_df.groupBy("order_id", month, "arrival_day").count()
    first_day = F.min("arrival_day").over(Window.partitionBy("order_id", "month"))
    month_days_df = (
        order_days_df.withColumn("is_new", F.col("arrival_day") == first_day)
        .groupBy("month", "arrival_day")
        .agg(F.sum("count").alias("arrived"), F.count_if("is_new").alias("new_orders"))
    )
    month_size = F.sum("new_orders").over(
        Window.partitionBy("month").orderBy("arrival_day")
    )
    daily_df = (
        month_days_df.withColumn("month_size", month_size)
        .groupBy("arrival_day")
        .agg(
            F.sum("arrived").alias("batch_rows"),
            F.count("*").alias("months_touched"),
            F.sum("month_size").alias("rows_rewritten"),
        )
    )
    return daily_df.withColumns(
        {
            "rebuild_rows": F.sum("batch_rows").over(Window.orderBy("arrival_day")),
            "amplification": F.col("rows_rewritten") / F.col("batch_rows"),
        }
    )


def repeated_versions(log_df: DataFrame) -> DataFrame:
    """Find order versions delivered more than once and count their distinct payloads.

    Copies of a version within a file share one payload, so counting distinct rows counts files.
    """
    per_file_df = log_df.groupBy(*log_df.columns).count()
    per_payload_df = per_file_df.groupBy(*payload_columns(log_df)).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("files"),
        F.min("arrival_day").alias("first_day"),
        F.max("arrival_day").alias("last_day"),
    )
    per_version_df = per_payload_df.groupBy("order_id", "updated_at").agg(
        F.sum("copies").alias("copies"),
        F.sum("files").alias("files"),
        F.count("*").alias("images"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return per_version_df.filter("copies > 1")


def duplicate_files(log_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file, ignoring row order, along with the original."""
    duplicates_df = find_duplicate_groups(
        log_df, ARRIVAL_COLUMNS, payload_columns(log_df)
    )
    return duplicates_df.select(
        "group.*",
        F.col("original.arrival_day").alias("original_day"),
        F.col("original.file_name").alias("original_file"),
        "row_count",
    )


def _days_late() -> Column:
    return F.greatest(F.datediff("arrival_day", business_day("updated_at")), F.lit(0))


def _union_arrivals(logs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        log_df.select(F.lit(name).alias("entity"), *ARRIVAL_COLUMNS)
        for name, log_df in logs.items()
    )
