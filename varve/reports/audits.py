"""Data quality audits: source reconciliation and consistency checks on current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.lineage import BATCH_ID
from varve.functions.revenue import revenue
from varve.operators.diff import compare_by_key, compare_totals, table_diff
from varve.operators.milestones import states_reached
from varve.reports.sales import daily_sales
from varve.shop import ORDER_MILESTONES, ORDER_STATUSES

# Columns that must match between a silver order and the source.
RECONCILED_COLUMNS = ("order_id", "status", "total_cents", "delivered_at")


def order_differences(source_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order rows unique to the source or to silver. A changed order yields one of each."""
    return table_diff(
        source_orders, orders, RECONCILED_COLUMNS, ("source_only", "silver_only")
    )


def table_agreement(
    source: DataFrame, current: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare a table with its source on all columns; return one row of key counts by outcome."""
    counts = compare_by_key(source, current, key)
    return counts.withColumnsRenamed(
        {"left_only": "source_only", "right_only": "lake_only"}
    )


def find_duplicate_orders(silver_orders: DataFrame) -> DataFrame:
    """Find orders duplicated across silver month partitions, with the overcounted revenue.

    A per-partition merge leaves duplicates when ``ordered_at`` is corrected to another month. A set
    difference cannot detect duplicate rows, and this check needs neither the source nor a rebuild.
    """
    version = F.struct("updated_at", BATCH_ID, "order_month", revenue().alias("cents"))
    order_stats = silver_orders.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        F.sum(revenue()).alias("cents"),
        F.max(version).alias("newest"),
    )
    return order_stats.filter("copies > 1").select(
        "order_id",
        "copies",
        F.col("newest.order_month").alias("newest_month"),
        F.expr("cents - newest.cents").alias("excess_revenue_cents"),
    )


def differences_by_day(
    source_orders: DataFrame, lake_daily_sales: DataFrame
) -> DataFrame:
    """Return the days and channels whose order count or revenue differs from the source."""
    mismatches = compare_totals(
        daily_sales(source_orders),
        lake_daily_sales,
        ["day", "channel"],
        ["orders", "revenue_cents"],
    )
    return mismatches.select(
        "day",
        "channel",
        F.zeroifnull("before.orders").alias("source_count"),
        F.zeroifnull("after.orders").alias("lake_count"),
        F.zeroifnull("before.revenue_cents").alias("source_revenue_cents"),
        F.zeroifnull("after.revenue_cents").alias("lake_revenue_cents"),
    ).withColumn(
        "revenue_diff_cents", F.expr("lake_revenue_cents - source_revenue_cents")
    )


def missing_versions(source_orders: DataFrame, log: DataFrame) -> DataFrame:
    """Return statuses that each source order must have reached but are missing from the log."""
    status_exprs = (
        F.when(F.bool_or(F.col("status") == status), status)
        for status in ORDER_STATUSES
    )
    landed_statuses = log.groupBy("order_id").agg(
        F.array(*status_exprs).alias("landed")
    )
    expected_statuses = states_reached(ORDER_MILESTONES, "status")
    missing_statuses = F.array_except(
        expected_statuses, F.coalesce("landed", F.array())
    )
    return source_orders.join(landed_statuses, "order_id", "left").select(
        "order_id",
        F.explode(missing_statuses).alias("missing_status"),
        F.col("status").alias("source_status"),
        F.isnotnull("landed").alias("order_landed"),
    )


def find_orphaned_references(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find foreign keys with no parent row, with the count and total amount of affected rows.

    Rows emit their foreign and primary keys, which are matched in a single aggregation. Each table
    is scanned once, and hot keys are partially aggregated before the shuffle.
    """

    def tag_foreign_key(relation: str, key: str, amount_col: str) -> Column:
        return F.expr(
            f"('{relation}' AS relation, {key} AS id, false AS found, {amount_col} AS cents)"
        )

    def tag_primary_key(relation: str, key: str) -> Column:
        return F.expr(
            f"('{relation}' AS relation, {key} AS id, true AS found, 0L AS cents)"
        )

    def explode_keys(df: DataFrame, *tagged_keys: Column) -> DataFrame:
        return df.select(F.inline(F.array(*tagged_keys))).filter("id IS NOT NULL")

    key_dfs = [
        explode_keys(
            items,
            tag_foreign_key("item_order", "order_id", "line_total_cents"),
            tag_foreign_key("item_product", "product_id", "line_total_cents"),
        ),
        explode_keys(
            orders,
            tag_foreign_key("order_customer", "customer_id", "total_cents"),
            tag_primary_key("item_order", "order_id"),
        ),
        explode_keys(products, tag_primary_key("item_product", "product_id")),
        explode_keys(customers, tag_primary_key("order_customer", "customer_id")),
    ]
    return (
        union_all(key_dfs)
        .groupBy("relation", F.col("id").alias("missing_id"))
        .agg(
            F.count("*").alias("referring_rows"),
            F.sum("cents").alias("amount_cents"),
            F.bool_or("found").alias("found"),
        )
        .filter("NOT found")
        .drop("found")
    )


def amount_gaps(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose subtotal is not the sum of their lines, or whose total is inconsistent."""
    line_totals = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total_cents").alias("lines_cents")
    )
    expected_total = F.expr(
        "subtotal_cents - zeroifnull(discount_cents) + shipping_cents"
    )
    differences = orders.join(line_totals, "order_id", "left").select(
        "order_id",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("lines_cents").alias("lines_cents"),
        (F.col("subtotal_cents") - F.zeroifnull("lines_cents")).alias(
            "subtotal_gap_cents"
        ),
        (F.col("total_cents") - expected_total).alias("total_gap_cents"),
    )
    return differences.filter("subtotal_gap_cents != 0 OR total_gap_cents != 0")
