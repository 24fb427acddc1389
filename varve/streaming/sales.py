"""Streaming jobs that maintain the two gold sales tables.

Changes are never applied to gold as deltas. Affected months are recomputed from the current rows,
so that returns reverse their revenue and replayed batches are not double-counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.revenue import is_revenue_status
from varve.lake import Lake
from varve.operators.derivation import DerivedTable
from varve.operators.key_filter import narrowed_to
from varve.operators.skew import salted_join
from varve.reports.categories import aggregate_by_category
from varve.reports.sales import daily_sales
from varve.session import run_concurrently
from varve.shop import CATEGORY_MONTHLY, DAILY_SALES
from varve.sources.table import Table
from varve.spec import Partitioning
from varve.streaming.job import DEFAULT_INCREMENT_BYTES, CurrentStateTable, StreamJob

_CATEGORY_INPUTS = {
    "orders": ("ordered_at", "status"),
    "order_items": (
        "order_id",
        "product_id",
        "quantity",
        "line_total_cents",
        "ordered_at",
    ),
    "products": ("category",),
}
_SUBTOTALS_SCHEMA = """month string, product_id bigint, stray_order_id bigint, units bigint,
    revenue_cents bigint"""


def follow_daily_sales(
    lake: Lake, increment_bytes: int = DEFAULT_INCREMENT_BYTES
) -> None:
    """Update gold daily sales from newly landed order files."""
    job = StreamJob(lake, DAILY_SALES.name, increment_bytes)
    orders = CurrentStateTable(
        job, "orders", ["ordered_at", "status", "channel", "total_cents"]
    )
    gold = DerivedTable(
        lake.gold(DAILY_SALES), [orders.table], daily_sales, job.progress
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        orders.update(batch_df)
        gold.refresh()

    job.run(orders.source, process_batch)


def follow_category_monthly(
    lake: Lake, increment_bytes: int = DEFAULT_INCREMENT_BYTES
) -> None:
    """Update gold monthly category sales from newly landed orders, items and products.

    Items are joined to orders only for changed months, and subtotals are stored per product. A
    category change therefore restates every month without rereading any items.
    """
    job = StreamJob(lake, CATEGORY_MONTHLY.name, increment_bytes)
    states = {
        name: CurrentStateTable(job, name, columns)
        for name, columns in _CATEGORY_INPUTS.items()
    }
    orders, items, products = (state.table for state in states.values())
    by_month = Partitioning("month", lambda: F.col("month"))
    subtotals = Table(
        lake.spark, f"{job.folder}/subtotals", _SUBTOTALS_SCHEMA, by_month
    )
    derived_subtotals = DerivedTable(
        subtotals, [items, orders], _compute_monthly_subtotals, job.progress
    )

    def process_batch(batches: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            lake.spark, lambda name: states[name].update(batches[name]), states
        )
        derived_subtotals.refresh()
        sales = _compute_product_sales(subtotals.rows(), orders.read())
        lake.gold(CATEGORY_MONTHLY).replace(
            aggregate_by_category(sales, products.rows())
        )

    job.run_together(
        {name: state.source for name, state in states.items()}, process_batch
    )


def _compute_monthly_subtotals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by month and product, computing each month independently.

    Nearly every item has the same month as its order. Unmatched items, whose order is in another
    month or has not arrived, keep the order ID so that their month can be resolved later.
    """
    order_lookup = orders.select(
        "order_id", "status", F.col("order_month").alias("month_of_order")
    )
    lines = salted_join(
        items, order_lookup, "order_id", spread_by="order_item_id", how="left"
    )
    is_unmatched = ~F.col("order_month").eqNullSafe(F.col("month_of_order"))
    grouped = lines.filter(is_unmatched | is_revenue_status()).groupBy(
        F.col("order_month").alias("month"),
        "product_id",
        F.when(is_unmatched, F.col("order_id")).alias("stray_order_id"),
    )
    return grouped.agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total_cents").alias("revenue_cents"),
    )


def _compute_product_sales(subtotals: DataFrame, orders: DataFrame) -> DataFrame:
    """Return matched subtotals, plus unmatched ones reassigned to their revenue order's month."""
    revenue_orders = orders.filter(is_revenue_status()).selectExpr(
        "order_id AS stray_order_id", "order_month AS month"
    )
    unmatched = subtotals.filter("stray_order_id IS NOT NULL").drop("month")
    revenue_orders = narrowed_to(revenue_orders, unmatched.select("stray_order_id"))
    reassigned = salted_join(
        unmatched, revenue_orders, "stray_order_id", spread_by="product_id"
    )
    return subtotals.filter("stray_order_id IS NULL").unionByName(reassigned)
