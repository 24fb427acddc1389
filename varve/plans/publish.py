"""Publish the gold tables from silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from varve.frames import union_all
from varve.functions.aggregates import total
from varve.lake import Lake
from varve.operators.derivation import DerivedTable
from varve.plans.superseded import read_records, get_superseded_rows, exclude_superseded
from varve.reports.categories import category_monthly, build_order_lines
from varve.reports.sales import daily_sales, daily_sales_changes
from varve.session import run_concurrently
from varve.shop import CATEGORY_MONTHLY, DAILY_SALES
from varve.sources.workspace import materialize
from varve.spec import GoldTable


def publish_gold(lake: Lake) -> dict[str, int]:
    """Overwrite both gold tables and return their row counts.

    Orders and items are deduplicated across silver's monthly partitions. A failed write leaves
    the previous table intact.
    """
    entity_names = ["orders", "order_items", "products"]
    silver_dfs = run_concurrently(lake.spark, partial(read_records, lake), entity_names)
    builders = {
        DAILY_SALES: lambda: daily_sales(silver_dfs["orders"]),
        CATEGORY_MONTHLY: lambda: category_monthly(
            build_order_lines(silver_dfs["order_items"], silver_dfs["orders"]),
            silver_dfs["products"],
        ),
    }

    def publish_table(table: GoldTable) -> int:
        target = lake.gold(table)
        target.replace(builders[table]())
        return target.read().count()

    return {
        table.name: count
        for table, count in run_concurrently(
            lake.spark, publish_table, builders
        ).items()
    }


def compute_gold_totals(lake: Lake) -> dict[str, int]:
    """Return total ``orders`` and ``revenue_cents`` from daily sales, plus ``category_revenue_cents``."""
    categories_df = lake.gold(CATEGORY_MONTHLY).rows()
    combined_df = union_all(
        [
            lake.gold(DAILY_SALES).rows().select("orders", "revenue_cents"),
            categories_df.selectExpr("revenue_cents AS category_revenue_cents"),
        ]
    )
    return (
        combined_df.agg(*(total(name).alias(name) for name in combined_df.columns))
        .first()
        .asDict()
    )


def refresh_daily_sales(lake: Lake) -> list[str]:
    """Recompute daily sales only for months whose silver orders changed, and return those months."""
    return _daily_sales_derivation(lake).refresh()


def refresh_daily_sales_with_changes(lake: Lake) -> DataFrame:
    """Like ``refresh_daily_sales``, but return the rows that were added, changed or removed."""
    derived_table = _daily_sales_derivation(lake)
    before_df = materialize(derived_table.target.rows(derived_table.stale()))
    return daily_sales_changes(
        before_df, derived_table.target.rows(derived_table.refresh())
    )


def _daily_sales_derivation(lake: Lake) -> DerivedTable:
    return DerivedTable(
        lake.gold(DAILY_SALES),
        [lake.silver("orders"), get_superseded_rows(lake, "orders")],
        lambda orders_df, superseded_df: daily_sales(
            exclude_superseded(orders_df, superseded_df)
        ),
        lake.note(DAILY_SALES.name),
    )
