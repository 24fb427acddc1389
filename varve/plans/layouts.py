"""Clustered copies of a table that enable data skipping for range filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.business_time import month_bounds
from varve.lake import Lake
from varve.reports.sales import total_revenue
from varve.session import run_concurrently, configure
from varve.sources.table import COMPRESSION
from varve.sources.workspace import materialize, create_work_dir

ROW_GROUP_ROWS = 100_000

# Sort columns for each unpartitioned layout of the orders table.
_SORTED_LAYOUTS = {
    "sorted_by_time": ("ordered_at", "order_id"),
    "sorted_by_key": ("order_id",),
}


class LayoutMismatchError(RuntimeError):
    """Raised when layouts of the same table return different results."""


def write_clustered(
    rows: DataFrame,
    path: str,
    sort_columns: Sequence[str],
    row_group_rows: int = ROW_GROUP_ROWS,
) -> DataFrame:
    """Write rows to a new directory, clustered by ``sort_columns``, and read them back.

    Files cover non-overlapping ranges, and each row group stores min/max statistics. Ending
    ``sort_columns`` with a unique key lets a skewed value be split across several files.
    """
    spark = configure(rows.sparkSession)
    writer = (
        rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns).write
    )
    writer.option("parquet.block.row.count.limit", row_group_rows)
    writer.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def placed_in(orders: DataFrame, month: str) -> DataFrame:
    """Filter orders to a business month, using a range that allows Parquet predicate pushdown."""
    start, end = month_bounds(month)
    return orders.filter((F.col("ordered_at") >= start) & (F.col("ordered_at") < end))


def month_revenue_by_layout(lake: Lake, month: str) -> DataFrame:
    """Compute a month's revenue from silver and from two sorted copies, one row per layout.

    Raises:
        LayoutMismatchError: if the three results differ.
    """
    silver = lake.silver("orders")
    work_dir = create_work_dir(lake.spark, "layouts")
    orders_df = silver.read().drop(silver.partition_column)

    def cluster_and_filter(layout: str) -> DataFrame:
        clustered_df = write_clustered(
            orders_df, f"{work_dir}/{layout}", _SORTED_LAYOUTS[layout]
        )
        return placed_in(clustered_df, month)

    orders_by_layout = {"partitioned": silver.read([month])}
    orders_by_layout |= run_concurrently(
        lake.spark, cluster_and_filter, _SORTED_LAYOUTS
    )
    revenue_df = materialize(
        union_all(
            total_revenue(month_df).select(F.lit(layout).alias("layout"), "*")
            for layout, month_df in orders_by_layout.items()
        )
    )
    revenues = dict(revenue_df.collect())
    if len(set(revenues.values())) > 1:
        raise LayoutMismatchError(
            f"the revenue of {month} depends on the layout: {revenues}"
        )
    return revenue_df
