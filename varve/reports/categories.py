"""Sales by product and category.

Order lines are pre-aggregated by product before joining to the catalogue, so even a hot product
contributes only a few rows to that join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.aggregates import total
from varve.functions.business_time import business_day, month_of
from varve.functions.lineage import ARRIVAL_COLUMNS
from varve.functions.revenue import is_revenue_status
from varve.operators.ranking import top_n, top_n_per_group
from varve.operators.skew import salted_join
from varve.operators.versions import as_of_join, get_latest_records


def build_order_lines(
    items: DataFrame, orders: DataFrame, salts: Mapping | None = None
) -> DataFrame:
    """Join items to their order's ``status`` and business ``day``, dropping unmatched items.

    Orders with a large share of all items are salted to reduce skew; see ``salted_join``.
    """
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total_cents"
    )
    order_headers = orders.select(
        "order_id", "status", business_day("ordered_at").alias("day")
    )
    return salted_join(
        lines, order_headers, "order_id", spread_by="order_item_id", salts=salts
    )


def product_monthly(lines: DataFrame) -> DataFrame:
    """Sum units and line revenue of revenue-generating orders by month and product."""
    return _aggregate_product_sales(lines, month_of("day").alias("month"))


def aggregate_by_category(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly product sales by current category, dropping unknown products."""
    return _category_totals(_with_category(product_sales, products))


def category_monthly(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units and line revenue of revenue-generating orders by month and current category."""
    return aggregate_by_category(product_monthly(lines), products)


def category_monthly_as_sold(lines: DataFrame, product_log: DataFrame) -> DataFrame:
    """Return monthly category sales using each product's category as of the order date.

    Sales that predate a product's first arrival use its earliest known category.
    """
    latest_per_day = get_latest_records(
        product_log, ["product_id", "arrival_day"], ["file_name"]
    )
    first_versions = top_n_per_group(
        product_log, ["product_id"], [F.asc(name) for name in ARRIVAL_COLUMNS], 1
    )
    category_history = latest_per_day.select(
        "product_id", F.col("arrival_day").alias("day"), "category"
    ).union(first_versions.select("product_id", F.lit(None).cast("date"), "category"))
    sales = as_of_join(
        _aggregate_product_sales(lines, F.col("day")),
        category_history,
        "product_id",
        "day",
    )
    return _category_totals(sales.withColumn("month", month_of("day")))


def category_returns(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line revenue lost to cancellations and returns per month and category.

    ``return_rate`` is returned units divided by the sum of delivered and returned units.
    """

    def sum_for_statuses(column: str, *statuses: str) -> Column:
        return total(F.when(F.col("status").isin(*statuses), F.col(column)))

    measures = {
        "ordered_cents": total("line_total_cents"),
        "canceled_cents": sum_for_statuses("line_total_cents", "canceled"),
        "returned_cents": sum_for_statuses("line_total_cents", "returned"),
        "units_back": sum_for_statuses("quantity", "returned"),
        "units_out": sum_for_statuses("quantity", "delivered", "returned"),
    }
    product_totals = lines.groupBy(month_of("day").alias("month"), "product_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    totals = (
        _with_category(product_totals, products)
        .groupBy("month", "category")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return_rate = F.try_divide("units_back", "units_out")
    return totals.withColumn("return_rate", return_rate).drop("units_back", "units_out")


def top_category_months(monthly_sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` category-months by revenue."""
    order_by = [F.desc("revenue_cents"), F.asc("month"), F.asc_nulls_last("category")]
    return top_n(monthly_sales, order_by, n)


def top_products_per_category(
    lines: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue for each month and category."""
    sales = _with_category(product_monthly(lines), products)
    order_by = [F.desc("revenue_cents"), F.asc("product_id")]
    return top_n_per_group(sales, ["month", "category"], order_by, n).select(
        "month", "category", "position", "product_id", "units", "revenue_cents"
    )


def _aggregate_product_sales(lines: DataFrame, period: Column) -> DataFrame:
    revenue_lines = lines.filter(is_revenue_status() & F.isnotnull("product_id"))
    return revenue_lines.groupBy(period, "product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total_cents").alias("revenue_cents"),
    )


def _with_category(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    return product_totals.join(products.select("product_id", "category"), "product_id")


def _category_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("month", "category").agg(
        F.sum("units").alias("units"), F.sum("revenue_cents").alias("revenue_cents")
    )
