"""Sales by product and category, computed from the feed's current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.operators.skew import compute_salt_counts
from varve.queries import sql
from varve.reports import baskets, categories
from varve.sources.feed import Feed


def category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and line revenue per business month and product category."""
    feed = Feed(spark, data_dir)
    return categories.category_monthly(
        _build_order_lines(feed), feed.current("products")
    )


_SALES_AGGREGATES = (
    "sum(quantity)::BIGINT AS units, sum(line_total_cents)::BIGINT AS revenue_cents"
)
CATEGORY_MONTHLY_SQL = f"""
    SELECT month, category, {_SALES_AGGREGATES} FROM {sql.ORDER_LINES} WHERE {sql.IS_REVENUE_STATUS} GROUP BY ALL
"""


def top_category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five category-months by revenue."""
    return categories.top_category_months(category_monthly(spark, data_dir))


TOP_CATEGORY_MONTHS_SQL = f"""
    SELECT row_number() OVER (ORDER BY revenue_cents DESC, month, category NULLS LAST)::INT
               AS position, *
    FROM ({CATEGORY_MONTHLY_SQL}) QUALIFY position <= 5
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each month and category."""
    feed = Feed(spark, data_dir)
    return categories.top_products_per_category(
        _build_order_lines(feed), feed.current("products")
    )


TOP_PRODUCTS_SQL = f"""
    SELECT month, category,
           row_number() OVER (PARTITION BY month, category ORDER BY revenue_cents DESC, product_id)
               ::INT AS position,
           product_id, units, revenue_cents
    FROM (SELECT month, category, product_id, {_SALES_AGGREGATES}
          FROM {sql.ORDER_LINES} WHERE {sql.IS_REVENUE_STATUS} GROUP BY ALL)
    QUALIFY position <= 5
"""


def category_monthly_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category sales using each product's category as of the order date."""
    feed = Feed(spark, data_dir)
    return categories.category_monthly_as_sold(
        _build_order_lines(feed), feed.log("products")
    )


CATEGORY_MONTHLY_AS_SOLD_SQL = f"""
    WITH images AS (
        SELECT product_id, category, arrival_day AS landed_on,
               dense_rank() OVER (PARTITION BY product_id ORDER BY arrival_day, file_name) AS turn
        FROM landed_products),
    sold AS (
        SELECT {sql.month("o.ordered_at")} AS month, category, quantity, line_total_cents
        FROM {sql.ITEMS} i JOIN {sql.ORDERS} o USING (order_id) JOIN images USING (product_id)
        WHERE {sql.IS_REVENUE_STATUS}
        QUALIFY row_number() OVER (
            PARTITION BY order_item_id
            ORDER BY if(landed_on <= {sql.day("o.ordered_at")}, turn, -turn) DESC) = 1)
    SELECT month, category, {_SALES_AGGREGATES} FROM sold GROUP BY ALL
"""


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line revenue lost to cancellations and returns per month and category."""
    feed = Feed(spark, data_dir)
    return categories.category_returns(
        _build_order_lines(feed), feed.current("products")
    )


CATEGORY_RETURNS_SQL = f"""
    SELECT month, category, {sql.total("line_total_cents")} AS ordered_cents,
           {sql.total("line_total_cents", "status = 'canceled'")} AS canceled_cents,
           {sql.total("line_total_cents", "status = 'returned'")} AS returned_cents,
           {sql.total("quantity", "status = 'returned'")}
               / nullif({sql.total("quantity", "status IN ('delivered', 'returned')")}, 0)
               AS return_rate
    FROM {sql.ORDER_LINES} GROUP BY ALL
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_bought_together(
        Feed(spark, data_dir).current("order_items")
    )


PRODUCT_PAIRS_SQL = f"""
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
        FROM (SELECT DISTINCT order_id, product_id FROM {sql.ITEMS} WHERE product_id IS NOT NULL))
    SELECT *, baskets_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets)
                  / (baskets_a * baskets_b) AS lift
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
                 a.baskets AS baskets_a, b.baskets AS baskets_b
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 3)
"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.product_affinity_groups(Feed(spark, data_dir).current("order_items"))


AFFINITY_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
        FROM ({PRODUCT_PAIRS_SQL}) WHERE baskets_both * 10 >= greatest(baskets_a, baskets_b)),
    reach AS (
        SELECT product_id, product_id AS reached FROM links
        UNION
        SELECT reach.product_id, other FROM reach JOIN links ON reached = links.product_id)
    SELECT product_id, min(reached) AS group_id,
           count(*) OVER (PARTITION BY min(reached)) AS group_size
    FROM reach GROUP BY product_id
"""


def _build_order_lines(feed: Feed) -> DataFrame:
    """Join items to orders, detecting hot keys from the raw log so only one column is scanned."""
    salts = compute_salt_counts(feed.log("order_items"), "order_id")
    return categories.build_order_lines(
        feed.current("order_items"), feed.current("orders"), salts
    )
