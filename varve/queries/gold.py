"""Publish gold tables from stored silver tables and query both layers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.aggregates import total
from varve.lake import Lake
from varve.plans import publish
from varve.plans.catalog import publish_statement, run_sql
from varve.queries import sql
from varve.queries.products import CATEGORY_MONTHLY_SQL
from varve.queries.replay import arrived, create_lake_with_silver, merge_logs
from varve.queries.sales import DAILY_SALES_SQL
from varve.shop import (
    CATEGORY_MONTHLY,
    CUSTOMERS,
    DAILY_SALES,
    ORDERS_WITH_PARTITION_MOVES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from varve.sources.feed import Feed

# An analyst's Spark SQL query that reads all four silver views and both gold sales views.
# Salting mitigates skew from best sellers, and order lines are aggregated before joining to orders.
# The MERGE hints prevent broadcasting customers and products: Spark estimates table size from
# compressed files and does not account for the catalogue being replicated for each salt value.
MONTHLY_OVERVIEW_STATEMENT = """
    WITH placed AS (
        SELECT /*+ MERGE(c) */
               order_month AS month, sum(orders) AS orders, count(c.customer_id) AS buyers
        FROM (SELECT order_month, customer_id, count(*) AS orders FROM silver.orders GROUP BY ALL) o
        LEFT JOIN silver.customers c ON o.customer_id = c.customer_id
        GROUP BY order_month),
    catalogue AS (SELECT product_id, explode(sequence(0, 31)) AS salt FROM silver.products),
    ordered AS (
        SELECT /*+ MERGE(catalogue) */ order_id, sum(quantity) AS units
        FROM (SELECT *, pmod(hash(order_item_id), 32) AS salt FROM silver.order_items)
        LEFT SEMI JOIN catalogue USING (product_id, salt)
        GROUP BY order_id),
    units AS (
        SELECT order_month AS month, sum(units) AS units
        FROM ordered JOIN silver.orders USING (order_id) GROUP BY ALL),
    sales AS (
        SELECT date_format(day, 'yyyy-MM') AS month, sum(revenue_cents) AS cents
        FROM gold.daily_sales GROUP BY ALL),
    categories AS (
        SELECT month, sum(revenue_cents) AS cents FROM gold.category_monthly GROUP BY ALL)
    SELECT month, orders, buyers, coalesce(units, 0) AS units,
           coalesce(sales.cents, 0) AS revenue_cents,
           coalesce(categories.cents, 0) AS category_revenue_cents
    FROM placed
    LEFT JOIN units USING (month) LEFT JOIN sales USING (month) LEFT JOIN categories USING (month)
"""

# An analyst-defined gold table. Orders are aggregated per buyer before joining to customers,
# so neither guest orders nor a single large account can skew the join.
CITY_MONTHLY_STATEMENT = """
    SELECT order_month AS month, address.city, sum(orders) AS orders, count(customer_id) AS buyers,
           sum(cents) AS revenue_cents
    FROM (SELECT order_month, customer_id, count(*) AS orders,
                 sum(if(status IN ('shipped', 'delivered'), total_cents, 0)) AS cents
          FROM silver.orders GROUP BY ALL)
    LEFT JOIN silver.customers USING (customer_id)
    GROUP BY ALL
"""


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both gold tables from silver and return each table's row count and revenue."""
    lake = create_lake_with_silver(
        Feed(spark, data_dir, [ORDERS, ORDER_ITEMS, PRODUCTS])
    )
    publish.publish_gold(lake)
    agg_exprs = [
        F.count("*").alias("row_count"),
        total("revenue_cents").alias("revenue_cents"),
    ]
    return union_all(
        lake.gold(table).rows().agg(F.lit(table.name).alias("table_name"), *agg_exprs)
        for table in (DAILY_SALES, CATEGORY_MONTHLY)
    )


GOLD_TOTALS_SQL = f"""
    SELECT 'daily_sales' AS table_name, count(*) AS row_count,
           {sql.total("revenue_cents")} AS revenue_cents
    FROM ({DAILY_SALES_SQL})
    UNION ALL
    SELECT 'category_monthly', count(*), {sql.total("revenue_cents")} FROM ({CATEGORY_MONTHLY_SQL})
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest drop into silver, refresh gold and return the changed daily sales rows."""
    feed = Feed(spark, data_dir, [ORDERS_WITH_PARTITION_MOVES])
    last_day = max(feed.days(), default=date.max)
    lake = create_lake_with_silver(feed, through=last_day - timedelta(days=1))
    publish.refresh_daily_sales(lake)
    merge_logs(lake, arrived(feed, F.col("arrival_day") == last_day))
    return publish.refresh_daily_sales_with_changes(lake)


_EARLIER_DROPS = """(
    FROM landed_orders WHERE arrival_day < (SELECT max(arrival_day) FROM landed_orders))"""
CHANGED_DAILY_SALES_SQL = f"""
    SELECT coalesce(a.day, b.day) AS day, coalesce(a.channel, b.channel) AS channel,
           coalesce(a.orders, 0) AS orders, coalesce(a.revenue_cents, 0) AS revenue_cents,
           coalesce(a.canceled, 0) AS canceled, coalesce(a.returned, 0) AS returned,
           CASE WHEN b.day IS NULL THEN 'added' WHEN a.day IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           coalesce(a.revenue_cents, 0) - coalesce(b.revenue_cents, 0) AS revenue_change_cents
    FROM {sql.daily_sales(sql.newest(_EARLIER_DROPS, "order_id", "updated_at"))} b
    FULL JOIN ({DAILY_SALES_SQL}) a ON a.day = b.day AND a.channel IS NOT DISTINCT FROM b.channel
    WHERE a IS DISTINCT FROM b
"""


def sql_over_lake(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_OVERVIEW_STATEMENT
) -> DataFrame:
    """Build the silver and gold tables and run a SQL statement against their views."""
    lake = create_lake_with_silver(Feed(spark, data_dir))
    publish.publish_gold(lake)
    return run_sql(lake, statement)


MONTHLY_OVERVIEW_SQL = f"""
    SELECT month, orders, buyers, coalesce(units, 0) AS units, revenue_cents,
           coalesce(line_cents, 0) AS category_revenue_cents
    FROM (SELECT {sql.ORDER_MONTH} AS month, count(*) AS orders,
                 count(DISTINCT c.customer_id) AS buyers, {sql.REVENUE} AS revenue_cents
          FROM {sql.ORDERS} o LEFT JOIN {sql.CUSTOMERS} c ON o.customer_id = c.customer_id
          GROUP BY ALL)
    LEFT JOIN (SELECT month, {sql.total("quantity")} AS units,
                      {sql.total("line_total_cents", sql.IS_REVENUE_STATUS)} AS line_cents
               FROM {sql.ORDER_LINES} GROUP BY ALL) USING (month)
"""


def gold_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sales per city from SQL and read the table back from the reopened lake."""
    lake = create_lake_with_silver(Feed(spark, data_dir, [ORDERS, CUSTOMERS]))
    publish_statement(lake, "city_monthly", CITY_MONTHLY_STATEMENT)
    return run_sql(Lake(spark, lake.folder), "SELECT * FROM gold.city_monthly")


CITY_MONTHLY_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS month, address.city, count(*) AS orders,
           count(DISTINCT o.customer_id) AS buyers, {sql.REVENUE} AS revenue_cents
    FROM {sql.ORDERS} o LEFT JOIN {sql.CUSTOMERS} c ON o.customer_id = c.customer_id GROUP BY ALL
"""
