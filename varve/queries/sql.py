"""Shared fragments for the reference SQL that the queries are tested against."""

from __future__ import annotations


def day(timestamp_col: str) -> str:
    """Return a SQL expression for the business day of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp_col})) - INTERVAL 3 HOUR AS DATE)"


def month(timestamp_col: str) -> str:
    """Return a SQL expression for the business month of a timestamp."""
    return f"strftime({day(timestamp_col)}, '%Y-%m')"


def newest(relation: str, key: str, *version_cols: str) -> str:
    """Return a subquery for the latest row per key, by ``version_cols`` then ingestion order."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in (*version_cols, "arrival_day", "file_name")
    )
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def total(amount_col: str, condition: str = "true") -> str:
    """Return a SQL expression for a conditional BIGINT sum, with NULL coalesced to 0."""
    return f"coalesce(sum({amount_col}) FILTER ({condition}), 0)::BIGINT"


def daily_sales(orders: str) -> str:
    """Return a subquery that aggregates ``orders`` into daily sales."""
    return f"""(
        SELECT {ORDER_DAY} AS day, channel, count(*) AS orders, {REVENUE} AS revenue_cents,
               count(*) FILTER (status = 'canceled') AS canceled,
               count(*) FILTER (status = 'returned') AS returned
        FROM {orders} GROUP BY ALL)"""


ORDER_DAY = day("ordered_at")
ORDER_MONTH = month("ordered_at")
BATCH_ID = "'b' || strftime(arrival_day, '%Y%m%d')"
SOURCE_FILE = "entity || '/arrival_day=' || arrival_day || '/' || file_name"
IS_REVENUE_STATUS = "status IN ('shipped', 'delivered')"
REVENUE = total("total_cents", IS_REVENUE_STATUS)
ROW_REVENUE = f"CASE WHEN {IS_REVENUE_STATUS} THEN total_cents ELSE 0 END"

ORDERS = newest("landed_orders", "order_id", "updated_at")
ITEMS = newest("landed_order_items", "order_item_id")
CUSTOMERS = newest("landed_customers", "customer_id")
PRODUCTS = newest("landed_products", "product_id")
ORDER_VERSIONS = newest("landed_orders", "order_id, updated_at")

# Current items with their current order's month and status and their current product's category.
ORDER_LINES = f"""(
    SELECT {month("o.ordered_at")} AS month, status, category, product_id, quantity,
           line_total_cents
    FROM {ITEMS} i JOIN {ORDERS} o USING (order_id) JOIN {PRODUCTS} p USING (product_id))"""

# Union of all landed rows from the four entities, projected to a common schema.
LANDED = f"""(
    SELECT 'orders' AS entity, {ORDER_MONTH} AS partition_name, order_id AS row_id,
           total_cents AS amount_cents, updated_at, arrival_day, file_name
    FROM landed_orders
    UNION ALL
    SELECT 'order_items', {ORDER_MONTH}, order_item_id, line_total_cents, NULL,
           arrival_day, file_name
    FROM landed_order_items
    UNION ALL
    SELECT 'customers', 'all', customer_id, NULL, NULL, arrival_day, file_name FROM landed_customers
    UNION ALL
    SELECT 'products', 'all', product_id, NULL, NULL, arrival_day, file_name
    FROM landed_products)"""
MERGED = newest(LANDED, "entity, partition_name, row_id", "updated_at")
REBUILT = newest(LANDED, "entity, row_id", "updated_at")
