"""The retail data model: four entities, the order lifecycle and the gold tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from varve.functions.business_time import business_month, month_of
from varve.operators.milestones import Milestone
from varve.spec import Entity, GoldTable, Partitioning

# Order lifecycle milestones: the status, when it is entered, and the final statuses that imply it.
ORDER_MILESTONES = (
    Milestone("pending", "ordered_at"),
    Milestone("canceled", "ordered_at", hours=6, implied_by=("canceled",)),
    Milestone(
        "shipped",
        "ordered_at",
        hours=24,
        implied_by=("shipped", "delivered", "returned"),
    ),
    Milestone(
        "delivered",
        "delivered_at",
        implied_by=("delivered", "returned"),
        knows=("delivered_at",),
    ),
    Milestone(
        "returned",
        "delivered_at",
        hours=72,
        implied_by=("returned",),
        knows=("delivered_at",),
    ),
)
ORDER_STATUSES = tuple(milestone.state for milestone in ORDER_MILESTONES)

# The required previous status for each status; None for a new order.
PRECEDING_STATUS = {
    "pending": None,
    "canceled": "pending",
    "shipped": "pending",
    "delivered": "shipped",
    "returned": "delivered",
}

# Evaluates to the first validation rule an order version fails, or null if it is valid.
ORDER_VALIDATION_EXPR = f"""CASE
    WHEN order_id IS NULL THEN 'no_order_id'
    WHEN ordered_at IS NULL THEN 'no_ordered_at'
    WHEN updated_at IS NULL THEN 'no_updated_at'
    WHEN status IS NULL OR status NOT IN {ORDER_STATUSES} THEN 'unknown_status'
    WHEN total_cents IS NULL OR total_cents < 0 THEN 'bad_total'
    WHEN updated_at < ordered_at THEN 'updated_before_order'
END"""

BY_ORDER_MONTH = Partitioning(
    "order_month", lambda: business_month("ordered_at"), "ordered_at"
)

ORDERS = Entity(
    name="orders",
    schema="""order_id bigint, customer_id bigint, ordered_at timestamp, status string,
        channel string, subtotal_cents bigint, discount_cents bigint, shipping_cents bigint,
        total_cents bigint, delivered_at timestamp, updated_at timestamp""",
    key=("order_id",),
    version=("updated_at",),
    partitioning=BY_ORDER_MONTH,
    amount="total_cents",
    customer="customer_id",
)
ORDER_ITEMS = Entity(
    name="order_items",
    schema="""order_item_id bigint, order_id bigint, product_id bigint, quantity bigint,
        line_total_cents bigint, ordered_at timestamp""",
    key=("order_item_id",),
    partitioning=BY_ORDER_MONTH,
    amount="line_total_cents",
)
CUSTOMERS = Entity(
    name="customers",
    schema="""customer_id bigint, signup_at timestamp, full_name string, email string,
        address struct<city: string, postal_code: string>""",
    key=("customer_id",),
    customer="customer_id",
)
PRODUCTS = Entity(
    name="products",
    schema="""product_id bigint, category string, title string, list_price decimal(10,2),
        keywords array<string>, blurb string""",
    key=("product_id",),
)
ENTITIES = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)

# For feeds that correct ``ordered_at``: silver keeps each order or item once, in its latest month.
ORDERS_WITH_PARTITION_MOVES = replace(ORDERS, follow_moves=True)
ENTITIES_WITH_PARTITION_MOVES = (
    ORDERS_WITH_PARTITION_MOVES,
    replace(ORDER_ITEMS, follow_moves=True),
    CUSTOMERS,
    PRODUCTS,
)

# In a history derived from a snapshot, two milestones can share a timestamp. Break ties in favor
# of the later lifecycle stage, regardless of arrival order.
_STATUS_RANK_EXPR = f"find_in_set(status, '{','.join(ORDER_STATUSES)}')"
SNAPSHOT_ENTITIES = (
    replace(ORDERS, version=("updated_at", _STATUS_RANK_EXPR)),
    *ENTITIES[1:],
)

DAILY_SALES = GoldTable(
    name="daily_sales",
    schema="""day date, channel string, orders bigint, revenue_cents bigint, canceled bigint,
        returned bigint""",
    partitioning=Partitioning("month", lambda: month_of("day")),
    sort_by=("day", "channel"),
)
CATEGORY_MONTHLY = GoldTable(
    name="category_monthly",
    schema="month string, category string, units bigint, revenue_cents bigint",
    sort_by=("month", "category"),
)
HOURLY_STATUS = GoldTable(
    name="hourly_status",
    schema="hour_start timestamp, status string, event_count bigint",
    partitioning=Partitioning("month", lambda: business_month("hour_start")),
    sort_by=("hour_start", "status"),
)
OVERDUE_ORDERS = GoldTable(
    name="overdue_orders",
    schema="""order_id bigint, status string, ordered_at timestamp, total_cents bigint,
        age_hours bigint""",
    sort_by=("order_id",),
)
# Partition for order items whose order has not arrived yet.
WAITING = "waiting"
ITEM_MATCHES = GoldTable(
    name="item_matches",
    schema="order_item_id bigint, order_id bigint, item_day date, order_day date, wait_days int",
    partitioning=Partitioning(
        "month", lambda: F.coalesce(month_of("order_day"), F.lit(WAITING))
    ),
    sort_by=("order_item_id", "order_id"),
)
CUSTOMER_SKETCHES = GoldTable(
    "customer_sketches", "day date, sketch binary", sort_by=("day",)
)
GOLD_TABLES = (
    DAILY_SALES,
    CATEGORY_MONTHLY,
    HOURLY_STATUS,
    OVERDUE_ORDERS,
    ITEM_MATCHES,
    CUSTOMER_SKETCHES,
)
