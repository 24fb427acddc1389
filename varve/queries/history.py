"""Order history queries over the feed's changelog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.queries import sql
from varve.reports import history
from varve.sources.feed import Feed


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order by event time, with its source file."""
    return Feed(spark, data_dir).current("orders")


CURRENT_ORDERS_SQL = f"SELECT * FROM {sql.ORDERS}"


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ingested version of each order line, with its source file."""
    return Feed(spark, data_dir).current("order_items")


CURRENT_ORDER_ITEMS_SQL = f"SELECT * FROM {sql.ITEMS}"


def orders_as_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 31)
) -> DataFrame:
    """Return each order's point-in-time state from the versions that had arrived by ``day``."""
    return history.orders_as_of(Feed(spark, data_dir).log("orders"), day)


_LANDED_THROUGH_MARCH = "(FROM landed_orders WHERE arrival_day <= DATE '2025-03-31')"
ORDERS_AS_OF_SQL = f"""
    SELECT order_id, k.ordered_at, k.status, k.total_cents, k.delivered_at, k.updated_at,
           k.status != o.status OR k.total_cents != o.total_cents AS changed_since
    FROM {sql.newest(_LANDED_THROUGH_MARCH, "order_id", "updated_at")} k
    JOIN {sql.ORDERS} o USING (order_id)
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 history with one row per continuous period an order spent in a status."""
    return history.order_status_history(Feed(spark, data_dir).log("orders"))


STATUS_HISTORY_SQL = f"""
    SELECT order_id, min(updated_at) AS valid_from,
           lead(min(updated_at)) OVER (PARTITION BY order_id ORDER BY min(updated_at)) AS valid_to,
           status, count(*) AS versions
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at)
                    - row_number() OVER (PARTITION BY order_id, status ORDER BY updated_at) AS stay
          FROM {sql.ORDER_VERSIONS})
    GROUP BY order_id, status, stay
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and mean durations, validated against the order lifecycle."""
    return history.status_transitions(Feed(spark, data_dir).log("orders"))


STATUS_TRANSITIONS_SQL = f"""
    SELECT from_status, status AS to_status, count(*) AS moves, avg(micros) / 3.6e9 AS mean_hours,
           if(from_status IS NULL, status = 'pending',
              (from_status, status) IN (('pending', 'shipped'), ('pending', 'canceled'),
                                        ('shipped', 'delivered'), ('delivered', 'returned')))
               AS allowed
    FROM (SELECT status, lag(status) OVER stays AS from_status,
                 epoch_us(valid_from) - epoch_us(lag(valid_from) OVER stays) AS micros
          FROM ({STATUS_HISTORY_SQL}) WINDOW stays AS (PARTITION BY order_id ORDER BY valid_from))
    GROUP BY from_status, status
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of pending and shipped orders at the end of each day."""
    return history.open_order_backlog(Feed(spark, data_dir).log("orders"))


OPEN_ORDER_BACKLOG_SQL = f"""
    WITH states AS (
        SELECT status, total_cents, {sql.day("updated_at")} AS since,
               lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY order_id ORDER BY updated_at)
                   AS until
        FROM {sql.ORDER_VERSIONS})
    SELECT day, count(*) FILTER (status = 'pending') AS pending,
           count(*) FILTER (status = 'shipped') AS shipped,
           {sql.total("total_cents", "status IN ('pending', 'shipped')")} AS open_cents
    FROM (SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS day
          FROM states)
    LEFT JOIN states ON since <= day AND day < until
    GROUP BY day
"""


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and updates that each daily drop applied to current orders."""
    return history.change_feed(Feed(spark, data_dir).log("orders"))


_VERSIONS_AS_OF_DAY = """(
    FROM (SELECT DISTINCT order_id, arrival_day AS day FROM landed_orders)
    JOIN landed_orders USING (order_id) WHERE arrival_day <= day)"""
CHANGE_FEED_SQL = f"""
    SELECT order_id, day AS arrival_day,
           if(row_number() OVER days = 1, 'insert', 'update') AS change_type,
           lag(status) OVER days AS old_status, status AS new_status, updated_at,
           cents - lag(cents, 1, 0) OVER days AS revenue_change_cents
    FROM (SELECT *, {sql.ROW_REVENUE} AS cents,
                 struct_pack(*COLUMNS(* EXCLUDE (day, arrival_day, file_name))) AS image
          FROM {sql.newest(_VERSIONS_AS_OF_DAY, "order_id, day", "updated_at")})
    WINDOW days AS (PARTITION BY order_id ORDER BY day)
    QUALIFY image IS DISTINCT FROM lag(image) OVER days
"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's revenue was restated at later month ends."""
    return history.revenue_restatements(Feed(spark, data_dir).log("orders"))


_VERSIONS_AS_OF_MONTH_END = """(
    FROM (SELECT DISTINCT last_day(arrival_day) AS month_end FROM landed_orders)
    JOIN landed_orders ON arrival_day <= month_end)"""
RESTATEMENTS_SQL = f"""
    SELECT *, revenue_cents - lag(revenue_cents) OVER (
                  PARTITION BY order_month ORDER BY as_of_month) AS restated_cents
    FROM (SELECT strftime(month_end, '%Y-%m') AS as_of_month, {sql.ORDER_MONTH} AS order_month,
                 count(*) AS orders, {sql.REVENUE} AS revenue_cents
          FROM {sql.newest(_VERSIONS_AS_OF_MONTH_END, "order_id, month_end", "updated_at")} GROUP BY ALL)
"""


def out_of_order_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose versions arrived out of event-time order."""
    return history.out_of_order_orders(Feed(spark, data_dir).log("orders"))


OUT_OF_ORDER_SQL = """
    WITH versions AS (
        SELECT order_id, updated_at, min(arrival_day) AS arrived FROM landed_orders GROUP BY ALL)
    SELECT order_id, count(*) AS versions, count(lag_days) AS overtaken,
           max(lag_days)::INT AS max_lag_days
    FROM (SELECT v.order_id, v.updated_at, max(v.arrived - newer.arrived) AS lag_days
          FROM versions v
          LEFT JOIN versions newer ON newer.order_id = v.order_id
              AND newer.updated_at > v.updated_at AND newer.arrived < v.arrived
          GROUP BY ALL)
    GROUP BY order_id HAVING overtaken > 0
"""
