"""Queries that run the streaming jobs, with new files landing between restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from varve import shop
from varve.lake import Lake
from varve.plans import inventory
from varve.plans.bootstrap import unpack_logs
from varve.queries import sql
from varve.queries.replay import NUM_BATCHES, create_empty_lake, iter_feed_batches
from varve.sources.feed import Feed
from varve.streaming.catch_up import catch_up
from varve.streaming.hourly_status import follow_hourly_status
from varve.streaming.item_matching import follow_item_matches
from varve.streaming.overdue import follow_overdue_orders
from varve.streaming.sales import follow_category_monthly, follow_daily_sales


def stream_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all files through bronze into silver and return every silver row."""
    return inventory.silver_rows(
        _run_stream_in_batches(Feed(spark, data_dir), catch_up, runs=2)
    )


SILVER_ROWS_SQL = f"""
    SELECT entity, partition_name, row_id, {sql.BATCH_ID} AS batch_id, amount_cents
    FROM {sql.MERGED}
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold daily sales after streaming all order versions."""
    lake = _run_stream_in_batches(
        Feed(spark, data_dir, [shop.ORDERS]), follow_daily_sales
    )
    return lake.gold(shop.DAILY_SALES).rows()


def stream_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold monthly category sales after streaming all orders, items and products."""
    feed = Feed(spark, data_dir, [shop.ORDERS, shop.ORDER_ITEMS, shop.PRODUCTS])
    return (
        _run_stream_in_batches(feed, follow_category_monthly)
        .gold(shop.CATEGORY_MONTHLY)
        .rows()
    )


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status changes in the order stream per hourly event-time window."""
    lake = _run_stream_in_batches(
        Feed(spark, data_dir, [shop.ORDERS]), follow_hourly_status
    )
    return lake.gold(shop.HOURLY_STATUS).rows()


HOURLY_STATUS_SQL = """
    SELECT to_timestamp(floor(epoch_us(updated_at) / 3600000000) * 3600) AS hour_start, status,
           count(DISTINCT (order_id, updated_at)) AS event_count
    FROM landed_orders GROUP BY ALL
"""


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are overdue after streaming all order versions."""
    lake = _run_stream_in_batches(
        Feed(spark, data_dir, [shop.ORDERS]), follow_overdue_orders
    )
    return lake.gold(shop.OVERDUE_ORDERS).rows()


OVERDUE_ORDERS_SQL = f"""
    SELECT order_id, status, ordered_at, total_cents, age // 3600000000 AS age_hours
    FROM (SELECT *, (SELECT epoch_us(max(updated_at)) FROM landed_orders) - epoch_us(ordered_at) age
          FROM {sql.ORDERS})
    WHERE age > CASE status WHEN 'pending' THEN 72 WHEN 'shipped' THEN 336 END * 3600000000
"""


def stream_items_meet_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first arrival days of each item and its order, and the order's lag in days."""
    feed = Feed(spark, data_dir, [shop.ORDERS, shop.ORDER_ITEMS])
    return (
        _run_stream_in_batches(feed, follow_item_matches).gold(shop.ITEM_MATCHES).rows()
    )


ITEM_MATCHES_SQL = """
    SELECT order_item_id, order_id, item_day, order_day,
           if(order_day < item_day, 0, order_day - item_day)::INT AS wait_days
    FROM (SELECT order_item_id, order_id, min(arrival_day) AS item_day
          FROM landed_order_items GROUP BY ALL)
    LEFT JOIN (SELECT order_id, min(arrival_day) AS order_day
               FROM landed_orders GROUP BY ALL) USING (order_id)
"""


def _run_stream_in_batches(
    feed: Feed, run_job: Callable[[Lake], object], runs: int = NUM_BATCHES
) -> Lake:
    """Land the feed in batches, restarting the job from its checkpoint after each batch."""
    lake = create_empty_lake(feed)
    for logs in iter_feed_batches(feed, runs):
        unpack_logs(logs, lake.landing)
        run_job(lake)
    return lake
