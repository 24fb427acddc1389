"""Queries that convert a snapshot into daily drops in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.lake import Lake
from varve.plans import bootstrap, inventory
from varve.queries import sql
from varve.queries.replay import create_lake_with_landing
from varve.reports.feed_health import arrival_calendar
from varve.sources.feed import Feed
from varve.sources.snapshot import Snapshot
from varve.sources.workspace import create_work_dir


def snapshot_to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each snapshot order into one full row per status change implied by its final state."""
    return bootstrap.expand_order_versions(Snapshot(spark, data_dir).table("orders"))


ORDER_HISTORY_SQL = """
    SELECT * REPLACE ('pending' AS status, NULL::TIMESTAMPTZ AS delivered_at),
           ordered_at AS updated_at
    FROM source_orders
    UNION ALL
    SELECT * REPLACE ('canceled' AS status, NULL AS delivered_at), ordered_at + INTERVAL 6 HOUR
    FROM source_orders WHERE status = 'canceled'
    UNION ALL
    SELECT * REPLACE ('shipped' AS status, NULL AS delivered_at), ordered_at + INTERVAL 24 HOUR
    FROM source_orders WHERE status IN ('shipped', 'delivered', 'returned')
    UNION ALL
    SELECT * REPLACE ('delivered' AS status), delivered_at
    FROM source_orders WHERE status IN ('delivered', 'returned')
    UNION ALL
    SELECT *, delivered_at + INTERVAL 72 HOUR FROM source_orders WHERE status = 'returned'
"""


def routed_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign arrival days to snapshot order versions, delaying a deterministic 2% by 1-5 days."""
    return bootstrap.route_order_versions(snapshot_to_changelog(spark, data_dir))


ROUTED_ORDER_VERSIONS_SQL = f"""
    SELECT * EXCLUDE (draw),
           {sql.day("updated_at")} + if(draw % 10000 < 200, 1 + draw // 10000 % 5, 0)::INT
               AS arrival_day
    FROM (SELECT *, ('0x' || md5('42:' || order_id || ':' || status)[:15])::BIGINT AS draw
          FROM ({ORDER_HISTORY_SQL}) WHERE updated_at IS NOT NULL)
"""


def routed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot customers with the business day of their signup as the arrival day."""
    return bootstrap.route_by_time(
        Snapshot(spark, data_dir).table("customers"), "signup_at"
    )


ROUTED_CUSTOMERS_SQL = (
    f"SELECT *, {sql.day('signup_at')} AS arrival_day FROM source_customers"
)


def routed_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot order items with their order's timestamp and arrival day."""
    snapshot = Snapshot(spark, data_dir)
    return bootstrap.route_order_items(
        snapshot.table("order_items"), snapshot.table("orders")
    )


ROUTED_ORDER_ITEMS_SQL = f"""
    SELECT i.*, ordered_at, {sql.ORDER_DAY} AS arrival_day
    FROM source_order_items i JOIN source_orders USING (order_id)
"""


def routed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot products with the earliest customer signup day as the arrival day."""
    products = Snapshot(spark, data_dir).table("products")
    return bootstrap.route_on_first_day(products, routed_customers(spark, data_dir))


ROUTED_PRODUCTS_SQL = f"""
    SELECT * FROM source_products, (SELECT min(arrival_day) AS arrival_day
                                    FROM ({ROUTED_CUSTOMERS_SQL}) HAVING count(*) > 0)
"""


def landing_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a landing zone from the snapshot and count the rows in each drop."""
    lake = Lake(spark, create_work_dir(spark, "lake"))
    bootstrap.build_landing(Snapshot(spark, data_dir), lake.landing)
    return inventory.landed_drops(lake)


LANDED_DROPS_SQL = f"""
    SELECT entity, arrival_day, count(*) AS row_count
    FROM (SELECT 'orders' AS entity, arrival_day FROM ({ROUTED_ORDER_VERSIONS_SQL})
          UNION ALL SELECT 'order_items', arrival_day FROM ({ROUTED_ORDER_ITEMS_SQL})
          UNION ALL SELECT 'customers', arrival_day FROM ({ROUTED_CUSTOMERS_SQL})
          UNION ALL SELECT 'products', arrival_day FROM ({ROUTED_PRODUCTS_SQL}))
    GROUP BY ALL
"""


def arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the arrival days that have a directory in the landing zone, in load order."""
    lake = create_lake_with_landing(Feed(spark, data_dir))
    return arrival_calendar(lake.landing.listing(lake.entities))


ARRIVAL_DAYS_SQL = f"""
    SELECT arrival_day, row_number() OVER (ORDER BY arrival_day) AS day_number,
           count(DISTINCT entity) AS entities
    FROM {sql.LANDED} GROUP BY arrival_day
"""
