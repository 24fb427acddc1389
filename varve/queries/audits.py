"""Audit the lake built from the feed against the source snapshot and for internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.plans import reconcile
from varve.plans.compaction import compact
from varve.plans.publish import refresh_daily_sales
from varve.plans.rebuild import rebuild_silver
from varve.plans.repair import repair_orders
from varve.queries import sql
from varve.queries.landing import ORDER_HISTORY_SQL
from varve.queries.merges import MERGED_ORDERS_SQL
from varve.queries.replay import (
    create_empty_lake,
    iter_feed_batches,
    create_lake_with_bronze,
    create_lake_with_silver,
    merge_logs,
)
from varve.queries.sales import DAILY_SALES_SQL, daily_sales
from varve.reports import audits
from varve.session import run_concurrently
from varve.shop import ORDER_ITEMS, ORDERS
from varve.sources.feed import Feed
from varve.sources.snapshot import Snapshot

_COMPARED_COLUMNS = ", ".join(audits.RECONCILED_COLUMNS)


def order_differences_sql(orders: str) -> str:
    """Build SQL for the rows that differ between the source and the ``orders`` relation."""
    source = f"SELECT {_COMPARED_COLUMNS} FROM source_orders"
    silver = f"SELECT {_COMPARED_COLUMNS} FROM {orders}"
    return f"""
        SELECT 'source_only' AS side, * FROM ({source} EXCEPT {silver})
        UNION ALL SELECT 'silver_only', * FROM ({silver} EXCEPT {source})"""


def reconciliation_sql(orders: str) -> str:
    """Build SQL that reconciles the ``orders`` relation with the source."""
    return f"""
        SELECT count(*) FILTER (side = 'source_only') AS orders_missing_or_different,
               count(*) FILTER (side = 'silver_only') AS orders_not_in_source,
               (SELECT {sql.REVENUE} FROM {orders}) - (SELECT {sql.REVENUE} FROM source_orders)
                   AS revenue_diff_cents,
               (SELECT {sql.REVENUE} FROM {orders}) AS revenue_cents, count(*) = 0 AS passed
        FROM ({order_differences_sql(orders)})"""


def source_silver_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows that differ between the snapshot and the feed's current orders."""
    orders_df = Feed(spark, data_dir).current("orders")
    return audits.order_differences(_read_source_orders(spark, data_dir), orders_df)


ORDER_DIFFERENCES_SQL = order_differences_sql(sql.ORDERS)


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders and gold daily sales from the feed, and reconcile them with the source."""
    lake = create_lake_with_silver(Feed(spark, data_dir, [ORDERS]))
    refresh_daily_sales(lake)
    return reconcile.reconcile(lake, _read_source_orders(spark, data_dir))


RECONCILIATION_SQL = reconciliation_sql(sql.ORDERS)


def reconcile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and channels where daily sales differ between the feed and the source."""
    return audits.differences_by_day(
        _read_source_orders(spark, data_dir), daily_sales(spark, data_dir)
    )


DIFFERENCES_BY_DAY_SQL = f"""
    SELECT coalesce(s.day, l.day) AS day, coalesce(s.channel, l.channel) AS channel,
           coalesce(s.orders, 0) AS source_count, coalesce(l.orders, 0) AS lake_count,
           coalesce(s.revenue_cents, 0) AS source_revenue_cents,
           coalesce(l.revenue_cents, 0) AS lake_revenue_cents,
           lake_revenue_cents - source_revenue_cents AS revenue_diff_cents
    FROM {sql.daily_sales("source_orders")} s
    FULL JOIN ({DAILY_SALES_SQL}) l ON s.day = l.day AND s.channel IS NOT DISTINCT FROM l.channel
    WHERE source_count != lake_count OR revenue_diff_cents != 0
"""


def reconcile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs per entity that match the source in every column, differ, or are missing."""
    feed = Feed(spark, data_dir)
    source = Snapshot(spark, data_dir)

    def reconcile_entity(name: str) -> DataFrame:
        key = feed.entities[name].key
        counts_df = audits.table_agreement(source.table(name), feed.current(name), key)
        return counts_df.select(F.lit(name).alias("entity"), "*")

    return union_all(run_concurrently(spark, reconcile_entity, feed.entities).values())


TABLE_AGREEMENT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, count(*) FILTER (s IS NOT DISTINCT FROM l) AS matching,
           count(*) FILTER (s.{key} = l.{key} AND s IS DISTINCT FROM l) AS different,
           count(*) FILTER (l.{key} IS NULL) AS source_only,
           count(*) FILTER (s.{key} IS NULL) AS lake_only
    FROM source_{entity} s
    FULL JOIN (SELECT * EXCLUDE ({extra_columns}arrival_day, file_name) FROM {current_sql}) l
        ON s.{key} = l.{key}"""
    for entity, key, current_sql, extra_columns in [
        ("orders", "order_id", sql.ORDERS, "updated_at, "),
        ("order_items", "order_item_id", sql.ITEMS, "ordered_at, "),
        ("customers", "customer_id", sql.CUSTOMERS, ""),
        ("products", "product_id", sql.PRODUCTS, ""),
    ]
)


def repair_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders from the feed, repair them to match the source, and return the repairs."""
    lake = create_lake_with_silver(Feed(spark, data_dir, [ORDERS]))
    return repair_orders(lake, _read_source_orders(spark, data_dir))


_REPAIR_SELECT = f"""
    SELECT order_id, (status, total_cents, delivered_at) AS image, {sql.ORDER_MONTH} AS month,
           {sql.ROW_REVENUE} AS cents"""
REPAIRS_SQL = f"""
    SELECT order_id,
           CASE WHEN l.month IS NULL THEN 'insert' WHEN s.month IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           l.month AS old_month, s.month AS new_month,
           coalesce(s.cents, 0) - coalesce(l.cents, 0) AS revenue_change_cents
    FROM ({_REPAIR_SELECT} FROM source_orders) s
    FULL JOIN ({_REPAIR_SELECT} FROM {sql.ORDERS}) l USING (order_id)
    WHERE s.image IS DISTINCT FROM l.image
"""


def merge_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver order and item rows that differ between incremental merges and a rebuild."""
    feed = Feed(spark, data_dir, [ORDERS, ORDER_ITEMS])
    lake = create_lake_with_bronze(feed)
    for logs in iter_feed_batches(feed):
        merge_logs(lake, logs)
    diff_df = reconcile.diff_silver_against_rebuild(lake)
    return diff_df.withColumnRenamed("partition_name", "order_month")


SUPERSEDED_ROWS_SQL = f"""
    SELECT entity, 'merge_only' AS side, partition_name AS order_month, row_id, amount_cents
    FROM ({sql.MERGED} EXCEPT {sql.REBUILT})
"""


def doubled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders duplicated in silver by merging each monthly partition independently."""
    feed = Feed(spark, data_dir, [ORDERS])
    lake = create_empty_lake(feed)
    merge_logs(lake, feed.logs())
    return audits.find_duplicate_orders(lake.current("orders"))


DOUBLED_ORDERS_SQL = f"""
    SELECT order_id, count(*) AS copies, min(order_month) FILTER (age = 1) AS newest_month,
           {sql.total(sql.ROW_REVENUE, "age > 1")} AS excess_revenue_cents
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC, order_month DESC) age
          FROM ({MERGED_ORDERS_SQL}))
    GROUP BY order_id HAVING copies > 1
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze, compacted and silver order tables, and check control totals at each stage."""
    feed = Feed(spark, data_dir, [ORDERS])
    lake = create_lake_with_bronze(feed)
    compact(lake, "orders")
    rebuild_silver(lake)
    return reconcile.check_control_totals(
        lake, _read_source_orders(spark, data_dir), feed.log("orders")
    )


_TOTALS_SELECT = f"SELECT count(*) AS n, {sql.total('total_cents')} AS cents"
CONTROL_TOTALS_SQL = f"""
    WITH landed AS ({_TOTALS_SELECT} FROM landed_orders),
         s AS ({_TOTALS_SELECT} FROM source_orders),
         l AS ({_TOTALS_SELECT} FROM {sql.ORDERS})
    SELECT *, expected = actual AS passed
    FROM (SELECT 'feed_versions' AS check_name,
                 (SELECT count(*) FROM ({ORDER_HISTORY_SQL})) AS expected,
                 (SELECT count(DISTINCT (order_id, status)) FROM landed_orders) AS actual
          UNION ALL SELECT unnest(['bronze_rows', 'compacted_rows']), n, n FROM landed
          UNION ALL SELECT unnest(['bronze_cents', 'compacted_cents']), cents, cents FROM landed
          UNION ALL SELECT 'silver_rows', s.n, l.n FROM s, l
          UNION ALL SELECT 'silver_cents', s.cents, l.cents FROM s, l)
"""


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status changes implied by the source but missing from the feed."""
    log_df = Feed(spark, data_dir).log("orders")
    return audits.missing_versions(_read_source_orders(spark, data_dir), log_df)


MISSING_VERSIONS_SQL = f"""
    SELECT order_id, implied.status AS missing_status, s.status AS source_status,
           order_id IN (SELECT order_id FROM landed_orders) AS order_landed
    FROM (FROM ({ORDER_HISTORY_SQL}) ANTI JOIN landed_orders USING (order_id, status)) implied
    JOIN source_orders s USING (order_id)
"""


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders, products and customers referenced by current rows but missing from the feed."""
    feed = Feed(spark, data_dir)
    return audits.find_orphaned_references(
        *run_concurrently(spark, feed.current, feed.entities).values()
    )


ORPHANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, {key} AS missing_id, count(*) AS referring_rows,
           sum({amount})::BIGINT AS amount_cents
    FROM {child_table} ANTI JOIN {parent_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for relation, child_table, key, amount, parent_table in [
        ("item_order", sql.ITEMS, "order_id", "line_total_cents", "landed_orders"),
        (
            "item_product",
            sql.ITEMS,
            "product_id",
            "line_total_cents",
            "landed_products",
        ),
        (
            "order_customer",
            sql.ORDERS,
            "customer_id",
            "total_cents",
            "landed_customers",
        ),
    ]
)


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders whose amounts are inconsistent with their line items or each other."""
    feed = Feed(spark, data_dir)
    return audits.amount_gaps(feed.current("orders"), feed.current("order_items"))


AMOUNT_GAPS_SQL = f"""
    SELECT order_id, count(order_item_id) AS line_count,
           {sql.total("line_total_cents")} AS lines_cents,
           subtotal_cents - lines_cents AS subtotal_gap_cents,
           total_cents - (subtotal_cents - coalesce(discount_cents, 0) + shipping_cents)
               AS total_gap_cents
    FROM {sql.ORDERS} o LEFT JOIN {sql.ITEMS} i USING (order_id)
    GROUP BY order_id, subtotal_cents, total_gap_cents
    HAVING subtotal_gap_cents != 0 OR total_gap_cents != 0
"""


def _read_source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("orders")
