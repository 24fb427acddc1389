"""Queries that upsert the feed into silver in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.lineage import BATCH_ID, INGESTED_AT, SOURCE_FILE, to_silver_batch
from varve.operators.merge import merge
from varve.plans import validation
from varve.queries import sql
from varve.queries.replay import (
    NUM_BATCHES,
    create_empty_lake,
    iter_feed_batches,
    merge_logs,
)
from varve.shop import (
    CUSTOMERS,
    ORDERS_WITH_PARTITION_MOVES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from varve.sources.feed import Feed
from varve.sources.table import Table
from varve.sources.workspace import create_work_dir
from varve.spec import SINGLE_PARTITION, Entity, MergeRule, Partitioning


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order batches into silver, keeping the latest version per order and month."""
    return _build_merged_silver(spark, data_dir, ORDERS)


_MONTHLY_ORDERS = f"(SELECT {sql.ORDER_MONTH} AS order_month, * FROM landed_orders)"
MERGED_ORDERS_SQL = f"""
    SELECT * EXCLUDE (arrival_day, file_name), {sql.BATCH_ID} AS batch_id
    FROM {sql.newest(_MONTHLY_ORDERS, "order_month, order_id", "updated_at")}
"""


def merge_moved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all orders into silver, deleting those that change month from their old partition."""
    return _build_merged_silver(spark, data_dir, ORDERS_WITH_PARTITION_MOVES).select(
        "order_id",
        "order_month",
        "ordered_at",
        "status",
        "total_cents",
        "updated_at",
        "batch_id",
    )


MOVED_ORDERS_SQL = f"""
    SELECT order_id, {sql.ORDER_MONTH} AS order_month, ordered_at, status, total_cents, updated_at,
           {sql.BATCH_ID} AS batch_id
    FROM {sql.ORDERS}
"""


def merge_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order item batches into silver, keeping the latest record per item and month."""
    return _build_merged_silver(spark, data_dir, ORDER_ITEMS)


_MONTHLY_ITEMS = f"(SELECT {sql.ORDER_MONTH} AS order_month, * FROM landed_order_items)"
MERGED_ORDER_ITEMS_SQL = f"""
    SELECT * EXCLUDE (arrival_day, file_name), {sql.BATCH_ID} AS batch_id
    FROM {sql.newest(_MONTHLY_ITEMS, "order_month, order_item_id")}
"""


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers after merging all signups and updates, with the address flattened."""
    return _build_merged_silver(spark, data_dir, CUSTOMERS).select(
        "customer_id", "signup_at", "full_name", "email", "address.*", "batch_id"
    )


MERGED_CUSTOMERS_SQL = f"""
    SELECT customer_id, signup_at, full_name, email, address.city, address.postal_code,
           {sql.BATCH_ID} AS batch_id
    FROM {sql.CUSTOMERS}
"""


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver products after merging all catalogue changes."""
    return _build_merged_silver(spark, data_dir, PRODUCTS)


MERGED_PRODUCTS_SQL = f"""
    SELECT * EXCLUDE (arrival_day, file_name), {sql.BATCH_ID} AS batch_id FROM {sql.PRODUCTS}
"""


def merge_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders after merging v2 batches with added, missing and reordered columns."""
    feed = Feed(spark, data_dir, [ORDERS])
    lake = create_empty_lake(feed)
    merge_logs(lake, feed.logs())
    v2_orders = feed.log("orders_v2").dropna(subset=validation.REQUIRED_COLUMNS)
    # On a version tie, the v2 exporter's record replaces the v1 record regardless of arrival day.
    prefer_v2_rule = MergeRule(ORDERS.key, ORDERS.version, tiebreak=(SOURCE_FILE,))
    merge(lake.silver("orders"), to_silver_batch(v2_orders, "orders"), prefer_v2_rule)
    # The stored table lacks the v2 columns until a valid v2 row has been merged.
    silver = union_all([lake.current("orders"), v2_orders.limit(0)])
    return silver.selectExpr(*_BY_NAME_COLUMNS.split(", "))


_BY_NAME_COLUMNS = (
    "order_month, order_id, status, updated_at, subtotal_cents, shipping_cents, total_cents, "
    "tax_rate, coupons, shipment.carrier, shipment.parcels, remark"
)
_BOTH_EXPORTERS = f"""(
    SELECT *, {sql.ORDER_MONTH} AS order_month
    FROM (SELECT *, 1 AS exporter FROM landed_orders
          UNION ALL BY NAME SELECT *, 2 AS exporter FROM landed_orders_v2)
    WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL)"""
MERGED_BY_NAME_SQL = f"""
    SELECT {_BY_NAME_COLUMNS}
    FROM {sql.newest(_BOTH_EXPORTERS, "order_month, order_id", "updated_at", "exporter")}
"""


def merge_generic_log(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Return each user's latest event by applying the merge operator to a generic change log."""
    events = spark.read.parquet(f"{data_dir}/events.parquet").filter(
        F.isnotnull("user_id")
    )
    rule = MergeRule(
        key=("user_id",), version=("ts", "event_id", "event_type", "value", "props")
    )
    partitioning = Partitioning(
        "user_bucket", lambda: F.pmod(F.hash("user_id"), F.lit(buckets))
    )
    table = Table(
        spark,
        f"{create_work_dir(spark, 'events')}/latest",
        events.schema,
        partitioning,
        rule.key,
    )
    batch_index_col = F.pmod(F.hash("event_id"), F.lit(NUM_BATCHES))
    for batch_index in range(NUM_BATCHES):
        merge(table, events.filter(batch_index_col == batch_index), rule)
    return table.read().select(
        "user_id", "event_id", "ts", "event_type", "value", "props"
    )


LATEST_EVENTS_SQL = """
    SELECT user_id, event_id, ts, event_type, value, props FROM events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS LAST, event_id DESC, event_type DESC NULLS LAST,
                 value DESC NULLS LAST, props DESC NULLS LAST) = 1
"""


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid batches into an empty silver table and report which were rejected and why."""
    feed = Feed(spark, data_dir, [ORDERS])
    return validation.merge_valid_batches(
        create_empty_lake(feed), feed.log("orders_v2")
    ).drop("rejection")


BATCH_VERDICTS_SQL = f"""
    WITH batches AS (
        SELECT arrival_day, count(*) AS row_count, count(*) - count(order_id) AS no_order_id,
               count(*) - count(ordered_at) AS no_ordered_at,
               count(*) - count(updated_at) AS no_updated_at,
               bool_and(order_id IS NOT NULL AND ordered_at IS NOT NULL) AS accepted
        FROM landed_orders_v2 GROUP BY ALL)
    SELECT *, (SELECT count(DISTINCT (order_id, {sql.ORDER_MONTH}))
               FROM landed_orders_v2 JOIN batches earlier USING (arrival_day)
               WHERE earlier.accepted AND earlier.arrival_day <= batch.arrival_day) AS silver_rows
    FROM batches batch
"""


def quarantine_bad_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from the unvalidated batches and return the quarantined rows."""
    feed = Feed(spark, data_dir, [ORDERS])
    _, quarantine_table = validation.quarantine(
        create_empty_lake(feed), feed.log("orders_v2")
    )
    order_columns = ("order_id", "status", "ordered_at", "updated_at", "total_cents")
    return quarantine_table.read().select(
        "reason", "arrival_day", "file_name", *order_columns
    )


FAULTY_VERSIONS_SQL = """
    SELECT CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN ordered_at IS NULL THEN 'no_ordered_at'
                WHEN updated_at IS NULL THEN 'no_updated_at'
                WHEN status NOT IN ('pending', 'shipped', 'canceled', 'delivered', 'returned')
                    THEN 'unknown_status'
                WHEN total_cents IS NULL OR total_cents < 0 THEN 'bad_total'
                WHEN updated_at < ordered_at THEN 'updated_before_order' END AS reason,
           arrival_day, file_name, order_id, status, ordered_at, updated_at, total_cents
    FROM landed_orders_v2 WHERE reason IS NOT NULL
"""


def _build_merged_silver(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Merge the feed into an entity's silver table in batches and return the result."""
    feed = Feed(spark, data_dir, [entity])
    lake = create_empty_lake(feed)
    for logs in iter_feed_batches(feed):
        merge_logs(lake, logs)
    silver = (
        lake.current(entity.name)
        .drop(INGESTED_AT)
        .withColumnRenamed(BATCH_ID, "batch_id")
    )
    *columns, partition_col = silver.columns
    return silver.select(
        columns
        if entity.partitioning is SINGLE_PARTITION
        else [partition_col, *columns]
    )
