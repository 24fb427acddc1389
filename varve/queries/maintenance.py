"""Table maintenance queries: rebuilds, compaction and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.business_time import business_day, month_of
from varve.functions.lineage import BATCH_ID, batch_day
from varve.plans import compaction, inventory, layouts, rebuild
from varve.plans.ingest import ingest_archive
from varve.queries import sql
from varve.queries.replay import create_lake_with_bronze, create_lake_with_silver
from varve.shop import ORDERS
from varve.sources.feed import Feed


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all silver tables from bronze and return totals per partition."""
    lake = create_lake_with_bronze(Feed(spark, data_dir))
    rebuild.rebuild_silver(lake)
    return inventory.silver_partitions(lake)


REBUILT_PARTITIONS_SQL = f"""
    SELECT entity, partition_name, count(*) AS silver_rows,
           sum(amount_cents)::BIGINT AS amount_cents, count(DISTINCT arrival_day) AS batches,
           max({sql.BATCH_ID}) AS last_batch_id
    FROM {sql.REBUILT} GROUP BY ALL
"""


def replace_partitions(
    spark: SparkSession,
    data_dir: str,
    stored_through: date = date(2025, 6, 30),
    months: Sequence[str] = ("2025-05", "2025-06"),
) -> DataFrame:
    """Return silver orders as of ``stored_through``, with ``months`` rebuilt from all of bronze."""
    feed = Feed(spark, data_dir, [ORDERS])
    lake = create_lake_with_silver(feed, through=stored_through)
    ingest_archive(lake, feed.logs())
    rebuild.rebuild_partitions(lake, "orders", months)
    return lake.current("orders").select(
        "order_month", "order_id", "status", "total_cents", "updated_at"
    )


_LANDED_THROUGH_JUNE = "(FROM landed_orders WHERE arrival_day <= DATE '2025-06-30')"
REPLACED_MONTHS_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS order_month, order_id, status, total_cents, updated_at
    FROM (SELECT *, false AS is_fresh FROM {sql.newest(_LANDED_THROUGH_JUNE, "order_id", "updated_at")}
          UNION ALL SELECT *, true FROM {sql.ORDERS})
    WHERE is_fresh = (order_month IN ('2025-05', '2025-06'))
"""


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all bronze orders and return monthly totals with file counts before and after."""
    lake = create_lake_with_bronze(Feed(spark, data_dir, [ORDERS]))
    return compaction.compact(lake, "orders").withColumnRenamed(
        "amount_cents", "total_cents"
    )


def rebuild_from_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact closed months only, rebuild silver orders and return totals by month and status."""
    lake = create_lake_with_bronze(Feed(spark, data_dir, [ORDERS]))
    compaction.compact_closed_months(lake)
    rebuild.rebuild_silver(lake)
    arrival_month = month_of(batch_day(BATCH_ID))
    is_compacted = arrival_month.isin(lake.bronze("orders").compacted.partitions())
    grouped_orders = lake.current("orders").groupBy("order_month", "status")
    return grouped_orders.agg(
        F.count("*").alias("orders"),
        F.sum("total_cents").alias("total_cents"),
        F.count_if(is_compacted).alias("from_compacted"),
    )


REBUILT_STATUSES_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS order_month, status, count(*) AS orders,
           sum(total_cents)::BIGINT AS total_cents,
           count(*) FILTER (arrival_day < open_month) AS from_compacted
    FROM {sql.ORDERS},
         (SELECT date_trunc('month', max(arrival_day)) AS open_month FROM landed_orders)
    GROUP BY ALL
"""


def cluster_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of silver orders clustered by order time and return its daily totals."""
    lake = create_lake_with_silver(Feed(spark, data_dir, [ORDERS]))
    clustered = layouts.write_clustered(
        lake.current("orders"),
        f"{lake.folder}/clustered/orders",
        ["ordered_at", "order_id"],
    )
    return clustered.groupBy(business_day("ordered_at").alias("day")).agg(
        F.count("*").alias("orders"),
        F.sum("total_cents").alias("total_cents"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
    )


ORDER_DAYS_SQL = f"""
    SELECT {sql.ORDER_DAY} AS day, count(*) AS orders, sum(total_cents)::BIGINT AS total_cents,
           min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
    FROM {sql.ORDERS} GROUP BY ALL
"""


def month_revenue(
    spark: SparkSession, data_dir: str, month: str = "2025-06"
) -> DataFrame:
    """Compute one month's revenue from each of three storage layouts of silver orders."""
    return layouts.month_revenue_by_layout(
        create_lake_with_silver(Feed(spark, data_dir, [ORDERS])), month
    )


MONTH_REVENUE_SQL = f"""
    SELECT unnest(['partitioned', 'sorted_by_time', 'sorted_by_key']) AS layout,
           sum(total_cents)::BIGINT AS revenue_cents
    FROM {sql.ORDERS} WHERE {sql.IS_REVENUE_STATUS} AND {sql.ORDER_MONTH} = '2025-06'
"""
