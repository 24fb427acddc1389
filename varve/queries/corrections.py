"""Remove data from a loaded lake through batch rollback or customer erasure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.aggregates import total
from varve.plans import erasure, withdrawal
from varve.queries import sql
from varve.queries.replay import create_loaded_lake
from varve.shop import CUSTOMERS, ORDERS
from varve.sources.feed import Feed
from varve.sources.snapshot import Snapshot


def withdraw_drop(
    spark: SparkSession, data_dir: str, day: date = date(2025, 7, 17)
) -> DataFrame:
    """Roll back one day's batch from a loaded lake and return the silver rows that came from it."""
    return withdrawal.withdraw_drop(create_loaded_lake(Feed(spark, data_dir)), day)


_ROW_KEY_COLUMNS = "entity, partition_name, row_id"
_REMAINING_ROWS = f"(FROM {sql.LANDED} WHERE arrival_day != DATE '2025-07-17')"
WITHDRAWN_ROWS_SQL = f"""
    SELECT {_ROW_KEY_COLUMNS}, if(batch_id IS NULL, 'removed', 'replaced') AS action, batch_id,
           amount_cents AS old_cents, new_cents
    FROM {sql.MERGED}
    LEFT JOIN (SELECT {_ROW_KEY_COLUMNS}, {sql.BATCH_ID} AS batch_id, amount_cents AS new_cents
               FROM {sql.newest(_REMAINING_ROWS, _ROW_KEY_COLUMNS, "updated_at")}) USING ({_ROW_KEY_COLUMNS})
    WHERE arrival_day = DATE '2025-07-17'
"""


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers purged from the source and return totals per bronze and silver partition."""
    feed = Feed(spark, data_dir, [ORDERS, CUSTOMERS])
    lake = create_loaded_lake(feed)
    source_customers_df = Snapshot(spark, data_dir).table("customers")
    purged_df = (
        feed.log("customers")
        .select("customer_id")
        .join(source_customers_df, "customer_id", "left_anti")
    )
    erased_counts_df = erasure.erase_customers(lake, purged_df)

    def select_report_columns(
        layer: str, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("entity"),
            F.col(partition_column).cast("string").alias("partition_name"),
            "customer_id",
            lake.entities[name].amount_cents().alias("cents"),
        )

    report_dfs = [erased_counts_df]
    for name, entity in lake.entities.items():
        report_dfs.append(
            select_report_columns("bronze", name, lake.log(name), "arrival_day")
        )
        report_dfs.append(
            select_report_columns(
                "silver", name, lake.current(name), entity.partitioning.column
            )
        )
    by_partition = union_all(report_dfs).groupBy("layer", "entity", "partition_name")
    return by_partition.agg(
        total("erased_rows").alias("erased_rows"),
        F.count_if(F.isnull("erased_rows")).alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("cents").alias("total_cents"),
    )


_MERGED_ORDERS = sql.newest(
    "landed_orders", f"order_id, {sql.ORDER_MONTH}", "updated_at"
)
ERASED_PARTITIONS_SQL = f"""
    WITH purged AS (
        SELECT DISTINCT customer_id, true AS is_erased
        FROM landed_customers ANTI JOIN source_customers USING (customer_id)),
    stored AS (
        SELECT 'bronze' AS layer, 'orders' AS entity, arrival_day::TEXT AS partition_name,
               customer_id, total_cents
        FROM landed_orders
        UNION ALL SELECT 'bronze', 'customers', arrival_day::TEXT, customer_id, NULL
        FROM landed_customers
        UNION ALL SELECT 'silver', 'orders', {sql.ORDER_MONTH}, customer_id, total_cents
        FROM {_MERGED_ORDERS}
        UNION ALL SELECT 'silver', 'customers', 'all', customer_id, NULL FROM {sql.CUSTOMERS})
    SELECT layer, entity, partition_name, count(is_erased) AS erased_rows,
           count(*) FILTER (entity = 'orders' OR is_erased IS NULL) AS row_count,
           count(DISTINCT customer_id) FILTER (is_erased IS NULL) AS customers,
           sum(total_cents)::BIGINT AS total_cents
    FROM stored LEFT JOIN purged USING (customer_id) GROUP BY ALL
"""
