"""Queries that load landing zone files into bronze and silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import create_small_df
from varve.lake import Lake
from varve.plans import inventory
from varve.plans.bootstrap import unpack_logs
from varve.plans.full_run import MONTH, run_full_pipeline
from varve.plans.ingest import ingest, ingest_archive
from varve.plans.load import load_day, load_days, merge_pending
from varve.queries import sql
from varve.queries.audits import reconciliation_sql
from varve.queries.landing import (
    LANDED_DROPS_SQL,
    ORDER_HISTORY_SQL,
    ROUTED_ORDER_ITEMS_SQL,
)
from varve.queries.replay import (
    arrived,
    get_days_per_batch,
    create_empty_lake,
    create_lake_with_landing,
)
from varve.sources.feed import Feed
from varve.sources.workspace import create_work_dir


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing zone twice to exercise idempotency and return bronze counts per file."""
    lake = create_lake_with_landing(Feed(spark, data_dir))
    ingest(lake)
    ingest(lake)
    return inventory.bronze_files(lake)


BRONZE_FILES_SQL = f"""
    SELECT {sql.SOURCE_FILE} AS source_file, entity, arrival_day AS ingest_day,
           {sql.BATCH_ID} AS batch_id, count(*) AS row_count, count(DISTINCT row_id) AS distinct_ids
    FROM {sql.LANDED} GROUP BY ALL
"""


def ingest_unseen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate from a legacy loader, then ingest and list the files missing from its manifest."""
    files = inventory.bronze_files(_create_migrated_lake(spark, data_dir))
    return files.select("source_file", "entity", "batch_id", "row_count")


UNSEEN_FILES_SQL = f"""
    SELECT source_file, entity, batch_id, row_count
    FROM ({BRONZE_FILES_SQL}) ANTI JOIN ingest_manifest USING (source_file)
"""


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after migrating from a legacy loader, flagging files that still exist."""
    lake = _create_migrated_lake(spark, data_dir)
    landed_files = lake.landing.listing(lake.entities).select(
        "source_file", "file_bytes"
    )
    entries = lake.ledger.read().join(landed_files, "source_file", "left")
    return entries.select(
        "source_file",
        "file_md5",
        "inherited",
        F.isnotnull("file_bytes").alias("still_landed"),
    )


def daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest daily drop and return row counts for each affected silver partition."""
    feed = Feed(spark, data_dir)
    lake = create_empty_lake(feed)
    day = max(feed.days(), default=date.max)
    merge_pending(lake, ingest_archive(lake, arrived(feed, F.col("arrival_day") < day)))
    unpack_logs(arrived(feed, F.col("arrival_day") == day), lake.landing)

    before = _count_silver_rows(lake)
    report = load_day(lake, day)
    after = _count_silver_rows(lake)
    stats = [
        (*key, n, before.get(key, 0), after[key])
        for key, n in report.rows_merged.items()
    ]
    schema = """entity string, partition_name string, batch_rows bigint, rows_before bigint,
        rows_after bigint"""
    return create_small_df(spark, stats, schema)


DAILY_INCREMENT_SQL = f"""
    SELECT entity, partition_name, count(*) FILTER (is_last) AS batch_rows,
           count(DISTINCT row_id) FILTER (NOT is_last) AS rows_before,
           count(DISTINCT row_id) AS rows_after
    FROM (SELECT *, arrival_day = max(arrival_day) OVER () AS is_last FROM {sql.LANDED})
    GROUP BY ALL HAVING bool_or(is_last)
"""


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days in batches and return load statistics per silver partition."""
    lake = create_lake_with_landing(Feed(spark, data_dir))
    load_days(lake, batch_days=get_days_per_batch(lake.landing.days(lake.entities)))
    return inventory.partition_flow(lake)


PARTITION_FLOW_SQL = f"""
    SELECT *
    FROM (SELECT entity, partition_name, count(DISTINCT arrival_day) AS days,
                 count(*) AS bronze_rows
          FROM {sql.LANDED} GROUP BY ALL)
    JOIN (SELECT entity, partition_name, count(*) AS silver_rows,
                 sum(amount_cents)::BIGINT AS amount_cents
          FROM {sql.MERGED} GROUP BY ALL) USING (entity, partition_name)
"""


def resume_after_stop(
    spark: SparkSession, data_dir: str, completed_through: date = date(2025, 4, 30)
) -> DataFrame:
    """Resume a load interrupted between bronze and silver and return totals per entity."""
    lake = create_lake_with_landing(Feed(spark, data_dir))
    days = lake.landing.days(lake.entities)
    load_days(lake, [day for day in days if day <= completed_through])
    ingest(lake, {day for day in days if day > completed_through})
    reopened_lake = Lake(spark, lake.folder)
    load_days(reopened_lake)
    return inventory.entity_totals(reopened_lake)


ENTITY_TOTALS_SQL = f"""
    SELECT *
    FROM (SELECT entity, count(DISTINCT (arrival_day, file_name)) AS files_recorded,
                 count(*) AS bronze_rows
          FROM {sql.LANDED} GROUP BY ALL)
    JOIN (SELECT entity, count(*) AS silver_rows, sum(amount_cents)::BIGINT AS amount_cents
          FROM {sql.MERGED} GROUP BY ALL) USING (entity)
"""


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the snapshot and return one row of counts and reconciliation results."""
    report, reconciliation = run_full_pipeline(
        spark, data_dir, create_work_dir(spark, "lake")
    )
    counts = report.summary()
    metric_names = ("days", "bronze_rows", "partitions_written")
    return reconciliation.drop("passed").select(
        *(F.lit(counts[name]).cast("bigint").alias(name) for name in metric_names), "*"
    )


_LAST_MILESTONES = f"""(
    FROM ({ORDER_HISTORY_SQL}) WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC,
                 list_position(['pending', 'canceled', 'shipped', 'delivered', 'returned'], status)
                     DESC) = 1)"""
FULL_RUN_SQL = f"""
    WITH drops AS ({LANDED_DROPS_SQL})
    SELECT (SELECT count(DISTINCT arrival_day) FROM drops) AS days,
           (SELECT {sql.total("row_count")} FROM drops) AS bronze_rows,
           (SELECT count(DISTINCT {sql.ORDER_MONTH}) FROM source_orders)
               + (SELECT count(DISTINCT {sql.ORDER_MONTH}) FROM ({ROUTED_ORDER_ITEMS_SQL}))
               + (SELECT count(DISTINCT entity) FROM drops WHERE entity NOT LIKE 'order%')
               AS partitions_written,
           * EXCLUDE (passed)
    FROM ({reconciliation_sql(_LAST_MILESTONES)})
"""


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed through to gold month by month and return metrics and gold totals per batch."""
    lake_dir = create_work_dir(spark, "lake")
    report, reconciliation = run_full_pipeline(
        spark, data_dir, lake_dir, span=MONTH, feed_folder=data_dir
    )
    revenue_diff_cents = reconciliation.first().revenue_diff_cents
    batch_metrics = [
        (
            f"{min(batch.days):%Y-%m}",
            len(batch.days),
            batch.bronze_rows,
            len(batch.rows_merged),
            *batch.findings["gold"].values(),
            revenue_diff_cents if batch is report.parts[-1] else None,
        )
        for batch in report.parts
    ]
    schema = """arrival_month string, days bigint, bronze_rows bigint, partitions_touched bigint,
        orders bigint, revenue_cents bigint, category_revenue_cents bigint,
        revenue_diff_cents bigint"""
    return create_small_df(spark, batch_metrics, schema)


def _month_end_snapshots_sql(entity: str, key: str, *version_cols: str) -> str:
    join_condition = "strftime(arrival_day, '%Y-%m') <= arrival_month"
    cumulative_rows = f"(FROM landed_{entity} JOIN batches ON {join_condition})"
    return sql.newest(cumulative_rows, f"arrival_month, {key}", *version_cols)


MONTHLY_BATCHES_SQL = f"""
    WITH batches AS (
        SELECT strftime(arrival_day, '%Y-%m') AS arrival_month, count(DISTINCT arrival_day) AS days,
               count(*) AS bronze_rows,
               count(DISTINCT (entity, partition_name)) AS partitions_touched
        FROM {sql.LANDED} GROUP BY ALL),
    known_orders AS {_month_end_snapshots_sql("orders", "order_id", "updated_at")},
    sales AS (
        SELECT arrival_month, count(*) AS placed, {sql.REVENUE} AS cents
        FROM known_orders GROUP BY ALL),
    lines AS (
        SELECT arrival_month, {sql.total("line_total_cents", sql.IS_REVENUE_STATUS)} AS line_cents
        FROM {_month_end_snapshots_sql("order_items", "order_item_id")}
        JOIN known_orders USING (arrival_month, order_id)
        JOIN {_month_end_snapshots_sql("products", "product_id")} USING (arrival_month, product_id)
        GROUP BY ALL)
    SELECT batches.*, coalesce(placed, 0) AS orders, coalesce(cents, 0) AS revenue_cents,
           coalesce(line_cents, 0) AS category_revenue_cents,
           CASE WHEN arrival_month = max(arrival_month) OVER ()
                THEN revenue_cents - (SELECT {sql.REVENUE} FROM source_orders) END
               AS revenue_diff_cents
    FROM batches LEFT JOIN sales USING (arrival_month) LEFT JOIN lines USING (arrival_month)
"""


def _create_migrated_lake(spark: SparkSession, data_dir: str) -> Lake:
    feed = Feed(spark, data_dir)
    lake = create_lake_with_landing(feed)
    lake.ledger.inherit(feed.manifest())
    ingest(lake)
    return lake


def _count_silver_rows(lake: Lake) -> dict[tuple[str, str], int]:
    row_counts = inventory.silver_rows(lake).groupBy("entity", "partition_name").count()
    return {
        (entity, partition): count for entity, partition, count in row_counts.collect()
    }
