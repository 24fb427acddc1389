"""Feed health queries: data volumes, late arrivals and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.queries import sql
from varve.reports import feed_health
from varve.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from varve.sources.feed import Feed


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and rows per daily batch and entity."""
    return feed_health.batch_summary(Feed(spark, data_dir).logs())


BATCH_SUMMARY_SQL = f"""
    SELECT {sql.BATCH_ID} AS batch_id, entity, count(DISTINCT file_name) AS files,
           count(*) AS row_count, sum(count(*)) OVER (PARTITION BY arrival_day)::BIGINT batch_rows
    FROM {sql.LANDED} GROUP BY arrival_day, entity
"""


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver partitions rewritten when each daily batch is merged."""
    feed = Feed(spark, data_dir)
    return feed_health.touched_partitions(feed.logs(), feed.entities)


TOUCHED_PARTITIONS_SQL = f"""
    SELECT arrival_day, entity, partition_name, count(*) AS batch_rows
    FROM {sql.LANDED} GROUP BY ALL
"""


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and total amounts per status across all order versions."""
    return feed_health.status_totals(Feed(spark, data_dir).log("orders"))


STATUS_TOTALS_SQL = """
    SELECT status, count(*) AS row_count, sum(total_cents)::BIGINT AS total_cents
    FROM landed_orders GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts and delays of order versions that arrived after their business day."""
    return feed_health.late_arrivals(Feed(spark, data_dir).log("orders"))


LATE_ARRIVALS_SQL = f"""
    SELECT arrival_day, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
           {sql.total("delay", "delay > 0")} AS late_days,
           greatest(max(delay), 0)::INT AS max_late_days
    FROM (SELECT arrival_day, arrival_day - {sql.day("updated_at")} AS delay FROM landed_orders)
    GROUP BY ALL
"""


def lateness_cutoff_cost(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (0, 1, 3, 7, 30)
) -> DataFrame:
    """Measure the order and revenue errors from rejecting versions past each lateness cutoff."""
    return feed_health.lateness_cutoff_cost(
        Feed(spark, data_dir).log("orders"), cutoffs
    )


_CUTOFF_FLAGGED_ROWS = f"""(
    SELECT *, arrival_day - {sql.day("updated_at")} > cutoff_days AS is_refused
    FROM landed_orders, unnest([0, 1, 3, 7, 30]) cutoffs(cutoff_days))"""
_ACCEPTED_ORDER_ROWS = f"(FROM {_CUTOFF_FLAGGED_ROWS} WHERE NOT is_refused)"
CUTOFF_COST_SQL = f"""
    WITH kept AS {sql.newest(_ACCEPTED_ORDER_ROWS, "cutoff_days, order_id", "updated_at")},
         truth AS {sql.ORDERS}
    SELECT cutoff_days, count(*) FILTER (is_refused) AS rows_refused,
           (SELECT count(*) FROM truth)
               - (SELECT count(*) FROM kept WHERE cutoff_days = j.cutoff_days) AS orders_missing,
           (SELECT count(*) FROM kept ANTI JOIN truth USING (order_id, status, total_cents)
            WHERE cutoff_days = j.cutoff_days) AS orders_wrong,
           (SELECT {sql.REVENUE} FROM kept WHERE cutoff_days = j.cutoff_days)
               - (SELECT {sql.REVENUE} FROM truth) AS revenue_error_cents
    FROM {_CUTOFF_FLAGGED_ROWS} j GROUP BY cutoff_days
"""


def month_close_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long rows kept arriving after the end of each order month."""
    return feed_health.month_close_profile(Feed(spark, data_dir).log("orders"))


MONTH_CLOSE_SQL = f"""
    SELECT order_month, n AS row_count, days[(n * 90 + 99) // 100] AS days_to_90_percent,
           days[(n * 99 + 99) // 100] AS days_to_99_percent, days[n] AS days_to_last_row
    FROM (SELECT {sql.ORDER_MONTH} AS order_month, count(*) AS n,
                 list_sort(list((arrival_day - last_day({sql.ORDER_DAY}))::INT)) AS days
          FROM landed_orders GROUP BY ALL)
"""


def drop_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, low-volume and high-volume drops for entities that are expected daily."""
    return feed_health.volume_alerts(
        Feed(spark, data_dir, [ORDERS, ORDER_ITEMS, CUSTOMERS]).logs()
    )


VOLUME_ALERTS_SQL = f"""
    WITH drops AS (
        SELECT entity, arrival_day, count(*) AS n
        FROM {sql.LANDED} WHERE entity != 'products' GROUP BY ALL),
    calendar AS (
        SELECT entity,
               unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY))::DATE
                   AS arrival_day
        FROM drops GROUP BY entity)
    SELECT entity, arrival_day, coalesce(n, 0) AS row_count,
           if(count(*) OVER earlier = 14, median(row_count) OVER earlier, NULL) AS baseline,
           CASE WHEN row_count = 0 THEN 'missing' WHEN baseline IS NULL THEN 'ok'
                WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high'
                ELSE 'ok' END AS alert
    FROM calendar LEFT JOIN drops USING (entity, arrival_day)
    WINDOW earlier AS (
        PARTITION BY entity ORDER BY arrival_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""


def backfill_batch_plan(
    spark: SparkSession, data_dir: str, shares: int = 12
) -> DataFrame:
    """Group consecutive days into batches with a row budget of ``1 / shares`` of the total."""
    logs = Feed(spark, data_dir).logs()
    return feed_health.backfill_plan(
        logs, lambda total_rows: F.ceil(total_rows / shares)
    )


BACKFILL_PLAN_SQL = f"""
    WITH RECURSIVE sizes AS MATERIALIZED (
        SELECT arrival_day, count(*) AS size, row_number() OVER (ORDER BY arrival_day) AS turn,
               ceil(sum(count(*)) OVER () / 12) AS budget
        FROM {sql.LANDED} GROUP BY arrival_day),
    packed AS (
        SELECT turn, 1 AS batch_number, size AS filled FROM sizes WHERE turn = 1
        UNION ALL
        SELECT sizes.turn, batch_number + if(filled + size <= budget, 0, 1),
               size + if(filled + size <= budget, filled, 0)
        FROM packed JOIN sizes ON sizes.turn = packed.turn + 1)
    SELECT batch_number, min(arrival_day) AS first_day, max(arrival_day) AS last_day,
           count(*) AS days, sum(size)::BIGINT AS row_count
    FROM packed JOIN sizes USING (turn) GROUP BY ALL
"""


def merge_write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the silver rows each daily merge rewrites with the rows a full rebuild would read."""
    return feed_health.write_amplification(Feed(spark, data_dir).log("orders"))


WRITE_AMPLIFICATION_SQL = f"""
    WITH log AS (SELECT order_id, arrival_day, {sql.ORDER_MONTH} AS month FROM landed_orders),
    touched AS (
        SELECT arrival_day, n,
               (SELECT count(DISTINCT order_id) FROM log
                WHERE log.month = t.month AND log.arrival_day <= t.arrival_day) AS month_size
        FROM (SELECT arrival_day, month, count(*) AS n FROM log GROUP BY ALL) t)
    SELECT arrival_day, sum(n)::BIGINT AS batch_rows, count(*) AS months_touched,
           sum(month_size)::BIGINT AS rows_rewritten,
           sum(sum(n)) OVER (ORDER BY arrival_day)::BIGINT AS rebuild_rows,
           rows_rewritten / batch_rows AS amplification
    FROM touched GROUP BY arrival_day
"""


def repeated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order versions delivered more than once and report whether the duplicates conflict."""
    return feed_health.repeated_versions(Feed(spark, data_dir).log("orders"))


_ROW_IMAGES = """(
    SELECT order_id, updated_at, arrival_day, file_name,
           struct_pack(*COLUMNS(* EXCLUDE (arrival_day, file_name))) AS image
    FROM landed_orders)"""
REPEATED_VERSIONS_SQL = f"""
    SELECT order_id, updated_at, count(*) AS copies,
           count(DISTINCT (arrival_day, file_name)) AS files, count(DISTINCT image) AS images,
           min(arrival_day) AS first_day, max(arrival_day) AS last_day
    FROM {_ROW_IMAGES} GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order files that duplicate an earlier file's content under another name or day."""
    return feed_health.duplicate_files(Feed(spark, data_dir).log("orders"))


DUPLICATE_FILES_SQL = f"""
    SELECT arrival_day, file_name, first(arrival_day) OVER alike AS original_day,
           first(file_name) OVER alike AS original_file, len(images) AS row_count
    FROM (SELECT arrival_day, file_name, list_sort(list(image)) AS images
          FROM {_ROW_IMAGES} GROUP BY ALL)
    WINDOW alike AS (PARTITION BY images ORDER BY arrival_day, file_name)
    QUALIFY row_number() OVER alike > 1
"""
