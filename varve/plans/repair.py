"""Repair silver orders to match a source snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.business_time import business_day, business_month
from varve.functions.lineage import BATCH_ID, INGESTED_AT, batch_id
from varve.functions.revenue import revenue
from varve.lake import Lake
from varve.operators.merge import apply_changes
from varve.plans.publish import refresh_daily_sales
from varve.plans.reconcile import reconcile
from varve.reports.audits import RECONCILED_COLUMNS
from varve.sources.journal import Journal
from varve.sources.workspace import materialize

_LOG_SCHEMA = """order_id bigint, action string, old_month string, new_month string,
    revenue_change_cents bigint"""


def repair_orders(
    lake: Lake, source_orders_df: DataFrame, snapshot_at: datetime | None = None
) -> DataFrame:
    """Insert, update and delete silver orders to match the source, and return the applied repairs.

    Only the affected months of silver and of gold daily sales are rewritten. The repairs are
    written to the repair journal before they are applied.

    Args:
        snapshot_at: When the snapshot was taken. Defaults to the latest timestamp in silver or the
            source. Used as ``updated_at`` on repaired rows, so a late-arriving older version cannot
            undo a repair, while any newer change overwrites it.

    Raises:
        ReconciliationError: if a difference remains afterwards.
    """
    silver = lake.silver("orders")
    journal = get_repair_journal(lake)
    silver_orders_df = silver.read()
    repairs_df = materialize(plan_repairs(silver_orders_df, source_orders_df))
    run_id = journal.append(repairs_df.drop("source").hint("rebalance"))

    updated_at = (
        F.lit(snapshot_at)
        if snapshot_at
        else _get_max_timestamp(silver_orders_df, source_orders_df)
    )
    upserts_df = repairs_df.filter("source IS NOT NULL").select(
        "source.*",
        updated_at.alias("updated_at"),
        batch_id(business_day(updated_at)).alias(BATCH_ID),
        F.current_timestamp().alias(INGESTED_AT),
    )
    deletes_df = repairs_df.filter("old_month IS NOT NULL").select(
        "order_id", F.col("old_month").alias(silver.partition_column)
    )
    apply_changes(silver, upserts_df, deletes_df, ["order_id"])
    refresh_daily_sales(lake)
    reconcile(lake, source_orders_df, strict=True)
    return journal.read(after_run=run_id - 1).drop("run")


def get_repair_journal(lake: Lake) -> Journal:
    """Return the journal of all repairs to silver orders."""
    return lake.journal("repairs", _LOG_SCHEMA)


def plan_repairs(silver_orders_df: DataFrame, source_orders_df: DataFrame) -> DataFrame:
    """Return one row per repair, with the row to upsert, if any, in ``source``.

    Superseded rows that per-partition merges left in an order's previous month become deletes.
    """
    latest_first_window = Window.partitionBy("order_id").orderBy(
        F.desc("updated_at"), F.desc(BATCH_ID)
    )
    target_df = silver_orders_df.select(
        "order_id",
        F.struct(*RECONCILED_COLUMNS).alias("stored"),
        business_month("ordered_at").alias("old_month"),
        (F.row_number().over(latest_first_window) > 1).alias("superseded"),
    )
    source_df = source_orders_df.select(
        "order_id", F.struct(*source_orders_df.columns).alias("source")
    )
    joined_df = target_df.join(source_df, "order_id", "full").withColumn(
        "source", F.when(F.col("superseded"), None).otherwise(F.col("source"))
    )
    expected_values = F.struct(
        *(F.col("source")[name].alias(name) for name in RECONCILED_COLUMNS)
    )
    action = (
        F.when(F.isnull("stored"), "insert")
        .when(F.isnull("source"), "delete")
        .when(F.col("stored") != expected_values, "update")
    )
    new_revenue = revenue("source.status", "source.total_cents")
    old_revenue = revenue("stored.status", "stored.total_cents")
    return joined_df.select(
        "order_id",
        action.alias("action"),
        "old_month",
        business_month("source.ordered_at").alias("new_month"),
        (new_revenue - old_revenue).alias("revenue_change_cents"),
        "source",
    ).filter("action IS NOT NULL")


def _get_max_timestamp(
    silver_orders_df: DataFrame, source_orders_df: DataFrame
) -> Column:
    timestamps_df = silver_orders_df.select("updated_at").union(
        source_orders_df.select(F.greatest("ordered_at", "delivered_at"))
    )
    (max_micros,) = timestamps_df.agg(F.unix_micros(F.max("updated_at"))).first()
    return F.timestamp_micros(F.lit(max_micros).cast("bigint"))
