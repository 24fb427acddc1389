"""Reconcile the lake with its source and check consistency between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.aggregates import total
from varve.functions.lineage import payload_columns
from varve.functions.revenue import revenue
from varve.lake import Lake
from varve.operators.diff import table_diff
from varve.operators.milestones import states_reached
from varve.plans.publish import publish_gold
from varve.plans.rebuild import rebuild_silver
from varve.reports.audits import order_differences
from varve.shop import CATEGORY_MONTHLY, DAILY_SALES, ORDER_MILESTONES
from varve.sources.workspace import materialize, create_work_dir

# Check name -> (stage with the expected value, stage with the actual value, metric).
_CONTROL_TOTALS = {
    "feed_versions": ("implied_changes", "landed_changes", "row_count"),
    "bronze_rows": ("landed", "bronze", "row_count"),
    "bronze_cents": ("landed", "bronze", "cents"),
    "compacted_rows": ("bronze", "compacted", "row_count"),
    "compacted_cents": ("bronze", "compacted", "cents"),
    "silver_rows": ("source", "silver", "row_count"),
    "silver_cents": ("source", "silver", "cents"),
}


class ReconciliationError(RuntimeError):
    """The lake does not match its source."""


def reconcile(
    lake: Lake, source_orders_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Reconcile silver orders row by row, and gold revenue to the cent, against the source.

    Returns one row: ``orders_missing_or_different``, ``orders_not_in_source`` (a changed order
    counts in both), ``revenue_diff_cents`` (gold minus source), ``revenue_cents`` and ``passed``.

    Raises:
        ReconciliationError: if there is a mismatch and ``strict`` is set.
    """
    side = F.col("side")
    combined_df = union_all(
        [
            order_differences(source_orders_df, lake.current("orders")).select("side"),
            source_orders_df.select(revenue().alias("source_cents")),
            lake.gold(DAILY_SALES)
            .rows()
            .select(F.col("revenue_cents").alias("gold_cents")),
        ]
    )
    report_df = combined_df.agg(
        F.count_if(side == "source_only").alias("orders_missing_or_different"),
        F.count_if(side == "silver_only").alias("orders_not_in_source"),
        (total("gold_cents") - total("source_cents")).alias("revenue_diff_cents"),
        total("gold_cents").alias("revenue_cents"),
    ).withColumn(
        "passed",
        F.expr(
            "orders_missing_or_different + orders_not_in_source = 0 AND revenue_diff_cents = 0"
        ),
    )
    if strict:
        report_df = materialize(report_df)
        if not (result := report_df.first()).passed:
            raise ReconciliationError(
                f"{lake.folder} differs from its source: {result.asDict()}"
            )
    return report_df


def check_control_totals(
    lake: Lake, source_orders_df: DataFrame, landed_orders_df: DataFrame
) -> DataFrame:
    """Check that order counts and sums match across the feed, ingestion, compaction and merge.

    Each stage is scanned once. Returns ``check_name``, ``expected``, ``actual`` and ``passed``.
    """
    bronze = lake.bronze("orders")
    implied_status = F.explode(states_reached(ORDER_MILESTONES, "status")).alias(
        "status"
    )
    stage_dfs = {
        "implied_changes": source_orders_df.select(implied_status),
        "landed_changes": landed_orders_df.select("order_id", "status").distinct(),
        "source": source_orders_df.select("total_cents"),
        "landed": landed_orders_df.select("total_cents"),
        "bronze": bronze.read_daily().select("total_cents"),
        "compacted": bronze.compacted.read(verify=False).select("total_cents"),
        "silver": lake.silver("orders").read(verify=False).select("total_cents"),
    }
    stage_totals_df = (
        union_all(
            df.withColumn("stage", F.lit(stage)) for stage, df in stage_dfs.items()
        )
        .groupBy("stage")
        .agg(F.count("*").alias("row_count"), F.sum("total_cents").alias("cents"))
    )
    checks = (
        F.struct(
            F.lit(name).alias("check_name"),
            total(F.when(F.col("stage") == expected_stage, F.col(metric))).alias(
                "expected"
            ),
            total(F.when(F.col("stage") == actual_stage, F.col(metric))).alias(
                "actual"
            ),
        )
        for name, (expected_stage, actual_stage, metric) in _CONTROL_TOTALS.items()
    )
    results_df = stage_totals_df.agg(F.array(*checks).alias("checks")).select(
        F.inline("checks")
    )
    return results_df.withColumn("passed", F.col("expected") == F.col("actual"))


def diff_silver_against_rebuild(lake: Lake) -> DataFrame:
    """Rebuild silver in scratch storage and return the rows that differ from the stored tables.

    All non-lineage columns are compared. Returns ``entity``, ``side`` (``merge_only`` or
    ``rebuild_only``), ``partition_name``, ``row_id`` and ``amount_cents``.
    """
    rebuilt_lake = _create_scratch_lake(lake)
    rebuild_silver(lake, into=rebuilt_lake)

    def diff_entity(name: str) -> DataFrame:
        entity = lake.entities[name]
        merged_df = lake.current(name)
        sides = ("merge_only", "rebuild_only")
        return table_diff(
            merged_df, rebuilt_lake.current(name), payload_columns(merged_df), sides
        ).select(
            F.lit(name).alias("entity"),
            "side",
            F.col(entity.partitioning.column).alias("partition_name"),
            F.col(entity.key[0]).alias("row_id"),
            entity.amount_cents().alias("amount_cents"),
        )

    return union_all(map(diff_entity, lake.entities))


def check_gold_against_rebuild(lake: Lake) -> dict[str, list[str]]:
    """Check gold against a full rebuild in scratch storage and return the rebuilt silver partitions.

    Raises:
        ReconciliationError: if one of the lake's gold sales tables differs from the rebuilt one.
    """
    rebuilt_lake = _create_scratch_lake(lake)
    written_partitions = rebuild_silver(lake, into=rebuilt_lake)
    publish_gold(rebuilt_lake)
    for table in (DAILY_SALES, CATEGORY_MONTHLY):
        actual_df = lake.gold(table).rows()
        expected_df = rebuilt_lake.gold(table).rows()
        if diff_count := table_diff(
            actual_df, expected_df, actual_df.columns, ("stored", "rebuilt")
        ).count():
            raise ReconciliationError(
                f"{table.name} differs from a rebuild in {diff_count} rows"
            )
    return written_partitions


def _create_scratch_lake(lake: Lake) -> Lake:
    return Lake(
        lake.spark, create_work_dir(lake.spark, "rebuild"), list(lake.entities.values())
    )
