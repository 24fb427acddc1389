"""Erase customers from the lake's history and current state, retaining their anonymized orders."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Row

from varve.frames import create_small_df
from varve.lake import Lake
from varve.plans.recovery import restore_silver
from varve.session import run_concurrently
from varve.sources.bronze import Intake
from varve.sources.exclusions import IS_ERASED
from varve.sources.table import Table

_REPORT_SCHEMA = (
    "layer string, entity string, partition_name string, erased_rows bigint"
)


def erase_customers(lake: Lake, customer_ids_df: DataFrame) -> DataFrame:
    """Delete the given customers from bronze and silver, and anonymize their orders.

    ``customer_ids_df`` must have a single column. The IDs are recorded first, so later data is
    anonymized on ingestion and an interrupted run is completed by the next one. Only partitions
    that reference an erased customer are rewritten, including compacted copies. Landed files and
    the ledger are left unchanged.

    Returns:
        The number of ``erased_rows`` (deleted or anonymized) for each affected ``layer``,
        ``entity`` and ``partition_name``. Bronze is reported by arrival day.
    """
    lake.exclusions.erase(customer_ids_df)
    entity_names = [name for name, entity in lake.entities.items() if entity.customer]
    layers = {"bronze": _erase_from_bronze, "silver": _erase_from_silver}
    report = [
        (layer, name, partition, row_count)
        for layer, erase in layers.items()
        for name, counts in run_concurrently(
            lake.spark, partial(erase, lake), entity_names
        ).items()
        for partition, row_count in sorted(counts.items())
    ]
    return create_small_df(lake.spark, report, _REPORT_SCHEMA)


def _erase_from_bronze(lake: Lake, name: str) -> Counter[str]:
    bronze = lake.bronze(name)
    bronze.finish_rewrite()
    daily_counts = _count_rows_to_erase(
        lake, name, bronze.read_daily(), *Intake._fields
    )
    if daily_counts:
        anonymize = partial(lake.exclusions.anonymised, lake.entities[name])
        bronze.rewrite(
            [Intake(row.intake, row.ingest_day) for row in daily_counts], anonymize
        )
    bronze.discard_damaged_copies()
    compacted_counts = _erase_from_table(lake, name, bronze.compacted, *Intake._fields)

    # Count an intake only once if it exists in both the daily and compacted layouts.
    counts_by_intake = {
        (row.ingest_day, row.intake): row["count"]
        for row in (*daily_counts, *compacted_counts)
    }
    counts_by_day = Counter()
    for (day, _), row_count in counts_by_intake.items():
        counts_by_day[str(day)] += row_count
    return counts_by_day


def _erase_from_silver(lake: Lake, name: str) -> dict[str, int]:
    restore_silver(lake, name)
    return dict(_erase_from_table(lake, name, lake.silver(name)))


def _erase_from_table(
    lake: Lake, name: str, table: Table, *group_columns: str
) -> list[Row]:
    counts = _count_rows_to_erase(
        lake, name, table.read(), table.partition_column, *group_columns
    )
    if partitions := {row[0] for row in counts}:
        anonymized_df = lake.exclusions.anonymised(
            lake.entities[name], table.read(partitions)
        )
        table.replace(anonymized_df, partitions)
    return counts


def _count_rows_to_erase(
    lake: Lake, name: str, df: DataFrame, *group_columns: str
) -> list[Row]:
    flagged_df = lake.exclusions.marked(lake.entities[name], df)
    return flagged_df.filter(IS_ERASED).groupBy(*group_columns).count().collect()
