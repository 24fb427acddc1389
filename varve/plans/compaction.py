"""Compact small daily bronze files into a few monthly files, which are much cheaper to scan."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import create_small_df
from varve.functions.lineage import SOURCE_FILE
from varve.lake import Lake
from varve.session import run_concurrently
from varve.spec import Entity

TARGET_FILE_BYTES = 256 * 2**20
# Duplicate rows compress to almost nothing, so a size limit alone would not bound a task's work.
MAX_ROWS_PER_FILE = 10_000_000

_REPORT_SCHEMA = """ingest_month string, row_count bigint, amount_cents bigint, source_files bigint,
    files_before bigint, files_after bigint"""


class CompactionError(RuntimeError):
    """Raised when a compacted month's totals do not match those of its daily files."""


def compact(
    lake: Lake,
    entity_name: str,
    months: Collection[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the given ingest months of an entity, by default all that have uncompacted rows.

    All rows are preserved, and the daily files are left unchanged. Each month is written as one
    file per ``file_bytes`` of data, with a minimum of one. Each task streams its input files
    sequentially into a single output file, so no shuffle or sort is needed.

    Returns:
        One row per ``ingest_month``, read back after the write: ``row_count``, ``amount_cents``,
        the number of ``source_files`` in its lineage, ``files_before`` and ``files_after``.

    Raises:
        CompactionError: if a month's row count, amount or source file count changed. Readers then
            continue to use the daily files.
    """
    bronze = lake.bronze(entity_name)
    entity = lake.entities[entity_name]
    months = bronze.uncompacted_months() if months is None else months
    source_df = bronze.compacted.with_partition(bronze.read(months))
    expected = _compute_monthly_totals(source_df, entity)
    files_before = _count_files_per_month(source_df)
    bytes_by_month = bronze.month_sizes(months)

    def compact_month(month: str) -> None:
        estimated_files = max(
            bytes_by_month[month] / file_bytes, expected[month][0] / MAX_ROWS_PER_FILE
        )
        num_files = min(math.ceil(estimated_files), files_before[month])
        # Spark's writer sorts each task's rows by the partition column unless it is a constant.
        month_df = source_df.filter(source_df.ingest_month == month).withColumn(
            "ingest_month", F.lit(month)
        )
        bronze.compacted.unsorted().write(month_df.coalesce(num_files), [month])

    run_concurrently(lake.spark, compact_month, expected)
    compacted_df = bronze.compacted.read(months)
    actual = _compute_monthly_totals(compacted_df, entity)
    files_after = _count_files_per_month(compacted_df)
    if actual != expected:
        raise CompactionError(
            f"{bronze.compacted.path} holds {actual} instead of {expected}"
        )
    bronze.note_compacted(actual)
    report = [
        (month, *actual[month], files_before[month], files_after[month])
        for month in actual
    ]
    return create_small_df(lake.spark, sorted(report), _REPORT_SCHEMA)


def compact_closed_months(lake: Lake) -> dict[str, DataFrame]:
    """Compact all months of each entity except the latest, which is still receiving data."""

    def compact_entity(entity_name: str) -> DataFrame:
        bronze = lake.bronze(entity_name)
        closed_months = set(bronze.months()[:-1])
        return compact(
            lake, entity_name, closed_months.intersection(bronze.uncompacted_months())
        )

    return run_concurrently(lake.spark, compact_entity, lake.entities)


def _compute_monthly_totals(df: DataFrame, entity: Entity) -> dict[str, list]:
    """Return the row count, total amount and source file count for each month."""
    per_file_df = df.groupBy("ingest_month", SOURCE_FILE).agg(
        F.count("*").alias("row_count"), F.sum(entity.amount_cents()).alias("cents")
    )
    totals_df = per_file_df.groupBy("ingest_month").agg(
        F.sum("row_count"), F.sum("cents"), F.count("*")
    )
    return {month: measures for month, *measures in totals_df.collect()}


def _count_files_per_month(df: DataFrame) -> Counter[str]:
    """Count input files by month. Daily and monthly partition values both start with the month."""
    return Counter(
        path.split("/")[-2].partition("=")[2][:7] for path in df.inputFiles()
    )
