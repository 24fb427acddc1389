"""Row-level lineage columns.

A *log* is a DataFrame of landed rows with ``arrival_day`` and ``file_name`` appended. These
identify each row's source file and define the ingestion order. Bronze stores the same information
as lineage columns.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import has_four_digit_year

ARRIVAL_COLUMNS = ("arrival_day", "file_name")
SOURCE_FILE = "_source_file"
BATCH_ID = "_batch_id"
INGESTED_AT = "_ingested_at"
LINEAGE_COLUMNS = (SOURCE_FILE, BATCH_ID, INGESTED_AT)

_BATCH_ID_FORMAT = "'b'yyyyMMdd"


def batch_id(day: Column | str) -> Column:
    """Return the batch ID for a date, as ``bYYYYMMDD``. IDs sort chronologically."""
    date_key = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    formatted = F.concat(F.lit("b"), date_key.cast("string"))
    return F.when(has_four_digit_year(day), formatted).otherwise(
        F.date_format(day, _BATCH_ID_FORMAT)
    )


def batch_day(batch: Column | str) -> Column:
    """Parse the date from a batch ID."""
    return F.to_date(batch, _BATCH_ID_FORMAT)


def source_file(entity: Column) -> Column:
    """Return the path of a log row's source file, relative to the landing zone."""
    day = F.col("arrival_day").cast("string")
    return F.concat(entity, F.lit("/arrival_day="), day, F.lit("/"), "file_name")


def payload_columns(df: DataFrame) -> list[str]:
    """Return the source data columns, excluding arrival and lineage metadata."""
    return [
        name for name in df.columns if name not in ARRIVAL_COLUMNS + LINEAGE_COLUMNS
    ]


def with_lineage(
    log: DataFrame, entity: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the three lineage columns to a log. All rows share one ingestion time (default: now)."""
    return log.withColumns(
        {
            SOURCE_FILE: source_file(F.lit(entity)),
            BATCH_ID: batch_id("arrival_day"),
            INGESTED_AT: F.lit(ingested_at or datetime.now(timezone.utc)),
        }
    )


def to_silver_batch(log: DataFrame, entity: str) -> DataFrame:
    """Convert a log to a silver input batch of payload and lineage columns."""
    return with_lineage(log, entity).drop(*ARRIVAL_COLUMNS)
