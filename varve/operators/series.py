"""Gap filling for daily time series. Inputs are aggregates with one row per group and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.aggregates import total


def fill_missing_days_per_group(
    daily: DataFrame, group_cols: Sequence[str], date_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add zero-filled rows for the days missing between each group's first and last day."""
    next_date = F.lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    date_ranges = daily.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), date_col)
    )
    exploded = date_ranges.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    is_original = F.col("_day") == F.col(date_col)
    filled = (
        F.when(is_original, F.col(name)).otherwise(0).alias(name) for name in measures
    )
    return exploded.select(*group_cols, F.col("_day").alias(date_col), *filled)


def fill_missing_days_global(
    daily: DataFrame, group_cols: Sequence[str], date_col: str, measures: Sequence[str]
) -> DataFrame:
    """Give every group a row for each day in the date range of the whole table.

    ``daily`` is read three times, so it should be materialized.
    """
    all_dates = daily.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    groups = daily.select(*group_cols).distinct().withColumn("_days", all_dates)
    date_spine = groups.select(*group_cols, F.explode("_days").alias(date_col))
    combined = union_all([daily.select(*group_cols, date_col, *measures), date_spine])
    return combined.groupBy(*group_cols, date_col).agg(
        *(total(name).alias(name) for name in measures)
    )
