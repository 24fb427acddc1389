"""Splitting a long date range into batches of a manageable size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCHES_TYPE = (
    "array<struct<first_day: date, last_day: date, days: bigint, size: bigint>>"
)


def pack_days(
    df: DataFrame,
    day_col: str,
    row_size: Column,
    budget: int | Callable[[Column], Column],
    max_days: int | None = None,
) -> DataFrame:
    """Greedily pack consecutive days into batches within a size budget.

    A day is never split, so one that exceeds the budget gets its own batch. Sizes are aggregated
    per day in parallel, so the inherently sequential packing handles only one value per day.

    Args:
        row_size: Each row's contribution to the size of its day.
        budget: The maximum batch size, or a function that derives it from the total size.
        max_days: The maximum number of days in a batch.

    Returns:
        A 1-based ``batch_number``, ``first_day``, ``last_day``, ``days`` and ``size``.
    """
    daily_sizes = df.groupBy(F.col(day_col).alias("day")).agg(
        F.sum(row_size).alias("size")
    )
    day_batches = F.collect_list(F.struct("day", "day", F.lit(1), "size")).cast(
        _BATCHES_TYPE
    )
    packing_input = daily_sizes.agg(
        F.sort_array(day_batches).alias("single_days"),
        (budget(F.sum("size")) if callable(budget) else F.lit(budget)).alias("budget"),
    )

    def add_day(batches: Column, day_batch: Column) -> Column:
        last_batch = F.try_element_at(batches, F.lit(-1))
        fits = last_batch["size"] + day_batch["size"] <= F.col("budget")
        if max_days:
            fits &= last_batch["days"] < max_days
        merged_batch = F.struct(
            last_batch["first_day"],
            day_batch["last_day"],
            last_batch["days"] + 1,
            last_batch["size"] + day_batch["size"],
        )
        completed_batches = F.slice(batches, 1, F.size(batches) - 1)
        updated_batches = F.concat(
            completed_batches, F.array(merged_batch).cast(_BATCHES_TYPE)
        )
        return F.when(fits, updated_batches).otherwise(
            F.array_append(batches, day_batch)
        )

    packed = F.aggregate("single_days", F.array().cast(_BATCHES_TYPE), add_day)
    indexed_batches = packing_input.select(F.posexplode(packed).alias("index", "batch"))
    return indexed_batches.select((F.col("index") + 1).alias("batch_number"), "batch.*")
