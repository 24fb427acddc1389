"""Skew-tolerant window operations over each key's version history.

A window partitioned by key puts all of a key's versions into one task. Given ``slice_rows``, these
operators split long histories into slices of about that many versions, process each slice, and then
combine the results using one or two rows per slice. With ``None`` they use one window per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of slice boundaries across all keys, which bounds the broadcast size.
MAX_CUTS = 2**18
MIN_ROWS_PER_SLICE = 2_000


def estimate_slice_rows(change_log: DataFrame) -> int:
    """Return the smallest ``slice_rows`` that keeps the boundary count well under ``MAX_CUTS``."""
    return max(MIN_ROWS_PER_SLICE, 2 * change_log.count() // MAX_CUTS)


def add_slice_column(
    versions: DataFrame, key: str, time_col: str, slice_rows: int | None
) -> DataFrame:
    """Add ``_slice``, the slice index within a key's history; null for keys that are not split.

    One in ``slice_rows`` versions is sampled by hash as a slice boundary. A key's slice count is
    thus proportional to its version count, regardless of time skew or its share of the table.
    """
    if not slice_rows:
        return versions.withColumn("_slice", F.lit(None).cast("int"))
    sample_hash = F.xxhash64(key, time_col)
    time_micros = F.unix_micros(time_col)
    sampled = versions.filter(F.pmod(sample_hash, F.lit(slice_rows)) == 0).select(
        key, time_col
    )
    boundaries = (
        sampled.orderBy(sample_hash, key, time_col).limit(MAX_CUTS).groupBy(key)
    )
    boundaries = boundaries.agg(
        F.sort_array(F.collect_list(time_micros)).alias("_cuts")
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get("_cuts", index + step - 1) <= time_micros, index + step
        ).otherwise(index)

    steps = F.lit([MAX_CUTS >> shift for shift in range(MAX_CUTS.bit_length())])
    slice_index = F.when(F.isnotnull("_cuts"), F.aggregate(steps, F.lit(0), bisect))
    return (
        versions.join(F.broadcast(boundaries), key, "left")
        .withColumn("_slice", slice_index)
        .drop("_cuts")
    )


def build_state_periods(
    versions: DataFrame, key: str, time_col: str, state_col: str, slice_rows: int | None
) -> DataFrame:
    """Collapse consecutive versions in the same state into periods.

    ``versions`` has one row per key and time. The result has the key, the state, ``valid_from``,
    ``valid_to`` and ``next_state`` (both null for the open period), ``is_first`` and ``versions``.
    """
    sliced = add_slice_column(versions, key, time_col, slice_rows).select(
        key, time_col, state_col, "_slice"
    )
    runs = _collapse_runs_within_slices(sliced.toDF("key", "time", "state", "slice"))
    merged_runs = _merge_runs_across_slices(runs.filter("slice IS NOT NULL"))
    periods = runs.filter("slice IS NULL").unionByName(
        merged_runs, allowMissingColumns=True
    )
    return periods.select(
        F.col("key").alias(key),
        F.col("state").alias(state_col),
        F.col("time").alias("valid_from"),
        F.col("next.time").alias("valid_to"),
        F.col("next.state").alias("next_state"),
        "is_first",
        "versions",
    )


def add_suffix_min(
    versions: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
    slice_rows: int | None,
) -> DataFrame:
    """Add ``output_col``: the minimum ``value_col`` over a key's current and later versions."""
    sliced = add_slice_column(versions, key, time_col, slice_rows)
    later_slices = Window.partitionBy(key).orderBy(F.desc("_slice"))
    later_slices = later_slices.rowsBetween(Window.unboundedPreceding, -1)
    later_slice_mins = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(key, "_slice")
        .agg(F.min(value_col).alias("_least"))
        .select(key, "_slice", F.min("_least").over(later_slices).alias("_carried"))
    )
    suffix_window = Window.partitionBy(key, "_slice").orderBy(F.desc(time_col))
    with_local_min = sliced.withColumn(output_col, F.min(value_col).over(suffix_window))
    # Safe to broadcast: there are at most two slices per boundary.
    joined = with_local_min.join(F.broadcast(later_slice_mins), [key, "_slice"], "left")
    return joined.withColumn(output_col, F.least(output_col, "_carried")).drop(
        "_slice", "_carried"
    )


def _collapse_runs_within_slices(sliced: DataFrame) -> DataFrame:
    """Return one row per run of equal states in a slice, with the start of its ``next`` run."""
    window = Window.partitionBy("key", "slice").orderBy("time")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = sliced.withColumns(
        {
            "position": F.row_number().over(window),
            "slice_end": F.count("*").over(unbounded_window) + 1,
            "changes": ~F.col("state").eqNullSafe(F.lag("state").over(window)),
        }
    ).filter("position = 1 OR changes")
    run_end = F.coalesce(F.lead("position").over(window), "slice_end")
    return run_starts.select(
        *sliced.columns,
        (F.col("position") == 1).alias("is_first"),
        (run_end - F.col("position")).alias("versions"),
        F.lead(F.struct("time", "state")).over(window).alias("next"),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge runs that span slice boundaries, and link each run to the next.

    Only a slice's first and last runs can be part of a longer period, so these share one window
    partition per key. Interior runs are already complete and stay partitioned by slice.
    """
    is_slice_start = F.col("is_first")
    runs = runs.withColumn(
        "lane", F.when(~is_slice_start & F.isnotnull("next"), F.col("slice"))
    )
    window = Window.partitionBy("key", "lane").orderBy("time")
    is_key_start = is_slice_start & (F.row_number().over(window) == 1)
    same_state = F.col("state").eqNullSafe(F.lag("state").over(window))
    linked = runs.withColumns(
        {
            "opens_key": is_key_start,
            "opens_period": is_key_start | ~(is_slice_start & same_state),
            "next": F.coalesce("next", F.lead(F.struct("time", "state")).over(window)),
        }
    )
    numbered = linked.withColumn("period", F.count_if("opens_period").over(window))
    return numbered.groupBy("key", "lane", "period", "state").agg(
        F.min("time").alias("time"),
        F.max_by("next", "time").alias("next"),
        F.bool_or("opens_key").alias("is_first"),
        F.sum("versions").alias("versions"),
    )
