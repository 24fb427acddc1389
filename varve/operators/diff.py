"""Table comparison. Equality is null-safe, including in nested values, and exact for strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    side_labels: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Return the distinct rows, over ``columns``, found in only one table, labelled by ``side``.

    A single aggregation computes the symmetric difference, whereas two set differences would each
    shuffle both tables.
    """
    tagged = left.select(*columns, F.lit(True).alias("_left")).unionByName(
        right.select(*columns, F.lit(False).alias("_left"))
    )
    presence = tagged.groupBy(*columns).agg(
        F.min("_left").alias("_all"), F.max("_left").alias("_any")
    )
    side = F.when(F.col("_all"), side_labels[0]).otherwise(side_labels[1])
    return presence.filter("_all = _any").select(side.alias("side"), *columns)


def compare_by_key(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of key counts: ``matching``, ``different``, ``left_only`` and ``right_only``.

    Keys must be unique in both tables. Rows are compared on all columns of ``left``.
    """
    row_struct = F.struct(*left.columns)
    joined = left.select(*key, row_struct.alias("a")).join(
        right.select(*key, row_struct.alias("b")), list(key), "full"
    )
    left_row, right_row = F.col("a"), F.col("b")
    return joined.agg(
        F.count_if(left_row == right_row).alias("matching"),
        F.count_if(left_row != right_row).alias("different"),
        F.count_if(right_row.isNull()).alias("left_only"),
        F.count_if(left_row.isNull()).alias("right_only"),
    )


def compare_totals(
    before: DataFrame,
    after: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the groups whose measures differ between two summary tables.

    The structs ``before`` and ``after`` hold the measures, and are null where a table lacks the
    group. Null group keys match each other.
    """
    values = F.struct(*measures)
    combined = before.select(*group_cols, values.alias("before")).unionByName(
        after.select(*group_cols, values.alias("after")), allowMissingColumns=True
    )
    paired = combined.groupBy(*group_cols).agg(
        *(F.max(side).alias(side) for side in ("before", "after"))
    )
    return paired.filter(~F.col("before").eqNullSafe(F.col("after")))
