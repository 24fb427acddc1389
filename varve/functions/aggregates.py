"""Aggregation helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCHES_PER_MERGE = 1_000


def total(amount: Column | str) -> Column:
    """Return the sum as a bigint, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")


def task_group_key() -> Column:
    """Return a grouping key shared by the rows of up to ``SKETCHES_PER_MERGE`` tasks.

    Each scan task contributes one sketch to an aggregation. Pre-aggregating by this key avoids
    sending all of them to the final task.
    """
    return F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
