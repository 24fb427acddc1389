"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.aggregates import task_group_key

# A sketch with n counters has an error of at most 3.5 / n of all rows, here min_share / 8.
COUNTERS_PER_VALUE = 28
MIN_ROWS_PER_SALT = 1_000
SAMPLE_FRACTION = 1 / 32


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a column's non-null rows.

    One scan builds a fixed-size frequent-items sketch per task, avoiding a shuffle by key.

    Returns:
        ``key_value``, ``estimated_rows`` and the exact ``total_rows``.
    """
    max_values = math.ceil(1 / min_share)
    num_counters = max_values * COUNTERS_PER_VALUE
    values = df.filter(F.isnotnull(column)).select(F.col(column).alias("value"))
    sketches = values.groupBy(task_group_key()).agg(
        F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    # Group by a constant so that empty input yields no rows, rather than an empty sketch to read.
    summary = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_estimate({merged_sketch}, {max_values})").alias(
            "leaders"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_values = summary.select(
        F.inline("leaders").alias("key_value", "estimated_rows"), "total_rows"
    )
    return top_values.filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)


def compute_salt_counts(df: DataFrame, key: str) -> dict:
    """Return the salt count for each key that would fill at least half a shuffle partition.

    There are at most twice as many hot keys as partitions. They are detected from a sample, which
    can affect load balancing but never results. ``df`` may be any table that is cheap to scan and
    has a similar key distribution.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(F.col(key).alias("key")).dropna().sample(SAMPLE_FRACTION, seed=0)
    sample_rows_per_salt = MIN_ROWS_PER_SALT * SAMPLE_FRACTION
    frequent_keys = (
        sample.rollup("key").count().filter(F.col("count") > sample_rows_per_salt)
    )
    counts = dict(
        frequent_keys.orderBy(F.desc("count"), "key").take(2 * num_partitions + 1)
    )
    total = counts.pop(None, 0)
    return {
        value: math.ceil(
            min(8 * num_partitions * count / total, count / sample_rows_per_salt)
        )
        for value, count in counts.items()
        if 2 * num_partitions * count >= total
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    salts: Mapping | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    Fact rows with a hot key are salted by a hash of ``spread_by``, and only the lookup rows of hot
    keys are replicated, once per salt. Hashing keeps the salts deterministic across task retries.
    Without hot keys this is a plain join. Spark may still broadcast a side it measures as small.

    Args:
        how: ``inner`` or ``left``.
        salts: The result of ``compute_salt_counts``; computed from ``facts`` by default.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    salts = compute_salt_counts(facts, key) if salts is None else salts
    if not salts:
        return facts.join(lookup, key, how)
    num_salts = _pieces(F.col(key), salts)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _pieces(key: Column, salts: Mapping) -> Column:
    """Return the salt count for a row's key. Non-hot keys short-circuit on the first check."""
    keys_by_salt_count = defaultdict(list)
    for value, count in salts.items():
        keys_by_salt_count[count].append(value)
    num_salts = F.when(~key.isin(list(salts)), 1)
    for count, values in keys_by_salt_count.items():
        num_salts = num_salts.when(key.isin(values), count)
    return num_salts.otherwise(1)
