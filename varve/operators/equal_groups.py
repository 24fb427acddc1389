"""Detection of groups of rows, such as files, that exactly duplicate an earlier group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.frames import broadcast_if_small, union_all
from varve.functions.hashing import row_hash
from varve.sources.workspace import materialize


def find_duplicate_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    content: Sequence[str],
    hash_row: Callable[[Sequence[str]], Column] = row_hash,
) -> DataFrame:
    """Return each ``group`` with the same multiset of rows as an earlier group, its ``original``.

    One scan computes an order-independent fingerprint per group: its row count and the sum of its
    row hashes. Groups that share a fingerprint are then compared row by row against the first of
    them. Any that differ are compared among themselves in another pass, so a hash collision costs
    time but never changes the result.
    """
    group_key = F.struct(*group_cols).alias("group")
    unresolved = materialize(
        rows.groupBy(group_key).agg(
            F.count("*").alias("row_count"),
            F.sum(hash_row(content).cast("decimal(28,0)")).alias("hash_sum"),
        )
    )
    fingerprint_cols = ["row_count", "hash_sum"]
    duplicates = []
    while True:
        originals = unresolved.groupBy(fingerprint_cols).agg(
            F.min("group").alias("original")
        )
        candidates = unresolved.join(originals, fingerprint_cols).filter(
            "group != original"
        )
        compared = materialize(
            _verify_duplicates(rows.select(group_key, *content), content, candidates)
        )
        duplicates.append(
            compared.filter("is_equal").select("group", "original", "row_count")
        )
        unresolved = compared.filter("NOT is_equal").select("group", *fingerprint_cols)
        if unresolved.isEmpty():
            return union_all(duplicates)


def _verify_duplicates(
    rows: DataFrame, content: Sequence[str], candidates: DataFrame
) -> DataFrame:
    """Add ``is_equal``: whether every row of a candidate occurs equally often in its original."""
    groups = candidates.select(
        F.explode(F.array("group", "original")).alias("group"), "original"
    )
    groups = groups.distinct()
    row_counts = (
        rows.join(broadcast_if_small(groups, groups.count()), "group")
        .groupBy("group", "original", F.struct(*content).alias("content"))
        .count()
    )
    original_counts = row_counts.filter("group = original").drop("group")
    shared_counts = (
        row_counts.join(original_counts, original_counts.columns, "left_semi")
        .groupBy("group")
        .agg(F.sum("count").alias("shared_rows"))
    )
    compared = candidates.join(shared_counts, "group", "left")
    return compared.withColumn(
        "is_equal", F.col("shared_rows").eqNullSafe(F.col("row_count"))
    )
