"""Upserts into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.frames import cached, union_all
from varve.functions.hashing import row_hash
from varve.functions.lineage import LINEAGE_COLUMNS
from varve.operators.key_filter import narrowed_to
from varve.operators.rewrite import (
    INCOMING,
    ORIGIN_COLUMN,
    REMOVAL,
    rewrite_partitions,
    with_origin,
)
from varve.operators.versions import get_latest_records
from varve.sources.table import Table
from varve.spec import MergeRule


class BatchRejectedError(ValueError):
    """Raised before anything is written when a batch has rows with a null key or partition."""


def merge(
    table: Table,
    batch: DataFrame,
    rule: MergeRule,
    counts: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Upsert a batch and return the number of incoming rows for each rewritten partition.

    Batches may arrive out of order or be replayed. Columns are matched by name, and columns
    missing from the winning row are null.

    Args:
        counts: The batch's rows per partition, if the caller already counted and validated them.

    Raises:
        BatchRejectedError: if a row has a null key or partition value.
        TableDamaged: if any partition of the table is missing or incomplete.
    """
    table.verify()
    batch = table.with_partition(batch)
    if rule.follow_moves:
        return _apply(table, _resolve_changes(table, batch, rule), rule.key)
    partition_counts = (
        _touched_partitions(table, batch, rule.key) if counts is None else dict(counts)
    )
    incoming = deduplicate_by_rule(batch, rule, within=[table.partition_column])
    rewrite_partitions(
        table, with_origin(incoming, INCOMING), partition_counts, rule.key, rule.version
    )
    return partition_counts


def rejection_reason(table: Table, key: Sequence[str]) -> Column:
    """Return the name of a row's first null key or partition column, or null for a valid row."""
    column = table.partition_column
    source = table.partitioning.source
    labels = {
        **{name: name for name in key},
        column: f"{column} ({source})" if source else column,
    }
    return F.coalesce(
        *(F.when(F.isnull(name), label) for name, label in labels.items())
    )


def deduplicate_by_rule(
    rows: DataFrame, rule: MergeRule, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per key according to the merge rule, and drop the tiebreak columns.

    Remaining ties are broken by a content hash, so the result is deterministic across runs and
    task retries. Map columns are excluded from the hash because Spark cannot hash them.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if name not in LINEAGE_COLUMNS and "map<" not in dtype
    ]
    hashed = rows.withColumn("_content", row_hash(hash_cols))
    order_by = [*rule.version, *rule.tiebreak, "_content"]
    return get_latest_records(hashed, [*rule.key, *within], order_by).drop(
        "_content", *rule.tiebreak
    )


def apply_changes(
    table: Table, upserts: DataFrame, deletes: DataFrame, key: Sequence[str]
) -> dict[str, int]:
    """Write ``upserts`` regardless of version, and delete the rows identified by ``deletes``.

    ``deletes`` has the key and partition columns. An upsert overrides a delete of the same row.
    Returns the number of changes in each rewritten partition.
    """
    table.verify()
    changes = [
        with_origin(table.with_partition(upserts), INCOMING),
        with_origin(deletes, REMOVAL),
    ]
    return _apply(table, union_all(changes), key)


def _apply(table: Table, changes: DataFrame, key: Sequence[str]) -> dict[str, int]:
    with cached(changes):
        partition_counts = _touched_partitions(table, changes, key)
        rewrite_partitions(table, changes, partition_counts, key, version=())
    return partition_counts


def _resolve_changes(table: Table, batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Return batch rows with no newer stored version, plus deletes for keys that change partition.

    Only the key, version and partition are read from the table, prefiltered by the batch's keys.
    """
    incoming = deduplicate_by_rule(batch, rule)
    if not table.partitions():
        return with_origin(incoming, INCOMING)
    version = F.struct(*(F.expr(expression) for expression in rule.version or rule.key))
    partition = F.col(table.partition_column)
    stored = table.read().select(
        *rule.key, version.alias("_held"), partition.alias("_held_in")
    )
    stored = narrowed_to(stored, batch.select(*rule.key))
    # An interrupted merge may have left a key in two partitions.
    max_stored_version = F.max("_held").over(Window.partitionBy(*rule.key))
    joined = incoming.join(stored, list(rule.key), "left").withColumn(
        "_held", max_stored_version
    )
    upserts = joined.filter(F.isnull("_held") | (version >= F.col("_held")))
    affected_partitions = F.explode(
        F.array_distinct(F.array(partition, F.coalesce("_held_in", partition)))
    )
    origin = F.when(F.col("_place") == partition, INCOMING).otherwise(REMOVAL)
    changes = upserts.withColumn("_place", affected_partitions).withColumns(
        {ORIGIN_COLUMN: origin, table.partition_column: F.col("_place")}
    )
    return changes.drop("_held", "_held_in", "_place")


def _touched_partitions(
    table: Table, rows: DataFrame, key: Sequence[str]
) -> dict[str, int]:
    """Count rows per partition, rejecting null keys and partition values in the same pass."""
    profile = (
        rows.groupBy(table.partition_column, rejection_reason(table, key))
        .count()
        .collect()
    )
    if rejections := [(reason, count) for _, reason, count in profile if reason]:
        reasons = " or ".join(sorted(dict(rejections)))
        count = sum(count for _, count in rejections)
        raise BatchRejectedError(f"{count} rows for {table.path} have no {reasons}")
    return {partition: count for partition, _, count in sorted(profile)}
