"""Detect partitions damaged by a crash during a partition swap, and restore those in silver."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from varve.lake import Lake
from varve.operators.merge import deduplicate_by_rule
from varve.session import run_concurrently
from varve.sources.table import TableCorruptedError

_logger = logging.getLogger(__name__)


def find_damaged_partitions(lake: Lake) -> dict[str, list[str]]:
    """Return the lake's damaged partitions by table path, including gold and streaming state."""
    return {
        path: partitions
        for path, table in lake.tables().items()
        if (partitions := table.damaged())
    }


def recover(lake: Lake) -> dict[str, list[str]]:
    """Restore all damaged silver partitions and return them by entity.

    Nothing is written if none are damaged. To recover gold, republish it; to recover a compacted
    month, rerun compaction.
    """

    def recover_entity(name: str) -> list[str]:
        lake.bronze(name).finish_rewrite()
        return restore_silver(lake, name)

    restored = run_concurrently(lake.spark, recover_entity, lake.entities)
    return {name: partitions for name, partitions in restored.items() if partitions}


def restore_silver(lake: Lake, name: str) -> list[str]:
    """Restore a silver table's damaged partitions to the state a full merge of bronze would produce.

    Raises:
        TableCorruptedError: if bronze has no rows for a damaged partition, for example because it
            was merged from another source.
    """
    silver = lake.silver(name)
    rule = lake.entities[name].merge_rule
    damaged_partitions = silver.damaged()
    if not damaged_partitions:
        return []
    _logger.warning(
        "restoring partitions %s of %s from bronze", damaged_partitions, silver.path
    )
    column = silver.partition_column
    history_df = silver.with_partition(lake.history(name))
    affected_df = history_df.filter(F.col(column).isin(damaged_partitions))
    recoverable_partitions = {
        partition for (partition,) in affected_df.select(column).distinct().collect()
    }
    if missing := sorted(set(damaged_partitions) - recoverable_partitions):
        raise TableCorruptedError(
            f"bronze has no rows to restore {', '.join(missing)} of {silver.path}"
        )
    latest_df = (
        deduplicate_by_rule(history_df, rule)
        if rule.follow_moves
        else deduplicate_by_rule(affected_df, rule, [column])
    )
    silver.replace(latest_df, damaged_partitions)
    return damaged_partitions
