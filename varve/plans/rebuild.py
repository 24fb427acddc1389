"""Rebuild silver from bronze history, in full or for selected partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from varve.lake import Lake
from varve.operators.merge import deduplicate_by_rule
from varve.plans.superseded import overwrite_silver_table
from varve.session import run_concurrently


def rebuild_silver(lake: Lake, into: Lake | None = None) -> dict[str, list[str]]:
    """Rebuild silver from the full bronze history, for example after a bug fix.

    Writes to the ``into`` lake if given, otherwise in place. Returns the partitions written for
    each entity. Entities with no bronze data are skipped.
    """
    target_lake = into or lake

    def rebuild_entity(name: str) -> list[str]:
        overwrite_silver_from_history(target_lake, name, lake.history(name))
        return target_lake.silver(name).partitions()

    entity_names = [name for name in lake.entities if lake.bronze(name).months()]
    written_partitions = run_concurrently(lake.spark, rebuild_entity, entity_names)
    target_lake.keep_rules(rebuilt=True)
    return written_partitions


def rebuild_partitions(lake: Lake, name: str, partitions: Collection[str]) -> None:
    """Rebuild the given partitions of a silver table from bronze, leaving the others untouched."""
    overwrite_silver_from_history(lake, name, lake.history(name), partitions)


def overwrite_silver_from_history(
    lake: Lake,
    name: str,
    history_df: DataFrame,
    partitions: Collection[str] | None = None,
) -> None:
    """Overwrite a silver table, or the given partitions, with the latest row for each key.

    ``history_df`` must include lineage columns. Each key is stored once, in the partition of its
    latest row.
    """
    latest_df = deduplicate_by_rule(history_df, lake.entities[name].merge_rule)
    if partitions is None:
        overwrite_silver_table(lake, name, latest_df)
    else:
        lake.silver(name).replace(latest_df, partitions)
