"""Deduplicate records across silver partitions, which are merged independently.

When a correction moves a record to another month, its previous row remains in the old partition
and must be excluded from gold. These rows are rare and are tracked in a separate table. That table
is refreshed incrementally, either from the silver partitions that changed since it was last used
or from only the rows that a load added.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.frames import to_struct_type, cached
from varve.functions.lineage import BATCH_ID, batch_day, batch_id
from varve.lake import Lake
from varve.operators.diff import table_diff
from varve.operators.key_filter import narrowed_to
from varve.operators.merge import deduplicate_by_rule
from varve.sources.note import JsonStateFile
from varve.sources.table import Table
from varve.spec import SINGLE_PARTITION, Partitioning


def read_records(lake: Lake, name: str) -> DataFrame:
    """Read a silver table, keeping only the latest row for each key across partitions."""
    return exclude_superseded(
        lake.current(name), get_superseded_rows(lake, name).rows()
    )


def exclude_superseded(silver_rows: DataFrame, superseded_df: DataFrame) -> DataFrame:
    """Filter out the silver rows listed in ``superseded_df`` (see ``get_superseded_rows``)."""
    return silver_rows.join(superseded_df, superseded_df.columns, "left_anti")


def overwrite_silver_table(lake: Lake, name: str, deduplicated_df: DataFrame) -> None:
    """Overwrite a silver table with already deduplicated records and clear its superseded rows."""
    silver, (superseded_table, checkpoint) = lake.silver(name), _get_superseded_state(
        lake, name
    )
    silver.replace(deduplicated_df)
    if superseded_table.exists():
        superseded_table.replace(superseded_table.rows([]))
    checkpoint.write(silver.stamps())


@contextmanager
def merging_days(lake: Lake, name: str, days: Collection[date]) -> Iterator[None]:
    """Record that the enclosed block merges only these days, to narrow the next duplicate search.

    The marker is valid only for the transition from silver's files before the block to its files
    after the block.
    """
    silver = lake.silver(name)
    versions_before = silver.stamps() if _can_have_duplicates(lake, name) else None
    yield
    if versions_before:
        marker = {
            "stamps": [versions_before, silver.stamps()],
            "days": [str(min(days)), str(max(days))],
        }
        _get_last_merge_marker(lake, name).write(marker)


def get_superseded_rows(lake: Lake, name: str) -> Table:
    """Refresh and return the table of superseded rows.

    It holds the key and partition of each silver row superseded by a row in another partition.
    """
    silver, (superseded_table, checkpoint) = lake.silver(name), _get_superseded_state(
        lake, name
    )
    if not _can_have_duplicates(lake, name):
        return superseded_table
    silver.verify()
    versions = silver.stamps()
    damaged_partitions = superseded_table.damaged()
    last_versions = {} if damaged_partitions else checkpoint.read()
    if versions == last_versions:
        return superseded_table

    tracked_df = superseded_table.read(verify=False)
    unchanged = {
        partition
        for partition, version in versions.items()
        if last_versions.get(partition) == version
    }
    last_merge = _get_last_merge_marker(lake, name).read()
    days = (
        last_merge["days"]
        if last_merge.get("stamps") == [last_versions, versions]
        else None
    )
    with cached(
        _find_duplicates(
            lake, name, versions.keys() - unchanged, unchanged, tracked_df, days
        )
    ) as duplicates_df:
        superseded_df = _select_superseded(lake, name, duplicates_df).select(
            tracked_df.columns
        )
        diff_df = table_diff(
            superseded_df, tracked_df, tracked_df.columns, ("new", "old")
        )
        diff_partitions = (
            diff_df.select(superseded_table.partition_column).distinct().collect()
        )
        if stale_partitions := [
            *damaged_partitions,
            *(partition for (partition,) in diff_partitions),
        ]:
            superseded_table.replace(superseded_df, stale_partitions)
    checkpoint.write(versions)
    return superseded_table


def _find_duplicates(
    lake: Lake,
    name: str,
    changed_partitions: Collection[str],
    unchanged_partitions: Collection[str],
    tracked_df: DataFrame,
    days: Collection[str] | None,
) -> DataFrame:
    """Return all silver rows with a duplicate key, along with their ``_rank``.

    A duplicate key is either in a changed partition or already in ``tracked_df``. Other rows are
    scanned but not shuffled.

    Args:
        days: The first and last arrival day of the new rows, if known.
    """
    silver = lake.silver(name)
    rule = lake.entities[name].merge_rule
    rank = F.struct(*map(F.expr, rule.version)).alias("_rank")

    def read_with_rank(partitions: Collection[str]) -> DataFrame:
        return silver.read(partitions).select(
            *rule.key, silver.partition_column, BATCH_ID, rank
        )

    ranked_df = read_with_rank(changed_partitions)
    if days:
        added_df = ranked_df.filter(
            F.col(BATCH_ID).between(*(batch_id(F.lit(day)) for day in days))
        )
        candidate_keys_df = added_df.select(*rule.key).union(
            tracked_df.select(*rule.key)
        )
        ranked_df = narrowed_to(
            read_with_rank({*changed_partitions, *unchanged_partitions}),
            candidate_keys_df,
        )
    elif unchanged_partitions:
        candidate_keys_df = ranked_df.select(*rule.key).union(
            tracked_df.select(*rule.key)
        )
        ranked_df = ranked_df.union(
            narrowed_to(read_with_rank(unchanged_partitions), candidate_keys_df)
        )
    is_duplicate = F.count("*").over(Window.partitionBy(*rule.key)) > 1
    return ranked_df.withColumn("_is_doubled", is_duplicate).filter("_is_doubled")


def _select_superseded(lake: Lake, name: str, duplicates_df: DataFrame) -> DataFrame:
    """Return all but the highest-ranked row for each key.

    Ties are broken using bronze because silver does not store source file names.
    """
    silver = lake.silver(name)
    rule = lake.entities[name].merge_rule
    key = list(rule.key)
    partition_col = F.col(silver.partition_column)
    ties_df = duplicates_df.groupBy(*key, "_rank", BATCH_ID).count().filter("count > 1")
    sort_order = [F.desc("_rank"), partition_col.desc()]
    if days := {
        day for (day,) in ties_df.select(batch_day(BATCH_ID)).distinct().collect()
    }:
        candidates_df = narrowed_to(
            silver.with_partition(lake.history(name, days)), ties_df.select(key)
        )
        latest_df = deduplicate_by_rule(candidates_df, rule).select(
            *key, partition_col.alias("_winner")
        )
        duplicates_df = duplicates_df.join(latest_df, key, "left")
        sort_order.insert(1, partition_col.eqNullSafe(F.col("_winner")).desc())
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_order))
    return duplicates_df.withColumn("_place", row_number).filter("_place > 1")


def _can_have_duplicates(lake: Lake, name: str) -> bool:
    entity = lake.entities[name]
    return not entity.follow_moves and entity.partitioning is not SINGLE_PARTITION


def _get_last_merge_marker(lake: Lake, name: str) -> JsonStateFile:
    return lake.note(f"last_merge_{name}")


def _get_superseded_state(lake: Lake, name: str) -> tuple[Table, JsonStateFile]:
    """Return the table of superseded rows and a checkpoint of the silver versions it reflects."""
    entity = lake.entities[name]
    entity_schema = to_struct_type(entity.schema)
    partition_column = entity.partitioning.column
    schema = StructType([entity_schema[column] for column in entity.key]).add(
        partition_column, "string"
    )
    partitioning = Partitioning(partition_column, lambda: F.col(partition_column))
    table = Table(
        lake.spark, f"{lake.folder}/superseded/{name}", schema, partitioning, entity.key
    )
    return table, lake.note(f"superseded_{name}")
