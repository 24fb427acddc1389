"""Copy-on-write merging of changes into stored partitions, with minimal shuffling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.frames import cached, union_all
from varve.operators.versions import get_latest_records
from varve.sources.table import Table

TARGET_FILE_BYTES = 128 * 2**20
# Incoming rows are not on disk yet, so their size is estimated from the row count.
INCOMING_ROWS_PER_FILE = 4_000_000
# Maximum factor by which files may shrink below the target size to keep all cores busy.
MAX_FILE_SPLIT = 64
# From this partition size on, avoiding a shuffle is worth the extra scans of a broadcast merge,
# provided the partition is much larger than the changes being broadcast.
MIN_PATCHED_BYTES = 4 * 2**20
MIN_BYTES_PER_CHANGE = 128
# Maximum number of changes, across all partitions, whose keys and versions are broadcast.
MAX_PATCH_ROWS = 1_000_000

# The source of a candidate row. When versions of a key tie, the highest origin wins.
ORIGIN_COLUMN = "_origin"
STORED, REMOVAL, INCOMING = range(3)


def with_origin(rows: DataFrame, origin: int) -> DataFrame:
    """Tag rows as ``STORED``, ``REMOVAL`` or ``INCOMING``."""
    return rows.withColumn(ORIGIN_COLUMN, F.lit(origin))


def rewrite_partitions(
    table: Table,
    changes: DataFrame,
    counts: Mapping[str, int],
    key: Sequence[str],
    version: Sequence[str],
) -> None:
    """Merge changes into their partitions, keeping the latest version of each key per partition.

    Late-arriving data typically makes a few changes to each of several large partitions. Those use
    a broadcast merge; the others are shuffled once. All are overwritten in a single write.

    Args:
        changes: Rows with partition and origin columns.
        counts: The number of changes in each affected partition.
    """
    if not counts:
        return
    sizes = table.sizes(counts)
    broadcast_partitions = _select_broadcast_partitions(sizes, counts)
    shuffle_counts = {
        name: count
        for name, count in counts.items()
        if name not in broadcast_partitions
    }
    partition = F.col(table.partition_column)
    # Fail on a row from any other partition: writing it would overwrite that entire partition.
    needs_shuffle = (
        F.when(partition.isin(list(shuffle_counts)), True)
        .when(partition.isin(broadcast_partitions), False)
        .otherwise(F.raise_error("the batch changed between its two readings"))
    )
    outputs = []
    with ExitStack() as stack:
        if broadcast_partitions:
            join_keys = [*key, table.partition_column]
            order_by = [*version, ORIGIN_COLUMN]
            updates = stack.enter_context(
                cached(
                    get_latest_records(
                        changes.filter(~needs_shuffle), join_keys, order_by
                    )
                )
            )
            outputs.append(
                _broadcast_merge(
                    table, broadcast_partitions, updates, join_keys, order_by
                )
            )
        if shuffle_counts:
            file_counts = _plan_file_counts(
                sizes, shuffle_counts, table.spark.sparkContext.defaultParallelism
            )
            stored = (
                [with_origin(table.read(shuffle_counts), STORED)]
                if sizes.keys() & shuffle_counts.keys()
                else []
            )
            candidates = union_all([*stored, changes.filter(needs_shuffle)])
            outputs.append(
                _shuffled(candidates, table.partition_column, file_counts, key, version)
            )
        table.write(
            union_all(outputs)
            .filter(F.col(ORIGIN_COLUMN) != REMOVAL)
            .drop(ORIGIN_COLUMN),
            counts,
        )


def _select_broadcast_partitions(
    sizes: Mapping[str, int], counts: Mapping[str, int]
) -> list[str]:
    """Select the large partitions with the fewest changes, up to the broadcast row limit."""
    min_bytes = {
        name: max(MIN_PATCHED_BYTES, counts[name] * MIN_BYTES_PER_CHANGE)
        for name in sizes
    }
    eligible = sorted(
        (name for name in sizes if sizes[name] >= min_bytes[name]), key=counts.get
    )
    running_totals = accumulate(counts[name] for name in eligible)
    return [
        name for name, total in zip(eligible, running_totals) if total <= MAX_PATCH_ROWS
    ]


def _broadcast_merge(
    table: Table,
    partitions: Sequence[str],
    changes: DataFrame,
    join_keys: list[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge changes, which must be unique per join key, into stored rows with a broadcast join.

    A second scan, of key and version only, finds the changes superseded by a newer stored row.
    """
    precedence = F.struct(*(F.expr(expression) for expression in order_by))
    change_versions = F.broadcast(
        changes.select(*join_keys, precedence.alias("_claim"))
    )
    stored = with_origin(table.read(partitions), STORED)
    joined = stored.join(change_versions, join_keys, "left")
    stored_is_newer = precedence > F.col("_claim")
    unchanged = joined.filter(F.isnull("_claim") | stored_is_newer).select(
        stored.columns
    )
    superseded_keys = F.broadcast(joined.filter(stored_is_newer).select(join_keys))
    accepted_changes = changes.join(superseded_keys, join_keys, "left_anti")
    return union_all(
        [unchanged, accepted_changes.hint("rebalance", table.partition_column)]
    )


def _shuffled(
    candidates: DataFrame,
    partition_col: str,
    files: Mapping[str, int],
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Deduplicate by key and repartition by output file in a single shuffle."""
    routed = candidates.withColumn(
        "_file", _assign_file_number(partition_col, key, files)
    )
    routed = routed.repartitionById(sum(files.values()), "_file")
    return get_latest_records(
        routed, [*key, partition_col, "_file"], [*version, ORIGIN_COLUMN]
    ).drop("_file")


def _plan_file_counts(
    sizes: Mapping[str, int], counts: Mapping[str, int], num_cores: int
) -> dict[str, int]:
    """Return the file count per partition, going below the target size if cores would be idle."""
    estimated_files = {
        name: sizes.get(name, 0) / TARGET_FILE_BYTES + count / INCOMING_ROWS_PER_FILE
        for name, count in counts.items()
    }
    split_factor = min(
        max(num_cores / sum(estimated_files.values()), 1), MAX_FILE_SPLIT
    )
    return {
        name: math.ceil(files * split_factor) for name, files in estimated_files.items()
    }


def _assign_file_number(
    partition_col: str, key: Sequence[str], files: Mapping[str, int]
) -> Column:
    """Hash each key to one of its partition's output files, numbered globally from 0."""

    def lookup_by_partition(values: Sequence[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files)), F.lit(list(values)))[
            F.col(partition_col)
        ]

    end_offset = lookup_by_partition(list(accumulate(files.values())))
    return (
        end_offset
        - 1
        - F.pmod(F.xxhash64(*key), lookup_by_partition(list(files.values())))
    ).cast("int")
