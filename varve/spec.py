"""Table specifications used by the jobs: keys, version ordering and partitioning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.lineage import BATCH_ID, SOURCE_FILE


@dataclass(frozen=True)
class Partitioning:
    """A ``column=<value>`` partition layout, where ``value()`` returns a string expression.

    ``source`` is the column the value derives from, used in messages about rows where it is null.
    """

    column: str
    value: Callable[[], Column]
    source: str | None = None


# Tables with no natural partition key use a constant one to get the same overwrite safety:
# Spark stages new files before replacing a partition, but not an unpartitioned directory.
SINGLE_PARTITION = Partitioning("table_part", lambda: F.lit("all"))


@dataclass(frozen=True)
class MergeRule:
    """Rules that determine which row an upsert keeps for each key.

    Attributes:
        key: Primary key columns.
        version: SQL ordering expressions. The row with the highest values is kept, with nulls
            sorting lowest. On a tie, the incoming row replaces the existing one.
        tiebreak: Columns that order incoming rows with the same version. They are not stored.
        follow_moves: If true, keys are unique across partitions, and a key is removed from its old
            partition when its latest row belongs to another. If false, each partition is merged
            independently, which avoids key lookups in partitions that the batch does not touch.
    """

    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    tiebreak: tuple[str, ...] = ()
    follow_moves: bool = False


@dataclass(frozen=True)
class Entity:
    """Specification of a source dataset that arrives in daily batches.

    Attributes:
        name: The entity's directory name in every layer of the lake.
        schema: The expected source schema, as DDL. Files may contain additional columns.
        key: Primary key columns.
        version: SQL expressions that order a record's versions. Ingestion order breaks ties.
        partitioning: The partitioning of the silver table.
        follow_moves: See ``MergeRule``.
        amount: The monetary column summed for control totals, if any.
        fault: A SQL expression for a row's rejection reason, or null if it is valid. Rejected
            rows stay in bronze. If unset, a row with no key or partition value causes its entire
            daily batch to be rejected.
        customer: The customer identifier column, which an erasure request must clear.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    partitioning: Partitioning = SINGLE_PARTITION
    follow_moves: bool = False
    amount: str | None = None
    fault: str | None = None
    customer: str | None = None

    @property
    def merge_rule(self) -> MergeRule:
        """The silver merge rule, which orders by version, then arrival day, then source file."""
        return MergeRule(
            self.key, (*self.version, BATCH_ID), (SOURCE_FILE,), self.follow_moves
        )

    def amount_cents(self) -> Column:
        """Return the amount column, or a null literal if the entity has none."""
        return F.col(self.amount) if self.amount else F.lit(None).cast("bigint")


@dataclass(frozen=True)
class GoldTable:
    """Specification of a published gold table: name, DDL schema, partitioning and sort order."""

    name: str
    schema: str
    partitioning: Partitioning = SINGLE_PARTITION
    sort_by: tuple[str, ...] = ()
