"""Incremental, partition-level refresh of derived tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from varve.sources.note import JsonStateFile
from varve.sources.table import Table


class DerivedTable:
    """A table whose partitions are each computed from the source partitions of the same name.

    Each refresh checkpoints a fingerprint of the files in every source and target partition. A
    partition that no longer matches the checkpoint is stale, regardless of which job changed it or
    where an earlier refresh was interrupted.

    Args:
        target: The derived table.
        sources: The tables it is computed from.
        compute: Takes one DataFrame per source and returns the target's rows.
        checkpoint: The state file that stores the partition fingerprints.
    """

    def __init__(
        self,
        target: Table,
        sources: Sequence[Table],
        compute: Callable[..., DataFrame],
        checkpoint: JsonStateFile,
    ):
        self.target = target
        self._sources = sources
        self._compute = compute
        self._progress = checkpoint

    def stale(self) -> list[str]:
        """Return the partitions that a refresh would recompute."""
        saved = self._progress.read()
        changed = {
            name
            for name, fingerprint in self._stamps().items()
            if saved.get(name) != fingerprint
        }
        return sorted(changed.union(self.target.damaged()))

    def refresh(self) -> list[str]:
        """Recompute the stale partitions and return their names.

        Raises:
            TableDamaged: if a source has a missing or incomplete partition.
        """
        for source in self._sources:
            source.verify()
        stale_partitions = self.stale()
        if stale_partitions:
            df = self._compute(
                *(source.read(stale_partitions) for source in self._sources)
            )
            self.target.replace(df, stale_partitions)
            self._progress.write(self._stamps())
        return stale_partitions

    def _stamps(self) -> dict[str, str]:
        by_table = [table.stamps() for table in (self.target, *self._sources)]
        partitions = set().union(*by_table)
        return {
            name: "/".join(fingerprints.get(name, "") for fingerprints in by_table)
            for name in partitions
        }
