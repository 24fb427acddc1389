"""Ingestion ledger that tracks which landed files have been processed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.sources.journal import Journal
from varve.sources.note import JsonStateFile

_LEDGER_SCHEMA = """source_file string, file_md5 string, inherited boolean,
    entity string, arrival_day date, intake int"""


class FileLedger(Journal):
    """A journal with one entry per ingested file, identified solely by its landing zone path.

    ``entity``, ``arrival_day`` and ``intake`` identify the bronze partition with the file's rows.
    They are null for entries imported from a legacy loader, whose rows this lake never ingested.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LEDGER_SCHEMA)
        # Track each run's min and max arrival day so that daily loads can skip historical runs.
        self._spans = JsonStateFile(self._files, f"{path}/_spans")

    def enter(self, entries_df: DataFrame, days: Collection[date]) -> int:
        """Record ingested files, all of which arrived on the given days, and return the run ID."""
        with self._spans.edited() as date_ranges:
            date_ranges[str(self.last_run() + 1)] = [str(min(days)), str(max(days))]
        return self.append(entries_df.withColumn("inherited", F.lit(False)).coalesce(1))

    def inherit(self, manifest_df: DataFrame) -> None:
        """Import a legacy loader's ``source_file`` and ``file_md5`` entries unchanged."""
        with self._spans.edited() as date_ranges:
            date_ranges.pop(str(self.last_run() + 1), None)
        entries_df = manifest_df.join(self.read(), "source_file", "left_anti")
        entries_df = entries_df.select(
            "source_file", "file_md5", F.lit(True).alias("inherited")
        )
        self.append(entries_df.to(self.schema).hint("rebalance"))

    def unseen(
        self, files_df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return unprocessed files, each with the next ``intake`` number for its landing partition.

        A partition's first ingestion is intake 0, and files that arrive after it form intake 1.
        The number advances only when entries are committed, so a retry after a failure reuses it.

        Args:
            days: The files' arrival days, if known. Runs outside this date range are skipped.
        """
        run_ids, date_ranges = self.runs(), self._spans.read()
        if days:
            start, end = str(min(days)), str(max(days))
            pruned_ids = {
                int(run_id)
                for run_id, span in date_ranges.items()
                if span[1] < start or end < span[0]
            }
            run_ids = [run_id for run_id in run_ids if run_id not in pruned_ids]
        entries_df = self._read_runs(run_ids)
        partition_keys = ["entity", "arrival_day"]
        intakes_df = entries_df.groupBy(partition_keys).agg(
            (F.max("intake") + 1).alias("intake")
        )
        unprocessed_df = files_df.join(entries_df, "source_file", "left_anti")
        return unprocessed_df.join(intakes_df, partition_keys, "left").fillna(
            {"intake": 0}
        )

    def drops(self, after_run: int) -> set[tuple[str, date]]:
        """Return the ``(entity, arrival_day)`` pairs with files ingested after the given run."""
        entries_df = self.read(after_run).filter("NOT inherited")
        return set(
            map(tuple, entries_df.select("entity", "arrival_day").distinct().collect())
        )
