"""Archived change feed, with each entity's landed files consolidated into a single table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.frames import union_all
from varve.functions.lineage import ARRIVAL_COLUMNS
from varve.operators.versions import get_latest_records
from varve.session import run_concurrently, configure
from varve.shop import ENTITIES
from varve.spec import Entity


class Feed:
    """Reader for a directory of ``landed_<name>.parquet`` change log tables.

    The last columns of each table are ``arrival_day`` and ``file_name``. ``log`` and ``current``
    match the ``Lake`` interface, so every report can run against either source.
    """

    def __init__(
        self, spark: SparkSession, path: str, entities: Sequence[Entity] = ENTITIES
    ):
        self.spark = configure(spark)
        self.folder = str(path)
        self.entities = {entity.name: entity for entity in entities}
        self._logs: dict[str, DataFrame] = {}

    def log(self, name: str) -> DataFrame:
        """Return an entity's full change log, including duplicates and superseded versions."""
        if name not in self._logs:
            self._logs[name] = self.spark.read.parquet(
                f"{self.folder}/landed_{name}.parquet"
            )
        return self._logs[name]

    def logs(self) -> dict[str, DataFrame]:
        """Return all change logs, keyed by entity name."""
        return run_concurrently(self.spark, self.log, self.entities)

    def current(self, name: str, as_of: date | None = None) -> DataFrame:
        """Return the latest record per key, optionally among rows that had arrived by ``as_of``.

        Records are ordered by the entity's version, then by ingestion order.
        """
        entity = self.entities[name]
        log_df = self.log(name)
        filtered_df = log_df.filter(log_df.arrival_day <= as_of) if as_of else log_df
        return get_latest_records(
            filtered_df, entity.key, (*entity.version, *ARRIVAL_COLUMNS)
        )

    def manifest(self) -> DataFrame:
        """Return ``source_file`` and ``file_md5`` for each file ingested by a legacy loader."""
        return self.spark.read.parquet(f"{self.folder}/ingest_manifest.parquet")

    def days(self) -> list[date]:
        """Return the sorted, distinct arrival days across all entities."""
        days_df = union_all(
            df.select("arrival_day") for df in self.logs().values()
        ).distinct()
        return sorted(row.arrival_day for row in days_df.collect())
