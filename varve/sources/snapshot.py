"""Snapshot of the operational database, containing the final state of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.session import configure
from varve.sources.filesystem import FileSystem


class Snapshot:
    """A directory of per-entity Parquet tables: ``<entity>/`` or ``source_<entity>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.folder = str(path)

    def table(self, entity: str) -> DataFrame:
        """Read all files of an entity, merging their schemas."""
        path = f"{self.folder}/source_{entity}.parquet"
        if not FileSystem(self.spark, path).exists(path):
            path = f"{self.folder}/{entity}"
        return self.spark.read.parquet(path, mergeSchema=True)
