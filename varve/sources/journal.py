"""Append-only table for the records written by each job run."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import to_struct_type, create_small_df
from varve.sources.filesystem import FileSystem
from varve.sources.table import overwrite_partitions


class Journal:
    """A table partitioned by run ID, so that each run is committed atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self._stored_schema = f"{schema}, run int"
        self._files = FileSystem(spark, path)

    def runs(self) -> list[int]:
        """Return the sorted IDs of the runs that wrote records."""
        return sorted(map(int, self._files.partitions(self.path, "run")))

    def last_run(self) -> int:
        """Return the latest recorded run ID, or 0 if there is none."""
        return max(self.runs(), default=0)

    def read(self, after_run: int = 0) -> DataFrame:
        """Read the records of all runs after ``after_run``, including the ``run`` column."""
        return self._read_runs([run_id for run_id in self.runs() if run_id > after_run])

    def append(self, df: DataFrame) -> int:
        """Append records as the next run, writing one file per task, and return the run ID."""
        run_id = self.last_run() + 1
        run_df = df.select(*self.schema.names, F.lit(run_id).alias("run"))
        overwrite_partitions(run_df, self.path, ["run"])
        return run_id

    def _read_runs(self, run_ids: Collection[int]) -> DataFrame:
        if not run_ids:
            return create_small_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/run={run_id}" for run_id in run_ids))
