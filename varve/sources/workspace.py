"""Temporary storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from varve.sources.filesystem import FileSystem


def create_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    shared_dir = _shared_folder(spark)
    return FileSystem(spark, shared_dir).temporary_folder(shared_dir, f"varve-{label}")


def scratch_dir(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Like ``create_work_dir``, but as a context manager that deletes the directory on exit."""
    shared_dir = _shared_folder(spark)
    return FileSystem(spark, shared_dir).staging_folder(shared_dir, f"varve-{label}")


def materialize(df: DataFrame, temp_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary storage and read it back to truncate its lineage.

    Args:
        temp_dir: A ``scratch_dir`` path, for data that can be deleted before the application exits.
    """
    spark = df.sparkSession
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else f"{create_work_dir(spark, 'step')}/rows"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varve-"))
    return sc.getCheckpointDir()
