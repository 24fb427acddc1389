"""Shared checkpointing, state tables and query execution for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.frames import to_struct_type, cached, union_all
from varve.functions.lineage import ARRIVAL_COLUMNS
from varve.lake import Lake
from varve.operators.merge import merge
from varve.sources.filesystem import FileSystem
from varve.sources.note import JsonStateFile
from varve.sources.table import Table
from varve.spec import MergeRule, Partitioning

DEFAULT_INCREMENT_BYTES = 2**40


class StreamJob:
    """A named streaming job that stores its progress and state under ``<lake>/streams/<name>``."""

    def __init__(
        self, lake: Lake, name: str, increment_bytes: int = DEFAULT_INCREMENT_BYTES
    ):
        self.lake = lake
        self.folder = f"{lake.folder}/streams/{name}"
        self.increment_bytes = increment_bytes
        self.progress = JsonStateFile(
            FileSystem(lake.spark, self.folder), f"{self.folder}/progress"
        )

    def source(self, name: str) -> DataFrame:
        """Read an entity's landing files as a streaming change log."""
        return self.lake.landing.stream(self.lake.entities[name], self.increment_bytes)

    def run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Process all available files, passing each micro-batch and its ID to ``sink``.

        The last batch is replayed after a failure, so the sink must be idempotent.
        """
        writer = (
            stream.writeStream.foreachBatch(sink)
            .outputMode(mode)
            .trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_together(
        self,
        streams: Mapping[str, DataFrame],
        sink: Callable[[Mapping[str, DataFrame]], None],
    ) -> None:
        """Like ``run`` for multiple streams, passing ``sink`` their batches keyed by stream name.

        The streams share one query, so the sink's output tables have a single writer.
        """

        def split_batch(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df):
                sink(
                    {
                        name: batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
                        for name in streams
                    }
                )

        tagged_streams = (
            stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
        )
        self.run(union_all(tagged_streams), split_batch)


class CurrentStateTable:
    """A job-owned table holding selected columns of an entity's latest row per key.

    Each row records its source file, so batches can be applied in any order. Unlike Spark's state
    store, the table can be scanned, which is needed for results that can change without new input
    for their key.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        columns: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        entity = job.lake.entities[name]
        full_schema = to_struct_type(
            f"{entity.schema}, arrival_day date, file_name string"
        )
        version_columns = (*entity.version, *ARRIVAL_COLUMNS)
        selected_columns = {*entity.key, *version_columns, *columns}
        schema = StructType(
            [field for field in full_schema if field.name in selected_columns]
        )
        partitioning = partitioning or entity.partitioning
        self.table = Table(
            job.lake.spark, f"{job.folder}/{name}", schema, partitioning, entity.key
        )
        self.source = job.source(name).select(*schema.names)
        self._rule = MergeRule(entity.key, version_columns, follow_moves=True)

    def update(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch from ``source`` into the table. This is idempotent."""
        merge(self.table, batch_df, self._rule)
