"""Parquet tables with partition-level reads and overwrites."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from varve.frames import to_struct_type, merge_types, create_small_df
from varve.session import configure
from varve.sources.filesystem import FileSystem
from varve.sources.note import JsonStateFile
from varve.spec import SINGLE_PARTITION, Partitioning

COMPRESSION = "zstd"
# Tables are rewritten often, so fall back early from dictionary encoding for IDs, times and text.
FAST_ENCODING_OPTIONS = {
    "parquet.dictionary.page.size": 2**15,
    "parquet.compression.codec.zstd.level": 1,
}
SMALL_INPUT_BYTES = 16 * 2**20
# A row group cannot be split across tasks, so this sets the smallest unit of read parallelism.
ROW_GROUP_ROWS = 250_000
COMMIT_MANIFEST = "_receipt"


class TableCorruptedError(RuntimeError):
    """Stored rows are missing, most likely because of a crash during a partition overwrite."""


def overwrite_partitions(
    rows: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    Spark stages the new files and commits them only after every task has succeeded, so a failed
    job leaves the table unchanged, and ``rows`` may be derived from the table itself.
    """
    writer = rows.write.mode("overwrite").partitionBy(*partition_cols)
    writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS).options(
        **FAST_ENCODING_OPTIONS
    )
    writer.options(partitionOverwriteMode="dynamic", compression=COMPRESSION).parquet(
        path
    )


def rebalance_by_partition(rows: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle a file-backed DataFrame so that each output partition gets a few well-sized files.

    Spark's rebalance hint splits a skewed partition across tasks, but would coalesce a small
    input into a single task. Small inputs are repartitioned to the default parallelism instead.
    """
    spark = rows.sparkSession
    input_bytes = 0
    for uri in rows.inputFiles():
        path = unquote(uri)
        input_bytes += FileSystem(spark, path).size(path)
        if input_bytes > SMALL_INPUT_BYTES:
            return rows.hint("rebalance", partition_col)
    return rows.repartition(spark.sparkContext.defaultParallelism, partition_col)


class Table:
    """A Hive-style Parquet table with one string partition column. Assumes one writer at a time.

    Spark overwrites a partition by deleting the old directory and then renaming the new one, so a
    crash can leave it missing or incomplete. Each write therefore ends by recording the schema and
    partition sizes in a commit manifest. A partition that does not match the manifest is
    considered corrupted, and reading it fails by default.

    Args:
        path: The table's root directory. It need not exist yet.
        schema: The table schema, with or without the partition column.
        partitioning: How rows are assigned to partitions.
        sort_by: The sort order within each file.
        evolves: Whether to allow schema evolution. If true, writes may add columns beyond
            ``schema``, and reads return every column written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning = SINGLE_PARTITION,
        sort_by: Sequence[str] = (),
        evolves: bool = False,
    ):
        self.spark = configure(spark)
        self.path = path
        self.schema = to_struct_type(schema)
        self.partitioning = partitioning
        self.partition_column = partitioning.column
        self.sort_by = tuple(sort_by)
        self.evolves = evolves
        self._files = FileSystem(spark, path)
        self._receipt = JsonStateFile(self._files, f"{path}/{COMMIT_MANIFEST}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table | None:
        """Open a table for reading from its commit manifest, or return ``None`` if it has none."""
        manifest = JsonStateFile(
            FileSystem(spark, path), f"{path}/{COMMIT_MANIFEST}"
        ).read()
        if not manifest:
            return None
        partition_col = manifest["partitioned_by"]
        partitioning = Partitioning(partition_col, lambda: F.col(partition_col))
        return cls(spark, path, StructType.fromJson(manifest["schema"]), partitioning)

    def unsorted(self) -> Table:
        """Return a handle to the same table that does not apply ``sort_by`` on write."""
        return Table(
            self.spark, self.path, self.schema, self.partitioning, evolves=self.evolves
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return self._files.exists(self.path)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions."""
        return list(self._folders())

    def damaged(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return any of the given partitions (default: all) that do not match the manifest."""
        expected = _filter_partitions(
            self._receipt.read().get("filled", {}), partitions
        )
        actual = self._measure(expected)
        return sorted(
            name for name, stats in expected.items() if actual.get(name) != stats
        )

    def verify(self, partitions: Collection[str] | None = None) -> None:
        """Raise ``TableCorruptedError`` listing any of the given partitions that are corrupted."""
        if corrupted := self.damaged(partitions):
            names = ", ".join(f"{self.partition_column}={name}" for name in corrupted)
            raise TableCorruptedError(
                f"{self.path} has lost or incomplete partitions: {names}"
            )

    def sizes(self, partitions: Collection[str] | None = None) -> dict[str, int]:
        """Return the size of each partition in bytes."""
        return {
            name: self._files.size(path)
            for name, path in self._folders(partitions).items()
        }

    def stamps(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Return a version token for each partition that changes whenever it is rewritten.

        The token is the first file's name, since Spark file names include the write job's ID.
        """
        return {
            name: basename(path) for name, path in self._first_files(partitions).items()
        }

    def read(
        self, partitions: Collection[str] | None = None, verify: bool = True
    ) -> DataFrame:
        """Read the given partitions (default: all) without scanning any others.

        The DataFrame references the current files, so read again after a write.

        Raises:
            TableCorruptedError: If ``verify`` is true and a requested partition is corrupted.
        """
        if verify:
            self.verify(partitions)
        dirs = self._folders(partitions)
        schema = (self.evolves and self._written_schema()) or self.schema
        fields = [field for field in schema if field.name != self.partition_column]
        schema = StructType([*fields, StructField(self.partition_column, StringType())])
        if not dirs:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*dirs.values())

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but select only the columns declared in ``schema``."""
        return self.read(partitions).select(*self.schema.names)

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``."""
        return rows.withColumn(
            self.partition_column, self.partitioning.value().cast("string")
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions (default: all) with the rows that belong to them.

        Other partitions are untouched. Rows are rebalanced by partition, with large partitions
        split across tasks. Single-partition tables are written without a shuffle.
        """
        partition_col = F.col(self.partition_column)
        null_error = F.raise_error(
            f"a row for {self.path} has no {self.partition_column}"
        )
        rows = self.with_partition(rows)
        rows = rows.withColumn(
            self.partition_column, F.coalesce(partition_col, null_error)
        )
        if partitions is not None:
            rows = rows.filter(partition_col.isin(list(partitions)))
        if self.partitioning is not SINGLE_PARTITION:
            rows = rows.hint("rebalance", self.partition_column)
        self.write(rows, partitions)

    def write(self, rows: DataFrame, partitions: Collection[str] | None) -> None:
        """Like ``replace``, for already repartitioned rows that include the partition column."""
        schema = self.schema
        if self.evolves:
            schema = rows.drop(self.partition_column).schema
            existing_schema = partitions is not None and self._written_schema()
            schema = merge_types(existing_schema or schema, schema)
        before = self.stamps(partitions)
        sorted_df = rows.sortWithinPartitions(self.partition_column, *self.sort_by)
        overwrite_partitions(sorted_df, self.path, [self.partition_column])
        self._sign(schema, partitions)
        # Dynamic overwrite skips partitions that received no rows, so truncate them separately.
        # Do this last: a failure between the two steps can duplicate rows but never lose them.
        after = self.stamps(before)
        for name, path in self._folders(
            [n for n in before if after[n] == before[n]]
        ).items():
            empty_df = create_small_df(
                self.spark, [], rows.drop(self.partition_column).schema
            )
            empty_df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
            self._sign(schema, [name], is_empty=True)

    def _sign(
        self,
        schema: StructType,
        partitions: Collection[str] | None,
        is_empty: bool = False,
    ) -> None:
        """Record the schema and the given partitions' file counts and sizes in the manifest."""
        partition_stats = self._measure(partitions)
        with self._receipt.edited() as manifest:
            manifest.update(
                schema=schema.jsonValue(), partitioned_by=self.partition_column
            )
            populated = manifest.setdefault("filled", {})
            empty = manifest.setdefault("emptied", {})
            for name in _filter_partitions(populated, partitions):
                del populated[name]
            for name, stats in partition_stats.items():
                still_empty = empty.pop(name, None) == stats
                (empty if is_empty or still_empty or stats == [0, 0] else populated)[
                    name
                ] = stats

    def _written_schema(self) -> StructType | None:
        if schema_json := self._receipt.read().get("schema"):
            return StructType.fromJson(schema_json)
        # Without a manifest, read one footer per partition, since its files share a schema.
        samples = self._first_files(None).values()
        return (
            self.spark.read.parquet(*samples, mergeSchema=True).schema
            if samples
            else None
        )

    def _folders(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map partition values to directories, excluding truncated partitions."""
        dirs = _filter_partitions(
            self._files.partitions(self.path, self.partition_column), partitions
        )
        empty_stats = self._receipt.read().get("emptied", {}) if dirs else {}
        return {
            name: path
            for name, path in dirs.items()
            if name not in empty_stats or empty_stats[name] != self._files.measure(path)
        }

    def _first_files(self, partitions: Collection[str] | None) -> dict[str, str]:
        dirs = self._folders(partitions).items()
        return {
            name: files[0]
            for name, path in dirs
            if (files := self._files.data_files(path))
        }

    def _measure(self, partitions: Collection[str] | None) -> dict[str, list[int]]:
        dirs = _filter_partitions(
            self._files.partitions(self.path, self.partition_column), partitions
        )
        return {name: self._files.measure(path) for name, path in dirs.items()}


def _filter_partitions(
    by_partition: Mapping, partitions: Collection[str] | None
) -> dict:
    return {
        name: v
        for name, v in by_partition.items()
        if partitions is None or name in partitions
    }
