"""The landing zone: ``<entity>/arrival_day=YYYY-MM-DD/<file>``, as senders deliver it."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime, timezone
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from varve.frames import create_small_df
from varve.functions.lineage import ARRIVAL_COLUMNS, source_file
from varve.operators.versions import get_latest_records
from varve.sources.filesystem import HIDDEN_PREFIXES, FileSystem, escape_glob
from varve.sources.table import COMPRESSION, rebalance_by_partition
from varve.spec import Entity

# File streams skip files much older than the newest one seen. This effectively disables that limit.
_MAX_FILE_AGE = "36500d"
_JSON_TIMESTAMP_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


class LandingZone:
    """Daily partitions of Parquet files. Files are identified by path, so none is ever overwritten.

    Files whose names start with ``_`` or ``.`` are in-progress uploads and are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def days(self, entities: Iterable[str]) -> list[date]:
        """Return the sorted arrival days for which any of the entities has a partition."""
        return sorted({day for entity in entities for day in self._drops(entity)})

    def size(self, entity: str) -> int:
        """Return the total size in bytes of an entity's landed files."""
        entity_dir = f"{self.path}/{entity}"
        return self._files.size(entity_dir) if self._files.exists(entity_dir) else 0

    def listing(
        self, entities: Iterable[str], days: Collection[date] | None = None
    ) -> DataFrame:
        """Return one row per landed file for the given days (default: all), without opening any.

        Columns: ``entity``, ``arrival_day``, ``file_name``, ``file_bytes``, ``source_file``.
        """
        paths = [
            partition_dir
            for entity in entities
            for day, partition_dir in self._drops(entity).items()
            if days is None or day in days
        ]
        if paths:
            listing_df = self.spark.read.load(
                paths, format="binaryFile", recursiveFileLookup=True
            )
        else:
            listing_df = create_small_df(self.spark, [], "path string, length bigint")
        entity, partition, name = (
            F.split_part("path", F.lit("/"), F.lit(i)) for i in (-3, -2, -1)
        )
        files_df = listing_df.filter(partition.startswith("arrival_day=")).select(
            entity.alias("entity"),
            F.substring_index(partition, "=", -1).cast("date").alias("arrival_day"),
            name.alias("file_name"),
            F.col("length").alias("file_bytes"),
        )
        return files_df.withColumn("source_file", source_file(F.col("entity")))

    def read(self, entity: str, source_files: Sequence[str]) -> DataFrame:
        """Read only the given files of an entity as a change log, merging their schemas."""
        paths = [escape_glob(f"{self.path}/{file}") for file in source_files]
        reader = self.spark.read.option("basePath", f"{self.path}/{entity}")
        return _scan_to_log(reader.parquet(*paths, mergeSchema=True))

    def log(self, entity: Entity) -> DataFrame:
        """Read all files of an entity as a change log, using its declared schema.

        Filters on ``arrival_day`` benefit from partition pruning.
        """
        schema = f"{entity.schema}, arrival_day date"
        if not self._drops(entity.name):
            return create_small_df(self.spark, [], f"{schema}, file_name string")
        return _scan_to_log(
            self.spark.read.schema(schema).parquet(f"{self.path}/{entity.name}")
        )

    def stream(self, entity: Entity, max_bytes: int | None = None) -> DataFrame:
        """Stream an entity's files as a change log, reading about ``max_bytes`` per micro-batch."""
        entity_dir = f"{self.path}/{entity.name}"
        self._files.make_folder(entity_dir)
        reader = self.spark.readStream.schema(f"{entity.schema}, arrival_day date")
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return _scan_to_log(
            reader.option("maxFileAge", _MAX_FILE_AGE).parquet(entity_dir)
        )

    def deliver(self, entity: str, rows: DataFrame, key: Sequence[str] = ()) -> int:
        """Append rows to their ``arrival_day`` partitions and return the number written.

        Existing partitions get additional files, whose names sort after those of earlier
        deliveries. Only rows already in the partition are skipped, so a retry writes just the
        missing rows.

        Args:
            key: If given, a row is skipped only if it equals the partition's latest row for its
                key. A record that reverts to an earlier state is then written again.
        """
        if partition_dirs := self._drops(entity):
            incoming_days = rows.select("arrival_day").distinct().collect()
            if paths := [
                partition_dirs[day] for (day,) in incoming_days if day in partition_dirs
            ]:
                reader = self.spark.read.option("basePath", f"{self.path}/{entity}")
                rows = _find_unlogged_rows(
                    _scan_to_log(reader.parquet(*paths, mergeSchema=True)), rows, key
                )

        day_col = F.coalesce(
            "arrival_day", F.raise_error(f"a row of {entity} has no arrival_day")
        )
        metrics = Observation()
        now = datetime.now(timezone.utc)
        rows = rebalance_by_partition(
            rows.withColumn("arrival_day", day_col), "arrival_day"
        )
        writer = rows.observe(metrics, F.count("*").alias("rows")).write.partitionBy(
            "arrival_day"
        )
        writer.option("mapreduce.output.basename", f"delivery_{now:%Y%m%dT%H%M%S%f}")
        # Use a unique staging directory to avoid committing files left by a crashed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(f"{self.path}/{entity}", mode="append", compression=COMPRESSION)
        return metrics.get["rows"]

    def unpack(self, entity: str, log_df: DataFrame) -> None:
        """Restore the original landing files from an archived change log, skipping existing files.

        Each file is written by a single task, which streams its rows to storage.
        """
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, len(log_df.inputFiles())
        )
        with self._files.staging_folder(f"{self.path}/{entity}") as staging_dir:
            writer = log_df.repartition(num_tasks, *ARRIVAL_COLUMNS).write.partitionBy(
                "file_name", "arrival_day"
            )
            writer.option("maxRecordsPerFile", 0)
            writer.parquet(staging_dir, mode="append", compression=COMPRESSION)
            for name, file_dir in self._files.partitions(
                staging_dir, "file_name"
            ).items():
                if name.startswith(HIDDEN_PREFIXES):
                    raise ValueError(f"a landed file named {name} would never be read")
                partition_dirs = self._drops(entity)
                for day, (part_file,) in self._files.partition_files(
                    file_dir, "arrival_day"
                ).items():
                    partition_dir = partition_dirs.get(date.fromisoformat(day))
                    if partition_dir is None:
                        partition_dir = f"{self.path}/{entity}/arrival_day={day}"
                        self._files.rename(part_file, f"{dirname(part_file)}/{name}")
                        self._files.rename(dirname(part_file), partition_dir)
                    elif not self._files.exists(f"{partition_dir}/{name}"):
                        self._files.rename(part_file, f"{partition_dir}/{name}")

    def _drops(self, entity: str) -> dict[date, str]:
        partition_dirs = self._files.partitions(f"{self.path}/{entity}", "arrival_day")
        return {date.fromisoformat(day): path for day, path in partition_dirs.items()}


def _find_unlogged_rows(
    log_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows missing from the log, comparing JSON hashes because Spark cannot compare maps."""

    def hash_row(df: DataFrame) -> Column:
        columns = (f"`{name}`" for name in sorted(df.columns) if name != "file_name")
        return F.sha2(
            F.to_json(F.struct(*columns), _JSON_TIMESTAMP_OPTIONS), 256
        ).alias("_content")

    existing_df = (
        get_latest_records(log_df, [*key, "arrival_day"], ["file_name"])
        if key
        else log_df
    )
    hashes_df = existing_df.select(hash_row(existing_df)).distinct()
    return (
        rows.select("*", hash_row(rows))
        .join(hashes_df, "_content", "left_anti")
        .drop("_content")
    )


def _scan_to_log(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumns(
        {
            "arrival_day": F.col("arrival_day").cast("date"),
            "file_name": _scanned_file_name(),
        }
    )


def _scanned_file_name() -> Column:
    """Decode the percent-encoded file name reported by Spark, preserving literal plus signs."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
