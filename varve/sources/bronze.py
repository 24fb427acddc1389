"""Bronze layer: raw ingested rows with lineage columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.frames import to_struct_type, merge_types, create_small_df, union_all
from varve.functions.business_time import month_of
from varve.functions.lineage import BATCH_ID, INGESTED_AT, LINEAGE_COLUMNS, SOURCE_FILE
from varve.sources.filesystem import FileSystem
from varve.sources.note import JsonStateFile
from varve.sources.table import (
    Table,
    TableCorruptedError,
    rebalance_by_partition,
    overwrite_partitions,
)
from varve.spec import SINGLE_PARTITION, Entity, Partitioning

_BY_INGEST_MONTH = Partitioning("ingest_month", lambda: month_of("ingest_day"))


class Intake(NamedTuple):
    """Partition key for rows of a daily batch ingested together. Only an erasure modifies them."""

    intake: int
    ingest_day: date


def is_in_intakes(intakes: Collection[Intake]) -> Column:
    """Return a predicate matching bronze rows that belong to any of the given intakes."""
    days_by_intake = defaultdict(list)
    for intake_number, day in intakes:
        days_by_intake[intake_number].append(day)
    predicates = (
        (F.col("intake") == n) & F.col("ingest_day").isin(days_by_intake[n])
        for n in days_by_intake
    )
    return reduce(or_, predicates, F.lit(False))


class Bronze:
    """One entity's replay log, stored in daily partitions and, after compaction, monthly ones too.

    Daily partitions are ``intake=<n>/ingest_day=<day>``. Files that arrive after their batch was
    ingested get the next intake number, so adding them never rewrites existing bronze data.

    A state file next to the partitions tracks the schema and the intakes in each compacted month,
    so planning a read opens no data files.
    """

    def __init__(self, spark: SparkSession, entity: Entity, lake_path: str):
        self.spark = spark
        self.path = f"{lake_path}/bronze/{entity.name}"
        self._schema = to_struct_type(
            f"""{entity.schema}, {SOURCE_FILE} string, {BATCH_ID} string, {INGESTED_AT} timestamp,
            intake int, ingest_day date"""
        )
        self._files = FileSystem(spark, self.path)
        self._note = JsonStateFile(self._files, f"{self.path}/_contents")
        self._staged_path = f"{lake_path}/bronze_staged/{entity.name}"
        compacted_path = f"{lake_path}/bronze_compacted/{entity.name}"
        self.compacted = Table(
            spark,
            compacted_path,
            self._schema,
            _BY_INGEST_MONTH,
            ["ingest_day"],
            evolves=True,
        )

    def write(self, df: DataFrame) -> int:
        """Write rows partitioned by ``intake`` and ``ingest_day`` and return the row count.

        The write does not shuffle. Writing an intake again overwrites it, so retries are idempotent.

        Raises:
            TypeError: before anything is written, if a column has changed to an incompatible type.
        """
        schema = df.drop(*Intake._fields).schema
        schema = merge_types(self._file_schema() or schema, schema)
        with self._note.edited() as state:
            state["schema"] = schema.jsonValue()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        overwrite_partitions(observed_df, self.path, Intake._fields)
        return observation.get["rows"]

    def rewrite(
        self, intakes: Collection[Intake], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given daily partitions with transformed rows. For erasure only.

        Bronze cannot be rebuilt, so the rows are fully staged first. If the swap is interrupted,
        reads fail until ``finish_rewrite`` has retried it.
        """
        daily_paths = self._daily_folders()
        self._staged().replace(
            transform(self._scan([daily_paths[intake] for intake in intakes]))
        )
        with self._note.edited() as state:
            state["rewriting"] = _serialize_intakes(intakes)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit the staged rows of a pending ``rewrite``, if there is one."""
        intakes = _deserialize_intakes(self._note.read().get("rewriting", []))
        if not intakes:
            return
        staging_table = self._staged()
        staged_df = staging_table.read().drop(SINGLE_PARTITION.column)
        self.write(rebalance_by_partition(staged_df, "ingest_day"))
        written_intakes = {
            Intake(*row)
            for row in staged_df.select(*Intake._fields).distinct().collect()
        }
        for intake_number, day in intakes - written_intakes:
            partition_path = f"{self.path}/intake={intake_number}/ingest_day={day}"
            staged_df.drop(*Intake._fields).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )
        with self._note.edited() as state:
            del state["rewriting"]
        staging_table.replace(staged_df.limit(0))

    def months(self) -> list[str]:
        """Return the ingest months present in the daily or compacted layout."""
        daily_months = {
            _format_month(intake.ingest_day) for intake in self._daily_folders()
        }
        manifest = self._note.read().get("compacted", {})
        return sorted(daily_months.union(manifest, self.compacted.partitions()))

    def read_daily(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the daily partitions for the given ingest days (default: all)."""
        partitions = self._daily_folders().items()
        return self._scan(
            [
                path
                for intake, path in partitions
                if days is None or intake.ingest_day in days
            ]
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read every row of the given ingest months (default: all) exactly once.

        Compacted months are read from their monthly files and other months from their daily files.
        Intakes that arrived after their month was compacted are added from the daily layout.
        """
        return self._combined(*self._layout(months))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read every row of the given ingest days exactly once, from the layout ``read`` uses."""
        daily_paths, compacted_months = self._layout(
            {_format_month(day) for day in days}
        )
        df = self._combined(
            {
                intake: daily_paths[intake]
                for intake in daily_paths
                if intake.ingest_day in days
            },
            compacted_months,
        )
        return (
            df.filter(F.col("ingest_day").isin(list(days))) if compacted_months else df
        )

    def uncompacted_months(self) -> list[str]:
        """Return the ingest months with rows missing from the compacted layout."""
        return sorted(
            {_format_month(intake.ingest_day) for intake in self._layout(None)[0]}
        )

    def month_sizes(self, months: Collection[str]) -> dict[str, int]:
        """Return the number of bytes ``read`` would scan for each of the given months."""
        daily_paths, compacted_months = self._layout(months)
        sizes = Counter(self.compacted.sizes(compacted_months))
        for intake, path in daily_paths.items():
            sizes[_format_month(intake.ingest_day)] += self._files.size(path)
        return sizes

    def note_compacted(self, months: Collection[str]) -> None:
        """Mark the given months' current daily partitions as compacted, so they can be expired."""
        daily_paths = self._daily_folders()
        with self._note.edited() as state:
            for month in months:
                manifest = state.setdefault("compacted", {})
                month_intakes = {
                    intake
                    for intake in daily_paths
                    if _format_month(intake.ingest_day) == month
                }
                manifest[month] = _serialize_intakes(
                    _deserialize_intakes(manifest.get(month, [])) | month_intakes
                )

    def discard_damaged_copies(self) -> None:
        """Truncate corrupted compacted partitions. Each must be recoverable from daily files."""
        if corrupted_months := self.compacted.damaged():
            self._layout(corrupted_months)
            with self._note.edited() as state:
                for month in corrupted_months:
                    state["compacted"].pop(month)
            self.compacted.replace(self.compacted.read([]), corrupted_months)

    def log(self) -> DataFrame:
        """Return all rows as a change log: payload columns, ``arrival_day`` and ``file_name``."""
        arrival_columns = {
            "arrival_day": F.col("ingest_day"),
            "file_name": F.substring_index(SOURCE_FILE, "/", -1),
        }
        return (
            self.read()
            .withColumns(arrival_columns)
            .drop(*LINEAGE_COLUMNS, *Intake._fields)
        )

    def _layout(
        self, months: Collection[str] | None
    ) -> tuple[dict[Intake, str], list[str]]:
        """Return the daily partition paths and compacted months that cover the given months."""
        daily_paths = self._daily_folders()
        manifest = {
            m: _deserialize_intakes(entries)
            for m, entries in self._note.read().get("compacted", {}).items()
        }
        compacted_months = {
            m
            for m in (*manifest, *self.compacted.partitions())
            if months is None or m in months
        }
        if compacted_months:
            corrupted_months = self.compacted.damaged(compacted_months)
            compacted_months -= {
                month
                for month in corrupted_months
                if month in manifest and manifest[month] <= daily_paths.keys()
            }
            self.compacted.verify(compacted_months.intersection(corrupted_months))
        compacted_intakes = set().union(
            *(manifest.get(month, ()) for month in compacted_months)
        )
        requested_intakes = (
            intake
            for intake in daily_paths
            if months is None or _format_month(intake.ingest_day) in months
        )
        return {
            intake: daily_paths[intake]
            for intake in requested_intakes
            if intake not in compacted_intakes
        }, sorted(compacted_months)

    def _combined(
        self, daily_paths: dict[Intake, str], compacted_months: Collection[str]
    ) -> DataFrame:
        if not compacted_months:
            return self._scan(daily_paths.values())
        compacted_df = self.compacted.read(compacted_months).drop(
            _BY_INGEST_MONTH.column
        )
        # A compaction interrupted before updating the state file may already include these intakes.
        if unrecorded_intakes := [
            intake
            for intake in daily_paths
            if _format_month(intake.ingest_day) in compacted_months
        ]:
            compacted_df = compacted_df.filter(~is_in_intakes(unrecorded_intakes))
        return union_all([self._scan(daily_paths.values()), compacted_df])

    def _daily_folders(self) -> dict[Intake, str]:
        return {
            Intake(int(intake_number), date.fromisoformat(day)): path
            for intake_number, intake_path in self._files.partitions(
                self.path, "intake"
            ).items()
            for day, path in self._files.partitions(intake_path, "ingest_day").items()
        }

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if "rewriting" in self._note.read():
            raise TableCorruptedError(
                f"an erasure stopped while rewriting {self.path}; recover the lake"
            )
        schema = self._schema
        if file_schema := self._file_schema():
            schema = file_schema.add("intake", "integer").add("ingest_day", "date")
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _file_schema(self) -> StructType | None:
        if schema_json := self._note.read().get("schema"):
            return StructType.fromJson(schema_json)
        if paths := self._daily_folders().values():
            return self.spark.read.parquet(*paths, mergeSchema=True).schema
        return None

    def _staged(self) -> Table:
        return Table(self.spark, self._staged_path, self._schema, evolves=True)


def _format_month(day: date) -> str:
    return day.isoformat()[:7]


def _serialize_intakes(intakes: Collection[Intake]) -> list:
    return [[intake_number, str(day)] for intake_number, day in sorted(intakes)]


def _deserialize_intakes(entries: list) -> set[Intake]:
    return {
        Intake(intake_number, date.fromisoformat(day)) for intake_number, day in entries
    }
