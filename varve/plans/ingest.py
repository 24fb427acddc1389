"""Ingest each landed file into bronze exactly once, with lineage columns and a ledger entry."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from varve.frames import broadcast_if_small, cached, create_small_df, union_all
from varve.functions.lineage import ARRIVAL_COLUMNS, source_file, with_lineage
from varve.lake import Lake
from varve.operators.batching import pack_days
from varve.session import run_concurrently
from varve.sources.checksums import compute_file_checksums
from varve.sources.table import rebalance_by_partition

DEFAULT_BATCH_BYTES = 4 * 2**40
# Spark keeps input paths in memory, so cap the number of files in a multi-day batch.
MAX_BATCH_FILES = 200_000

_LEDGER_ENTRY_SCHEMA = (
    "source_file string, file_md5 string, entity string, arrival_day date, intake int"
)


@dataclass(frozen=True)
class IngestResult:
    """Ledger run IDs, ingested (entity, day) file drops, and file and row counts by entity."""

    runs: tuple[int, ...] = ()
    drops: frozenset[tuple[str, date]] = frozenset()
    files: Counter[str] = field(default_factory=Counter)
    rows: Counter[str] = field(default_factory=Counter)

    def __add__(self, other: IngestResult) -> IngestResult:
        runs = self.runs + other.runs
        drops = self.drops | other.drops
        return IngestResult(
            runs, drops, self.files + other.files, self.rows + other.rows
        )


def ingest(lake: Lake, days: Collection[date] | None = None) -> IngestResult:
    """Ingest the given days' new landed files into bronze and record them in the ledger."""
    return sum(
        (ingest_batch(lake, batch) for batch in plan_batches(lake, days)),
        IngestResult(),
    )


def plan_batches(
    lake: Lake,
    days: Collection[date] | None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    batch_days: int | None = None,
) -> list[set[date]]:
    """Split the given days (all if None) into batches with a bounded volume of new files.

    File sizes are aggregated per day in Spark, so no paths are collected to the driver.
    """
    requested_days = (
        None if days is None else {date.fromisoformat(str(day)) for day in days}
    )
    if requested_days is not None and len(requested_days) == 1:
        return [requested_days]
    weight = F.greatest("file_bytes", F.lit(batch_bytes // MAX_BATCH_FILES))
    batches_df = pack_days(
        _find_new_files(lake, requested_days),
        "arrival_day",
        weight,
        batch_bytes,
        batch_days,
    )
    spans = (
        {
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        }
        for first_day, last_day in sorted(
            batches_df.select("first_day", "last_day").collect()
        )
    )
    return [span if requested_days is None else span & requested_days for span in spans]


def ingest_batch(lake: Lake, days: Collection[date]) -> IngestResult:
    """Write a batch's new files to bronze, then record them in the ledger."""
    files = _find_new_files(lake, days).collect()
    if not files:
        return IngestResult()
    ingested_at = datetime.now(timezone.utc)
    files_by_entity = defaultdict(list)
    for file in files:
        files_by_entity[file.entity].append(file)

    def ingest_entity(name: str) -> int:
        log_df = lake.landing.read(
            name, [file.source_file for file in files_by_entity[name]]
        )
        df = with_lineage(log_df, name, ingested_at).withColumn(
            "intake", _get_intake_number(files_by_entity[name])
        )
        return _write_to_bronze(lake, name, df)

    file_sizes = {
        f"{lake.landing.path}/{file.source_file}": file.file_bytes for file in files
    }
    collect_checksums = compute_file_checksums(lake.spark, file_sizes).collect
    tasks = [
        collect_checksums,
        *(partial(ingest_entity, name) for name in files_by_entity),
    ]
    checksums, *row_counts = run_concurrently(
        lake.spark, lambda task: task(), tasks
    ).values()

    md5_by_file = {
        "/".join(path.split("/")[-3:]): checksum for path, checksum in checksums
    }
    entries = [
        (
            file.source_file,
            md5_by_file[file.source_file],
            file.entity,
            file.arrival_day,
            file.intake,
        )
        for file in files
    ]
    run_id = lake.ledger.enter(
        create_small_df(lake.spark, entries, _LEDGER_ENTRY_SCHEMA), days
    )
    drops = frozenset((file.entity, file.arrival_day) for file in files)
    file_counts = Counter(file.entity for file in files)
    return IngestResult(
        (run_id,), drops, file_counts, Counter(dict(zip(files_by_entity, row_counts)))
    )


def ingest_archive(lake: Lake, logs: Mapping[str, DataFrame]) -> IngestResult:
    """Like ``ingest``, but from archived logs. Checksums are null as the source files are gone."""
    arrival_dfs = (
        log_df.select(F.lit(name).alias("entity"), *ARRIVAL_COLUMNS)
        for name, log_df in logs.items()
    )
    archived_files_df = (
        union_all(arrival_dfs)
        .distinct()
        .withColumn("source_file", source_file(F.col("entity")))
    )
    ingested_at = datetime.now(timezone.utc)
    file_counts = Counter()

    def ingest_entity(name: str) -> int:
        intakes_df = new_files_df.filter(F.col("entity") == name).select(
            *ARRIVAL_COLUMNS, "intake"
        )
        lineage_df = broadcast_if_small(
            with_lineage(intakes_df, name, ingested_at), file_counts[name]
        )
        log_df = rebalance_by_partition(logs[name], "arrival_day")
        return _write_to_bronze(
            lake, name, log_df.join(lineage_df, list(ARRIVAL_COLUMNS))
        )

    with cached(lake.ledger.unseen(archived_files_df)) as new_files_df:
        drops = new_files_df.groupBy("entity", "arrival_day").count().collect()
        if not drops:
            return IngestResult()
        for name, _, count in drops:
            file_counts[name] += count
        row_counts = Counter(run_concurrently(lake.spark, ingest_entity, file_counts))
        entries_df = new_files_df.withColumn("file_md5", F.lit(None).cast("string"))
        run_id = lake.ledger.enter(entries_df, [drop.arrival_day for drop in drops])
    return IngestResult(
        (run_id,), frozenset(drop[:2] for drop in drops), file_counts, row_counts
    )


def _find_new_files(lake: Lake, days: Collection[date] | None) -> DataFrame:
    return lake.ledger.unseen(lake.landing.listing(lake.entities, days), days)


def _get_intake_number(files: Collection[Row]) -> Column:
    """Return the intake number for each row's arrival day: 0 unless the day was ingested before."""
    nonzero_intakes = {file.arrival_day: file.intake for file in files if file.intake}
    if not nonzero_intakes:
        return F.lit(0)
    intake_by_day = F.map_from_arrays(
        F.lit(list(nonzero_intakes)), F.lit(list(nonzero_intakes.values()))
    )
    return F.zeroifnull(intake_by_day[F.col("arrival_day")])


def _write_to_bronze(lake: Lake, name: str, log_df: DataFrame) -> int:
    df = log_df.withColumnRenamed("arrival_day", "ingest_day").drop("file_name")
    return lake.bronze(name).write(lake.exclusions.anonymised(lake.entities[name], df))
