"""Incremental, exactly-once load from landing to bronze and from bronze to silver.

Each batch has four steps, and a run can be safely interrupted after any of them:

1. Write files not yet in the ledger to bronze. A retry overwrites the same directories.
2. Record the files in the ledger under a new run ID. They now count as ingested.
3. Upsert the file drops of all unmerged ledger runs into silver. This step is idempotent.
4. Checkpoint the last of those runs as merged.
"""

from __future__ import annotations

import logging
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.lake import Lake
from varve.operators.merge import BatchRejectedError, merge, rejection_reason
from varve.plans.ingest import (
    DEFAULT_BATCH_BYTES,
    IngestResult,
    ingest_batch,
    plan_batches,
)
from varve.plans.recovery import restore_silver
from varve.plans.superseded import merging_days
from varve.session import run_concurrently
from varve.sources.exclusions import Rejection

_logger = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Metrics for a load run. ``parts`` holds a nested report for each batch.

    Attributes:
        rows_merged: Input row counts for each rewritten partition, keyed by entity and partition.
        rejections: Rejection reasons for file drops that were left unmerged in bronze.
        findings: Results of post-load steps, such as the gold totals.
    """

    days: set[date] = field(default_factory=set)
    batches: int = 0
    files: int = 0
    bronze_rows: int = 0
    partitions_written: int = 0
    rows_merged: Counter[tuple[str, str]] = field(default_factory=Counter)
    rejections: list[str] = field(default_factory=list)
    seconds: Counter[str] = field(
        default_factory=lambda: Counter(bronze=0.0, silver=0.0)
    )
    findings: dict = field(default_factory=dict)
    parts: list[RunReport] = field(default_factory=list)

    @contextmanager
    def timing(self, stage: str) -> Iterator[None]:
        """Time the enclosed block and add its duration to the stage's total."""
        start_time = time.perf_counter()
        yield
        self.seconds[stage] += time.perf_counter() - start_time

    def add(self, batch_report: RunReport) -> None:
        """Add a batch's metrics to the totals. No-op batches are not appended to ``parts``."""
        self.days |= batch_report.days
        self.batches += batch_report.batches
        self.files += batch_report.files
        self.bronze_rows += batch_report.bronze_rows
        self.partitions_written += batch_report.partitions_written
        self.rows_merged.update(batch_report.rows_merged)
        self.rejections += batch_report.rejections
        self.seconds.update(batch_report.seconds)
        if batch_report.batches:
            self.parts.append(batch_report)

    def raise_if_rejected(self) -> None:
        """Raise ``BatchRejectedError`` if the completed run rejected any file drops."""
        if self.rejections:
            raise BatchRejectedError(
                "\n".join([*self.rejections, "All other drops were merged."])
            )

    def summary(self) -> dict:
        """Return the summary metrics, suitable for logging as JSON."""
        return {
            "days": len(self.days),
            "batches": self.batches,
            "files": self.files,
            "bronze_rows": self.bronze_rows,
            "partitions_written": self.partitions_written,
            "seconds": {
                stage: round(elapsed, 2) for stage, elapsed in self.seconds.items()
            },
            **self.findings,
        }

    def details(self) -> dict:
        """Return the run summary with a per-batch breakdown."""
        batch_summaries = [
            {"from": min(part.days, default=None), **part.summary()}
            for part in self.parts
        ]
        return {**self.summary(), "per_batch": batch_summaries}


def load_day(lake: Lake, day: date) -> RunReport:
    """Run the daily job: load one day's files into bronze and silver. Rerunning it is a no-op."""
    return load_days(lake, [day])


def load_days(
    lake: Lake,
    days: Collection[date] | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    batch_days: int | None = None,
) -> RunReport:
    """Load the given days (by default all landed days) into bronze and silver, in order.

    Days are grouped into batches of at most ``batch_bytes`` of new files and ``batch_days`` days,
    so a monthly partition is rewritten once per batch rather than once per day. Any work left by
    an interrupted run is also completed.

    Raises:
        BatchRejectedError: after the last batch, if a file drop had a row with no key or partition
            value. That drop stays in bronze and does not block others in this run or later ones.
    """
    report = RunReport()
    load_days_with_report(report, lake, days, batch_bytes, batch_days)
    report.raise_if_rejected()
    return report


def load_days_with_report(
    report: RunReport,
    lake: Lake,
    days: Collection[date] | None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    batch_days: int | None = None,
    before_merge: Callable[[], object] | None = None,
) -> None:
    """Like ``load_days``, but update an existing report, recording rejections without raising.

    Args:
        before_merge: Called before silver is modified, to wait for any active readers.
    """
    with report.timing("bronze"):
        batches = plan_batches(lake, days, batch_bytes, batch_days)
    # Run one batch even if there are no new files, so that an interrupted run is completed.
    for batch in batches or [set()]:
        start_time = time.perf_counter()
        ingest_result = ingest_batch(lake, batch)
        bronze_seconds = time.perf_counter() - start_time
        if before_merge:
            before_merge()
        batch_report = merge_pending(lake, ingest_result)
        batch_report.days = {day for _, day in ingest_result.drops}
        batch_report.files, batch_report.bronze_rows = (
            ingest_result.files.total(),
            ingest_result.rows.total(),
        )
        batch_report.seconds["bronze"] = bronze_seconds
        report.add(batch_report)
        _logger.info("loaded a batch into %s: %s", lake.folder, batch_report.summary())


def merge_pending(
    lake: Lake, ingest_result: IngestResult = IngestResult()
) -> RunReport:
    """Upsert ingested but unmerged data into silver, restoring damaged partitions first.

    A file drop is always merged in full, including its previously ingested files. A day's last
    file therefore takes precedence regardless of arrival order, even though silver stores no file
    names. A rejected drop is retried once its entity's validation rule changes.

    Args:
        ingest_result: The latest ingestion. If nothing else is pending, the ledger is not read.
    """
    report = RunReport()
    with report.timing("silver"):
        last_merged_run = lake.note("merged").read().get("run", 0)
        last_ingested_run = lake.ledger.last_run()
        is_resuming = ingest_result.runs != tuple(
            range(last_merged_run + 1, last_ingested_run + 1)
        )
        pending_drops = (
            lake.ledger.drops(last_merged_run)
            if is_resuming
            else set(ingest_result.drops)
        )
        rejections = lake.exclusions.rejections()
        stale_rejections = [
            r for r in rejections if r.fault != lake.entities.get(r.entity, r).fault
        ]
        days_by_entity = defaultdict(set)
        for name, day in pending_drops | {
            (r.entity, date.fromisoformat(r.day)) for r in stale_rejections
        }:
            days_by_entity[name].add(day)
        if days_by_entity:
            lake.keep_rules()
            _merge_drops(lake, days_by_entity, report)
        if stale_rejections:
            active_rejections = [
                r for r in lake.exclusions.rejections() if r not in stale_rejections
            ]
            lake.exclusions.set_rejections(active_rejections)
        if last_ingested_run != last_merged_run:
            _note_merged(lake, last_ingested_run)
    return report


def _merge_drops(lake: Lake, days: Mapping[str, set[date]], report: RunReport) -> None:
    affected_partitions, rejections = _validate_intakes(lake, days)
    for rejection in rejections:
        _logger.warning(rejection.reason)
        report.rejections.append(rejection.reason)
    if rejections:
        lake.exclusions.set_rejections(lake.exclusions.rejections() + rejections)

    def merge_entity(name: str) -> dict[str, int]:
        restore_silver(lake, name)
        batch_df = lake.history(name, days[name])
        merge_rule = lake.entities[name].merge_rule
        with merging_days(lake, name, days[name]):
            return merge(
                lake.silver(name), batch_df, merge_rule, affected_partitions[name]
            )

    report.batches = 1
    for name, partitions in run_concurrently(
        lake.spark, merge_entity, sorted(affected_partitions)
    ).items():
        report.partitions_written += len(partitions)
        report.rows_merged.update(
            {(name, partition): n for partition, n in partitions.items()}
        )


def _validate_intakes(
    lake: Lake, days: Mapping[str, set[date]]
) -> tuple[dict, list[Rejection]]:
    """Return row counts by entity and partition for valid intakes, and rejections for the rest.

    All entities are validated in a single scan that reads only the required columns.
    """

    def validate_rows(name: str) -> DataFrame:
        entity = lake.entities[name]
        silver = lake.silver(name)
        df = lake.exclusions.admitted(entity, lake.bronze(name).read_days(days[name]))
        return silver.with_partition(df).select(
            F.struct(F.lit(name).alias("entity"), "ingest_day", "intake").alias(
                "origin"
            ),
            F.col(silver.partition_column).alias("partition"),
            rejection_reason(silver, entity.key).alias("missing"),
        )

    validation_df = union_all(
        run_concurrently(lake.spark, validate_rows, days).values()
    )
    profile = validation_df.groupBy(*validation_df.columns).count().collect()
    affected_partitions = defaultdict(Counter)
    error_counts = defaultdict(Counter)
    for origin, _, missing_field, count in profile:
        if missing_field:
            error_counts[origin][missing_field] += count
    for origin, partition, _, count in profile:
        if origin not in error_counts:
            affected_partitions[origin.entity][partition] += count

    rejections = []
    for (name, day, intake), counts in sorted(error_counts.items()):
        error_summary = ", ".join(
            f"{count} rows have no {field_name}"
            for field_name, count in sorted(counts.items())
        )
        reason = f"batch b{day:%Y%m%d} of {name} rejected: {error_summary}"
        rejections.append(
            Rejection(name, str(day), intake, lake.entities[name].fault, reason)
        )
    return affected_partitions, rejections


def _note_merged(lake: Lake, run: int) -> None:
    lake.note("merged").write({"run": run})
