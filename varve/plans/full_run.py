"""End-to-end pipeline: landing, bronze, silver, gold and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import batched, groupby
from typing import Literal, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from varve.lake import Lake
from varve.plans.bootstrap import (
    DEFAULT_LATE_RATE,
    DEFAULT_SEED,
    build_landing,
    unpack_logs,
)
from varve.plans.load import RunReport, load_days_with_report
from varve.plans.publish import compute_gold_totals, publish_gold
from varve.plans.reconcile import check_gold_against_rebuild, reconcile
from varve.shop import SNAPSHOT_ENTITIES
from varve.sources.feed import Feed
from varve.sources.snapshot import Snapshot

MONTH = "month"
BatchSpan = int | Literal["month"] | None


class FullRunReport(NamedTuple):
    """Metrics and stage timings for a full run, with its single-row reconciliation result."""

    report: RunReport
    reconciliation: DataFrame


def run_full_pipeline(
    spark: SparkSession,
    source_folder: str,
    lake_folder: str,
    late_rate: float = DEFAULT_LATE_RATE,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    span: BatchSpan = None,
    feed_folder: str | None = None,
    check_rebuild: bool = False,
) -> FullRunReport:
    """Build a lake in batches, publishing gold after each, and reconcile it against a snapshot.

    Every stage is idempotent, so an interrupted run can be resumed by rerunning it. The report has
    one part per batch, whose findings include the gold totals after that batch. Publishing gold
    overlaps with the next batch's bronze ingestion, but the silver merge waits for it to finish.

    Args:
        span: Number of arrival days per batch, or ``"month"``. Defaults to a single batch.
        feed_folder: An archived feed to replay. By default the daily file drops are derived from
            the snapshot, using ``late_rate`` and ``seed``.
        check_rebuild: Whether to also compare gold against a full rebuild.

    Raises:
        ReconciliationError: if gold differs from the rebuild, or, if ``strict``, from the snapshot.
        BatchRejectedError: after the last batch, if any file drop was rejected.
    """
    source = Snapshot(spark, source_folder)
    if feed_folder:
        lake = Lake(spark, lake_folder)
        unpack_logs(Feed(spark, feed_folder).logs(), lake.landing)
    else:
        lake = Lake(spark, lake_folder, SNAPSHOT_ENTITIES)
        build_landing(source, lake.landing, seed, late_rate)

    @inheritable_thread_target(spark)
    def publish(batch_report: RunReport) -> None:
        with batch_report.timing("gold"):
            publish_gold(lake)
        batch_report.findings["gold"] = compute_gold_totals(lake)

    report = RunReport()
    batches = _split_into_batches(lake.landing.days(lake.entities), span)
    batch_reports = [RunReport() for _ in batches]
    await_gold = None
    with ThreadPoolExecutor(1) as executor:
        for batch_report, days in zip(batch_reports, batches):
            load_days_with_report(batch_report, lake, days, before_merge=await_gold)
            if batch_report.batches or days is batches[-1]:
                await_gold = executor.submit(publish, batch_report).result
        await_gold()
    for batch_report in batch_reports:
        report.add(batch_report)
    report.raise_if_rejected()
    if check_rebuild:
        with report.timing("rebuild"):
            report.findings["rebuilt"] = check_gold_against_rebuild(lake)
    return FullRunReport(report, reconcile(lake, source.table("orders"), strict))


def _split_into_batches(days: Sequence[date], span: BatchSpan) -> list[Sequence[date]]:
    if span is None or not days:
        return [days]
    if span == MONTH:
        return [
            list(month_days)
            for _, month_days in groupby(days, lambda day: (day.year, day.month))
        ]
    return list(batched(days, span))
