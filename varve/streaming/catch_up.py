"""Streaming version of the bronze and silver load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varve.frames import union_all
from varve.lake import Lake
from varve.plans.load import RunReport, load_days_with_report
from varve.streaming.job import DEFAULT_INCREMENT_BYTES, StreamJob


def catch_up(lake: Lake, increment_bytes: int = DEFAULT_INCREMENT_BYTES) -> RunReport:
    """Ingest all newly landed files into bronze and silver.

    A stream can read only its declared schema, so it is used just to discover landing partitions
    with new files. These are ingested as in the batch load, with all their columns and through the
    same ledger. This makes micro-batch replays idempotent and lets batch and streaming loads
    alternate on the same lake.

    Raises:
        BatchRejected: After the last micro-batch, if any daily batch was rejected.
    """
    job = StreamJob(lake, "catch_up", increment_bytes)
    report = RunReport()

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_days_with_report(
            report, lake, [day for (day,) in batch_df.distinct().collect()]
        )

    job.run(
        union_all(job.source(name).select("arrival_day") for name in lake.entities),
        load_batch,
    )
    report.raise_if_rejected()
    return report
