"""Helpers for replaying an archived feed into a new lake in a working directory."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.lineage import SOURCE_FILE, to_silver_batch
from varve.lake import Lake
from varve.operators.merge import merge
from varve.plans.bootstrap import unpack_logs
from varve.plans.ingest import ingest_archive
from varve.plans.load import merge_pending
from varve.plans.superseded import overwrite_silver_table
from varve.session import run_concurrently
from varve.sources.feed import Feed
from varve.sources.workspace import create_work_dir

NUM_BATCHES = 3


def create_empty_lake(feed: Feed) -> Lake:
    """Create an empty lake for the feed's entities."""
    return Lake(
        feed.spark, create_work_dir(feed.spark, "lake"), list(feed.entities.values())
    )


def create_lake_with_landing(feed: Feed) -> Lake:
    """Create a lake with all feed files in its landing zone."""
    lake = create_empty_lake(feed)
    unpack_logs(feed.logs(), lake.landing)
    return lake


def create_lake_with_bronze(feed: Feed) -> Lake:
    """Create a lake with all feed rows ingested into bronze."""
    lake = create_empty_lake(feed)
    ingest_archive(lake, feed.logs())
    return lake


def create_loaded_lake(feed: Feed) -> Lake:
    """Create a lake, ingest the feed into bronze and merge it into silver as in a regular load."""
    lake = create_empty_lake(feed)
    merge_pending(lake, ingest_archive(lake, feed.logs())).raise_if_rejected()
    return lake


def create_lake_with_silver(feed: Feed, through: date | None = None) -> Lake:
    """Create a lake with the current rows in silver, optionally as of the end of ``through``."""
    lake = create_empty_lake(feed)

    def write_silver(name: str) -> None:
        overwrite_silver_table(
            lake,
            name,
            to_silver_batch(feed.current(name, through), name).drop(SOURCE_FILE),
        )

    run_concurrently(feed.spark, write_silver, feed.entities)
    return lake


def arrived(feed: Feed, condition: Column) -> dict[str, DataFrame]:
    """Return each entity's log filtered by a condition on ``arrival_day``."""
    return {name: log.filter(condition) for name, log in feed.logs().items()}


def get_days_per_batch(days: list[date], num_batches: int = NUM_BATCHES) -> int:
    """Return the batch size that splits ``days`` into at most ``num_batches`` batches."""
    return max(1, math.ceil(len(days) / num_batches))


def iter_feed_batches(
    feed: Feed, num_batches: int = NUM_BATCHES
) -> Iterator[dict[str, DataFrame]]:
    """Yield the whole feed in order as batches of consecutive arrival days."""
    days = feed.days()
    for batch_days in batched(days, get_days_per_batch(days, num_batches)):
        yield arrived(feed, F.col("arrival_day").between(batch_days[0], batch_days[-1]))


def merge_logs(lake: Lake, logs: Mapping[str, DataFrame]) -> None:
    """Upsert each entity's log directly into silver."""

    def merge_log(name: str) -> None:
        merge(
            lake.silver(name),
            to_silver_batch(logs[name], name),
            lake.entities[name].merge_rule,
        )

    run_concurrently(lake.spark, merge_log, logs)
