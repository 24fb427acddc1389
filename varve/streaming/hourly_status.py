"""Hourly counts of deduplicated order status changes, by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import cached
from varve.functions.business_time import time_bucket
from varve.lake import Lake
from varve.operators.merge import merge
from varve.session import settings_applied
from varve.shop import HOURLY_STATUS
from varve.sources.table import Table
from varve.spec import MergeRule
from varve.streaming.job import DEFAULT_INCREMENT_BYTES, StreamJob

LANDED_BYTES_PER_STATE_PARTITION = 2**30

_GROUP_KEYS = ["hour_start", "status"]
# Deduplication state is never evicted, so it must be stored on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs an extra lookup per event.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def follow_hourly_status(
    lake: Lake,
    increment_bytes: int = DEFAULT_INCREMENT_BYTES,
    state_partitions: int | None = None,
) -> None:
    """Add newly landed events to the hourly counts, deduplicated by order, timestamp and status.

    Args:
        state_partitions: The number of state store partitions, fixed by the first run. The default
            is based on cluster parallelism and the data volume landed at that time; set it higher
            if the feed will grow far beyond that.
    """
    spark = lake.spark
    job = StreamJob(lake, HOURLY_STATUS.name, increment_bytes)
    gold = lake.gold(HOURLY_STATUS)
    schema = f"{HOURLY_STATUS.schema}, increment bigint"
    target = Table(spark, gold.path, schema, gold.partitioning, gold.sort_by)
    state_partitions = state_partitions or max(
        spark.sparkContext.defaultParallelism,
        lake.landing.size("orders") // LANDED_BYTES_PER_STATE_PARTITION,
    )
    settings = _STATE_STORE_CONFIG | {"spark.sql.shuffle.partitions": state_partitions}
    with settings_applied(spark, settings):
        events_df = deduplicate_events(job.source("orders"))
        job.run(
            events_df,
            lambda df, batch_id: update_event_counts(target, df, batch_id),
            mode="update",
        )


def deduplicate_events(versions_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of order versions, emitting each event in its first micro-batch only.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task. An aggregation combines
    them map-side and, in update mode, emits every event in the micro-batch. Each micro-batch has a
    unique processing timestamp, so an event is new if its min and max ``read_at`` are equal.
    """
    timestamped_df = versions_df.withColumn("read_at", F.current_timestamp())
    is_new = F.min("read_at") == F.max("read_at")
    events_df = timestamped_df.groupBy("order_id", "updated_at", "status").agg(
        is_new.alias("is_new")
    )
    return events_df.filter("is_new").drop("is_new")


def update_event_counts(target: Table, events_df: DataFrame, batch_id: int) -> None:
    """Upsert hourly counts idempotently, skipping rows that already include this micro-batch."""
    hour_start = F.timestamp_seconds(time_bucket("updated_at", 3600) * 3600).alias(
        "hour_start"
    )
    batch_counts_df = events_df.groupBy(hour_start, "status").agg(
        F.count("*").alias("added")
    )
    pending_df = batch_counts_df.join(target.rows(), _GROUP_KEYS, "left").filter(
        F.isnull("increment") | (F.col("increment") < batch_id)
    )
    updates_df = pending_df.select(
        *_GROUP_KEYS,
        (F.zeroifnull("event_count") + F.col("added")).alias("event_count"),
        F.lit(batch_id).cast("bigint").alias("increment"),
    )
    with cached(updates_df):
        merge(target, updates_df, MergeRule(tuple(_GROUP_KEYS), ("increment",)))
