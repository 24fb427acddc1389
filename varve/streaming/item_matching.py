"""Incrementally join order lines to their orders, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import month_of
from varve.lake import Lake
from varve.operators.key_filter import narrowed_to
from varve.operators.merge import merge
from varve.operators.skew import compute_salt_counts, salted_join
from varve.shop import ITEM_MATCHES, WAITING
from varve.sources.table import Table
from varve.spec import MergeRule, Partitioning
from varve.streaming.job import DEFAULT_INCREMENT_BYTES, StreamJob

_ORDER_LINE_KEY = ("order_item_id", "order_id")
# Negate the dates so that the earliest has the highest version. Nulls rank below any date.
_EARLIEST_ORDER_RULE = MergeRule(
    ("order_id",), ("-unix_date(order_day)",), follow_moves=True
)
_BEST_MATCH_RULE = MergeRule(
    _ORDER_LINE_KEY,
    ("-unix_date(item_day)", *_EARLIEST_ORDER_RULE.version),
    follow_moves=True,
)
_BY_MONTH = Partitioning("month", lambda: month_of("order_day"))


def follow_item_matches(
    lake: Lake, increment_bytes: int = DEFAULT_INCREMENT_BYTES
) -> None:
    """Record the first arrival dates of each line and its order, and the line's wait in days.

    Unmatched lines are stored with a null ``order_day``, so they never expire.
    """
    job = StreamJob(lake, ITEM_MATCHES.name, increment_bytes)
    schema = "order_id bigint, order_day date"
    orders = Table(lake.spark, f"{job.folder}/orders", schema, _BY_MONTH, ["order_id"])
    matches = lake.gold(ITEM_MATCHES)

    def process_batch(batches: Mapping[str, DataFrame]) -> None:
        new_orders = (
            batches["orders"]
            .groupBy("order_id")
            .agg(F.min("arrival_day").alias("order_day"))
        )
        merge(orders, new_orders, _EARLIEST_ORDER_RULE)
        new_lines = (
            batches["lines"]
            .groupBy(*_ORDER_LINE_KEY)
            .agg(F.min("item_day").alias("item_day"))
        )
        referenced_orders = narrowed_to(
            orders.rows(), batches["lines"].select("order_id")
        )
        salt_counts = compute_salt_counts(batches["lines"], "order_id")
        joined_lines = salted_join(
            new_lines,
            referenced_orders,
            "order_id",
            "order_item_id",
            "left",
            salt_counts,
        )
        updates = joined_lines.unionByName(
            _rematch_stored_lines(matches, batches["orders"], new_orders)
        )
        wait_days = F.datediff("order_day", F.least("item_day", "order_day"))
        merge(matches, updates.withColumn("wait_days", wait_days), _BEST_MATCH_RULE)

    streams = {
        "orders": job.source("orders").select("order_id", "arrival_day"),
        "lines": job.source("order_items").select(
            *_ORDER_LINE_KEY, F.col("arrival_day").alias("item_day")
        ),
    }
    job.run_together(streams, process_batch)


def _rematch_stored_lines(
    matches: Table, orders_batch: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return stored lines whose order has just arrived or now has an earlier arrival date.

    Matches dated on or before the batch's earliest arrival date cannot change, so when files arrive
    in order only the unmatched partition and the latest month are read.
    """
    (first_day,) = orders_batch.agg(F.min("arrival_day")).first()
    first_month = f"{first_day or date.max:%Y-%m}"
    recent = matches.rows(
        [
            part
            for part in matches.partitions()
            if part == WAITING or part >= first_month
        ]
    )
    candidates = recent.filter(F.isnull("order_day") | (F.col("order_day") > first_day))
    stored_lines = candidates.select(
        *_ORDER_LINE_KEY, "item_day", F.col("order_day").alias("known_day")
    )
    matched_lines = salted_join(
        stored_lines, new_orders, "order_id", spread_by="order_item_id"
    )
    return matched_lines.filter("known_day IS NULL OR order_day < known_day").drop(
        "known_day"
    )
