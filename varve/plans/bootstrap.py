"""Populate a landing zone from a source snapshot or an archived feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import business_day
from varve.functions.hashing import deterministic_delay
from varve.operators.milestones import expand_milestones
from varve.operators.skew import salted_join
from varve.session import run_concurrently
from varve.shop import ENTITIES, ORDER_MILESTONES
from varve.sources.landing import LandingZone
from varve.sources.snapshot import Snapshot

DEFAULT_SEED = 42
DEFAULT_LATE_RATE = 0.02


def expand_order_versions(orders_df: DataFrame) -> DataFrame:
    """Expand final order states into one version per status reached, each with ``updated_at``."""
    return expand_milestones(
        orders_df, ORDER_MILESTONES, state="status", time="updated_at"
    )


def route_by_time(df: DataFrame, time_column: str) -> DataFrame:
    """Set ``arrival_day`` to the business day of ``time_column``, dropping null timestamps."""
    return df.filter(F.isnotnull(time_column)).withColumn(
        "arrival_day", business_day(time_column)
    )


def route_order_versions(
    versions_df: DataFrame,
    seed: int = DEFAULT_SEED,
    late_rate: float = DEFAULT_LATE_RATE,
) -> DataFrame:
    """Set ``arrival_day`` to the event day, delaying a deterministic sample by up to 5 days."""
    delay = deterministic_delay(["order_id", "status"], seed, late_rate)
    on_time_df = route_by_time(versions_df, "updated_at")
    return on_time_df.withColumn("arrival_day", F.date_add("arrival_day", delay))


def route_order_items(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add each item's ``ordered_at`` from its order and derive ``arrival_day``. Drop orphans."""
    order_times_df = orders_df.select("order_id", "ordered_at")
    joined_df = salted_join(
        items_df, order_times_df, "order_id", spread_by="order_item_id"
    )
    return route_by_time(
        joined_df.select(*items_df.columns, "ordered_at"), "ordered_at"
    )


def route_on_first_day(df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Set ``arrival_day`` to the earliest one in ``routed_df``. Return no rows if that is empty."""
    first_day = routed_df.agg(F.min("arrival_day")).scalar()
    return df.withColumn("arrival_day", first_day).filter(F.isnotnull("arrival_day"))


def build_landing(
    source: Snapshot,
    landing: LandingZone,
    seed: int = DEFAULT_SEED,
    late_rate: float = DEFAULT_LATE_RATE,
) -> dict[str, int]:
    """Split a snapshot into simulated daily file drops and return landed row counts by entity.

    If the landing zone was built from an older snapshot, only new and changed rows are written.
    """
    tables = run_concurrently(
        source.spark, source.table, [entity.name for entity in ENTITIES]
    )
    customers_df = route_by_time(tables["customers"], "signup_at")
    routed_dfs = {
        "orders": route_order_versions(
            expand_order_versions(tables["orders"]), seed, late_rate
        ),
        "order_items": route_order_items(tables["order_items"], tables["orders"]),
        "customers": customers_df,
        "products": route_on_first_day(tables["products"], customers_df),
    }
    keys = {entity.name: entity.key for entity in ENTITIES} | {
        "orders": ("order_id", "status")
    }
    return run_concurrently(
        source.spark,
        lambda name: landing.deliver(name, routed_dfs[name], keys[name]),
        routed_dfs,
    )


def unpack_logs(logs: Mapping[str, DataFrame], landing: LandingZone) -> None:
    """Restore archived logs to a landing zone in their original file layout, for replay."""
    run_concurrently(landing.spark, lambda name: landing.unpack(name, logs[name]), logs)
