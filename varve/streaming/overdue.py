"""Track orders that are overdue for shipping or delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import (
    MICROS_PER_HOUR,
    business_month,
    micros_between,
    whole_units,
)
from varve.lake import Lake
from varve.shop import OVERDUE_ORDERS
from varve.sources.note import JsonStateFile
from varve.spec import Partitioning
from varve.streaming.job import DEFAULT_INCREMENT_BYTES, CurrentStateTable, StreamJob

# Maximum order age for each status, in hours since the order was placed.
ALLOWED_HOURS = {"pending": 72, "shipped": 336}

_OPEN_PARTITION = "open"


def follow_overdue_orders(
    lake: Lake, increment_bytes: int = DEFAULT_INCREMENT_BYTES
) -> None:
    """Refresh the overdue orders table as of the watermark, the latest ``updated_at`` seen so far.

    The result is built from a dedicated partition of open orders. Closed orders are also kept in
    state, so that a late-arriving older version cannot reopen them.
    """
    job = StreamJob(lake, OVERDUE_ORDERS.name, increment_bytes)
    columns = ["ordered_at", "status", "total_cents"]
    orders = CurrentStateTable(
        job, "orders", columns, Partitioning("closed_in", _closing_month)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        orders.update(batch_df)
        watermark = _advance_watermark(job.progress, batch_df)
        lake.gold(OVERDUE_ORDERS).replace(
            overdue_orders(orders.table.read([_OPEN_PARTITION]), watermark)
        )

    job.run(orders.source, process_batch)


def overdue_orders(orders: DataFrame, as_of: Column) -> DataFrame:
    """Return orders that exceed the age limit for their status, with their age in hours."""
    status = F.col("status")
    max_hours = F.coalesce(
        *(F.when(status == name, hours) for name, hours in ALLOWED_HOURS.items())
    )
    orders_with_age = orders.withColumn("age", micros_between("ordered_at", as_of))
    return orders_with_age.filter(F.col("age") > max_hours * MICROS_PER_HOUR).select(
        "order_id",
        "status",
        "ordered_at",
        "total_cents",
        whole_units(F.col("age"), MICROS_PER_HOUR).alias("age_hours"),
    )


def _advance_watermark(progress: JsonStateFile, batch_df: DataFrame) -> Column:
    """Advance the stored watermark to the batch's latest ``updated_at``. It never decreases."""
    (batch_max_micros,) = batch_df.agg(F.unix_micros(F.max("updated_at"))).first()
    with progress.edited() as state:
        state["clock"] = max(
            {batch_max_micros, state.get("clock")} - {None}, default=None
        )
        return F.timestamp_micros(F.lit(state["clock"]).cast("bigint"))


def _closing_month() -> Column:
    is_open = F.col("status").isin(*ALLOWED_HOURS)
    return F.when(is_open, _OPEN_PARTITION).otherwise(business_month("updated_at"))
