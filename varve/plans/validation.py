"""Keep invalid order rows out of silver by rejecting their batch or quarantining them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import create_small_df
from varve.functions.lineage import to_silver_batch
from varve.lake import Lake
from varve.operators.merge import merge
from varve.session import run_concurrently
from varve.shop import ORDER_VALIDATION_EXPR
from varve.sources.table import Table
from varve.spec import Partitioning

# Required for an order version's key and month partition. A null ``updated_at`` just ranks last.
REQUIRED_COLUMNS = ("order_id", "ordered_at")
_COUNTED_COLUMNS = (*REQUIRED_COLUMNS, "updated_at")

_BY_DROP_DAY = Partitioning("drop_day", lambda: F.col("arrival_day"))
_OUTCOME_SCHEMA = "accepted boolean, silver_rows bigint, rejection string"
_logger = logging.getLogger(__name__)


def merge_valid_batches(lake: Lake, log_df: DataFrame) -> DataFrame:
    """Merge an order log into silver day by day, rejecting batches with nulls in required columns.

    All batches are validated in one pass before anything is written. Returns one row per
    ``arrival_day`` with its ``row_count``, null counts, ``accepted``, the ``silver_rows`` count
    after the batch, and the ``rejection`` message if any.
    """
    silver = lake.silver("orders")
    rule = lake.entities["orders"].merge_rule
    null_counts = (
        F.count_if(F.isnull(name)).alias(f"no_{name}") for name in _COUNTED_COLUMNS
    )
    profile_df = log_df.groupBy("arrival_day").agg(
        F.count("*").alias("row_count"), *null_counts
    )
    outcomes = []
    silver_row_count = silver.read().count()
    for stats in sorted(profile_df.collect()):
        rejection = None
        if null_columns := [name for name in REQUIRED_COLUMNS if stats[f"no_{name}"]]:
            rejection = f"batch b{stats.arrival_day:%Y%m%d} rejected: null {' and '.join(null_columns)}"
            _logger.warning(rejection)
        else:
            batch_df = log_df.filter(F.col("arrival_day") == stats.arrival_day)
            merge(silver, to_silver_batch(batch_df, "orders"), rule)
            silver_row_count = silver.read().count()
        outcomes.append((*stats, rejection is None, silver_row_count, rejection))
    return create_small_df(
        lake.spark, outcomes, f"{profile_df.schema.toDDL()}, {_OUTCOME_SCHEMA}"
    )


def quarantine(lake: Lake, log_df: DataFrame) -> tuple[Table, Table]:
    """Split complete daily order batches into valid rows and quarantined rows with a ``reason``.

    Returns the validated and quarantine tables, in that order. Both have one partition per batch,
    which a rerun overwrites.
    """
    checked_df = log_df.withColumn("reason", F.expr(ORDER_VALIDATION_EXPR))
    output_dfs = {
        "validated": checked_df.filter("reason IS NULL").drop("reason"),
        "quarantine": checked_df.filter("reason IS NOT NULL"),
    }
    partitions = [
        str(day) for (day,) in log_df.select("arrival_day").distinct().collect()
    ]

    def write_table(name: str) -> Table:
        path = f"{lake.folder}/{name}/orders"
        table = Table(
            lake.spark, path, output_dfs[name].schema, _BY_DROP_DAY, evolves=True
        )
        table.replace(output_dfs[name], partitions)
        return table

    tables = run_concurrently(lake.spark, write_table, output_dfs)
    return tables["validated"], tables["quarantine"]
