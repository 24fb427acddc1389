"""Roll back a bad daily batch from silver and gold, even long after it was merged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.lineage import BATCH_ID, batch_id
from varve.lake import Lake
from varve.operators.key_filter import narrowed_to
from varve.operators.merge import apply_changes, deduplicate_by_rule
from varve.plans.publish import publish_gold
from varve.plans.recovery import restore_silver
from varve.session import run_concurrently
from varve.sources.workspace import materialize


def withdraw_drop(lake: Lake, day: date) -> DataFrame:
    """Roll back one day's batch from silver and gold. Bronze and the ledger retain its files.

    The withdrawal is recorded first, so later loads and rebuilds exclude the batch, and an
    interrupted run is completed by the next one. The operation is idempotent.

    Returns:
        The silver rows that came from the batch: ``entity``, ``partition_name``, ``row_id``, the
        ``action`` (``replaced`` or ``removed``), the ``batch_id`` of the replacement row,
        ``old_cents`` and ``new_cents``.
    """
    day = date.fromisoformat(str(day))
    is_complete = lake.exclusions.withdrawals().get(str(day), False)
    lake.exclusions.withdraw(day, is_complete)
    changes = run_concurrently(
        lake.spark, lambda name: _roll_back_entity(lake, name, day), lake.entities
    )
    if not is_complete:
        publish_gold(lake)
        lake.exclusions.withdraw(day, is_complete=True)
    return union_all(changes.values())


def _roll_back_entity(lake: Lake, name: str, day: date) -> DataFrame:
    restore_silver(lake, name)
    entity = lake.entities[name]
    silver = lake.silver(name)
    key = list(entity.key)
    key_and_partition = [*entity.key, silver.partition_column]
    silver_df = silver.read()
    is_withdrawn = F.col(BATCH_ID) == batch_id(F.lit(day))
    withdrawn_df = silver_df.filter(is_withdrawn).select(
        *key_and_partition, entity.amount_cents().alias("old_cents")
    )
    withdrawn_df = materialize(withdrawn_df)

    rewritten = {}
    if not withdrawn_df.isEmpty():
        # Filter bronze and silver to the affected keys during the scan to avoid shuffling other rows.
        history_df = silver.with_partition(
            narrowed_to(lake.history(name), withdrawn_df.select(key))
        )
        partition_columns = [] if entity.follow_moves else [silver.partition_column]
        latest_df = deduplicate_by_rule(
            history_df, entity.merge_rule, partition_columns
        )
        retained_df = narrowed_to(
            silver_df.filter(~is_withdrawn).select(key_and_partition),
            withdrawn_df.select(key),
        )
        upserts_df = latest_df.join(withdrawn_df, key, "left_semi").join(
            retained_df, key_and_partition, "left_anti"
        )
        rewritten = apply_changes(
            silver, upserts_df, withdrawn_df.select(key_and_partition), key
        )

    current_df = silver.read(rewritten).select(
        *key_and_partition, BATCH_ID, entity.amount_cents().alias("new_cents")
    )
    return withdrawn_df.join(
        narrowed_to(current_df, withdrawn_df.select(key)), key_and_partition, "left"
    ).select(
        F.lit(name).alias("entity"),
        F.col(silver.partition_column).alias("partition_name"),
        F.col(key[0]).alias("row_id"),
        F.when(F.isnull(BATCH_ID), "removed").otherwise("replaced").alias("action"),
        F.col(BATCH_ID).alias("batch_id"),
        "old_cents",
        "new_cents",
    )
