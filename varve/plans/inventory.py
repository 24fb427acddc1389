"""Lake inventory statistics, computed from the stored rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.functions.lineage import BATCH_ID, SOURCE_FILE
from varve.lake import Lake
from varve.session import run_concurrently
from varve.spec import Entity


def landed_drops(lake: Lake) -> DataFrame:
    """Count landed rows by entity and arrival day."""
    landed_df = _union_entities(
        lake, lambda entity: lake.landing.log(entity).select("arrival_day")
    )
    return landed_df.groupBy("entity", "arrival_day").agg(
        F.count("*").alias("row_count")
    )


def bronze_files(lake: Lake) -> DataFrame:
    """Count the bronze rows and distinct IDs for each source file."""

    def read_lineage(entity: Entity) -> DataFrame:
        df = lake.bronze(entity.name).read()
        return df.select(
            SOURCE_FILE, "ingest_day", BATCH_ID, F.col(entity.key[0]).alias("id")
        )

    by_file = _union_entities(lake, read_lineage).groupBy(
        F.col(SOURCE_FILE).alias("source_file"),
        "entity",
        "ingest_day",
        F.col(BATCH_ID).alias("batch_id"),
    )
    return by_file.agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )


def silver_rows(lake: Lake) -> DataFrame:
    """Return the partition, ID, batch ID and amount of every silver row across all entities."""
    return _union_entities(
        lake,
        lambda entity: lake.current(entity.name).select(
            F.col(entity.partitioning.column).alias("partition_name"),
            F.col(entity.key[0]).alias("row_id"),
            F.col(BATCH_ID).alias("batch_id"),
            entity.amount_cents().alias("amount_cents"),
        ),
    )


def silver_partitions(lake: Lake) -> DataFrame:
    """Return the row count, amount, batch count and latest batch ID of each silver partition."""
    by_partition = silver_rows(lake).groupBy("entity", "partition_name")
    return by_partition.agg(
        F.count("*").alias("silver_rows"),
        F.sum("amount_cents").alias("amount_cents"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
    )


def partition_flow(lake: Lake) -> DataFrame:
    """Return bronze day and row counts alongside silver totals for each silver partition."""

    def read_target_partitions(entity: Entity) -> DataFrame:
        partition = entity.partitioning.value().alias("partition_name")
        return lake.bronze(entity.name).read().select(partition, "ingest_day")

    combined_df = union_all(
        [_union_entities(lake, read_target_partitions), silver_rows(lake)]
    )
    return combined_df.groupBy("entity", "partition_name").agg(
        F.count_distinct("ingest_day").alias("days"),
        F.count("ingest_day").alias("bronze_rows"),
        F.count("row_id").alias("silver_rows"),
        F.sum("amount_cents").alias("amount_cents"),
    )


def entity_totals(lake: Lake) -> DataFrame:
    """Return the ledger file count and the bronze and silver totals for each non-empty entity."""
    measures = ("bronze_rows", "silver_rows", "amount_cents")
    ledger_df = (
        lake.ledger.read().filter("NOT inherited").select("entity", "source_file")
    )
    by_entity = union_all([partition_flow(lake), ledger_df]).groupBy("entity")
    return by_entity.agg(
        F.count("source_file").alias("files_recorded"),
        *(F.sum(name).alias(name) for name in measures),
    ).filter("bronze_rows IS NOT NULL")


def _union_entities(
    lake: Lake, read_entity: Callable[[Entity], DataFrame]
) -> DataFrame:
    entity_dfs = run_concurrently(lake.spark, read_entity, lake.entities.values())
    return union_all(
        df.select(F.lit(entity.name).alias("entity"), "*")
        for entity, df in entity_dfs.items()
    )
