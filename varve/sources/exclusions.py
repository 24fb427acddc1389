"""Persistent exclusions: rejected intakes, withdrawn batches and erased customers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve import frames
from varve.operators.skew import salted_join
from varve.sources.bronze import Intake, is_in_intakes
from varve.sources.filesystem import FileSystem
from varve.sources.journal import Journal
from varve.sources.note import JsonStateFile
from varve.spec import Entity

IS_ERASED = "_is_erased"


class Rejection(NamedTuple):
    """An intake that silver cannot load. Applies while the entity's ``fault`` rule is unchanged."""

    entity: str
    day: str
    intake: int
    fault: str | None
    reason: str


class Exclusions:
    """Stores the exclusions that every subsequent load, rebuild and recovery must apply."""

    def __init__(self, spark: SparkSession, path: str):
        self._note = JsonStateFile(FileSystem(spark, path), f"{path}/exclusions")
        self._erased = Journal(spark, f"{path}/erased", "id bigint")

    def rejections(self) -> list[Rejection]:
        """Return the intakes that are in bronze but were rejected from silver."""
        return [Rejection(**entry) for entry in self._note.read().get("rejected", [])]

    def set_rejections(self, rejections: Collection[Rejection]) -> None:
        """Replace the list of rejections."""
        with self._note.edited() as state:
            if rejections or "rejected" in state:
                state["rejected"] = [rejection._asdict() for rejection in rejections]

    def withdrawals(self) -> dict[str, bool]:
        """Map each withdrawn day to whether its data has been removed from silver and gold."""
        return self._note.read().get("withdrawn", {})

    def withdraw(self, day: date, is_complete: bool) -> None:
        """Mark a day's batches as withdrawn."""
        with self._note.edited() as state:
            state.setdefault("withdrawn", {})[str(day)] = is_complete

    def admitted(self, entity: Entity, bronze_df: DataFrame) -> DataFrame:
        """Return the rows eligible for silver, excluding invalid, withdrawn and rejected ones."""
        valid_df = (
            bronze_df.filter(f"({entity.fault}) IS NULL") if entity.fault else bronze_df
        )
        if withdrawn_days := [*map(date.fromisoformat, self.withdrawals())]:
            valid_df = valid_df.filter(~F.col("ingest_day").isin(withdrawn_days))
        rejected_intakes = [
            Intake(rejection.intake, date.fromisoformat(rejection.day))
            for rejection in self.rejections()
            if (rejection.entity, rejection.fault) == (entity.name, entity.fault)
        ]
        return (
            valid_df.filter(~is_in_intakes(rejected_intakes))
            if rejected_intakes
            else valid_df
        )

    def erase(self, ids_df: DataFrame) -> None:
        """Record the customer IDs in a single-column DataFrame as erased. Nulls are ignored."""
        distinct_ids_df = (
            ids_df.toDF("id").select(F.col("id").cast("bigint")).dropna().distinct()
        )
        self._erased.append(
            distinct_ids_df.join(self._erased.read(), "id", "left_anti")
        )

    def marked(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Add ``IS_ERASED``: true for rows that reference an erased customer, null otherwise."""
        join_key = entity.customer
        erased_df = self._erased.read().select(
            F.col("id").alias(join_key), F.lit(True).alias(IS_ERASED)
        )
        if erased_df.count() <= frames.MAX_BROADCAST_NAMES:
            return df.join(F.broadcast(erased_df), join_key, "left")
        joined_df = salted_join(
            df.filter(F.isnotnull(join_key)), erased_df, join_key, entity.key[0], "left"
        )
        return frames.union_all([joined_df, df.filter(F.isnull(join_key))])

    def anonymised(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Drop rows keyed by an erased customer and null out any other reference to one."""
        if not entity.customer or not self._erased.runs():
            return df
        flagged_df = self.marked(entity, df)
        is_not_erased = F.isnull(IS_ERASED)
        if entity.customer in entity.key:
            return flagged_df.filter(is_not_erased).drop(IS_ERASED)
        redacted_df = flagged_df.withColumn(
            entity.customer, F.when(is_not_erased, F.col(entity.customer))
        )
        return redacted_df.to(df.schema.toNullable())
