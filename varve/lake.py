"""A data lake: one folder containing the landing zone, bronze, silver, gold and their metadata."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from varve.functions.lineage import BATCH_ID, INGESTED_AT
from varve.session import run_concurrently, configure
from varve.shop import ENTITIES, GOLD_TABLES
from varve.sources.bronze import Bronze, Intake
from varve.sources.exclusions import Exclusions
from varve.sources.filesystem import FileSystem
from varve.sources.journal import Journal
from varve.sources.landing import LandingZone
from varve.sources.ledger import FileLedger
from varve.sources.note import JsonStateFile
from varve.sources.table import COMMIT_MANIFEST, Table
from varve.spec import Entity, GoldTable


class MergeRulesChangedError(RuntimeError):
    """Raised when the configured merge rules differ from those used to build silver."""


class Lake:
    """Stateless access to the tables in a lake folder. All progress is persisted to storage.

    Args:
        entities: Defaults to the shop entities, with the rules from the most recent load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, entities: Sequence[Entity] | None = None
    ):
        self.spark = configure(spark)
        self._files = FileSystem(spark, str(folder))
        self.folder = self._files.absolute(str(folder))
        self.entities = {
            entity.name: entity for entity in entities or self._remembered_entities()
        }
        self.landing = LandingZone(spark, f"{self.folder}/landing")
        self.ledger = FileLedger(spark, f"{self.folder}/journal/ledger")
        self.exclusions = Exclusions(spark, f"{self.folder}/journal")

    def exists(self) -> bool:
        """Check whether the lake folder exists."""
        return self._files.exists(self.folder)

    def keep_rules(self, rebuilt: bool = False) -> None:
        """Persist each entity's merge and validation rules for subsequent runs.

        Raises:
            MergeRulesChangedError: If the merge rules changed and silver was not ``rebuilt``.
        """
        with self.note("rules").edited() as stored_rules:
            for name, entity in self.entities.items():
                merge_rules = {
                    "version": list(entity.version),
                    "follow_moves": entity.follow_moves,
                }
                previous_rules = {
                    key: stored_rules.get(name, merge_rules)[key] for key in merge_rules
                }
                if previous_rules != merge_rules and not rebuilt:
                    raise MergeRulesChangedError(
                        f"{name} were merged with {previous_rules}; rebuild to change that"
                    )
                stored_rules[name] = merge_rules | {"fault": entity.fault}

    def bronze(self, name: str) -> Bronze:
        """Return an entity's bronze table, which holds its raw rows and their lineage."""
        return Bronze(self.spark, self.entities[name], self.folder)

    def silver(self, name: str) -> Table:
        """Return an entity's silver table, which holds its current records."""
        entity = self.entities[name]
        schema = f"{entity.schema}, {BATCH_ID} string, {INGESTED_AT} timestamp"
        path = f"{self.folder}/silver/{name}"
        return Table(
            self.spark, path, schema, entity.partitioning, entity.key, evolves=True
        )

    def gold(self, table: GoldTable) -> Table:
        """Return the gold table for a table definition."""
        path = f"{self.folder}/gold/{table.name}"
        return Table(self.spark, path, table.schema, table.partitioning, table.sort_by)

    def gold_tables(self) -> dict[str, Table | None]:
        """Return all stored gold tables by name. Plain Parquet folders map to ``None``."""
        folder = f"{self.folder}/gold"
        specs = {table.name: table for table in GOLD_TABLES}
        names = sorted(
            set(
                map(
                    dirname, self._files.find(folder, f"*/{{[!_.],{COMMIT_MANIFEST}}}*")
                )
            )
        )
        tables = {name: Table.open(self.spark, f"{folder}/{name}") for name in names}
        return tables | {
            name: self.gold(specs[name]) for name in specs if tables.get(name)
        }

    def tables(self) -> dict[str, Table]:
        """Return all written tables, including streaming state, keyed by relative path."""
        patterns = (f"*/*/{COMMIT_MANIFEST}*", f"streams/*/*/{COMMIT_MANIFEST}*")
        paths = {
            dirname(manifest)
            for pattern in patterns
            for manifest in self._files.find(self.folder, pattern)
        }
        tables = {
            path: Table.open(self.spark, f"{self.folder}/{path}")
            for path in sorted(paths)
        }
        return {path: table for path, table in tables.items() if table}

    def note(self, name: str) -> JsonStateFile:
        """Return the state file that tracks a job's progress."""
        return JsonStateFile(self._files, f"{self.folder}/journal/{name}")

    def journal(self, name: str, schema: str) -> Journal:
        """Return the journal that records a job's run history."""
        return Journal(self.spark, f"{self.folder}/journal/{name}", schema)

    def log(self, name: str) -> DataFrame:
        """Return all ingested rows of an entity, including duplicates and superseded versions."""
        return self.bronze(name).log()

    def logs(self) -> dict[str, DataFrame]:
        """Return the log of every entity, keyed by entity name."""
        return run_concurrently(self.spark, self.log, self.entities)

    def history(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        """Return the silver input (payload and lineage) for the given arrival days (default: all).

        Invalid rows and rejected or rolled-back batches are excluded.
        """
        bronze = self.bronze(name)
        df = bronze.read() if days is None else bronze.read_days(days)
        return self.exclusions.admitted(self.entities[name], df).drop(*Intake._fields)

    def current(self, name: str) -> DataFrame:
        """Read an entity's silver table."""
        return self.silver(name).read()

    def _remembered_entities(self) -> list[Entity]:
        stored_rules = self.note("rules").read()
        for rules in stored_rules.values():
            rules["version"] = tuple(rules["version"])
        return [
            replace(entity, **stored_rules.get(entity.name, {})) for entity in ENTITIES
        ]
