"""SQL access to the lake through views named ``silver.<entity>`` and ``gold.<table>``."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from varve.lake import Lake
from varve.plans.superseded import get_superseded_rows
from varve.session import run_concurrently
from varve.shop import GOLD_TABLES
from varve.sources.table import Table
from varve.sources.workspace import create_work_dir
from varve.spec import SINGLE_PARTITION, GoldTable

# Table property that identifies the lake that owns a view.
_OWNER_PROPERTY = "varve.lake"
_CATALOG_LOCK = threading.Lock()


class ViewNameConflictError(RuntimeError):
    """Raised when a view name is already used by an object that this lake does not own."""


def run_sql(
    lake: Lake, statement: str, silver: str = "silver", gold: str = "gold"
) -> DataFrame:
    """Run a Spark SQL statement against the views described in ``register_views``.

    Unregistered views exist only while Spark resolves the statement, so that one session can query
    any number of lakes.
    """
    views = _build_view_definitions(lake, silver, gold)
    return _resolve_statement(lake, statement, views, afterwards=views)


def register_views(lake: Lake, silver: str = "silver", gold: str = "gold") -> None:
    """Create or replace a view for each silver table and existing gold table. Bronze is excluded.

    A view lists its table's files on every query, so it reflects later merges, and filters on
    ``order_month`` prune partitions. Register the views again to expose a new column or table.

    Args:
        silver, gold: Database names. Lakes that share a metastore each need their own.

    Raises:
        ViewNameConflictError: if a view would replace an object that this lake does not own.
    """
    definitions = _build_view_definitions(lake, silver, gold)
    with _CATALOG_LOCK:
        _check_owned_views(lake, definitions)
        _create_views(lake, definitions)


def publish_statement(
    lake: Lake, name: str, statement: str, silver: str = "silver", gold: str = "gold"
) -> int:
    """Create or replace a gold table from a statement's result and return its row count.

    The statement reads deduplicated orders and items, even if silver stores one in two monthly
    partitions. If it fails, the existing table is left unchanged.
    """
    if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
        raise ValueError(
            f"a table's name consists of letters, digits and underscores: {name!r}"
        )
    if name.lower() in (table.name for table in GOLD_TABLES):
        raise ValueError(f"{name} is kept by one of the lake's own jobs")
    views = _build_view_definitions(lake, silver, gold)
    deduplicated_views = {
        _format_view_name(silver, entity): _build_anti_join_sql(
            views[_format_view_name(silver, entity)], get_superseded_rows(lake, entity)
        )
        for entity in lake.entities
    }
    result_df = _resolve_statement(
        lake, statement, views | deduplicated_views, afterwards=views
    )
    table = lake.gold(GoldTable(name.lower(), result_df.schema.toNullable().toDDL()))
    table.replace(result_df)
    return table.read().count()


def _resolve_statement(
    lake: Lake, statement: str, views: Mapping[str, str], afterwards: Mapping[str, str]
) -> DataFrame:
    """Resolve a statement, then drop unregistered views and reset the rest to ``afterwards``."""
    with _CATALOG_LOCK:
        registered_views = _check_owned_views(lake, views)
        try:
            _create_views(lake, views)
            return lake.spark.sql(statement)
        finally:
            for view in views.keys() - registered_views:
                lake.spark.sql(f"DROP VIEW IF EXISTS {view}")
            changed_views = (
                view for view in registered_views if afterwards[view] != views[view]
            )
            _create_views(lake, {view: afterwards[view] for view in changed_views})


def _check_owned_views(lake: Lake, views: Iterable[str]) -> list[str]:
    """Return the views that already exist, raising if any is not owned by this lake."""
    existing_views = [view for view in views if lake.spark.catalog.tableExists(view)]
    for view in existing_views:
        owner = dict(lake.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(
            _OWNER_PROPERTY
        )
        if owner != lake.folder:
            raise ViewNameConflictError(
                f"{view} belongs to {owner or 'no lake'}; choose other database names"
            )
    return existing_views


def _create_views(lake: Lake, definitions: Mapping[str, str]) -> None:
    spark = lake.spark
    for database in {view.partition(".")[0] for view in definitions}:
        if not spark.catalog.databaseExists(database):
            # Views store no files. Use an empty location so DROP DATABASE cannot delete table data.
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {_quote_literal(create_work_dir(spark, 'views'))}"
            )
    properties_clause = f"TBLPROPERTIES ({_quote_literal(_OWNER_PROPERTY)} = {_quote_literal(lake.folder)})"
    for view, query in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} {properties_clause} AS {query}")


def _build_view_definitions(lake: Lake, silver: str, gold: str) -> dict[str, str]:
    """Return the SELECT statement for each view, keyed by quoted view name."""
    queries = run_concurrently(
        lake.spark, lambda name: _build_select_sql(lake.silver(name)), lake.entities
    )
    views = {_format_view_name(silver, name): query for name, query in queries.items()}
    for name, table in lake.gold_tables().items():
        parquet_source = _files(f"{lake.folder}/gold/{name}")
        views[_format_view_name(gold, name)] = (
            _build_select_sql(table) if table else f"SELECT * FROM {parquet_source}"
        )
    return views


def _build_anti_join_sql(query: str, exclusion_table: Table) -> str:
    if not exclusion_table.partitions():
        return query
    join_condition = " AND ".join(
        f"a.{name} = b.{name}"
        for name in map(_quote_identifier, exclusion_table.schema.names)
    )
    return f"SELECT * FROM ({query}) a LEFT ANTI JOIN ({_build_select_sql(exclusion_table)}) b ON {join_condition}"


def _build_select_sql(table: Table) -> str:
    stored_df = (
        table.read().drop(SINGLE_PARTITION.column) if table.evolves else table.rows()
    )
    if not table.partitions():
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in stored_df.dtypes
        )
        return f"SELECT {null_columns} WHERE false"
    if not table.evolves:
        return f"SELECT {', '.join(map(_quote_identifier, stored_df.columns))} FROM {_files(table.path)}"
    columns = (
        f"* EXCEPT ({SINGLE_PARTITION.column})"
        if table.partitioning is SINGLE_PARTITION
        else "*"
    )
    # mergeSchema opens every file on every query, so enable it only for tables with schema drift.
    has_schema_drift = (
        table.spark.read.parquet(table.path).drop(SINGLE_PARTITION.column).dtypes
        != stored_df.dtypes
    )
    return f"SELECT {columns} FROM {_files(table.path)} WITH (mergeSchema = {has_schema_drift})"


def _format_view_name(database: str, table: str) -> str:
    """Return a sanitized, quoted view name, as catalogs allow fewer characters than directories."""
    return f"{_quote_identifier(database)}.{_quote_identifier(re.sub('[^A-Za-z0-9]', '_', table))}"


def _files(path: str) -> str:
    return f"parquet.{_quote_identifier(path)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
