"""Incremental bronze, silver and gold tables on plain Parquet, built with PySpark."""

from varve.lake import Lake
from varve.session import start_session
from varve.sources.feed import Feed
from varve.sources.snapshot import Snapshot
from varve.sources.table import Table
from varve.spec import Entity, MergeRule, Partitioning

__all__ = [
    "Entity",
    "Feed",
    "Lake",
    "MergeRule",
    "Partitioning",
    "Snapshot",
    "Table",
    "start_session",
]
