"""Builders for test rows and landing files. All values are synthetic."""

from __future__ import annotations

import shutil
from collections.abc import Iterable
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from varve import Lake

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
ARRIVAL_COLUMNS = {"arrival_day": pa.date32(), "file_name": pa.string()}
COLUMNS = {
    "orders": {
        "order_id": pa.int64(),
        "customer_id": pa.int64(),
        "ordered_at": UTC_TIMESTAMP,
        "status": pa.string(),
        "channel": pa.string(),
        "subtotal_cents": pa.int64(),
        "discount_cents": pa.int64(),
        "shipping_cents": pa.int64(),
        "total_cents": pa.int64(),
        "delivered_at": UTC_TIMESTAMP,
        "updated_at": UTC_TIMESTAMP,
    },
    "order_items": {
        "order_item_id": pa.int64(),
        "order_id": pa.int64(),
        "product_id": pa.int64(),
        "quantity": pa.int64(),
        "line_total_cents": pa.int64(),
        "ordered_at": UTC_TIMESTAMP,
    },
    "customers": {
        "customer_id": pa.int64(),
        "signup_at": UTC_TIMESTAMP,
        "full_name": pa.string(),
        "email": pa.string(),
        "address": pa.struct({"city": pa.string(), "postal_code": pa.string()}),
    },
    "products": {
        "product_id": pa.int64(),
        "category": pa.string(),
        "title": pa.string(),
        "list_price": pa.decimal128(10, 2),
        "keywords": pa.list_(pa.string()),
        "blurb": pa.string(),
    },
}


def at(iso_string: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return iso_string and datetime.fromisoformat(iso_string).replace(
        tzinfo=timezone.utc
    )


def order(
    order_id, status="pending", placed="2025-01-10T12", updated=None, cents=100, **more
):
    return {
        "order_id": order_id,
        "customer_id": 1,
        "ordered_at": at(placed),
        "status": status,
        "channel": "web",
        "subtotal_cents": cents,
        "shipping_cents": 0,
        "total_cents": cents,
        "updated_at": at(updated or placed),
    } | more


def item(item_id, order_id, product_id=1, placed="2025-01-10T12", cents=100):
    return {
        "order_item_id": item_id,
        "order_id": order_id,
        "product_id": product_id,
        "quantity": 1,
        "line_total_cents": cents,
        "ordered_at": at(placed),
    }


def customer(customer_id, signup="2025-01-01T12", **more):
    return {"customer_id": customer_id, "signup_at": at(signup)} | more


def product(product_id, category="tools"):
    return {
        "product_id": product_id,
        "category": category,
        "title": f"product {product_id}",
    }


def make_changelog(
    spark: SparkSession,
    rows: list[dict],
    day="2025-01-10",
    name="data_0.parquet",
    entity="orders",
) -> DataFrame:
    """Build a changelog DataFrame. Rows default to the same arrival day and file name."""
    arrival_defaults = {"arrival_day": date.fromisoformat(day), "file_name": name}
    schema = pa.schema(COLUMNS[entity] | ARRIVAL_COLUMNS)
    return spark.createDataFrame(
        pa.Table.from_pylist([arrival_defaults | row for row in rows], schema)
    )


def write_landing_file(
    lake: Lake, entity: str, day: str, rows: list, name="data_0.parquet", **more
) -> Path:
    """Write a landing zone file as an upstream producer would, optionally with extra columns."""
    path = local(lake.landing.path) / entity / f"arrival_day={day}" / name
    return write_file(path, rows, COLUMNS[entity] | more)


def write_file(path: Path, rows: list[dict], columns: dict) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(columns)), path)
    return path


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def data_files(directory: str) -> set[Path]:
    """Return the Parquet files under a directory. Spark generates new names on every write."""
    return set(local(directory).rglob("*.parquet"))


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes of the same length so that reading them fails."""
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)


def delete_folder(directory: str) -> None:
    """Delete a directory from a test lake to simulate a crash or retention expiry."""
    shutil.rmtree(local(directory))


def get_compression_codecs(directory: str) -> set[str]:
    return {
        pq.read_metadata(f).row_group(0).column(0).compression
        for f in data_files(directory)
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
