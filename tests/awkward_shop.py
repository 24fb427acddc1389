"""Generate a small shop dataset with a high density of edge cases.

All names, addresses and texts are synthetic. Values are sampled from short lists so that version
ties, conflicting row images and key collisions occur frequently.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa

from tests.builders import ARRIVAL_COLUMNS, COLUMNS, at, order, write_file

DAYS = [date(2025, 3, 25) + timedelta(days=n) for n in (0, 6, 7, 36, 37, 97, 98, 110)]
EVOLVED_SCHEMA_DAYS = [DAYS[2], DAYS[-1], date(2025, 8, 1)]
FILE_NAMES = ["data_0.parquet", "data_10.parquet", "data_2.parquet"]
STATUSES = ["pending", "shipped", "delivered"] * 2 + [
    "returned",
    "canceled",
    "Delivered",
    "held ",
]
CHANNELS = ["web", "web", "web ", "App", "", None]
CATEGORIES = ["tools", "Tools", "caf\u00e9", "cafe\u0301", "", None]
ORDER_TIMES = [
    "2025-03-24T15:00:00",
    "2025-04-01T02:59:59.999999",
    "2025-04-01T03:00:00",
    "2025-05-17T23:30:00.25",
    "2025-06-01T03:00:00",
    "2025-07-01T02:59:59.999999",
    "2025-07-01T03:00:00",
]

_EVOLVED_ORDER_COLUMNS = {
    **{
        c: dtype
        for c, dtype in reversed(COLUMNS["orders"].items())
        if c != "shipping_cents"
    },
    "tax_rate": pa.decimal128(5, 4),
    "coupons": pa.list_(pa.string()),
    "shipment": pa.struct({"carrier": pa.string(), "parcels": pa.int32()}),
    "remark": pa.string(),
}
_FEED_ONLY_COLUMNS = {"orders": "updated_at", "order_items": "ordered_at"}
SCHEMAS = {
    **{
        f"landed_{name}": columns | ARRIVAL_COLUMNS for name, columns in COLUMNS.items()
    },
    **{
        f"source_{name}": {
            c: dtype
            for c, dtype in columns.items()
            if c != _FEED_ONLY_COLUMNS.get(name)
        }
        for name, columns in COLUMNS.items()
    },
    "landed_orders_v2": _EVOLVED_ORDER_COLUMNS | ARRIVAL_COLUMNS,
    "ingest_manifest": {"source_file": pa.string(), "file_md5": pa.string()},
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
        "props": pa.string(),
    },
}


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every shop table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        write_file(output_dir / f"{name}.parquet", rows_by_table.get(name, []), columns)
    return str(output_dir)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    orders = _assign_to_files(
        rng, _generate_orders(rng, range(1, 61)), ("order_id", "updated_at")
    )
    landed_tables = {
        "orders": orders + _generate_edge_case_orders(rng, orders),
        "order_items": _assign_to_files(rng, _generate_items(rng), ("order_item_id",)),
        "customers": _assign_to_files(
            rng, _generate_customers(rng), ("customer_id",), DAYS[:-1]
        ),
        "products": _assign_to_files(rng, _generate_products(rng), ("product_id",)),
    }
    manifest = [f"orders/arrival_day={day}/data_0.parquet" for day in DAYS[:5]] + [
        "gone.parquet"
    ]
    return {
        **{f"landed_{name}": rows for name, rows in landed_tables.items()},
        **{
            f"source_{name}": _generate_snapshot(rng, name, rows)
            for name, rows in landed_tables.items()
        },
        "landed_orders_v2": _generate_evolved_orders(rng, orders),
        "ingest_manifest": [
            {"source_file": path, "file_md5": "0" * 32} for path in manifest
        ],
        "events": _generate_events(rng),
    }


def _assign_to_files(
    rng: Random, records: list[dict], key_columns: tuple[str, ...], days=DAYS
) -> list[dict]:
    """Randomly assign records to files, with one version per key per file, possibly duplicated."""
    rows_by_key_and_file = {}
    for record in records + rng.sample(records, len(records) // 5):
        row = record | {
            "arrival_day": rng.choice(days),
            "file_name": rng.choice(FILE_NAMES),
        }
        rows_by_key_and_file[
            tuple(row[name] for name in (*key_columns, *ARRIVAL_COLUMNS))
        ] = row
    return [
        row
        for row in rows_by_key_and_file.values()
        for _ in range(rng.choice([1, 1, 1, 3]))
    ]


def _generate_orders(rng: Random, order_ids: range) -> list[dict]:
    records = []
    for order_id in order_ids:
        base_time = rng.choice(ORDER_TIMES)
        for _ in range(rng.randint(1, 6)):
            ordered_at = at(
                base_time if rng.random() < 0.8 else rng.choice(ORDER_TIMES)
            )
            hours_to_deliver = rng.choice([None, -1, 0, 5, 24, 24, 100.5, 700])
            cents = rng.choice([0, 500, 500, 1999, 2**33])
            records.append(
                {
                    "order_id": order_id,
                    "customer_id": rng.choice([None, 1, 1, 1, *range(2, 18)]),
                    "ordered_at": ordered_at,
                    "status": rng.choice(STATUSES),
                    "channel": rng.choice(CHANNELS),
                    "subtotal_cents": cents,
                    "discount_cents": rng.choice([None, 0, 0, 50]),
                    "shipping_cents": 0,
                    "total_cents": cents,
                    "delivered_at": _add_hours(ordered_at, hours_to_deliver),
                    "updated_at": _add_hours(
                        at(base_time), rng.choice([0, 0.1, 24, 72, 400])
                    ),
                }
            )
    return records


def _generate_edge_case_orders(rng: Random, orders: list[dict]) -> list[dict]:
    """Generate a hot key, a final-batch update that empties a month, and duplicate files."""
    start = at("2025-05-20T10")
    updates = [
        order(
            70, rng.choice(STATUSES[:2]), updated_at=start + timedelta(minutes=3 * step)
        )
        for step in range(120)
    ]
    hot_key_rows = _assign_to_files(rng, updates, ("order_id", "updated_at"))
    month_change_rows = [
        order(
            71,
            "shipped",
            "2024-11-05T12",
            arrival_day=DAYS[0],
            file_name="data_5.parquet",
        ),
        order(
            71,
            "shipped",
            "2025-05-05T12",
            arrival_day=DAYS[-1],
            file_name="data_5.parquet",
        ),
    ]
    source_file = (DAYS[1], FILE_NAMES[0])
    file_rows = [
        row
        for row in orders + hot_key_rows
        if (row["arrival_day"], row["file_name"]) == source_file
    ]
    duplicate_rows = [
        row | {"arrival_day": DAYS[3], "file_name": "again.parquet"}
        for row in reversed(file_rows)
    ]
    near_duplicate_rows = [
        row | {"file_name": "data_7.parquet"} for row in file_rows + file_rows[:1]
    ]
    return hot_key_rows + month_change_rows + duplicate_rows + near_duplicate_rows


def _generate_evolved_orders(rng: Random, existing_orders: list[dict]) -> list[dict]:
    records = [
        record
        | {
            "tax_rate": rng.choice([None, Decimal("0.1875")]),
            "coupons": rng.choice([None, [], ["B", "A"]]),
            "shipment": rng.choice([None, {}, {"carrier": "Heron", "parcels": 2}]),
            "remark": rng.choice([None, "", "two\nlines"]),
        }
        | rng.choice(
            [
                {},
                {},
                {},
                {"updated_at": None},
                {"total_cents": -1},
                {"total_cents": None},
            ]
        )
        for record in rng.sample(existing_orders, 30)
        + _generate_orders(rng, range(55, 66))
    ]
    invalid_records = [order(None), order(None, placed=None), order(90, placed=None)]
    key_columns = ("order_id", "updated_at")
    return _assign_to_files(
        rng, records, key_columns, EVOLVED_SCHEMA_DAYS
    ) + _assign_to_files(rng, invalid_records, key_columns, EVOLVED_SCHEMA_DAYS[1:2])


def _generate_items(rng: Random) -> list[dict]:
    return [
        {
            "order_item_id": rng.randint(1, 260),
            "order_id": (order_id := rng.choice([1] * 20 + list(range(2, 66)))),
            "product_id": rng.choice(
                [None, 1, *range(order_id % 4 * 5, order_id % 4 * 5 + 4)]
            ),
            "quantity": rng.choice([0, 1, 1, 3]),
            "line_total_cents": rng.choice([0, 500, 500, 2**32]),
            "ordered_at": at(rng.choice(ORDER_TIMES)),
        }
        for _ in range(400)
    ]


def _generate_customers(rng: Random) -> list[dict]:
    return [
        {
            "customer_id": rng.choice([*range(1, 15), 40, 41]),
            "signup_at": at(rng.choice(ORDER_TIMES)),
            "full_name": rng.choice([None, "", "Zoë Example"]),
            "email": rng.choice([None, "someone@shop.example"]),
            "address": rng.choice(
                [None, {}, {"city": "Nowhere", "postal_code": "00000"}]
            ),
        }
        for _ in range(40)
    ]


def _generate_products(rng: Random) -> list[dict]:
    return [
        {
            "product_id": rng.randint(1, 16),
            "category": rng.choice(CATEGORIES),
            "title": "thing",
            "list_price": rng.choice([None, Decimal("9.90")]),
            "keywords": rng.choice([None, [], ["a", "b"], ["b", "a"], [None]]),
            "blurb": rng.choice([None, 'tab\t"quote" \U0001f40c' * 500]),
        }
        for _ in range(45)
    ]


def _generate_snapshot(rng: Random, entity: str, landed_rows: list[dict]) -> list[dict]:
    """Return one version (possibly stale) of most records, plus one record that never landed."""
    primary_key = next(iter(COLUMNS[entity]))
    rows = list(
        {
            row[primary_key]: row for row in rng.sample(landed_rows, len(landed_rows))
        }.values()
    )
    return rows[2:] + [rows[0] | {primary_key: 9999}]


def _generate_events(rng: Random) -> list[dict]:
    return [
        {
            "event_id": rng.randint(1, 4),
            "ts": rng.choice([None, datetime(2024, 1, 1), datetime(2024, 1, 2)]),
            "user_id": rng.choice([None, *range(12)]),
            "event_type": rng.choice([None, "View", "view"]),
            "value": rng.choice([None, -1.5, math.inf, math.nan]),
            "props": rng.choice([None, "{}"]),
        }
        for _ in range(200)
    ]


def _add_hours(timestamp: datetime, hours: float | None) -> datetime | None:
    return None if hours is None else timestamp + timedelta(hours=hours)
