"""Test that batch withdrawals and customer erasures remove data and persist across later loads."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    customer,
    data_files,
    write_landing_file,
    delete_folder,
    order,
    values,
)
from varve import Lake, frames
from varve.frames import create_small_df
from varve.functions.lineage import LINEAGE_COLUMNS
from varve.plans.compaction import compact
from varve.plans.erasure import erase_customers
from varve.plans.load import load_days
from varve.plans.rebuild import rebuild_silver
from varve.plans.recovery import recover
from varve.plans.withdrawal import withdraw_drop
from varve.shop import DAILY_SALES, ENTITIES, ENTITIES_WITH_PARTITION_MOVES
from varve.sources.bronze import Bronze
from varve.sources.table import TableCorruptedError


def ids(lake, *customer_ids):
    return create_small_df(
        lake.spark,
        [(customer_id,) for customer_id in customer_ids],
        "customer_id bigint",
    )


def read_stored_customer_ids(lake) -> set:
    """Return all customer IDs stored in Parquet files outside the landing zone."""
    files = map(pq.ParquetFile, data_files(lake.folder) - data_files(lake.landing.path))
    tables = (file.read() for file in files if "customer_id" in file.schema_arrow.names)
    return {
        customer_id
        for table in tables
        for customer_id in table["customer_id"].to_pylist()
    }


@pytest.mark.parametrize(
    "entities", [ENTITIES, ENTITIES_WITH_PARTITION_MOVES], ids=["by month", "moving"]
)
def test_batch_withdrawal_permanently_reverts_to_remaining_versions(lake, entities):
    lake = Lake(lake.spark, lake.folder, entities)
    day = date(2025, 2, 10)
    valid_orders = [order(1, "shipped"), order(2), order(5, placed="2024-12-10")]
    bad_orders = [
        order(1, "shipped", updated=str(day), cents=7),
        order(2, placed=str(day)),
        order(3),
    ]
    write_landing_file(lake, "orders", "2025-01-10", valid_orders)
    write_landing_file(lake, "orders", str(day), bad_orders)
    write_landing_file(
        lake,
        "orders",
        "2025-03-01",
        [order(1, "delivered", updated="2025-01-20", cents=50)],
    )
    load_days(lake)
    december_files = data_files(f"{lake.silver('orders').path}/order_month=2024-12")

    changes_df = withdraw_drop(lake, day)

    assert values(
        changes_df, "row_id", "action", "batch_id", "old_cents", "new_cents"
    ) == [
        (1, "replaced", "b20250301", 7, 50),
        (2, "removed", None, 100, None),
        (3, "removed", None, 100, None),
    ]
    expected = [(1, "2025-01", 50), (2, "2025-01", 100), (5, "2024-12", 100)]
    assert (
        values(lake.current("orders"), "order_id", "order_month", "total_cents")
        == expected
    )
    assert values(lake.gold(DAILY_SALES).rows(), "orders", "revenue_cents") == [
        (1, 0),
        (2, 50),
    ]
    files = data_files(lake.folder)
    assert december_files <= files
    assert withdraw_drop(lake, day).isEmpty() and data_files(lake.folder) == files

    write_landing_file(lake, "orders", str(day), [order(4)], "data_1.parquet")
    assert load_days(lake).files == 1
    rebuild_silver(lake)
    assert (
        values(lake.current("orders"), "order_id", "order_month", "total_cents")
        == expected
    )
    assert lake.log("orders").count() == 8


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_erasure_removes_customer_ids_from_existing_files_and_later_loads(
    lake, monkeypatch, most_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_NAMES", most_broadcast)
    write_landing_file(lake, "customers", "2025-01-10", [customer(1)])
    write_landing_file(lake, "customers", "2025-01-11", [customer(1), customer(2)])
    write_landing_file(
        lake, "orders", "2025-01-10", [order(1), order(1), order(2, customer_id=None)]
    )
    write_landing_file(
        lake, "orders", "2025-02-10", [order(3, placed="2025-02-10", customer_id=2)]
    )
    load_days(lake)
    compact(lake, "orders")
    lineage = values(lake.bronze("orders").read(), "order_id", *LINEAGE_COLUMNS)
    unaffected_files = {
        path for path in data_files(lake.folder) if "=2025-02" in str(path)
    }
    unaffected_files |= data_files(lake.landing.path) | data_files(lake.ledger.path)

    report_df = erase_customers(lake, ids(lake, 1, 1, None, 99))

    assert values(report_df, *report_df.columns) == [
        ("bronze", "customers", "2025-01-10", 1),
        ("bronze", "customers", "2025-01-11", 1),
        ("bronze", "orders", "2025-01-10", 2),
        ("silver", "customers", "all", 1),
        ("silver", "orders", "2025-01", 1),
    ]
    assert read_stored_customer_ids(lake) == {None, 2}
    assert values(lake.bronze("orders").read(), "order_id", *LINEAGE_COLUMNS) == lineage
    files = data_files(lake.folder)
    assert unaffected_files <= files
    assert (
        erase_customers(lake, ids(lake, 1)).isEmpty()
        and data_files(lake.folder) == files
    )

    write_landing_file(lake, "customers", "2025-03-01", [customer(1)])
    write_landing_file(lake, "orders", "2025-03-01", [order(4, customer_id=99)])
    load_days(lake)
    assert read_stored_customer_ids(lake) == {None, 2}
    assert values(lake.current("orders"), "order_id") == [1, 2, 3, 4]


def test_erasure_interrupted_during_partition_swap_loses_no_bronze_rows(
    lake, monkeypatch
):
    write_landing_file(
        lake, "orders", "2025-01-10", [order(1), order(2, customer_id=2)]
    )
    load_days(lake)

    def fail_mid_write(bronze, _):
        delete_folder(f"{bronze.path}/intake=0/ingest_day=2025-01-10")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Bronze, "write", fail_mid_write)
        erase_customers(lake, ids(lake, 1))
    with pytest.raises(TableCorruptedError, match="erasure"):
        lake.log("orders")
    recover(lake)

    assert values(lake.log("orders"), "order_id", "customer_id") == [(1, None), (2, 2)]
