"""Tests that a failed partition swap is recovered or raises, and never silently loses rows."""

from __future__ import annotations

import pytest

from tests.builders import (
    data_files,
    write_landing_file,
    local,
    make_changelog,
    delete_folder,
    order,
    values,
)
from varve.cli import main
from varve.operators import rewrite
from varve.plans.compaction import compact
from varve.plans.load import load_days
from varve.plans.publish import publish_gold, refresh_daily_sales
from varve.plans.rebuild import rebuild_silver
from varve.plans.recovery import find_damaged_partitions, recover
from varve.queries.replay import merge_logs
from varve.shop import DAILY_SALES
from varve.sources.table import TableCorruptedError
from varve.streaming.sales import follow_daily_sales

ORDERS = [order(n, placed=f"2025-0{n % 3 + 1}-10") for n in range(30)]


def test_recover_restores_only_missing_and_incomplete_partitions(lake, monkeypatch):
    monkeypatch.setattr(rewrite, "INCOMING_ROWS_PER_FILE", 4)
    write_landing_file(lake, "orders", "2025-04-01", ORDERS)
    load_days(lake)
    path = lake.silver("orders").path
    rows_before = sorted(lake.current("orders").collect())
    march_files = data_files(f"{path}/order_month=2025-03")
    delete_folder(f"{path}/order_month=2025-01")
    max(data_files(f"{path}/order_month=2025-02")).unlink()

    for job in (publish_gold, refresh_daily_sales):
        with pytest.raises(
            TableCorruptedError, match="order_month=2025-01, order_month=2025-02"
        ):
            job(lake)
    assert recover(lake) == {"orders": ["2025-01", "2025-02"]}

    assert sorted(lake.current("orders").collect()) == rows_before
    files_after_recovery = data_files(lake.folder)
    assert march_files <= files_after_recovery
    assert recover(lake) == find_damaged_partitions(lake) == {}
    assert data_files(lake.folder) == files_after_recovery


def test_missing_partition_without_bronze_fails_merge_and_recovery(lake):
    merge_logs(lake, {"orders": make_changelog(lake.spark, ORDERS)})
    delete_folder(f"{lake.silver('orders').path}/order_month=2025-02")
    with pytest.raises(TableCorruptedError, match="order_month=2025-02"):
        merge_logs(lake, {"orders": make_changelog(lake.spark, [order(99)])})
    with pytest.raises(TableCorruptedError, match="bronze has no rows"):
        recover(lake)


def test_stream_rebuilds_missing_gold_partition_but_fails_on_missing_state(
    lake, capsys
):
    write_landing_file(lake, "orders", "2025-04-01", ORDERS)
    follow_daily_sales(lake)
    delete_folder(f"{lake.gold(DAILY_SALES).path}/month=2025-03")
    assert find_damaged_partitions(lake) == {"gold/daily_sales": ["2025-03"]}
    write_landing_file(lake, "orders", "2025-04-02", [order(30)])
    follow_daily_sales(lake)

    delete_folder(f"{lake.folder}/streams/daily_sales/orders/order_month=2025-01")
    write_landing_file(lake, "orders", "2025-04-03", [order(31)])
    with pytest.raises(
        Exception, match="lost or incomplete partitions: order_month=2025-01"
    ):
        follow_daily_sales(lake)

    assert values(lake.gold(DAILY_SALES).rows(), "orders") == [1, 10, 10, 10]
    assert main(["recover", "--lake", lake.folder]) == 1
    assert "streams/daily_sales/orders" in capsys.readouterr().err


def test_missing_compacted_partition_raises_after_daily_files_expire(lake):
    write_landing_file(lake, "orders", "2025-04-01", ORDERS)
    load_days(lake)
    compact(lake, "orders")
    bronze = lake.bronze("orders")
    delete_folder(f"{bronze.compacted.path}/ingest_month=2025-04")
    assert bronze.read().count() == 30

    delete_folder(f"{bronze.path}/intake=0")
    with pytest.raises(TableCorruptedError, match="ingest_month=2025-04"):
        rebuild_silver(lake)


def test_truncated_state_file_falls_back_to_previous_version(lake):
    state_file = lake.note("progress")
    for step in (1, 2, 3):
        state_file.write({"step": step})
    for path in local(lake.folder).rglob("*progress.0.json*"):
        path.write_bytes(b"")
    assert state_file.read() == {"step": 2}
    state_file.write({"step": 4})
    assert state_file.read() == {"step": 4}
