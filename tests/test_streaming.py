"""Tests that streaming jobs are resumable, idempotent, and independent of file arrival order."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import data_files, item, write_landing_file, order, product, values
from varve import shop
from varve.plans.load import load_days
from varve.streaming.catch_up import catch_up
from varve.streaming.hourly_status import follow_hourly_status
from varve.streaming.item_matching import follow_item_matches
from varve.streaming.job import StreamJob
from varve.streaming.overdue import follow_overdue_orders
from varve.streaming.sales import follow_category_monthly, follow_daily_sales


@pytest.fixture
def twice(monkeypatch):
    """Run a job, fail it between its writes and the checkpoint commit, and then rerun it."""
    original_run = StreamJob.run

    def run_with_failing_sink(job, stream, sink, **options):
        def write_then_fail(micro_batch, batch_id):
            sink(micro_batch, batch_id)
            raise RuntimeError("stopped before the commit")

        original_run(job, stream, write_then_fail, **options)

    def run_twice(run_job, lake):
        with monkeypatch.context() as patch:
            patch.setattr(StreamJob, "run", run_with_failing_sink)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                run_job(lake)
        run_job(lake)

    return run_twice


def corrupt_landed_files(lake):
    for path in data_files(lake.landing.path):
        # Corrupt the file so that any attempt to reread it fails.
        path.write_bytes(b"not parquet")


def gold(lake, table, *columns):
    return values(lake.gold(table).rows(), *columns)


def test_catch_up_ingests_exactly_once_regardless_of_file_order(lake, twice):
    assert catch_up(lake).files == 0
    write_landing_file(
        lake, "orders", "2025-01-10", [order(1, cents=1)], "data_1.parquet"
    )
    assert catch_up(lake).bronze_rows == 1
    corrupt_landed_files(lake)
    write_landing_file(
        lake, "orders", "2025-01-10", [order(1, cents=0), order(2), order(2)]
    )

    twice(catch_up, lake)

    assert values(lake.log("orders"), "order_id") == [1, 1, 2, 2]
    assert values(lake.current("orders"), "order_id", "total_cents") == [
        (1, 1),
        (2, 100),
    ]
    files_before = data_files(lake.folder)
    catch_up(lake)
    assert data_files(lake.folder) == files_before


def test_alternating_streaming_and_batch_loads_skip_ingested_files(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    load_days(lake)
    write_landing_file(lake, "orders", "2025-01-10", [order(2)], "data_1.parquet")
    assert catch_up(lake).files == 1
    assert load_days(lake).files == 0
    assert values(lake.log("orders"), "order_id") == [1, 2]


def test_catch_up_preserves_undeclared_columns(lake):
    write_landing_file(
        lake, "orders", "2025-01-10", [order(1, remark="gift")], remark=pa.string()
    )
    catch_up(lake)
    for df in (lake.log("orders"), lake.current("orders")):
        assert values(df, "remark") == ["gift"]


def test_daily_sales_retract_revenue_for_moved_and_returned_orders(lake, twice):
    write_landing_file(lake, "orders", "2025-01-10", [order(1, "shipped")])
    write_landing_file(
        lake, "orders", "2025-02-10", [order(2, "shipped", "2025-02-10T12")]
    )
    follow_daily_sales(lake, increment_bytes=1)
    assert gold(lake, shop.DAILY_SALES, "revenue_cents") == [100, 100]
    corrupt_landed_files(lake)
    moved_order = order(1, "shipped", "2025-02-10T13", channel=None)
    write_landing_file(
        lake,
        "orders",
        "2025-03-01",
        [moved_order, order(2, "returned", "2025-02-10T12", "2025-03-01")],
    )

    twice(follow_daily_sales, lake)

    assert gold(
        lake, shop.DAILY_SALES, "day", "channel", "orders", "revenue_cents"
    ) == [
        (date(2025, 2, 10), None, 1, 100),
        (date(2025, 2, 10), "web", 1, 0),
    ]


def test_category_sales_handle_late_and_updated_orders_and_products(lake, twice):
    def read_sales():
        return gold(lake, shop.CATEGORY_MONTHLY, "month", "category", "units")

    write_landing_file(lake, "order_items", "2025-01-10", [item(1, 1), item(2, 2)])
    follow_category_monthly(lake)
    assert read_sales() == []

    write_landing_file(
        lake,
        "orders",
        "2025-02-11",
        [order(1, "shipped"), order(2, "shipped", "2025-02-10")],
    )
    write_landing_file(lake, "products", "2025-02-11", [product(1)])
    follow_category_monthly(lake)
    assert read_sales() == [("2025-01", "tools", 1), ("2025-02", "tools", 1)]

    corrupt_landed_files(lake)
    write_landing_file(
        lake, "orders", "2025-03-01", [order(2, "returned", "2025-02-10", "2025-03-01")]
    )
    write_landing_file(lake, "products", "2025-03-01", [product(1, None)])
    twice(follow_category_monthly, lake)
    assert read_sales() == [("2025-01", None, 1)]


def test_hourly_counts_ignore_duplicate_events_and_replayed_batches(lake, twice):
    shuffle_partitions = lake.spark.conf.get("spark.sql.shuffle.partitions")
    write_landing_file(
        lake,
        "orders",
        "2025-01-10",
        [order(1), order(1), order(2, updated="2025-01-10T13")],
    )
    follow_hourly_status(lake)
    corrupt_landed_files(lake)
    write_landing_file(
        lake,
        "orders",
        "2026-01-10",
        [order(1), order(3, updated="2025-01-10T12:59:59.999999")],
    )

    twice(follow_hourly_status, lake)

    counts = (
        lake.gold(shop.HOURLY_STATUS)
        .rows()
        .selectExpr("hour(hour_start)", "event_count")
    )
    assert dict(counts.collect()) == {12: 2, 13: 1}
    assert lake.spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_order_becomes_overdue_by_event_time_and_late_update_clears_it(lake, twice):
    write_landing_file(
        lake, "orders", "2025-01-13", [order(1), order(2, "canceled", "2025-01-13T12")]
    )
    follow_overdue_orders(lake)
    assert gold(lake, shop.OVERDUE_ORDERS, "order_id") == []

    write_landing_file(
        lake,
        "orders",
        "2025-01-14",
        [order(3, "canceled", "2025-01-13T12:00:00.000001")],
    )
    follow_overdue_orders(lake)
    assert gold(lake, shop.OVERDUE_ORDERS, "order_id", "age_hours") == [(1, 72)]

    corrupt_landed_files(lake)
    write_landing_file(
        lake, "orders", "2025-06-01", [order(1, "canceled", updated="2025-01-11")]
    )
    twice(follow_overdue_orders, lake)
    write_landing_file(lake, "orders", "2025-06-02", [order(1)])
    follow_overdue_orders(lake)
    assert gold(lake, shop.OVERDUE_ORDERS, "order_id") == []


def test_unmatched_items_survive_restarts_and_backfills_correct_wait_days(lake, twice):
    write_landing_file(
        lake, "order_items", "2025-01-10", [item(1, 1), item(2, 2), item(3, 3)]
    )
    write_landing_file(lake, "orders", "2025-01-15", [order(2)])
    follow_item_matches(lake)
    wait_days = gold(lake, shop.ITEM_MATCHES, "order_item_id", "wait_days")
    assert wait_days == [(1, None), (2, 5), (3, None)]
    corrupt_landed_files(lake)
    write_landing_file(lake, "orders", "2025-01-20", [order(1)])
    write_landing_file(lake, "orders", "2024-12-01", [order(2)])
    write_landing_file(lake, "order_items", "2024-12-31", [item(1, 1)])

    twice(follow_item_matches, lake)

    wait_days = gold(lake, shop.ITEM_MATCHES, "order_item_id", "wait_days")
    assert wait_days == [(1, 20), (2, 0), (3, None)]
