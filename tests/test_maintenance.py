"""Tests for rebuilds, compaction, clustered layouts and row validation."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    get_compression_codecs,
    data_files,
    make_changelog,
    delete_folder,
    order,
    corrupt_files,
    values,
)
from tests.comparison import assert_matches_sql
from varve import Feed, Table
from varve.functions.lineage import to_silver_batch
from varve.plans import layouts
from varve.plans.compaction import CompactionError, compact, compact_closed_months
from varve.plans.ingest import ingest_archive
from varve.plans.load import merge_pending
from varve.plans.rebuild import (
    rebuild_partitions,
    rebuild_silver,
    overwrite_silver_from_history,
)
from varve.plans.reconcile import check_control_totals
from varve.plans.validation import merge_valid_batches, quarantine
from varve.queries.maintenance import compact_bronze


def seed_bronze(lake, days_by_order: dict[int, str], name="data_0.parquet"):
    rows = [
        order(n, arrival_day=date.fromisoformat(day))
        for n, day in days_by_order.items()
    ]
    ingest_archive(lake, {"orders": make_changelog(lake.spark, rows, name=name)})


def seed_silver(lake, rows):
    overwrite_silver_from_history(
        lake, "orders", to_silver_batch(make_changelog(lake.spark, rows), "orders")
    )


def test_rebuild_removes_stale_rows_and_skips_entities_without_bronze(lake):
    seed_silver(lake, [order(9, placed="2024-06-10")])
    seed_bronze(lake, {1: "2025-01-10"})

    assert rebuild_silver(lake) == {"orders": ["2025-01"]}
    assert lake.silver("orders").partitions() == ["2025-01"]
    assert values(lake.current("orders"), "order_id", "order_month") == [(1, "2025-01")]
    assert "_source_file" not in lake.current("orders").columns
    assert not lake.silver("customers").exists()


def test_rebuild_partitions_rewrites_only_selected_months(lake):
    seed_silver(lake, [order(n, placed=f"2025-0{n}-10", cents=0) for n in (1, 2, 3)])
    march_files = data_files(f"{lake.silver('orders').path}/order_month=2025-03")
    bronze_rows = [order(n, placed=f"2025-0{n}-10") for n in (1, 3, 4)]
    ingest_archive(lake, {"orders": make_changelog(lake.spark, bronze_rows)})

    rebuild_partitions(lake, "orders", ["2025-01", "2025-02"])

    assert values(lake.current("orders"), "order_id", "total_cents") == [
        (1, 100),
        (3, 0),
    ]
    assert march_files <= data_files(lake.silver("orders").path)


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, awkward_dir):
    report = compact_bronze(spark, awkward_dir)
    expected = """
        SELECT strftime(arrival_day, '%Y-%m') AS ingest_month, count(*) AS row_count,
               sum(total_cents)::BIGINT AS total_cents,
               count(DISTINCT (arrival_day, file_name)) AS source_files,
               count(DISTINCT arrival_day) AS files_before, 1::BIGINT AS files_after
        FROM landed_orders GROUP BY ALL"""
    assert_matches_sql(report, expected, awkward_dir)


def test_bronze_reads_compacted_files_only_for_closed_months(lake):
    seed_bronze(lake, {1: "2025-01-10", 2: "2025-01-11", 3: "2025-02-01"})
    bronze = lake.bronze("orders")
    daily_files = data_files(bronze.path)
    daily_rows = sorted(bronze.read().collect())

    compact_closed_months(lake)

    partition_dirs = sorted(path.split("/")[-2] for path in bronze.read().inputFiles())
    assert partition_dirs == ["ingest_day=2025-02-01", "ingest_month=2025-01"]
    assert sorted(bronze.read().collect()) == daily_rows
    assert data_files(bronze.path) == daily_files
    assert get_compression_codecs(bronze.compacted.path) == {"ZSTD"}
    assert compact_closed_months(lake)["orders"].isEmpty()


def test_late_file_in_compacted_month_is_read_and_recompacted(lake):
    seed_bronze(lake, {1: "2025-01-10"})
    compact(lake, "orders")
    seed_bronze(lake, {2: "2025-01-10"}, "late.parquet")
    assert values(lake.log("orders"), "order_id") == [1, 2]

    assert values(compact(lake, "orders"), "row_count", "files_after") == [(2, 1)]
    assert values(lake.log("orders"), "order_id") == [1, 2]


def test_compaction_splits_large_month_without_increasing_file_count(lake):
    seed_bronze(lake, {n: f"2025-01-1{n}" for n in range(6)})
    target_bytes = lake.bronze("orders").month_sizes(["2025-01"])["2025-01"] // 2 + 1
    assert values(compact(lake, "orders", file_bytes=target_bytes), "files_after") == [
        2
    ]
    assert values(
        compact(lake, "orders", ["2025-01"], file_bytes=1), "files_after"
    ) == [2]


def test_compaction_writes_without_sort_or_shuffle(lake):
    seed_bronze(lake, {1: "2025-01-10", 2: "2025-01-11"})
    compact(lake, "orders")

    lake.spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        lake.spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(5)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    target_path = lake.bronze("orders").compacted.path
    (write_plan,) = (
        plan for plan in plans if "WriteFiles" in plan and target_path in plan
    )
    assert ") Sort" not in write_plan and "Exchange" not in write_plan


def test_large_compacted_file_has_multiple_row_groups_for_parallel_reads(lake):
    ids = lake.spark.range(600_000).toDF("order_id")
    ingest_archive(
        lake,
        {
            "orders": ids.crossJoin(
                make_changelog(lake.spark, [order(0)]).drop("order_id")
            )
        },
    )
    assert values(compact(lake, "orders"), "row_count", "files_after") == [(600_000, 1)]

    (footer,) = map(pq.read_metadata, data_files(lake.bronze("orders").compacted.path))
    assert (
        max(footer.row_group(i).num_rows for i in range(footer.num_row_groups))
        < 300_000
    )


def test_compaction_raises_on_row_loss_and_incomplete_copy_is_not_read(
    lake, monkeypatch
):
    seed_bronze(lake, {1: "2025-01-10", 2: "2025-01-11"})
    real_write = Table.write
    monkeypatch.setattr(
        Table, "write", lambda t, df, months: real_write(t, df.limit(1), months)
    )
    with pytest.raises(CompactionError):
        compact(lake, "orders")
    assert values(lake.log("orders"), "order_id") == [1, 2]


def test_tie_breaking_is_preserved_after_daily_files_expire(lake):
    merge_pending(
        lake,
        ingest_archive(
            lake, {"orders": make_changelog(lake.spark, [order(1)], name="b")}
        ),
    )
    compact(lake, "orders")
    delete_folder(f"{lake.bronze('orders').path}/intake=0")

    earlier_file = make_changelog(lake.spark, [order(1, cents=0), order(2)], name="a")
    merge_pending(lake, ingest_archive(lake, {"orders": earlier_file}))

    assert values(lake.current("orders"), "order_id", "total_cents") == [
        (1, 100),
        (2, 100),
    ]
    assert values(compact(lake, "orders"), "row_count") == [3]


def test_planning_bronze_read_does_not_open_data_files(lake):
    seed_bronze(lake, {1: "2025-01-10", 2: "2025-02-01"})
    compact_closed_months(lake)
    bronze = lake.bronze("orders")
    corrupt_files(data_files(bronze.path) | data_files(bronze.compacted.path))
    assert len(bronze.read().inputFiles()) == 2


def test_control_totals_detect_rows_missing_from_compacted_copy(lake):
    def check_compacted_rows():
        totals = check_control_totals(lake, lake.log("orders"), lake.log("orders"))
        return tuple(totals.filter("check_name = 'compacted_rows'").first()[1:])

    seed_bronze(lake, {1: "2025-01-10", 2: "2025-02-01", 3: "2025-02-01"})
    assert check_compacted_rows() == (3, 0, False)
    compact(lake, "orders")
    assert check_compacted_rows() == (3, 3, True)
    seed_bronze(lake, {4: "2025-01-11"})
    assert check_compacted_rows() == (4, 3, False)
    delete_folder(f"{lake.bronze('orders').compacted.path}/ingest_month=2025-02")
    assert check_compacted_rows() == (4, 1, False)
    compact(lake, "orders")
    assert check_compacted_rows() == (4, 4, True)


def test_clustered_table_has_small_non_overlapping_row_groups(spark, sample_dir, lake):
    orders = Feed(spark, sample_dir).log("orders")
    clustered = layouts.write_clustered(
        orders, lake.folder, ["ordered_at"], row_group_rows=1000
    )

    footers = map(pq.read_metadata, data_files(lake.folder))
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    column_stats = (
        rg.column(orders.columns.index("ordered_at")).statistics for rg in row_groups
    )
    ranges = sorted((stats.min, stats.max) for stats in column_stats)
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(ranges))
    assert max(rg.num_rows for rg in row_groups) == 1000
    assert get_compression_codecs(lake.folder) == {"ZSTD"}
    assert clustered.count() == orders.count() and clustered.exceptAll(orders).isEmpty()


def test_result_mismatch_between_layouts_raises(lake, monkeypatch):
    seed_silver(lake, [order(1, "shipped"), order(2, "shipped", "2025-02-10")])
    monkeypatch.setattr(layouts, "placed_in", lambda orders, month: orders)
    with pytest.raises(layouts.LayoutMismatchError):
        layouts.month_revenue_by_layout(lake, "2025-01")


def test_rejection_reports_batch_and_column_and_leaves_silver_unchanged(lake):
    seed_silver(lake, [order(1)])
    files_before = data_files(lake.folder)

    result = merge_valid_batches(
        lake, make_changelog(lake.spark, [order(2), order(3, placed=None)])
    )

    assert values(result, "accepted", "silver_rows", "rejection") == [
        (False, 1, "batch b20250110 rejected: null ordered_at")
    ]
    assert data_files(lake.folder) == files_before


def test_quarantine_splits_batch_without_row_loss_and_is_idempotent(lake):
    batch = make_changelog(
        lake.spark, [order(1), order(2, cents=-1), order(2, cents=-1), order(None, "x")]
    )
    quarantine(lake, batch)
    quarantine(lake, make_changelog(lake.spark, [order(3, "Shipped")], "2025-01-11"))
    valid_table, quarantine_table = quarantine(lake, batch)

    assert values(valid_table.read(), "order_id") == [1]
    assert values(quarantine_table.read(), "order_id", "reason") == [
        (None, "no_order_id"),
        (2, "bad_total"),
        (2, "bad_total"),
        (3, "unknown_status"),
    ]
