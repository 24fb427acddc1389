"""Tests for upserts: version precedence, partition rewrites and failure handling."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    get_compression_codecs,
    customer,
    data_files,
    make_changelog,
    order,
    corrupt_files,
    values,
)
from varve import Lake, MergeRule, Partitioning, Table
from varve.frames import create_small_df
from varve.functions.lineage import to_silver_batch
from varve.operators import merge as merging
from varve.operators import rewrite
from varve.operators.merge import BatchRejectedError, merge
from varve.shop import ENTITIES_WITH_PARTITION_MOVES


def merge_into_silver(lake, rows, day="2025-01-10", entity="orders"):
    batch = to_silver_batch(
        make_changelog(lake.spark, rows, day, entity=entity), entity
    )
    return merge(lake.silver(entity), batch, lake.entities[entity].merge_rule)


def list_partition_files(lake, month):
    return data_files(f"{lake.silver('orders').path}/order_month={month}")


@pytest.fixture(scope="module", autouse=True, params=["shuffled", "patched"])
def rewrite_method(request):
    """Run every test twice: the second time, partitions with up to three changes are patched."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "patched":
            patch.setattr(rewrite, "MIN_PATCHED_BYTES", 0)
            patch.setattr(rewrite, "MAX_PATCH_ROWS", 3)
        yield


@pytest.fixture
def moving_lake(lake):
    return Lake(lake.spark, lake.folder, ENTITIES_WITH_PARTITION_MOVES)


def test_late_stale_version_is_ignored_and_only_its_partition_is_rewritten(lake):
    merge_into_silver(
        lake,
        [order(1, "delivered", updated="2025-01-14"), order(2, placed="2025-02-10")],
    )
    february_files = list_partition_files(lake, "2025-02")

    touched = merge_into_silver(
        lake, [order(1, "shipped", updated="2025-01-11")], day="2025-06-01"
    )

    assert touched == {"2025-01": 1}
    assert values(lake.current("orders"), "order_id", "status", "_batch_id") == [
        (1, "delivered", "b20250110"),
        (2, "pending", "b20250110"),
    ]
    assert list_partition_files(lake, "2025-02") == february_files


def test_untouched_partitions_are_not_read(lake):
    merge_into_silver(lake, [order(1), order(2, placed="2025-02-10")])
    corrupt_files(list_partition_files(lake, "2025-02"))

    merge_into_silver(lake, [order(3)])

    assert values(lake.silver("orders").read(["2025-01"]), "order_id") == [1, 3]


def test_month_partition_boundary_is_3am_utc(lake):
    timestamps = ["1970-01-01T00", "2025-02-01T02:59:59.999999", "2025-02-01T03"]
    touched = merge_into_silver(
        lake, [order(n, placed=ts) for n, ts in enumerate(timestamps)]
    )
    assert list(touched) == ["1969-12", "2025-01", "2025-02"]


def test_version_ties_are_broken_by_latest_arrival_day_then_file_name(lake):
    merge_into_silver(lake, [order(1, cents=2)], day="2025-01-12")
    merge_into_silver(lake, [order(1, cents=1)], day="2025-01-11")
    merge_into_silver(
        lake, [order(2, cents=n, file_name=f"data_{n}.parquet") for n in (2, 10)]
    )
    assert values(lake.current("orders"), "order_id", "total_cents") == [(1, 2), (2, 2)]


def test_tie_breaking_within_file_is_independent_of_row_order(lake):
    conflicting_rows = [order(1, cents=n) for n in range(9)]
    merged_totals = []
    for rows in (conflicting_rows, conflicting_rows[::-1]):
        merge_into_silver(lake, rows)
        merged_totals += values(lake.current("orders"), "total_cents")
    assert merged_totals[0] == merged_totals[1]


def test_batch_modified_during_merge_raises_without_data_loss(lake, monkeypatch):
    merge_into_silver(lake, [order(1), order(2, placed="2025-02-10")])
    monkeypatch.setattr(merging, "_touched_partitions", lambda *_: {"2025-01": 1})
    with pytest.raises(Exception, match="the batch changed"):
        merge_into_silver(lake, [order(3, placed="2025-02-10")])
    assert values(lake.current("orders"), "order_id") == [1, 2]


def test_empty_batch_is_noop_and_replayed_batch_leaves_payload_unchanged(lake):
    rows = [order(1), order(1), order(2, "shipped")]
    merge_into_silver(lake, rows)
    files_before = data_files(lake.silver("orders").path)
    rows_before = sorted(lake.current("orders").drop("_ingested_at").collect())

    assert merge_into_silver(lake, []) == {}
    assert data_files(lake.silver("orders").path) == files_before
    merge_into_silver(lake, rows)
    assert sorted(lake.current("orders").drop("_ingested_at").collect()) == rows_before


def test_silver_uses_zstd_and_keeps_two_lineage_columns(lake):
    merge_into_silver(lake, [order(1)])
    lineage_columns = [
        name for name in lake.current("orders").columns if name.startswith("_")
    ]
    assert lineage_columns == ["_batch_id", "_ingested_at"]
    assert get_compression_codecs(lake.silver("orders").path) == {"ZSTD"}


def test_single_partition_dimension_upsert_keeps_unmatched_rows_and_applies_nulls(lake):
    merge_into_silver(
        lake, [customer(1, email="a"), customer(2, email="b")], entity="customers"
    )
    assert merge_into_silver(lake, [customer(1)], "2025-01-11", "customers") == {
        "all": 1
    }
    assert values(lake.current("customers"), "customer_id", "email") == [
        (1, None),
        (2, "b"),
    ]


@pytest.mark.parametrize("fixture", ["lake", "moving_lake"])
@pytest.mark.parametrize(
    ("row", "column"),
    [(order(None), "order_id"), (order(2, placed=None), "order_month")],
)
def test_rejects_batch_with_null_key_or_partition_value(request, fixture, row, column):
    lake = request.getfixturevalue(fixture)
    with pytest.raises(BatchRejectedError, match=column):
        merge_into_silver(lake, [order(1), row])
    assert lake.silver("orders").partitions() == []


@pytest.mark.parametrize(
    ("entity", "row", "column"),
    [("orders", order, "channel"), ("customers", customer, "email")],
)
def test_failed_write_preserves_existing_rows(lake, entity, row, column):
    merge_into_silver(lake, [row(1)], entity=entity)
    silver = lake.silver(entity)
    files_before = data_files(silver.path)
    failing_df = silver.read().withColumn(
        column, F.raise_error("disk full").cast("string")
    )

    with pytest.raises(Exception, match="disk full"):
        silver.write(failing_df, None)

    assert data_files(silver.path) == files_before
    assert silver.read().count() == 1


def test_schema_evolution_adds_columns_of_any_type_with_nulls_for_other_rows(lake):
    merge_into_silver(lake, [order(1), order(2), order(3, placed="2025-02-10")])
    new_columns = {
        "rate": F.lit(Decimal("0.25")),
        "labels": F.create_map(F.lit("gift"), F.array(F.lit(1))),
        "box": F.struct(F.lit(3).alias("height")),
    }
    updates = (
        make_changelog(lake.spark, [order(1)], "2025-01-11")
        .drop("shipping_cents")
        .withColumns(new_columns)
    )
    merge(
        lake.silver("orders"),
        to_silver_batch(updates, "orders"),
        lake.entities["orders"].merge_rule,
    )

    merged = lake.current("orders")
    assert values(
        merged, "order_id", "shipping_cents", "rate", "labels", "box.height"
    ) == [
        (1, None, Decimal("0.25"), {"gift": [1]}, 3),
        (2, 0, None, None, None),
        (3, 0, None, None, None),
    ]


def test_large_partition_is_written_as_multiple_files(lake, monkeypatch):
    monkeypatch.setattr(rewrite, "INCOMING_ROWS_PER_FILE", 10)
    monkeypatch.setattr(rewrite, "MAX_FILE_SPLIT", 1)
    merge_into_silver(
        lake, [order(n) for n in range(50)] + [order(50, placed="2025-02-10")]
    )
    assert [
        len(list_partition_files(lake, month)) for month in ("2025-01", "2025-02")
    ] == [5, 1]

    merge_into_silver(
        lake, [order(n, "shipped", updated="2025-01-12") for n in range(20)]
    )
    assert (
        values(lake.current("orders"), "status") == ["pending"] * 31 + ["shipped"] * 20
    )


def test_moved_order_is_deduplicated_across_partitions_only_with_follow_moves(
    lake, moving_lake
):
    moved = order(1, placed="2025-02-10")
    merge_into_silver(lake, [order(1), moved])
    assert values(lake.current("orders"), "order_month") == ["2025-01", "2025-02"]

    assert list(merge_into_silver(moving_lake, [moved])) == ["2025-01", "2025-02"]
    assert values(lake.current("orders"), "order_month") == ["2025-02"]
    assert lake.silver("orders").partitions() == ["2025-02"]
    parquet_df = lake.spark.read.parquet(lake.silver("orders").path)
    assert values(parquet_df, "order_month") == ["2025-02"]


def test_late_stale_version_does_not_revert_partition_move(moving_lake):
    merge_into_silver(moving_lake, [order(1, placed="2025-02-10")])
    files_before = data_files(moving_lake.silver("orders").path)

    assert merge_into_silver(moving_lake, [order(1)], day="2025-03-01") == {}
    assert data_files(moving_lake.silver("orders").path) == files_before


changes = st.tuples(
    st.integers(0, 3), st.none() | st.integers(0, 2), st.sampled_from("xyz")
)


@pytest.mark.parametrize("follow_moves", [False, True])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(batches=st.lists(st.lists(changes, max_size=6), min_size=2, max_size=3))
def test_incremental_merges_match_full_rebuild(
    spark, tmp_path_factory, follow_moves, batches
):
    schema = "id int, version int, shelf string"
    partition_expr = lambda: F.col("shelf")
    path = str(tmp_path_factory.mktemp("table"))
    table = Table(spark, path, schema, Partitioning("folder", partition_expr))
    rule = MergeRule(("id",), ("version", "shelf"), follow_moves=follow_moves)
    for batch in batches:
        merge(table, create_small_df(spark, batch, schema), rule)

    oldest_first = sorted(
        sum(batches, []), key=lambda row: (row[1] is not None, row[1:])
    )
    expected = {(row[0], follow_moves or row[2]): row for row in oldest_first}
    actual = [tuple(row) for row in table.rows().collect()]
    assert sorted(actual, key=repr) == sorted(expected.values(), key=repr)
