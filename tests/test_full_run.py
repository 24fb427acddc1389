"""End-to-end pipeline tests, from source snapshot to reconciled lake."""

from __future__ import annotations

import json

import pytest

from tests.awkward_shop import SCHEMAS
from tests.builders import (
    at,
    customer,
    data_files,
    item,
    order,
    product,
    values,
    write_file,
)
from varve import Lake, Snapshot
from varve.cli import main
from varve.functions.hashing import deterministic_delay, portable_hash
from varve.plans.bootstrap import (
    build_landing,
    expand_order_versions,
    route_order_versions,
)
from varve.plans.full_run import run_full_pipeline
from varve.plans.reconcile import diff_silver_against_rebuild
from varve.reports.feed_health import late_arrivals
from varve.shop import ORDERS, SNAPSHOT_ENTITIES

FINAL_ORDERS = [
    order(1, "pending"),
    order(2, "canceled"),
    order(3, "shipped", cents=300),
    order(4, "delivered", "2025-01-31T23", cents=400, delivered_at=at("2025-02-04T10")),
    order(5, "returned", delivered_at=at("2025-01-13T12")),
    # These orders have identical shipment and delivery timestamps.
    *(
        order(n, "delivered", cents=1, delivered_at=at("2025-01-11T12"))
        for n in range(10, 30)
    ),
]


def write_snapshot(snapshot_dir, orders) -> str:
    """Write a snapshot with one directory of two files per entity, and return its path."""
    rows_by_entity = {
        "orders": orders,
        "order_items": [item(1, 3), item(2, 4), item(3, 999)],
        "customers": [customer(1), customer(2, "2024-12-25T01")],
        "products": [product(1), product(2)],
    }
    for entity in rows_by_entity:
        for part in (0, 1):
            path = snapshot_dir / entity / f"part-{part}.parquet"
            write_file(
                path, rows_by_entity[entity][part::2], SCHEMAS[f"source_{entity}"]
            )
    return str(snapshot_dir)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("source"), FINAL_ORDERS)


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory):
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    report, reconciliation_df = run_full_pipeline(
        spark, source, lake_dir, late_rate=0.5, strict=True
    )
    return Lake(spark, lake_dir, SNAPSHOT_ENTITIES), report, reconciliation_df.first()


def test_lake_reconciles_exactly_with_late_arriving_versions(built):
    lake, report, reconciliation = built
    assert tuple(reconciliation) == (0, 0, 0, 720, True)
    assert report.bronze_rows == (1 + 2 + 2 + 3 + 4 + 20 * 3) + 2 + 2 + 2
    assert sum(values(late_arrivals(lake.log("orders")), "late_rows")) > 10
    assert values(lake.log("products"), "arrival_day")[0].isoformat() == "2024-12-24"


def test_merged_silver_matches_full_rebuild(built):
    assert diff_silver_against_rebuild(built[0]).isEmpty()


def test_pipeline_rerun_is_idempotent(spark, source, built):
    lake = built[0]
    landing_files = data_files(lake.landing.path)
    report, reconciliation_df = run_full_pipeline(
        spark, source, lake.folder, late_rate=0.5
    )
    assert report.bronze_rows == 0 and reconciliation_df.first().passed
    assert data_files(lake.landing.path) == landing_files


def test_build_landing_is_deterministic(spark, source, built, lake):
    counts = build_landing(Snapshot(spark, source), lake.landing, late_rate=0.5)
    assert counts == {"orders": 72, "order_items": 2, "customers": 2, "products": 2}
    first_df, second_df = (
        built_lake.landing.log(ORDERS).drop("file_name")
        for built_lake in (built[0], lake)
    )
    assert (
        first_df.exceptAll(second_df).isEmpty()
        and second_df.exceptAll(first_df).isEmpty()
    )


def test_seed_and_rate_determine_late_versions(spark, sample_dir):
    versions_df = expand_order_versions(Snapshot(spark, sample_dir).table("orders"))

    def get_late_versions(**options):
        return route_order_versions(versions_df, **options).exceptAll(
            route_order_versions(versions_df, late_rate=0)
        )

    assert get_late_versions(
        late_rate=0.05
    ).count() / versions_df.count() == pytest.approx(0.05, abs=0.01)
    assert (
        get_late_versions(seed=1).intersect(get_late_versions(seed=2)).count()
        < get_late_versions(seed=1).count() / 10
    )
    with pytest.raises(ValueError, match="late rate"):
        deterministic_delay(["order_id"], seed=1, rate=2)


def test_portable_hash_is_stable(spark):
    key_df = spark.sql("SELECT 1 AS order_id, 'pending' AS status")
    assert (
        key_df.select(portable_hash(42, key_df.columns)).first()[0]
        == 511733571489325090
    )


def test_reconcile_command_fails_on_mismatch_only_in_strict_mode(
    built, tmp_path, capsys
):
    mismatched_source = write_snapshot(tmp_path, FINAL_ORDERS[1:])
    command = ["reconcile", "--lake", built[0].folder, "--source", mismatched_source]

    assert main(command) == 0
    assert json.loads(capsys.readouterr().out)["orders_not_in_source"] == 1
    assert main([*command, "--strict"]) == 1
    assert "differs from its source" in capsys.readouterr().err


def test_sql_command_queries_views(built, capsys):
    query = "SELECT sum(revenue_cents) AS cents FROM gold.daily_sales"
    assert main(["sql", "--lake", built[0].folder, query]) == 0
    assert "|720  |" in capsys.readouterr().out


def test_daily_cli_workflow_keeps_lake_reconciled(spark, source, tmp_path, capsys):
    def run_command(job, *options):
        assert main([job, "--lake", str(tmp_path), *options]) == 0
        return json.loads(capsys.readouterr().out)

    assert run_command("run", "--source", source)["reconciliation"]["passed"]
    assert run_command("refresh") == {"months": ["2025-01"]}
    assert run_command("load", "2025-01-10")["files"] == 0
    assert run_command("refresh") == {"months": []}
    assert [month["files_after"] for month in run_command("compact")["orders"]] == [1]
    assert len(run_command("rebuild")["rebuilt"]) == 4
    assert run_command("publish") == {"daily_sales": 2, "category_monthly": 1}
    assert run_command("repair", "--source", source) == {}


def test_batched_run_reports_per_batch_metrics_and_matches_rebuild(
    spark, source, built, tmp_path
):
    result = run_full_pipeline(
        spark, source, str(tmp_path), 0.5, strict=True, span=5, check_rebuild=True
    )

    batches = result.report.details()["per_batch"]
    assert len(batches) == -(-len(built[1].days) // 5) > 1
    assert sum(batch["bronze_rows"] for batch in batches) == built[1].bronze_rows
    assert all(
        batch["partitions_written"] and batch["seconds"]["silver"] for batch in batches
    )
    assert (
        batches[0]["gold"]["revenue_cents"]
        < batches[-1]["gold"]["revenue_cents"]
        == 720
    )
    assert result.report.findings["rebuilt"]["orders"] == ["2025-01"]
