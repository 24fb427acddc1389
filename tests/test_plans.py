"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_changelog, order
from tests.test_queries import REPORTS, name_of
from varve import MergeRule, Partitioning, Table
from varve.operators import merge, rewrite
from varve.plans.catalog import run_sql
from varve.plans.layouts import placed_in, write_clustered
from varve.queries import gold, landing, sales
from varve.queries.replay import merge_logs
from varve.session import settings_applied
from varve.sources.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("query", REPORTS, ids=name_of)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, plan_of, query):
    operators = " ".join(steps(plan_of(query(spark, awkward_dir))))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", operators)


def test_column_pruning_and_partial_deduplication_precede_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(sales.daily_sales(spark, sample_dir))
    assert steps(plan)[:4] == ["Scan", "Sort", "WindowGroupLimit", "Exchange"]
    assert steps(plan).count("Exchange") == 2
    assert "customer_id" not in plan


def test_snapshot_expansion_uses_one_scan_and_no_shuffle(spark, sample_dir, plan_of):
    operators = steps(plan_of(landing.routed_order_versions(spark, sample_dir)))
    assert operators.count("Scan") == 1 and "Exchange" not in operators


def test_merge_scans_and_shuffles_existing_rows_once(lake, plan_of, monkeypatch):
    changelogs = {
        "orders": make_changelog(lake.spark, [order(1), order(2, placed="2025-02-10")])
    }
    merge_logs(lake, changelogs)
    plans = []
    monkeypatch.setattr(Table, "write", lambda _, df, __: plans.append(plan_of(df)))

    merge_logs(lake, changelogs)

    (operators,) = map(steps, plans)
    assert operators.count("Scan") == 1
    assert operators[operators.index("Union") :].count("Exchange") == 1


@pytest.mark.parametrize(("most_rows", "is_patched"), [(2, True), (0, False)])
def test_large_partition_is_not_shuffled_when_changes_can_be_broadcast(
    lake, plan_of, monkeypatch, most_rows, is_patched
):
    changelogs = {"orders": make_changelog(lake.spark, [order(1), order(2)])}
    merge_logs(lake, changelogs)
    plans = []
    monkeypatch.setattr(Table, "write", lambda _, df, __: plans.append(plan_of(df)))
    monkeypatch.setattr(rewrite, "MIN_PATCHED_BYTES", 0)
    monkeypatch.setattr(rewrite, "MAX_PATCH_ROWS", most_rows)

    merge_logs(lake, changelogs)

    (operators,) = map(steps, plans)
    assert ("BroadcastHashJoin" in operators) == is_patched
    assert ("Exchange" in operators[operators.index("Union") :]) != is_patched
    assert "SortMergeJoin" not in operators


def count_shuffled_rows(node) -> int:
    """Return the total number of rows written by all shuffles in an executed plan."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_follow_moves_does_not_shuffle_untouched_rows(spark, tmp_path, monkeypatch):
    history = spark.range(50_000).selectExpr("id", "0 AS version", "id % 5 AS shelf")
    table = Table(
        spark, str(tmp_path), history.schema, Partitioning("at", lambda: F.col("shelf"))
    )
    table.replace(history)
    batch = spark.range(10).selectExpr("id", "1 AS version", "9L AS shelf")
    monkeypatch.setattr(merge, "_apply", lambda _, changes, __: changes)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }

    with settings_applied(spark, large_input_conf):
        changes = merge.merge(
            table, batch, MergeRule(("id",), ("version",), follow_moves=True)
        )
        assert len(changes.collect()) == 20

    assert 0 < count_shuffled_rows(changes._jdf.queryExecution().executedPlan()) < 100


def test_month_filter_on_view_prunes_partitions(lake, plan_of):
    merge_logs(lake, {"orders": make_changelog(lake.spark, [order(1)])})
    plan = plan_of(
        run_sql(lake, "SELECT * FROM silver.orders WHERE order_month = '2025-01'")
    )
    assert re.search(r"PartitionFilters: .*order_month#\d+ = 2025-01", plan)


def test_overview_does_not_broadcast_products_or_customers(spark, awkward_dir, plan_of):
    plan = plan_of(gold.sql_over_lake(spark, awkward_dir))
    broadcast_inputs = " ".join(
        re.findall(r"^\(\d+\) BroadcastExchange\n(.*)", plan, re.MULTILINE)
    )
    assert not re.search("product_id|customer_id", broadcast_inputs)


def test_month_range_filter_is_pushed_down_to_parquet(lake, plan_of):
    clustered = write_clustered(
        make_changelog(lake.spark, [order(1)]), lake.folder, ["ordered_at"]
    )
    filters = re.search("PushedFilters: .*", plan_of(placed_in(clustered, "2025-12")))[
        0
    ]
    assert (
        "GreaterThanOrEqual(ordered_at" in filters and "LessThan(ordered_at" in filters
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path
