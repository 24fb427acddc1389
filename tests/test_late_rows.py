"""Tests that merging a few late-arriving rows does not shuffle existing month partitions."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from tests.builders import write_landing_file, make_changelog, order, values
from tests.test_full_run import FINAL_ORDERS, write_snapshot
from varve import MergeRule, Table
from varve.functions.business_time import month_of
from varve.functions.lineage import batch_id
from varve.operators import rewrite
from varve.operators.merge import merge
from varve.plans import full_run, load, superseded
from varve.queries.replay import merge_logs


def test_merge_patches_multi_megabyte_partition_without_shuffle(
    spark, tmp_path, monkeypatch
):
    existing_df = spark.range(100_000).selectExpr(
        "id", "1 AS version", "sha2(string(id), 512) AS text"
    )
    table = Table(spark, str(tmp_path), existing_df.schema)
    table.replace(existing_df)
    late_df = spark.range(3).selectExpr("id", "int(id) AS version", "'late' AS text")
    monkeypatch.delattr(rewrite, "_shuffled")

    merge(table, late_df, MergeRule(("id",), ("version",)))

    assert table.read().count() == 100_000
    assert values(table.read().filter("text = 'late'"), "id") == [1, 2]


def test_superseded_lookup_is_limited_to_loaded_keys_unless_other_rows_changed(
    lake, monkeypatch
):
    def load_orders(day, rows):
        write_landing_file(lake, "orders", day, rows)
        load.load_days(lake)

    def get_superseded_orders():
        return values(
            superseded.get_superseded_rows(lake, "orders").rows(),
            "order_id",
            "order_month",
        )

    def record_lookup_keys(df, keys_df, original_filter=superseded.narrowed_to):
        lookup_keys.append(values(keys_df, "order_id"))
        return original_filter(df, keys_df)

    lookup_keys = []
    monkeypatch.setattr(superseded, "narrowed_to", record_lookup_keys)
    load_orders("2025-01-10", [order(n) for n in range(20)])
    assert get_superseded_orders() == []

    load_orders(
        "2025-02-10", [order(1, placed="2025-02-10"), order(2, updated="2025-02-10")]
    )
    assert get_superseded_orders() == [(1, "2025-01")]
    assert lookup_keys == [[1, 2]]

    merge_logs(
        lake,
        {
            "orders": make_changelog(
                lake.spark, [order(3, placed="2025-02-11")], "2025-02-11"
            )
        },
    )
    load_orders("2025-02-12", [order(4, placed="2025-02-12")])
    assert get_superseded_orders() == [(n, "2025-01") for n in (1, 3, 4)]


def test_bronze_ingest_overlaps_gold_publish_while_silver_merge_waits(
    spark, tmp_path, monkeypatch
):
    events, second_ingest_done = [], threading.Event()

    def fake_ingest(*_):
        events.append("bronze")
        if events.count("bronze") == 2:
            threading.Timer(0.2, second_ingest_done.set).start()
        return load.IngestResult()

    def fake_merge_pending(*_):
        events.append("silver")
        return load.RunReport(batches=1)

    def fake_publish(_):
        second_ingest_done.wait(20)
        events.append("gold")

    monkeypatch.setattr(load, "plan_batches", lambda _, days, *__: [days])
    monkeypatch.setattr(load, "ingest_batch", fake_ingest)
    monkeypatch.setattr(load, "merge_pending", fake_merge_pending)
    monkeypatch.setattr(full_run, "publish_gold", fake_publish)
    source_dir = write_snapshot(tmp_path / "source", FINAL_ORDERS)

    full_run.run_full_pipeline(
        spark, source_dir, str(tmp_path / "lake"), span=full_run.MONTH
    )

    assert (
        events[:5] == ["bronze", "silver", "bronze", "gold", "silver"]
        and events[-1] == "gold"
    )


def test_month_and_batch_id_match_date_format(spark):
    days_df = spark.range(-800_000, 3_000_000, 13).selectExpr(
        "date_from_unix_date(int(id)) AS day"
    )
    days_df = days_df.union(spark.sql("SELECT CAST(NULL AS date)"))
    month_matches = month_of("day").eqNullSafe(F.date_format("day", "yyyy-MM"))
    batch_id_matches = batch_id("day").eqNullSafe(F.date_format("day", "'b'yyyyMMdd"))
    assert days_df.filter(~(month_matches & batch_id_matches)).count() == 0
