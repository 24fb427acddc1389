"""Tests that compare every deterministic query with its reference SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_table, run_duckdb
from varve.queries import (
    audits,
    corrections,
    feed_health,
    gold,
    history,
    landing,
    loads,
    maintenance,
    merges,
    products,
    sales,
    streams,
)
from varve.queries.__main__ import discover_queries, main

REPORTS = {
    landing.snapshot_to_changelog: landing.ORDER_HISTORY_SQL,
    landing.routed_order_versions: landing.ROUTED_ORDER_VERSIONS_SQL,
    landing.routed_customers: landing.ROUTED_CUSTOMERS_SQL,
    landing.routed_order_items: landing.ROUTED_ORDER_ITEMS_SQL,
    landing.routed_products: landing.ROUTED_PRODUCTS_SQL,
    sales.daily_sales: sales.DAILY_SALES_SQL,
    sales.latest_daily_sales: sales.LATEST_DAILY_SALES_SQL,
    sales.sales_rollup: sales.SALES_ROLLUP_SQL,
    sales.rolling_revenue: sales.ROLLING_REVENUE_SQL,
    sales.delivery_times: sales.DELIVERY_TIMES_SQL,
    sales.customer_value: sales.CUSTOMER_VALUE_SQL,
    sales.signup_cohorts: sales.SIGNUP_COHORTS_SQL,
    products.category_monthly: products.CATEGORY_MONTHLY_SQL,
    products.top_category_months: products.TOP_CATEGORY_MONTHS_SQL,
    products.top_products_per_category: products.TOP_PRODUCTS_SQL,
    products.category_monthly_as_sold: products.CATEGORY_MONTHLY_AS_SOLD_SQL,
    products.category_returns: products.CATEGORY_RETURNS_SQL,
    products.products_bought_together: products.PRODUCT_PAIRS_SQL,
    products.product_affinity_groups: products.AFFINITY_GROUPS_SQL,
    audits.source_silver_diff: audits.ORDER_DIFFERENCES_SQL,
    audits.reconcile_by_day: audits.DIFFERENCES_BY_DAY_SQL,
    audits.reconcile_all_tables: audits.TABLE_AGREEMENT_SQL,
    audits.missing_versions: audits.MISSING_VERSIONS_SQL,
    audits.orphan_audit: audits.ORPHANS_SQL,
    audits.order_amount_audit: audits.AMOUNT_GAPS_SQL,
    feed_health.batch_summary: feed_health.BATCH_SUMMARY_SQL,
    feed_health.touched_partitions: feed_health.TOUCHED_PARTITIONS_SQL,
    feed_health.status_totals: feed_health.STATUS_TOTALS_SQL,
    feed_health.late_arrivals: feed_health.LATE_ARRIVALS_SQL,
    feed_health.lateness_cutoff_cost: feed_health.CUTOFF_COST_SQL,
    feed_health.month_close_profile: feed_health.MONTH_CLOSE_SQL,
    feed_health.drop_volume_alerts: feed_health.VOLUME_ALERTS_SQL,
    feed_health.backfill_batch_plan: feed_health.BACKFILL_PLAN_SQL,
    feed_health.merge_write_amplification: feed_health.WRITE_AMPLIFICATION_SQL,
    feed_health.repeated_versions: feed_health.REPEATED_VERSIONS_SQL,
    feed_health.duplicate_files: feed_health.DUPLICATE_FILES_SQL,
    history.current_orders: history.CURRENT_ORDERS_SQL,
    history.current_order_items: history.CURRENT_ORDER_ITEMS_SQL,
    history.orders_as_of_day: history.ORDERS_AS_OF_SQL,
    history.order_status_history: history.STATUS_HISTORY_SQL,
    history.status_transitions: history.STATUS_TRANSITIONS_SQL,
    history.open_order_backlog: history.OPEN_ORDER_BACKLOG_SQL,
    history.silver_change_feed: history.CHANGE_FEED_SQL,
    history.revenue_restatements: history.RESTATEMENTS_SQL,
    history.out_of_order_orders: history.OUT_OF_ORDER_SQL,
}
JOBS = {
    loads.lake_full_run: loads.FULL_RUN_SQL,
    loads.feed_to_gold: loads.MONTHLY_BATCHES_SQL,
    corrections.withdraw_drop: corrections.WITHDRAWN_ROWS_SQL,
    corrections.erase_customers: corrections.ERASED_PARTITIONS_SQL,
    gold.gold_from_sql: gold.CITY_MONTHLY_SQL,
    loads.bronze_ingest: loads.BRONZE_FILES_SQL,
    loads.ingest_unseen_files: loads.UNSEEN_FILES_SQL,
    loads.daily_increment: loads.DAILY_INCREMENT_SQL,
    loads.backfill_days: loads.PARTITION_FLOW_SQL,
    loads.resume_after_stop: loads.ENTITY_TOTALS_SQL,
    landing.landing_from_snapshot: landing.LANDED_DROPS_SQL,
    landing.arrival_days: landing.ARRIVAL_DAYS_SQL,
    merges.merge_orders: merges.MERGED_ORDERS_SQL,
    merges.merge_moved_orders: merges.MOVED_ORDERS_SQL,
    merges.merge_order_items: merges.MERGED_ORDER_ITEMS_SQL,
    merges.merge_customers: merges.MERGED_CUSTOMERS_SQL,
    merges.merge_products: merges.MERGED_PRODUCTS_SQL,
    merges.merge_by_name: merges.MERGED_BY_NAME_SQL,
    merges.merge_generic_log: merges.LATEST_EVENTS_SQL,
    merges.validate_batches: merges.BATCH_VERDICTS_SQL,
    merges.quarantine_bad_versions: merges.FAULTY_VERSIONS_SQL,
    maintenance.silver_rebuild: maintenance.REBUILT_PARTITIONS_SQL,
    maintenance.replace_partitions: maintenance.REPLACED_MONTHS_SQL,
    maintenance.rebuild_from_compacted: maintenance.REBUILT_STATUSES_SQL,
    maintenance.cluster_by_time: maintenance.ORDER_DAYS_SQL,
    maintenance.month_revenue: maintenance.MONTH_REVENUE_SQL,
    gold.publish_gold: gold.GOLD_TOTALS_SQL,
    gold.gold_incremental_refresh: gold.CHANGED_DAILY_SALES_SQL,
    gold.sql_over_lake: gold.MONTHLY_OVERVIEW_SQL,
    audits.reconcile_with_source: audits.RECONCILIATION_SQL,
    audits.repair_from_source: audits.REPAIRS_SQL,
    audits.merge_rebuild_diff: audits.SUPERSEDED_ROWS_SQL,
    audits.doubled_orders: audits.DOUBLED_ORDERS_SQL,
    audits.control_totals: audits.CONTROL_TOTALS_SQL,
    streams.stream_catch_up: streams.SILVER_ROWS_SQL,
    streams.stream_daily_sales: sales.DAILY_SALES_SQL,
    streams.stream_category_monthly: products.CATEGORY_MONTHLY_SQL,
    streams.stream_hourly_status: streams.HOURLY_STATUS_SQL,
    streams.stream_overdue_orders: streams.OVERDUE_ORDERS_SQL,
    streams.stream_items_meet_orders: streams.ITEM_MATCHES_SQL,
}


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REPORTS, ids=name_of)
def test_report_matches_reference_sql(results, request, query, data):
    expected = run_duckdb(REPORTS[query], request.getfixturevalue(data))
    assert_same_table(results[query, data].result(), expected)


@pytest.mark.slow
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", JOBS, ids=name_of)
def test_job_output_matches_reference_sql(results, request, query, data):
    expected = run_duckdb(JOBS[query], request.getfixturevalue(data))
    assert_same_table(results[query, data].result(), expected)


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert set(discover_queries().values()) > {*REPORTS, *JOBS}
    main([])
    assert sales.daily_sales.__doc__ in capsys.readouterr().out

    main(["daily_sales", "--data", awkward_dir, "--out", str(tmp_path / "out")])
    actual = spark.read.parquet(str(tmp_path / "out")).toArrow()
    assert_same_table(actual, run_duckdb(sales.DAILY_SALES_SQL, awkward_dir))
