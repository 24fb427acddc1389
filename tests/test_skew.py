"""Tests for exact results under skew, where one order, product or row is a third of a table."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, run_duckdb
from tests.test_queries import JOBS, REPORTS, name_of
from varve import Feed
from varve.operators.skew import compute_salt_counts
from varve.queries import audits, feed_health, gold, history, landing, merges, products

HOT_ORDER = "(SELECT min(order_id) FROM source_orders)"
HOT_PRODUCT = "(SELECT max(product_id) FROM landed_products)"
SKEWED_ITEMS_SQL = f"""
    SELECT * REPLACE (if(hash(order_item_id) % 3 = 0, {HOT_ORDER}, order_id) AS order_id,
                      if(hash(-order_item_id) % 3 = 0, {HOT_PRODUCT}, product_id) AS product_id)"""
SKEWED_TABLES = {
    # Assign a third of the versions to one order, then add thousands of copies of a final version.
    "landed_orders": f"""
        SELECT * REPLACE (if(is_hot, {HOT_ORDER}, order_id) AS order_id)
        FROM (SELECT *, hash(updated_at) % 3 = 0
                        AND count(DISTINCT order_id) OVER (PARTITION BY updated_at) = 1 AS is_hot
              FROM landed_orders)
        UNION ALL
        SELECT last.* REPLACE ({HOT_ORDER} AS order_id, 'delivered' AS status,
                               updated_at + INTERVAL 1 SECOND AS updated_at), true
        FROM (FROM landed_orders ORDER BY updated_at DESC LIMIT 1) last, range(7000)""",
    "landed_order_items": f"{SKEWED_ITEMS_SQL} FROM landed_order_items",
    "source_order_items": f"{SKEWED_ITEMS_SQL} FROM source_order_items",
}
SKEW_SENSITIVE_QUERIES = [
    audits.orphan_audit,
    feed_health.repeated_versions,
    gold.sql_over_lake,
    history.order_status_history,
    history.out_of_order_orders,
    history.silver_change_feed,
    history.status_transitions,
    landing.routed_order_items,
    merges.merge_moved_orders,
    products.category_monthly,
    products.product_affinity_groups,
    products.products_bought_together,
]


@pytest.fixture(scope="module")
def skewed_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("skewed")
    for path in [
        *Path(sample_dir).glob("landed_*"),
        *Path(sample_dir).glob("source_*"),
    ]:
        table = run_duckdb(
            SKEWED_TABLES.get(path.stem, f"FROM {path.stem}"), sample_dir
        )
        pq.write_table(table.select(pq.read_schema(path).names), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize("entity", ["orders", "order_items"])
def test_only_skewed_order_is_detected_as_hot_key(
    spark, sample_dir, skewed_dir, entity
):
    assert compute_salt_counts(Feed(spark, sample_dir).log(entity), "order_id") == {}
    (salt_count,) = compute_salt_counts(
        Feed(spark, skewed_dir).log(entity), "order_id"
    ).values()
    assert salt_count > 1


@pytest.mark.parametrize("data", ["skewed_dir"])
@pytest.mark.parametrize("query", SKEW_SENSITIVE_QUERIES, ids=name_of)
def test_result_is_exact_under_skew(results, skewed_dir, query, data):
    expected = run_duckdb((REPORTS | JOBS)[query], skewed_dir)
    assert_same_table(results[query, data].result(), expected)
