"""Tests for gold publishing, incremental refresh, reconciliation, repair and SQL views."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    data_files,
    item,
    write_landing_file,
    make_changelog,
    order,
    product,
    values,
)
from varve import Lake
from varve.plans import publish
from varve.plans.catalog import (
    ViewNameConflictError,
    publish_statement,
    register_views,
    run_sql,
)
from varve.plans.load import load_days
from varve.plans.publish import (
    publish_gold,
    refresh_daily_sales,
    refresh_daily_sales_with_changes,
)
from varve.plans.reconcile import ReconciliationError, reconcile
from varve.plans.repair import get_repair_journal, repair_orders
from varve.queries.replay import merge_logs
from varve.reports.sales import daily_sales
from varve.shop import CATEGORY_MONTHLY, DAILY_SALES, ENTITIES_WITH_PARTITION_MOVES
from varve.spec import GoldTable

ORDERS = [
    order(1, "delivered", cents=2**32),
    order(2, "canceled", "2025-02-10T12"),
    order(3, "shipped", "2025-03-10T12"),
]


def merge_orders(lake, rows, day="2025-04-01"):
    merge_logs(lake, {"orders": make_changelog(lake.spark, rows, day)})


def make_snapshot(lake, rows):
    return make_changelog(lake.spark, rows).drop(
        "updated_at", "arrival_day", "file_name"
    )


@pytest.fixture
def shop(lake):
    rows = {
        "orders": ORDERS,
        "order_items": [item(1, 1), item(2, 2)],
        "products": [product(1)],
    }
    merge_logs(
        lake,
        {
            entity: make_changelog(lake.spark, rows[entity], entity=entity)
            for entity in rows
        },
    )
    yield lake
    for database in ("silver", "gold"):
        lake.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def test_publish_stores_revenue_as_bigint_and_overwrites_gold(shop):
    assert publish_gold(shop) == {"daily_sales": 3, "category_monthly": 1}
    assert values(shop.gold(DAILY_SALES).rows(), "revenue_cents") == [0, 100, 2**32]
    for table in (DAILY_SALES, CATEGORY_MONTHLY):
        assert ("revenue_cents", "bigint") in shop.spark.read.parquet(
            shop.gold(table).path
        ).dtypes

    merge_orders(shop, [order(1, "returned", updated="2025-04-01")])

    assert publish_gold(shop) == {"daily_sales": 3, "category_monthly": 0}
    assert values(shop.gold(DAILY_SALES).rows(), "revenue_cents") == [0, 0, 100]


def test_failed_publish_preserves_existing_table(shop, monkeypatch):
    publish_gold(shop)
    failing_col = F.raise_error("disk full").cast("bigint")
    monkeypatch.setattr(
        publish, "daily_sales", lambda df: daily_sales(df).withColumn("x", failing_col)
    )

    with pytest.raises(Exception, match="disk full"):
        publish_gold(shop)

    assert shop.gold(DAILY_SALES).rows().count() == 3


def test_refresh_rewrites_only_changed_partitions_and_matches_full_recompute(shop):
    lake = Lake(shop.spark, shop.folder, ENTITIES_WITH_PARTITION_MOVES)
    gold_table = lake.gold(DAILY_SALES)
    assert refresh_daily_sales(lake) == ["2025-01", "2025-02", "2025-03"]
    assert refresh_daily_sales(lake) == []
    february_files = data_files(f"{gold_table.path}/month=2025-02")
    returned_order = order(1, "returned", updated="2025-04-01")
    merge_orders(lake, [returned_order, order(3, "shipped", "2025-04-01T12")])

    changes_df = refresh_daily_sales_with_changes(lake)

    assert values(
        changes_df, "day", "change_type", "orders", "revenue_change_cents"
    ) == [
        (date(2025, 1, 10), "changed", 1, -(2**32)),
        (date(2025, 3, 10), "removed", 0, -100),
        (date(2025, 4, 1), "added", 1, 100),
    ]
    assert february_files <= data_files(gold_table.path)
    assert sorted(gold_table.rows().collect()) == sorted(
        daily_sales(lake.current("orders")).collect()
    )


def test_reconciliation_fails_on_one_cent_difference(shop):
    source_df = make_snapshot(shop, ORDERS)
    refresh_daily_sales(shop)
    assert reconcile(shop, source_df, strict=True).first().passed

    merge_orders(shop, [ORDERS[2] | {"total_cents": 101}])
    refresh_daily_sales(shop)

    assert tuple(reconcile(shop, source_df).first()) == (1, 1, 1, 2**32 + 101, False)
    with pytest.raises(ReconciliationError):
        reconcile(shop, source_df, strict=True)


def test_reconciliation_fails_on_stale_gold(shop):
    result = reconcile(shop, make_snapshot(shop, ORDERS)).first()
    assert tuple(result) == (0, 0, -(2**32 + 100), 0, False)


def test_repair_rewrites_only_affected_partitions_and_is_not_reverted_by_older_versions(
    shop,
):
    february_files = data_files(f"{shop.silver('orders').path}/order_month=2025-02")
    source_df = make_snapshot(
        shop, [order(1, "returned", "2025-04-10"), ORDERS[1], order(4, "shipped")]
    )

    repairs_df = repair_orders(shop, source_df)

    assert values(repairs_df, *repairs_df.columns) == [
        (1, "update", "2025-01", "2025-04", -(2**32)),
        (3, "delete", "2025-03", None, -100),
        (4, "insert", None, "2025-01", 100),
    ]
    assert february_files <= data_files(shop.silver("orders").path)
    merge_orders(shop, [order(4, "pending")], day="2025-06-01")
    assert repair_orders(shop, source_df).isEmpty()
    assert get_repair_journal(shop).read().count() == 3


def test_repair_deletes_stale_row_after_partition_move(shop):
    moved_order = order(3, "shipped", "2025-04-01T12")
    merge_orders(shop, [moved_order])
    repairs_df = repair_orders(shop, make_snapshot(shop, [*ORDERS[:2], moved_order]))
    assert values(repairs_df, "order_id", "action", "old_month") == [
        (3, "delete", "2025-03")
    ]


def test_views_reflect_later_merges_and_exclude_bronze_and_unpublished_gold(shop):
    refresh_daily_sales(shop)
    register_views(shop)
    views_df = run_sql(shop, "SHOW VIEWS IN gold").filter("NOT isTemporary")
    assert values(views_df, "viewName") == ["daily_sales"]
    assert (
        shop.spark.table("gold.daily_sales").columns
        == shop.gold(DAILY_SALES).schema.names
    )
    assert shop.spark.table("silver.customers").isEmpty()
    assert "table_part" not in shop.spark.table("silver.products").columns

    merge_orders(shop, [order(4), order(5, placed="2025-05-10")])

    counts_df = shop.spark.sql(
        "SELECT order_month, count(*) AS n FROM silver.orders GROUP BY ALL"
    )
    assert dict(counts_df.collect()) == {
        "2025-01": 2,
        "2025-02": 1,
        "2025-03": 1,
        "2025-05": 1,
    }
    with pytest.raises(AnalysisException):
        shop.spark.sql("SELECT * FROM bronze.orders")


def test_view_includes_column_added_in_later_partitions(shop):
    evolved_df = make_changelog(shop.spark, [order(4, placed="2025-05-10")]).withColumn(
        "remark", F.lit("gift")
    )
    merge_logs(shop, {"orders": evolved_df})
    remarks_df = run_sql(shop, "SELECT remark FROM silver.orders")
    assert values(remarks_df, "remark") == [None, None, None, "gift"]


def test_gold_tables_count_order_once_after_partition_move(lake):
    def assert_counted_once(month):
        refresh_daily_sales(lake)
        assert values(lake.gold(DAILY_SALES).read(), "month", "orders") == [(month, 1)]
        publish_gold(lake)
        assert values(lake.gold(CATEGORY_MONTHLY).rows(), "month", "units") == [
            (month, 1)
        ]

    write_landing_file(lake, "orders", "2025-01-10", [order(1, "shipped")])
    write_landing_file(lake, "order_items", "2025-01-10", [item(1, 1)])
    write_landing_file(lake, "products", "2025-01-10", [product(1)])
    load_days(lake)
    assert_counted_once("2025-01")

    # Both corrections share a version and arrival day, so the file name is the only tiebreaker.
    for file_name, placed in {
        "data_0.parquet": "2025-03-10",
        "data_1.parquet": "2025-02-10",
    }.items():
        write_landing_file(
            lake,
            "orders",
            "2025-04-01",
            [order(1, "shipped", placed, "2025-04-01")],
            file_name,
        )
        write_landing_file(
            lake, "order_items", "2025-04-01", [item(1, 1, placed=placed)], file_name
        )
    load_days(lake)
    assert_counted_once("2025-02")
    assert lake.current("orders").count() == 3
    assert publish_statement(lake, "copy", "SELECT * FROM silver.orders") == 1


def test_registers_view_for_every_gold_table(shop):
    df = shop.spark.range(3)
    shop.gold(GoldTable("customer_value", "id bigint")).replace(df)
    df.write.parquet(f"{shop.folder}/gold/plain-files")
    union_sql = (
        "SELECT * FROM gold.customer_value UNION ALL SELECT * FROM gold.plain_files"
    )
    assert run_sql(Lake(shop.spark, shop.folder), union_sql).count() == 6


def test_publish_statement_overwrites_only_target_table_and_preserves_it_on_failure(
    shop,
):
    publish_statement(shop, "ids", "SELECT order_id FROM silver.orders")
    publish_statement(
        shop, "Doubled", "SELECT 2 * order_id AS `twice it` FROM gold.ids"
    )
    with pytest.raises(Exception, match="disk full"):
        publish_statement(
            shop, "ids", "SELECT string(raise_error('disk full')) x FROM gold.ids"
        )
    assert values(run_sql(shop, "SELECT * FROM gold.ids"), "order_id") == [1, 2, 3]

    assert (
        publish_statement(shop, "ids", "SELECT status FROM silver.orders WHERE false")
        == 0
    )
    assert run_sql(shop, "SELECT * FROM gold.ids").columns == ["status"]
    assert values(run_sql(shop, "SELECT * FROM gold.doubled"), "twice it") == [2, 4, 6]
    for invalid_name in ("../silver/orders", "daily_sales"):
        with pytest.raises(ValueError):
            publish_statement(shop, invalid_name, "SELECT 1 AS one")


def test_does_not_replace_views_registered_by_another_lake(shop, tmp_path):
    other_lake = Lake(shop.spark, tmp_path / "another's lake")
    assert run_sql(other_lake, "SELECT * FROM silver.orders").isEmpty()
    register_views(shop)
    with pytest.raises(ViewNameConflictError, match="a lake"):
        run_sql(other_lake, "SELECT * FROM silver.orders")
    assert run_sql(other_lake, "SELECT * FROM other.orders", silver="other").isEmpty()
    assert shop.spark.table("silver.orders").count() == 3
