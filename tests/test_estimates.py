"""Tests for sketch error bounds and model accuracy on held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import at, make_changelog, order, values
from tests.comparison import run_duckdb
from varve import Feed
from varve.models.forecast import forecast_revenue
from varve.models.return_risk import score_return_risk
from varve.models.segments import segment_buyers
from varve.models.settlement import estimate_settled_revenue
from varve.plans.active_customers import (
    estimate_active_customers,
    update_customer_sketches,
)
from varve.queries import estimates, sql
from varve.queries.sales import DAILY_SALES_SQL, ROLLING_REVENUE_SQL
from varve.reports.sales import daily_sales
from varve.session import settings_applied


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query, data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(query, data_dir).to_pylist()]


def assert_counts_are_close(estimated_rows, exact_rows):
    """Assert that rows match, allowing the last column to differ by the larger of 5% or 2."""
    assert len(estimated_rows) == len(exact_rows)
    expected = {row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in exact_rows}
    assert {row[:-1]: row[-1] for row in estimated_rows} == expected


def test_active_customer_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT level, period, count(DISTINCT customer_id)
        FROM (SELECT unnest(['day', 'month', 'total']) AS level, customer_id,
                     unnest([{sql.ORDER_DAY}::VARCHAR, {sql.ORDER_MONTH}, 'all']) AS period
              FROM landed_orders WHERE customer_id IS NOT NULL)
        GROUP BY ALL"""
    estimated = estimates.approx_active_customers(spark, data_dir).collect()
    assert_counts_are_close(estimated, exact(exact_sql, data_dir))


def test_stored_sketches_merge_late_and_duplicate_batches(lake):
    update_customer_sketches(
        lake, make_changelog(lake.spark, [order(1), order(2, placed="2025-02-10T12")])
    )
    for _ in range(2):
        update_customer_sketches(
            lake, make_changelog(lake.spark, [order(1), order(3, customer_id=2)])
        )
    counts = dict(
        estimate_active_customers(lake).select("period", "customers").collect()
    )
    assert counts == {
        "2025-01-10": 2,
        "2025-01": 2,
        "2025-02-10": 1,
        "2025-02": 1,
        "all": 2,
    }


def test_feed_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, data_dir
):
    exact_sql = """
        SELECT month, name, count(*), count(*) - count(value), count(DISTINCT value)
        FROM (SELECT strftime(arrival_day, '%Y-%m') AS month,
                     COLUMNS(* EXCLUDE (arrival_day, file_name))::VARCHAR FROM landed_orders)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (month))))
        GROUP BY ALL"""
    estimated = estimates.approx_feed_profile(spark, data_dir).collect()
    assert_counts_are_close(estimated, exact(exact_sql, data_dir))


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    exact_sql = """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT
        FROM (UNPIVOT (SELECT customer_id, order_id FROM landed_orders
                       UNION ALL BY NAME SELECT product_id FROM landed_order_items) ON COLUMNS(*))
        GROUP BY name, value"""
    hot_keys = {
        row[:2]: row[2:] for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    for column, value, row_count, total in exact(exact_sql, data_dir):
        if (column, value) in hot_keys:
            assert hot_keys.pop((column, value)) == (
                pytest.approx(row_count, abs=0.002 * total),
                total,
            )
            assert row_count >= 0.005 * total
        else:
            assert row_count < 0.01 * total
    assert not hot_keys


def test_order_value_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT {sql.ORDER_MONTH}, channel, list_sort(list(total_cents))
        FROM {sql.ORDERS} WHERE {sql.IS_REVENUE_STATUS} GROUP BY ALL"""
    sorted_totals = {row[:2]: row[2] for row in exact(exact_sql, data_dir)}
    estimated = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in estimated} == {
        (*group, p) for group in sorted_totals for p in (50, 90, 99)
    }
    for month, channel, percentile, n, cents in estimated:
        target_rank = n * percentile / 100
        tolerance = 0.002 * n + 1
        min_rank = max(math.ceil(target_rank - tolerance), 1)
        max_rank = math.floor(target_rank + tolerance)
        assert n == len(sorted_totals[month, channel])
        assert cents in sorted_totals[month, channel][min_rank - 1 : max_rank]


def test_forecast_matches_least_squares_fit(spark, data_dir):
    series = sorted(exact(ROLLING_REVENUE_SQL, data_dir), key=lambda row: row[0])
    expected = {}
    for channel in {row[1] for row in series}:
        days, cents = zip(*((row[0], row[2]) for row in series if row[1] == channel))
        forecast_days = [days[-1] + timedelta(days=n) for n in range(1, 15)]
        design_matrix = np.array(
            [
                [n, *np.eye(7)[d.weekday()]]
                for n, d in enumerate([*days, *forecast_days])
            ]
        )
        weights = np.linalg.lstsq(design_matrix[:-14], np.array(cents, dtype=float))[0]
        expected |= {
            (channel, day): value
            for day, value in zip(forecast_days, design_matrix[-14:] @ weights)
        }

    forecast = {
        row[:2]: row[2] for row in estimates.revenue_forecast(spark, data_dir).collect()
    }
    assert forecast == pytest.approx(expected, rel=1e-9, abs=1e-3)


@pytest.mark.parametrize(
    ("last_day", "rows"), [("2025-01-22T12", 0), ("2025-01-23T12", 14)]
)
def test_forecast_requires_two_weeks_of_history(spark, last_day, rows):
    daily_sales_df = daily_sales(
        make_changelog(spark, [order(1), order(2, placed=last_day)])
    )
    assert forecast_revenue(daily_sales_df).count() == rows


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.mean(np.where(labels, np.log(probability), np.log(1 - probability)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_return_risk_beats_base_rate_and_delivery_time_baselines_on_holdout(
    spark, data_root, size
):
    labeled_sql = f"""
        SELECT order_id, status = 'returned' AS came_back, epoch(delivered_at - ordered_at) AS wait,
               ordered_at < TIMESTAMPTZ '2025-05-01 03:00:00+00' AS trains
        FROM {sql.ORDERS} WHERE status IN ('delivered', 'returned') AND delivered_at IS NOT NULL"""
    labeled_pdf = run_duckdb(labeled_sql, data_root / size).to_pandas()
    predictions_pdf = (
        estimates.return_risk_model(spark, str(data_root / size)).toArrow().to_pandas()
    )

    holdout_pdf = predictions_pdf.merge(
        labeled_pdf[~labeled_pdf.trains], on="order_id", how="outer", validate="1:1"
    )
    labels = holdout_pdf.came_back
    base_rate = labeled_pdf[labeled_pdf.trains].came_back.mean()
    assert holdout_pdf.returned.equals(labels) and holdout_pdf.risk.between(0, 1).all()
    assert log_loss(labels, holdout_pdf.risk) < log_loss(labels, base_rate)
    assert area_under_curve(labels, holdout_pdf.risk) >= area_under_curve(
        labels, holdout_pdf.wait
    )


def test_risk_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    delivery_fields = {"delivered_at": at("2025-04-01")}
    rows = [
        order(1, "delivered", **delivery_fields),
        order(2, "returned", **delivery_fields),
    ]
    rows.append(order(3, "delivered", "2025-03-10", **delivery_fields))
    (risk,) = values(
        score_return_risk(make_changelog(spark, rows), at("2025-02-01")), "risk"
    )
    assert risk == pytest.approx(0.5)


def test_risk_scoring_avoids_label_leakage_and_handles_outliers_and_nulls(spark):
    def make_delivered_order(order_id, status, placed, days, **overrides):
        return order(
            order_id,
            status,
            placed,
            delivered_at=at(placed) + timedelta(days),
            **overrides,
        )

    statuses = ["delivered"] * 15 + ["returned"] * 5
    training_rows = [
        make_delivered_order(n, status, "2025-01-10", days=n)
        for n, status in enumerate(statuses)
    ]
    edge_case_fields = {"cents": -5, "subtotal_cents": 0, "channel": None}
    holdout_rows = [
        make_delivered_order(100, "returned", "2025-03-10", 5),
        make_delivered_order(101, "delivered", "2025-03-10", 5),
        make_delivered_order(102, "delivered", "2025-03-10", 9999, **edge_case_fields),
    ]
    scored_df = score_return_risk(
        make_changelog(spark, training_rows + holdout_rows), at("2025-02-01")
    )
    risk_by_order = dict(scored_df.select("order_id", "risk").collect())
    assert 0 < risk_by_order[100] == risk_by_order[101] < risk_by_order[102] < 1


@pytest.mark.parametrize(
    ("statuses", "risk"), [([], 0), (["delivered"], 0), (["returned"], 1)]
)
def test_risk_falls_back_to_base_rate_when_training_data_lacks_a_class(
    spark, statuses, risk
):
    delivery_fields = {"delivered_at": at("2025-04-01")}
    rows = [order(1, status, **delivery_fields) for status in statuses]
    rows.append(order(2, "delivered", "2025-03-10", **delivery_fields))
    assert values(
        score_return_risk(make_changelog(spark, rows), at("2025-02-01")), "risk"
    ) == [risk]


def test_segments_are_compact_and_independent_of_shuffle_partitions(spark, sample_dir):
    exact_sql = f"""
        SELECT customer_id, (SELECT max({sql.ORDER_DAY}) FROM {sql.ORDERS}) - max({sql.ORDER_DAY}),
               count(*), {sql.REVENUE}
        FROM {sql.ORDERS} WHERE {sql.IS_REVENUE_STATUS} AND customer_id IS NOT NULL GROUP BY customer_id"""
    rows = sorted(estimates.customer_segments(spark, sample_dir).collect())
    assert [row[:4] for row in rows] == sorted(exact(exact_sql, sample_dir))

    _, recency, order_counts, cents, segment_ids = np.array(rows).T
    features = np.column_stack(
        [recency, np.log1p(order_counts), np.log1p(np.maximum(cents, 0))]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [scaled_features[segment_ids == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.97
    assert ((scaled_features - centroids[segment_ids]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()

    with settings_applied(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted(estimates.customer_segments(spark, sample_dir).collect()) == rows


@pytest.mark.parametrize("buyers", [0, 1, 3])
def test_segmentation_handles_fewer_buyers_than_segments(spark, buyers):
    rows = [order(n, "shipped", customer_id=n, cents=-1) for n in range(buyers)] + [
        order(9)
    ]
    assert (
        values(segment_buyers(make_changelog(spark, rows)), "segment") == [0] * buyers
    )


@pytest.mark.parametrize("today", [date(2025, 3, 31), date(2025, 5, 31)])
def test_settled_revenue_error_is_less_than_half_of_booked_revenue_error(
    spark, large_dir, today
):
    as_of_df = Feed(spark, large_dir).log("orders").where(F.col("arrival_day") <= today)
    totals_sql = (
        f"SELECT day, sum(revenue_cents)::BIGINT FROM ({DAILY_SALES_SQL}) GROUP BY day"
    )
    final_revenue = dict(exact(totals_sql, large_dir))

    daily_estimates = estimate_settled_revenue(as_of_df).collect()

    def sum_absolute_errors(column):
        return sum(abs(row[column] - final_revenue[row.day]) for row in daily_estimates)

    assert {today - timedelta(days=n) for n in range(30)} == {
        row.day for row in daily_estimates
    }
    assert sum_absolute_errors("settled_cents") < 0.5 * sum_absolute_errors(
        "booked_cents"
    )


def test_settled_revenue_equals_booked_revenue_without_settlement_history(spark):
    changelog_df = make_changelog(
        spark, [order(1, "shipped"), order(1, "shipped"), order(2), order(3, "held ")]
    )
    assert [tuple(row) for row in estimate_settled_revenue(changelog_df).collect()] == [
        (date(2025, 1, 10), 0, 100, 0, 0, 0, 100)
    ]
