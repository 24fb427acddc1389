"""Tests for the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from varve.frames import create_small_df
from varve.functions import aggregates
from varve.operators.batching import pack_days
from varve.operators.components import connected_components
from varve.operators.cooccurrence import frequent_pairs
from varve.operators.equal_groups import find_duplicate_groups
from varve.operators.key_filter import narrowed_to
from varve.operators.percentiles import exact_percentiles
from varve.operators.periods import (
    add_suffix_min,
    build_state_periods,
    add_slice_column,
)
from varve.operators.skew import find_frequent_values, compute_salt_counts, salted_join
from varve.reports.baskets import product_affinity_groups
from varve.session import run_concurrently, settings_applied


def as_set(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture(scope="module")
def timelines():
    rng = Random(3)
    return [
        (
            key,
            second,
            rng.choice(["a", "a", "a", "b", None]),
            rng.randint(0, 30) + second // 10,
        )
        for key, num_versions in enumerate([1, 2, 5, 40, 250])
        for second in sorted(rng.sample(range(-50, 300), num_versions))
    ]


@pytest.fixture
def versions(spark, timelines):
    df = create_small_df(
        spark, timelines, "id int, second int, state string, number int"
    )
    return df.withColumn("at", F.timestamp_seconds("second"))


@pytest.mark.parametrize("slice_rows", [None, 1, 7, 1000])
def test_state_periods_are_independent_of_slice_size(versions, timelines, slice_rows):
    expected = set()
    for key, history in groupby(timelines, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
        for run, next_run in pairwise([*runs, [(None,) * 4]]):
            expected.add(
                (key, *run[0][1:3], *next_run[0][1:3], run is runs[0], len(run))
            )

    periods = build_state_periods(versions, "id", "at", "state", slice_rows).selectExpr(
        *"id unix_seconds(valid_from) state unix_seconds(valid_to) next_state".split(),
        "is_first",
        "versions",
    )
    assert as_set(periods) == expected


@pytest.mark.parametrize("slice_rows", [None, 1, 7, 1000])
def test_suffix_min_is_independent_of_slice_size(versions, timelines, slice_rows):
    expected = {
        (
            key,
            second,
            min(row[3] for row in timelines if row[0] == key and row[1] >= second),
        )
        for key, second, *_ in timelines
    }
    result = add_suffix_min(versions, "id", "at", "number", "least", slice_rows)
    assert as_set(result.select("id", "second", "least")) == expected


def test_subsecond_burst_is_split_into_bounded_slices(spark):
    burst = spark.range(100_000).selectExpr("7 AS key", "timestamp_micros(id) AS at")
    sizes = values(
        add_slice_column(burst, "key", "at", 1000).groupBy("_slice").count(), "count"
    )
    assert sum(sizes) == 100_000 and max(sizes) < 10_000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "CAST(id % 7 AS string) AS part")
    keys = df.filter("id % 100 = 0").selectExpr("part", "CAST(id AS int) AS id")
    matched_ids = values(narrowed_to(df, keys), "id")
    assert (
        set(matched_ids) >= set(range(0, 200_000, 100))
        and len(matched_ids) < 2000 + 500
    )
    assert narrowed_to(df, keys.limit(0)).isEmpty()


@pytest.mark.parametrize("band_bits", [0, 3, 20])
def test_percentiles_are_exact(spark, band_bits):
    rng = Random(5)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    sizes = {None: 20, "one": 1, "two": 2, "many": 501}
    groups = {
        name: sorted(rng.randint(-40, 90) for _ in range(n))
        for name, n in sizes.items()
    }
    rows = [
        (name, number)
        for name, numbers in groups.items()
        for number in [*numbers, None]
    ]

    df = create_small_df(spark, rows, "name string, number bigint")
    assert as_set(
        exact_percentiles(df, ["name"], "number", percentiles, band_bits)
    ) == {
        (
            name,
            len(numbers),
            *(numbers[-(-len(numbers) * p // 100) - 1] for p in percentiles.values()),
        )
        for name, numbers in groups.items()
    }


@pytest.mark.parametrize(
    ("min_shared", "block_items", "tenths"),
    [(3, 64, 0), (3, 26, 0), (2, 3, 0), (4, 5, 0), (2, 4, 3)],
)
def test_frequent_pairs_match_brute_force_counts(
    spark, min_shared, block_items, tenths
):
    rng = Random(7)
    sizes = [40, 40, 30, 25, 12] + [rng.randint(1, 5) for _ in range(120)]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    basket_items = create_small_df(spark, rows, "basket bigint, item bigint")
    assert as_set(
        frequent_pairs(basket_items, min_shared, block_items, Fraction(tenths, 10))
    ) == {
        (a, b, support, item_counts[a], item_counts[b])
        for (a, b), support in pair_counts.items()
        if support >= min_shared
        and 10 * support >= tenths * max(item_counts[a], item_counts[b])
    }


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket = create_small_df(
        spark, [(2, 7), (2, 99_999), (2, 100_000)], large_baskets.schema
    )
    assert as_set(frequent_pairs(large_baskets.union(small_basket), 3)) == {
        (7, 99_999, 3, 3, 3)
    }


def test_identical_baskets_form_one_affinity_group_without_pair_explosion(spark):
    items = spark.range(300_000).selectExpr(
        "id % 3 AS order_id", "id DIV 3 AS product_id"
    )
    groups = product_affinity_groups(items).groupBy("group_id", "group_size").count()
    assert as_set(groups) == {(0, 100_000, 100_000)}


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = Random(11).sample(range(100, 400), 300)
    star = range(1000, 4000)
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star[:-1]),
        (1, 2),
        (2, 1),
        (5, 4),
    ]

    result = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))

    components = [chain, star, [1, 2], [4, 5]]
    assert as_set(result) == {
        (n, min(nodes), len(nodes)) for nodes in components for n in nodes
    }


@pytest.mark.parametrize(
    "options", [{}, {"hash_row": lambda _: F.lit(0)}], ids=["", "colliding"]
)
def test_groups_are_duplicates_only_if_all_rows_match(spark, options):
    x, y, z = (1, None), (None, 1), (2, 2)
    groups = [[x, x, z], [x, z, z], [y, y, z], [z, x, z], [z, x, x], [x, z], [x, z, x]]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]

    result = find_duplicate_groups(
        create_small_df(spark, rows, "n int, a int, b int"), ["n"], "ab", **options
    )

    assert values(result, "group.n", "original.n") == [(3, 1), (4, 0), (6, 0)]


@pytest.mark.parametrize(
    ("max_days", "expected"),
    [
        (None, [(1, 2, 10), (2, 1, 25), (3, 3, 3)]),
        (2, [(1, 2, 10), (2, 1, 25), (3, 2, 2), (4, 1, 1)]),
    ],
)
def test_pack_days_fills_batches_up_to_budget_without_splitting_days(
    spark, max_days, expected
):
    sizes = [
        (date(2025, 1, 2 * n + 1), size) for n, size in enumerate([4, 6, 25, 1, 1, 1])
    ]
    days = create_small_df(spark, sizes, "d date, n int")
    plan = pack_days(days, "d", F.col("n"), budget=10, max_days=max_days)
    assert values(plan, "batch_number", "days", "size") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    facts = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id, 5)) AS key"
    )
    lookup = spark.range(80_000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, shuffle_join_conf):
        assert list(compute_salt_counts(facts, "key")) == [1]
        joined = salted_join(facts, lookup, "key", "id", how)
        expected = facts.join(lookup, "key", how)
        partition_sizes = values(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (
            joined.exceptAll(expected).isEmpty()
            and sum(partition_sizes) == expected.count()
        )
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_low_frequency_key_is_hot_with_many_shuffle_partitions(spark):
    df = spark.range(10_000_000).selectExpr("if(id % 4000 = 0, -1, id DIV 50) AS key")
    with settings_applied(spark, {"spark.sql.shuffle.partitions": 4000}):
        assert list(compute_salt_counts(df, "key")) == [-1]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = defaultdict(int)

    def run_job(divisor):
        completed[divisor] = spark.range(6).count() // divisor

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 2, 3])
    assert completed == {2: 3, 3: 2}


def test_find_frequent_values_merges_sketches_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "SKETCHES_PER_MERGE", 3)
    key_expr = "CASE WHEN id % 4 = 0 THEN -1 WHEN id > 95000 THEN -2 ELSE nullif(id, 1) END AS key"
    result = find_frequent_values(
        spark.range(0, 100_000, 1, 10).selectExpr(key_expr), "key", 0.02
    )
    assert values(result, *result.columns) == [
        (-2, pytest.approx(3750, abs=250), 99_999),
        (-1, pytest.approx(25_000, abs=250), 99_999),
    ]


def test_salted_join_handles_hot_keys_in_single_join(spark, capsys):
    facts = spark.range(100).selectExpr("id", "nullif(id % 5, 4) AS key")
    lookup = spark.range(3).selectExpr("id AS key", "-id AS value")
    joined = salted_join(facts, lookup, "key", "id", "left", salts={0: 7, 1: 2, 3: 2})
    joined.explain("formatted")
    assert capsys.readouterr().out.count("Join type") == 1
    assert values(joined, "id", "value") == values(
        facts.join(lookup, "key", "left"), "id", "value"
    )
