"""Exact item co-occurrence counts that avoid self-joining the largest baskets."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.ranking import top_n_per_group
from varve.operators.skew import compute_salt_counts, salted_join
from varve.session import run_concurrently
from varve.sources.workspace import materialize

BLOCK_ITEMS = 64
# Capped because every probe row carries its item's suffix. Any further baskets stay in the prefix.
MAX_SUFFIX_BASKETS = 16


def frequent_pairs(
    memberships: DataFrame,
    min_shared: int,
    block_size: int = BLOCK_ITEMS,
    min_share: Fraction = Fraction(0),
) -> DataFrame:
    """Find item pairs sharing at least ``min_shared`` baskets and ``min_share`` of each item's.

    Uses prefix filtering, as in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Two
    items that share ``k`` baskets share one that is not among the ``k - 1`` largest of either. Up
    to that many large baskets form an item's suffix, and candidates are generated only from the
    rest (its prefix), which avoids enumerating the pairs of a huge basket. The suffix baskets are
    then looked up for each candidate, so the counts are exact.

    Args:
        memberships: Distinct ``basket`` and ``item``. Read several times, so materialize it first.
        block_size: Baskets with more items count as large and are joined in blocks of this size.

    Returns:
        ``item_a`` < ``item_b``, ``baskets_both``, ``baskets_a`` and ``baskets_b``.
    """
    if min_shared < 2:
        raise ValueError("pairs must be required to share at least two baskets")
    spark = memberships.sparkSession
    salts = run_concurrently(
        spark, lambda key: compute_salt_counts(memberships, key), ["basket", "item"]
    )

    basket_sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = basket_sizes.filter(F.col("size") > block_size)
    large_basket_items = materialize(
        salted_join(memberships, large_baskets, "basket", "item", salts=salts["basket"])
    )
    share_threshold = F.ceil(F.count("*") * min_share.numerator / min_share.denominator)
    items = memberships.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.greatest(share_threshold, F.lit(min_shared)).alias("needed"),
    )
    probes = _probes(
        memberships,
        large_basket_items,
        items.filter("baskets >= needed"),
        block_size,
        salts,
    )
    candidates = _candidate_pairs(probes).filter("met + size(unsearched) >= needed")

    suffix_lookups = candidates.withColumn("basket", F.explode_outer("unsearched"))
    return (
        suffix_lookups.join(large_basket_items, ["basket", "item"], "left")
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b", "needed")
        .agg((F.max("met") + F.count("size")).alias("baskets_both"))
        .filter("baskets_both >= needed")
        .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
    )


def _probes(
    memberships: DataFrame,
    large_basket_items: DataFrame,
    items: DataFrame,
    block_size: int,
    salts: Mapping[str, Mapping],
) -> DataFrame:
    """Return each item's prefix memberships, with the number of ``blocks`` per basket.

    Each row carries its item's suffix baskets in ``set_aside``, and the (size, basket) at which
    the suffix starts in ``cutoff``. Both are null for an item that is in no large basket.
    """
    largest = top_n_per_group(
        large_basket_items,
        ["item"],
        [F.desc("size"), F.desc("basket")],
        MAX_SUFFIX_BASKETS,
    )
    suffix_groups = (
        largest.join(items, "item").filter("position < needed").groupBy("item")
    )
    suffixes = suffix_groups.agg(
        F.sort_array(F.collect_list("basket")).alias("set_aside"),
        F.min(F.struct("size", "basket")).alias("cutoff"),
    )
    items = materialize(items.join(suffixes, "item", "left"))

    def filter_to_prefix(df: DataFrame) -> DataFrame:
        enriched = salted_join(df, items, "item", "basket", salts=salts["item"])
        return enriched.filter(
            "set_aside IS NULL OR NOT array_contains(set_aside, basket)"
        )

    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    block_counts = (
        filter_to_prefix(large_basket_items)
        .groupBy("basket")
        .agg(num_blocks)
        .filter("blocks > 1")
    )
    probes = salted_join(
        filter_to_prefix(memberships),
        block_counts,
        "basket",
        "item",
        "left",
        salts["basket"],
    )
    return probes.fillna({"blocks": 1})


def _candidate_pairs(probes: DataFrame) -> DataFrame:
    """Count shared prefix baskets (``met``) for pairs whose items both have enough baskets.

    Each pair of blocks in a basket is a separate join key, so no key pairs up more than two
    blocks. ``unsearched`` lists the suffix baskets of the item with the lower cutoff, which are
    the only other baskets the pair can share. ``item`` is the other item, to be looked up in them.
    """
    with_block = probes.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    replicated = with_block.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_pairs = replicated.select(
        "basket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.struct("item", "block", "set_aside", "cutoff", "baskets", "needed").alias(
            "probe"
        ),
    )
    left, right = (block_pairs.withColumnRenamed("probe", side) for side in "ab")
    cooccurrences = left.join(right, ["basket", "low", "high"]).filter(
        """a.item < b.item AND (a.block != b.block OR low = high)
        AND a.baskets >= b.needed AND b.baskets >= a.needed"""
    )
    a_is_lower = "b.cutoff IS NULL OR a.cutoff <= b.cutoff"
    pairs = cooccurrences.selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "greatest(a.needed, b.needed) AS needed",
        f"coalesce(if({a_is_lower}, a.set_aside, b.set_aside), array()) AS unsearched",
        f"if({a_is_lower}, b.item, a.item) AS item",
    )
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("met"))
