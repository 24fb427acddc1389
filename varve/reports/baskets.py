"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.components import connected_components
from varve.operators.cooccurrence import frequent_pairs
from varve.operators.equal_groups import find_duplicate_groups
from varve.operators.skew import salted_join
from varve.sources.workspace import materialize


def products_bought_together(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = _build_baskets(items)
    basket_count = baskets.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("baskets_both") / F.col("baskets_a")
    pairs = frequent_pairs(baskets, min_baskets)
    return pairs.withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    ).withColumn("lift", confidence * basket_count / F.col("baskets_b"))


def product_affinity_groups(
    items: DataFrame, min_baskets: int = 3, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products have an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_share`` of each product's baskets. A group's id is its smallest product id.

    Products with identical basket sets have the same edges, so only the one with the smallest id
    is used for pair generation and the others are linked to it.
    """
    baskets = _build_baskets(items)
    duplicates = find_duplicate_groups(baskets, ["item"], ["basket"]).filter(
        F.col("row_count") >= min_baskets
    )
    duplicates = duplicates.selectExpr("original.item AS first", "group.item")
    flagged = salted_join(baskets, duplicates, "item", spread_by="basket", how="left")
    deduplicated = materialize(flagged.filter("first IS NULL").drop("first"))
    pairs = frequent_pairs(deduplicated, min_baskets, min_share=min_share).select(
        "item_a", "item_b"
    )
    return connected_components(pairs.union(duplicates)).toDF(
        "product_id", "group_id", "group_size"
    )


def _build_baskets(items: DataFrame) -> DataFrame:
    order_products = items.filter(F.isnotnull("product_id")).select(
        "order_id", "product_id"
    )
    return materialize(order_products.distinct().toDF("basket", "item"))
