"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into blocks, fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks.
Bucketing on every combination of all but ``d`` blocks therefore guarantees they share a bucket.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.llm.columns import (
    document_key,
    let,
    lower_ascii,
    shingles,
    unique_column_name,
    text_or_empty,
    extract_words,
)
from varve.llm.workers import list_array, per_batch
from varve.operators.components import connected_components
from varve.operators.key_filter import split_by_bloom_filter
from varve.operators.skew import salted_join
from varve.sources.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# At distance 3 this gives 20 keys of about 32 bits, so unrelated texts rarely collide even among
# billions of documents. One block per key would give 4 keys of 16 bits.
BLOCKS_PER_KEY = 3
MAX_BUCKET_SIZE = 4096


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: a long with the bits set in over half the shingle hashes.

    ASCII letters are lowercased, shingles are hashed with XXH64, and every occurrence of a shingle
    counts. Text without words has fingerprint zero.
    """
    hashes = let(
        extract_words(lower_ascii(text_or_empty())),
        lambda words: F.transform(
            shingles(words, shingle_words), lambda shingle: F.xxhash64(shingle)
        ),
    )
    # Spark cannot pass a higher-order function's result directly to a Python UDF. The explode
    # keeps the two steps separate in the plan.
    hashed = docs.withColumn("fingerprint", F.explode(F.array(hashes)))
    fingerprint = per_batch(lambda: _compute_simhash, F.col("fingerprint"), "long")
    return hashed.withColumn("fingerprint", fingerprint)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns:
        The ``doc_id``, ``fingerprint`` and ``component_id`` of each row. ``component_id`` is the
        minimum id in the group, and is null only if all of its ids are null. Null and empty texts
        have fingerprint zero and are grouped like any other text.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, preserving the input columns.

    The row with the minimum id is kept, with nulls ordered last. Ties, such as duplicate rows, are
    broken by a content hash, so the result is deterministic.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "rank")
    groups = _assign_groups(docs, shingle_words, max_distance)
    keyed = docs.select(
        "*", document_key().alias(key_col), _content_hash().alias(rank_col)
    )
    # Most documents have no near-duplicates and can bypass the shuffle.
    candidates, singletons = split_by_bloom_filter(
        keyed, groups.filter("size > 1").select("document").toDF(key_col)
    )
    canonical_keys = groups.filter("document = first").select("first").toDF(key_col)
    ranked = candidates.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    deduplicated = ranked.filter(F.col(rank_col) == 1).join(
        canonical_keys, key_col, "left_semi"
    )
    return singletons.unionByName(deduplicated).drop(key_col, rank_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges spanning each near-duplicate component of the distinct ``fingerprint`` values.

    The components are the same as if every pair within ``max_distance`` had an edge. Buckets larger
    than ``max_bucket_size`` are not truncated: they are split on blocks of their varying bits until
    they fit. Each bucket yields fewer edges than it has members.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            f"buckets of {max_bucket_size} cannot serve a distance of {max_distance}"
        )
    masks = F.lit(_key_masks(max_distance)).cast("array<long>")
    entries = _assign_buckets(fingerprints.withColumn("bucket", F.lit(0)), masks)
    within_limit = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(entries, max_distance, max_bucket_size)
        )
    ).isEmpty():
        with_masks = materialize(
            salted_join(entries, oversized, "bucket", "fingerprint", "left")
        )
        within_limit.append(with_masks.filter(F.isnull("masks")).drop("masks"))
        entries = _assign_buckets(with_masks, F.col("masks"))

    buckets = (
        union_all([*within_limit, entries]).repartition("bucket").groupBy("bucket")
    )
    members = buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    edges = per_batch(
        lambda: lambda batch: _spanning_edges(batch, max_distance),
        F.col("members"),
        "array<struct<member: long, root: long>>",
    )
    return (
        members.select(edges.alias("links"))
        .select(F.inline_outer("links"))
        .dropna()
        .distinct()
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint`` with its near-duplicate group.

    ``first`` is the group's minimum document key, and ``size`` is its row count.
    """
    keyed = docs.select(document_key().alias("document"), "text")
    fingerprinted = materialize(add_fingerprints(keyed, shingle_words).drop("text"))
    by_fingerprint = fingerprinted.groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(F.min("document").alias("first"), F.count("*").alias("size"))
    )
    components = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )

    component_ids = components.select(F.col("node").alias("fingerprint"), "component")
    nodes = nodes.join(component_ids, "fingerprint", "left")
    nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    group_stats = nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    group_lookup = salted_join(
        nodes.drop("first", "size"), group_stats, "component", "fingerprint"
    )
    return salted_join(
        fingerprinted, group_lookup.drop("component"), "fingerprint", "document"
    )


def _content_hash() -> Column:
    """Hash the entire row, casting it to a string first because Spark cannot hash maps."""
    return F.xxhash64(F.struct("*").cast("string"))


def _key_masks(max_distance: int) -> list[int]:
    n_blocks = max_distance + BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, BLOCKS_PER_KEY)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(entries: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one bucket per mask. Hash collisions merge buckets harmlessly."""
    exploded = entries.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select(bucket.alias("bucket"), "fingerprint")


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return oversized buckets, with their varying bits assigned round-robin to ``masks``."""

    def assign_bit(acc: Column, bit: Column) -> Column:
        return F.concat(F.slice(acc, 2, max_distance), F.array(acc[0].bitwiseOR(bit)))

    varying = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), varying.alias("varying")
    )
    all_bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    bits = F.filter(all_bits, lambda bit: F.col("varying").bitwiseAND(bit) != 0)
    masks = F.aggregate(
        bits, F.array_repeat(F.lit(0).cast("long"), max_distance + 1), assign_bit
    )
    return stats.filter(F.col("size") > max_bucket_size).select(
        "bucket", masks.alias("masks")
    )


def _compute_simhash(texts: pa.ListArray) -> pa.Array:
    hashes = texts.flatten().to_numpy()
    sizes = texts.value_lengths().to_numpy()
    non_empty = np.flatnonzero(sizes)
    offsets = (np.cumsum(sizes) - sizes)[non_empty]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[non_empty] |= (2 * bit_counts > sizes[non_empty]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def _spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.Array:
    """Cluster each bucket by Hamming distance and connect members to their component's minimum."""
    bucket_ids = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
    members = buckets.flatten().to_numpy()
    members = members[np.lexsort((members, bucket_ids))]
    unsigned = members.view(np.uint64)
    indices = np.arange(len(members))
    n_remaining = np.searchsorted(bucket_ids, bucket_ids, side="right") - indices - 1

    roots, left = indices.copy(), indices
    for offset in range(1, n_remaining.max(initial=0) + 1):
        left = left[n_remaining[left] >= offset]
        matched = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + offset]) <= max_distance
        ]
        roots = _union_components(roots, matched, matched + offset)

    non_root = roots != indices
    endpoints = [members[non_root], members[roots[non_root]]]
    edges = pa.StructArray.from_arrays(endpoints, ["member", "root"])
    return list_array(np.bincount(bucket_ids[non_root], minlength=len(buckets)), edges)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the nodes in ``left`` and ``right`` pairwise (union-find) and return all node roots."""
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
