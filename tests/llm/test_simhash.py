from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    collect_row_counts,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from varve.frames import create_small_df
from varve.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)


def fingerprint_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def reference_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def test_groups_match_brute_force_comparison(spark):
    rng, texts = random.Random(4), [
        *ODD_TEXTS,
        "A b",
        "a\tB",
        "a b c d",
        prose(0, 100_000),
    ]
    for seed in range(1, 15):
        words = prose(seed, 400).split()
        for edit in range(8):
            words[rng.randrange(400)] = f"edit{edit}"
            texts += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    fingerprints = [fingerprint_of(text) for text in texts]
    expected = reference_components(
        len(texts), reference_near_duplicate_pairs(fingerprints)
    )
    assert 15 < len(set(expected)) < len(set(fingerprints))

    groups = collect_by_id(
        group_near_duplicates(with_clashing_columns(documents(spark, texts)))
    )
    assert [
        groups[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert [groups[doc_id].component_id for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize("distance, max_bucket", [(3, 4096), (3, 48), (1, 16), (0, 2)])
def test_skewed_buckets_preserve_connected_components(spark, distance, max_bucket):
    rng = random.Random(5)
    variable_bits = [*rng.sample(range(63), 19), 63]
    bit_flips = (rng.sample(variable_bits, rng.randrange(9)) for _ in range(600))
    unsigned_fingerprints = {sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = [value - 2**63 for value in unsigned_fingerprints]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = [
        map(fingerprints.index, edge)
        for edge in find_near_duplicate_edges(
            fingerprints_df, distance, max_bucket
        ).collect()
    ]
    expected = reference_components(
        len(fingerprints), reference_near_duplicate_pairs(fingerprints, distance)
    )
    assert reference_components(len(fingerprints), edges) == expected
    assert len(set(expected)) > 1


def test_keeps_one_row_per_group(spark):
    rows = [
        *[(7, prose(1))] * 2,
        (None, prose(1)),
        *[(doc_id, prose(1).upper()) for doc_id in range(10, 3000)],
        (7, prose(2)),
        *[(None, prose(3))] * 2,
        (8, None),
        (9, " "),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    expected = [(7, prose(1)), (7, prose(2)), (None, prose(3)), (8, None)]
    assert collect_row_counts(deduped_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )
    assert_extra_columns_preserved(deduped_df, docs_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
