from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    ODD_TEXTS,
    assert_no_python_udfs,
    assert_extra_columns_preserved,
    collect_row_counts,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from varve.frames import create_small_df
from varve.llm import positional_index
from varve.llm.decontamination import measure_contamination, drop_contaminated
from varve.llm.positional_index import PositionalIndex


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def terms(text: str | None) -> tuple:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(texts: list, items: list[tuple]) -> list[tuple]:
    """Return ``(n_words, n_hit, contaminated, item_ids)`` per text by brute-force n-gram search."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = terms(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    results = []
    for words in map(terms, texts):
        hit_positions, matched_ids = set(), set()
        for n in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - n + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + n]):
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                len(words),
                len(hit_positions),
                0 < len(hit_positions) >= len(words) / 20,
                sorted(matched_ids),
            )
        )
    return results


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_contamination_matches_brute_force_reference(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(positional_index, "MAX_BROADCAST_PROBES", broadcast_limit)
    rng = random.Random(6)
    items = [(item_id, prose(item_id, 10 + item_id)) for item_id in range(12)]
    items += [
        (20, items[9][1]),
        items[8],
        (21, "É é"),
        (22, "X!"),
        (23, "la " * 14),
        (24, None),
    ]
    items += [(25, "?"), (None, prose(30, 15))]
    texts = [
        *ODD_TEXTS,
        "é é",
        "la " * 12,
        "La, " * 40,
        f"{prose(99, 100_000)} {items[5][1]}",
    ]
    for seed in range(100, 200):
        item_words = [(text or "").split() for _, text in rng.sample(items, 2)]
        excerpts = [
            ", ".join(words[rng.randrange(3) :]).title() for words in item_words
        ]
        texts.append(
            f"{excerpts[0]} {prose(seed, rng.choice([0, 30, 500]))}\n{excerpts[1]}"
        )

    result_df = measure_contamination(
        with_clashing_columns(documents(spark, texts)), benchmark(spark, items)
    )
    rows = [row for _, row in sorted(collect_by_id(result_df).items())]
    actual = [(row.n_words, row.n_hit, row.contaminated, row.item_ids) for row in rows]
    assert actual == reference_contamination(texts, items)


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    docs = documents(
        spark, ["a b c", "x A x b, c", "a x x b x c", "c b a", "a a b c", "b c"]
    )
    PositionalIndex.build(docs, str(tmp_path))
    index = PositionalIndex.open(spark, str(tmp_path))
    assert index.postings.count() == 23
    phrases_df = create_small_df(
        spark, [("a B c",), ("a unknown",), ("",), (None,)], "phrase string"
    )

    def find_matches(slop: int):
        matches_df = index.search(docs, phrases_df, slop).selectExpr(
            "doc_id", "inline(matches)"
        )
        return set(collect_row_counts(matches_df, "doc_id", "start", "end", "exact"))

    assert find_matches(0) == {(0, 0, 3, True), (4, 1, 4, True)}
    assert find_matches(2) == {
        (0, 0, 3, True),
        (4, 1, 4, True),
        (1, 1, 5, False),
        (4, 0, 4, False),
    }


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark_text = prose(1, 13)
    at_limit = f"{benchmark_text} {prose(2, 247)}"
    below_limit = f"{benchmark_text} {prose(2, 248)}"
    rows = [
        (1, at_limit),
        (1, below_limit),
        (1, below_limit),
        (None, benchmark_text),
        (None, prose(3)),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, benchmark_text)]))
    assert collect_row_counts(clean_df, "doc_id", "text") == {
        (1, below_limit): 2,
        (None, prose(3)): 1,
        (4, None): 1,
    }
    assert_extra_columns_preserved(clean_df, docs)
    assert_no_python_udfs(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = measure_contamination(
        documents(spark, [(None, "a b")] * 2), benchmark(spark, [])
    )
    assert collect_row_counts(
        result_df, "doc_id", "n_words", "n_hit", "contaminated"
    ) == {(None, 2, 0, False): 2}
