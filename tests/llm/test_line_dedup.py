from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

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
from varve.llm import line_dedup
from varve.llm.line_dedup import drop_repeated_chunks, remove_repeated_chunks


def lines(start_seed: int, count: int) -> str:
    return "\n".join(prose(seed, 5) for seed in range(start_seed, start_seed + count))


def reference_line_dedup(texts: list, passage_words: int = 50) -> list:
    """Deduplicate chunks in one sequential pass, tracking every chunk seen so far."""

    def rolling_hash(prev_hash: int, next_hash: int) -> int:
        return ((prev_hash << 1 | prev_hash >> 63) ^ next_hash ^ 1 << 63) % 2**64

    def find_shortest_passage(word_counts: list, indices: range) -> list:
        total = 0
        for i in indices:
            if (total := total + word_counts[i]) > passage_words:
                return [(min(indices[0], i), max(indices[0], i) + 1)]
        return []

    seen, results = set(), []
    for text in texts:
        parts = re.split(r"\n(?=[ \t\v\f\r]*[^ \t-\r])", text or "")
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        pair_hashes = [rolling_hash(*pair) for pair in pairwise(hashes)]
        interior_indices = range(1, len(pair_hashes) - 1)
        boundaries = [
            i + 1
            for i in interior_indices
            if pair_hashes[i - 1] > pair_hashes[i] <= pair_hashes[i + 1]
        ]
        chunks = [*pairwise([0, *boundaries, len(parts)])] if len(parts) > 1 else []
        word_counts = [len(part.encode().split()) for part in parts]
        for i in range(len(parts)):
            chunks += find_shortest_passage(word_counts, range(i, len(parts)))
            chunks += find_shortest_passage(word_counts, range(i, -1, -1))
        removed_indices = set()
        for start, end in sorted(set(chunks)):
            if (
                content := (*parts[start : end - 1], parts[end - 1].partition("\n")[0])
            ) in seen:
                removed_indices.update(range(start, end))
            seen.add(content)
        deduped_text = "\n".join(
            part for i, part in enumerate(parts) if i not in removed_indices
        )
        results.append(None if text is None else deduped_text)
    return results


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_matches_sequential_reference(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            line_dedup, "_content_hash", lambda content: F.length(content) % 3
        )
    rng = random.Random(3)
    blocks = [lines(20 * n, n) for n in range(1, 12)] + [
        "",
        " ",
        "same\nsame",
        prose(7, 51),
    ]
    texts = ["\n".join(rng.choices(blocks, k=rng.randrange(7))) for _ in range(150)]
    texts += [*ODD_TEXTS, *ODD_TEXTS, lines(1000, 20_000) + "\n" + lines(5000, 20_000)]
    result = collect_by_id(remove_repeated_chunks(documents(spark, texts)))
    for doc_id, (text, expected) in enumerate(zip(texts, reference_line_dedup(texts))):
        assert result[doc_id].text == expected
        assert result[doc_id].removed_chars == len(text or "") - len(expected or "")


def test_removes_only_duplicate_passage_lines_at_any_offset(spark):
    passage = lines(0, 40)
    texts = [
        f"{lines(100 * n, n)}\n{passage}\n{lines(100 * n + 50, 3)}" for n in range(1, 9)
    ]
    deduped_df = remove_repeated_chunks(documents(spark, texts))
    assert_no_python_udfs(deduped_df)
    for doc_id, row in collect_by_id(deduped_df).items():
        removed_lines = set(texts[doc_id].split("\n")) - set(row.text.split("\n"))
        assert (
            removed_lines <= set(passage.split("\n"))
            and len(removed_lines) == row.removed_lines
        )
        assert len(removed_lines) >= 30 if doc_id else not removed_lines


def test_fully_removes_short_passage_regardless_of_surrounding_lines(spark):
    layouts = [[30] * count for count in range(2, 9)]
    layouts += [[25, 26], [30, 30, 2], [2, 30, 30], [3, 60, 3], [7] * 8, [1] * 51]
    texts, expected = [], []
    for layout_index, word_counts in enumerate(layouts):
        passage = "\n".join(
            prose(100 * layout_index + i, num_words)
            for i, num_words in enumerate(word_counts)
        )
        for occurrence, separator in enumerate(["\n", "\n", "\n\n", "\n \n"]):
            before, after = (prose(seed + len(texts), 30) for seed in (10_000, 20_000))
            texts.append(f"{before}\n{passage}{separator}{after}")
            expected.append(f"{before}\n{after}" if occurrence else texts[-1])
    result = collect_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert [result[doc_id].text for doc_id in range(len(texts))] == expected


def test_removes_single_line_only_above_passage_threshold(spark):
    texts = [
        f"{prose(n, 5)}\n{prose(20, 50)}\n{prose(n + 5, 5)}\n{prose(21, 51)}"
        for n in (1, 2)
    ]
    docs_df = documents(spark, texts)
    assert (
        collect_by_id(remove_repeated_chunks(docs_df))[1].text
        == texts[1].rpartition("\n")[0]
    )
    assert (
        collect_by_id(remove_repeated_chunks(docs_df, passage_words=None))[1].text
        == texts[1]
    )


def test_drops_duplicate_documents_but_keeps_identical_rows_and_empty_texts(spark):
    text = lines(0, 9)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "a"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_repeated_chunks(docs_df)
    assert collect_row_counts(deduped_df, "doc_id", "text") == {
        (2, text): 2,
        **dict.fromkeys(rows[4:], 1),
    }
    assert_extra_columns_preserved(deduped_df, docs_df)
    assert drop_repeated_chunks(documents(spark, [])).collect() == []
