from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import (
    ODD_TEXTS,
    assert_no_python_udfs,
    assert_extra_columns_preserved,
    collect_row_counts,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from varve.llm.quality import QualityRule, assess_quality, drop_low_quality
from varve.llm.queries import read_table


def reference_quality_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "é#\t", "\n", "\r\n", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [*ODD_TEXTS, "a " * 8, "a " * 9, f"{prose(1, 60_000)}\n{prose(1, 20_000)}"]
    assessed = collect_by_id(
        assess_quality(with_clashing_columns(documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        assert (
            reference_quality_counts(text).items() <= assessed[doc_id].asDict().items()
        ), text


def test_each_default_rule_flags_matching_low_quality_text(spark):
    # Synthetic low-quality texts, one per rule.
    lines = [prose(seed, 7) for seed in range(8)]
    cases = {
        "length": prose(1, 19),
        "repetition": f"{prose(2, 20)} {prose(3, 20)} {prose(2, 20)}",
        "word_length": prose(4, 30) + " " + "x" * 400,
        "symbols": prose(5, 30) + " ####",
        "stop_words": prose(6).upper(),
        "duplicate_lines": "\nhome\nhome\nhome\n".join(
            prose(seed, 30) for seed in range(3)
        ),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
    }
    assessed = collect_by_id(
        assess_quality(documents(spark, [*cases.values(), "\n".join(lines)]))
    )
    results = [(row.failed_rules, row.kept) for _, row in sorted(assessed.items())]
    assert results == [*(([name], False) for name in cases), ([], True)]


def test_ratio_bounds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.1, at_most=0.29)
    ]
    texts = ["a " * 99 + "a" + "#" * num_symbols for num_symbols in (9, 10, 29, 30)]
    assert set(collect_by_id(drop_low_quality(documents(spark, texts), rules))) == {
        1,
        2,
    }
    assert drop_low_quality(documents(spark, texts), rules=[]).count() == 4


def test_filter_preserves_columns_and_duplicate_rows(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_row_counts(drop_low_quality(docs_df), "doc_id") == {
        (1,): 2,
        (None,): 1,
    }
    assert_extra_columns_preserved(drop_low_quality(docs_df), docs_df)
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_assessments_agree_with_labels(spark, sample_dir):
    assessed_df = assess_quality(read_table(spark, sample_dir))
    assert_no_python_udfs(assessed_df)
    assert "Exchange" not in get_executed_plan(
        assessed_df
    ) and "Generate" not in get_executed_plan(assessed_df)
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = assessed_df.filter("n_words >= 20").join(labels_df, "doc_id")
    confusion_matrix = collect_row_counts(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
