"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.frames import union_all
from varve.llm.columns import (
    count_covered_positions,
    document_key,
    let,
    set_aside,
    shingles,
    text_or_empty,
    extract_words,
)
from varve.llm.positional_index import TERM_PATTERN, PositionalIndex, extract_terms
from varve.operators.skew import salted_join
from varve.sources.workspace import materialize, scratch_dir


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    Attributes:
        window_words: Length in words of the benchmark n-grams to search for. Shorter items are
            searched for in full, and items without words are skipped.
        slop: Maximum number of extra words within a match; zero requires exact phrases.
        min_percent: Minimum percentage of a document's words that matches must cover.
    """

    window_words: int = 13
    slop: int = 0
    min_percent: int = 5

    def is_met(self, n_hit: Column, n_words: Column) -> Column:
        """Return whether the matched word count reaches the contamination threshold."""
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * n_words)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    Args:
        index: A prebuilt index of ``docs``. If omitted, a temporary one is built for this search.

    Returns:
        One row per input row, including duplicates: ``doc_id``, ``n_words``, ``n_hit`` (words
        covered by any match), ``contaminated``, the ``matches`` from ``PositionalIndex.search``,
        and the sorted ``item_ids`` that matched. A null or empty text has no words and is clean.
        An item with a null id counts toward ``n_hit`` but is not listed.
    """
    phrases = _benchmark_phrases(benchmark, rule)
    results_df = _search_phrases(docs.select("doc_id", "text"), phrases, rule, index)
    matches_df = materialize(
        results_df.select(
            document_key().alias("document"), _word_count().alias("n_words"), "matches"
        )
    )
    matched_phrases_df = matches_df.select(
        "document", F.explode(F.array_distinct("matches.phrase")).alias("phrase")
    )
    item_ids_df = (
        salted_join(matched_phrases_df, phrases, "phrase", "document")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    coverage_df = matches_df.withColumn(
        "n_hit", count_covered_positions(F.col("matches"))
    )
    overlapping_df = coverage_df.filter("n_hit > 0").join(
        item_ids_df, "document", "left"
    )
    return union_all([coverage_df.filter("n_hit = 0"), overlapping_df]).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        rule.is_met(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "matches",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Drop the rows ``measure_contamination`` flags, preserving clean duplicates and the schema."""
    results_df = _search_phrases(
        set_aside(docs, "matches"), _benchmark_phrases(benchmark, rule), rule, index
    )
    is_clean = let(
        count_covered_positions(F.col("matches")),
        lambda n_hit: ~rule.is_met(n_hit, _word_count()),
    )
    return results_df.filter(is_clean).drop("matches").toDF(*docs.columns)


def _search_phrases(
    docs: DataFrame,
    phrases: DataFrame,
    rule: ContaminationRule,
    index: PositionalIndex | None,
) -> DataFrame:
    if index:
        return index.search(docs, phrases, rule.slop)
    with scratch_dir(docs.sparkSession, "index") as index_dir:
        return PositionalIndex.build(docs, index_dir).search(docs, phrases, rule.slop)


def _benchmark_phrases(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    phrases = let(
        extract_terms(text_or_empty()), lambda terms: shingles(terms, rule.window_words)
    )
    return benchmark.select(
        "item_id", F.explode(F.array_distinct(phrases)).alias("phrase")
    )


def _word_count() -> Column:
    return F.size(extract_words(text_or_empty(), TERM_PATTERN)).cast("long")
