from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ODD_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from varve.llm.suffix_tree import fit_suffix_tree, score_texts
from varve.session import settings_applied


def tokens(text: str | None) -> tuple:
    return (*(text or "").encode().lower().split(), b"")


def chain(seed: int, phrases: int = 30) -> str:
    """Generate text of independent phrases where the word after ``x`` depends on the one before."""
    rng = random.Random(seed)
    choices = ["a x b", "C x d", "p", "q", "r", f"rare{seed}", "w" * 70]
    return " ".join(rng.choices(choices, [5, 5, 9, 9, 9, 1, 1], k=phrases))


class ReferenceSuffixTree:
    """Dictionary-based reference model that scores each word using the longest retained suffix."""

    def __init__(self, texts: list):
        self.counts = Counter(
            words[i : i + size]
            for words in map(tokens, texts)
            for size in range(1, 5)
            for i in range(len(words) - size + 1)
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.denominator = sum(unigram_counts) + len(unigram_counts) + 1
        self.listed = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= 3:
                self.listed[ngram[:-1]][ngram[-1]] = count
        penalty = math.log(sum(unigram_counts) + 1) / 2
        retained_contexts = [
            c
            for c, successors in self.listed.items()
            if self.divergence(c) > penalty * len(successors)
        ]
        self.states = {
            (),
            *(
                context[i:]
                for context in retained_contexts
                for i in range(len(context))
            ),
        }

    def backoff(self, context: tuple) -> float:
        successors = self.listed[context]
        context_count = self.counts[context]
        backoff_mass = 1 - sum(
            self.probability(context[1:], word) for word in successors
        )
        return (
            (context_count - sum(successors.values()) + 16 * backoff_mass)
            / (context_count + 16)
            / backoff_mass
        )

    def probability(self, context: tuple, word: bytes) -> float:
        if not context:
            return (self.counts[word,] + 1) / self.denominator
        parent_prob = self.probability(context[1:], word)
        if word not in self.listed[context]:
            return parent_prob * self.backoff(context)
        return (self.listed[context][word] + 16 * parent_prob) / (
            self.counts[context] + 16
        )

    def divergence(self, context: tuple) -> float:
        successors = self.listed[context]
        return (self.counts[context] - sum(successors.values())) * math.log(
            self.backoff(context)
        ) + sum(
            count
            * math.log(
                self.probability(context, word) / self.probability(context[1:], word)
            )
            for word, count in successors.items()
        )

    def score(self, text: str | None, depth: int = 3) -> float:
        words, total = tokens(text), 0.0
        for i, word in enumerate(words):
            suffixes = (words[start:i] for start in range(max(i - depth, 0), i + 1))
            state = next(suffix for suffix in suffixes if suffix in self.states)
            total += math.log10(self.probability(state, word))
        return total


TRAINING_TEXTS = [*map(chain, range(150)), *ODD_TEXTS, *["one fixed line of words"] * 9]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(with_clashing_columns(documents(spark, TRAINING_TEXTS)))


def test_scores_match_reference(spark, tree):
    texts = [
        *TRAINING_TEXTS[140:],
        *map(chain, range(200, 220)),
        " x  b\n",
        chain(300, 10_000),
    ]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert tree.weights.filter("depths = 1").count() == len(reference.states) - 1
    for doc_id, row in collect_by_id(
        score_texts(with_clashing_columns(documents(spark, texts)), tree)
    ).items():
        words = tokens(texts[doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(words),
            sum((w,) in reference.counts for w in words),
        )
        assert row.root_score == pytest.approx(
            reference.score(texts[doc_id], depth=0), rel=1e-9
        )
        assert row.score == pytest.approx(reference.score(texts[doc_id]), rel=1e-9)


def test_ngrams_below_min_share_are_learned_and_scored(spark):
    texts = [*TRAINING_TEXTS[140:], *map(chain, range(200, 210))]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    tree = fit_suffix_tree(documents(spark, TRAINING_TEXTS), min_share=0.05)
    for doc_id, row in collect_by_id(
        score_texts(documents(spark, texts), tree)
    ).items():
        words = tokens(texts[doc_id])
        contexts = (words[i - n : i] for n in (1, 2, 3) for i in range(n, len(words)))
        total_depth = sum(context in reference.states for context in contexts)
        assert row.score == pytest.approx(reference.score(texts[doc_id]), rel=1e-9)
        assert row.mean_depth == pytest.approx(total_depth / len(words))


def test_word_length_does_not_affect_score_or_depth(spark):
    short_text = "see here for more"
    long_text = f"visit {'w' * 5000} at once"
    tree = fit_suffix_tree(documents(spark, [short_text, long_text] * 20))
    scored = collect_by_id(score_texts(documents(spark, [short_text, long_text]), tree))
    assert scored[1].score == pytest.approx(scored[0].score, rel=1e-9)
    assert scored[1].mean_depth == scored[0].mean_depth > 0


def test_retains_only_informative_contexts():
    states = ReferenceSuffixTree(TRAINING_TEXTS).states
    assert {(b"x",), (b"a", b"x"), (b"c", b"x")} <= states
    assert not {(b"p", b"q"), (b"p", b"a", b"x")} & states


def test_probabilities_sum_to_one_for_each_state():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    words = [b"unseen", *(ngram[0] for ngram in reference.counts if len(ngram) == 1)]
    for state in reference.states:
        assert sum(
            reference.probability(state, word) for word in words
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_than_shuffled_text(spark, tree):
    words = chain(500, 200).split()
    texts = [" ".join(words), " ".join(random.Random(7).sample(words, len(words)))]
    scores = collect_by_id(score_texts(documents(spark, texts), tree))
    assert scores[0].score > scores[0].root_score > scores[1].score


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    empty_tree = fit_suffix_tree(documents(spark, []))
    scored_df = score_texts(
        documents(spark, [(None, "a b"), (None, "a b"), (1, None)]), empty_tree
    )
    row_counts = collect_row_counts(scored_df, "doc_id", "n_tokens", "n_known", "score")
    assert row_counts == {(None, 3, 0, 0): 2, (1, 1, 0, 0): 1}
    assert score_texts(documents(spark, []), empty_tree).collect() == []


def test_handles_frequent_unigrams_without_frequent_bigrams(spark):
    texts = ["a b", "a c", "a d"]
    docs_df = documents(spark, texts)
    scored = collect_by_id(score_texts(docs_df, fit_suffix_tree(docs_df)))
    assert scored[0].score == pytest.approx(ReferenceSuffixTree(texts).score("a b"))


def test_workspace_retains_only_model_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "varve.sources.workspace._shared_folder", lambda _: str(tmp_path)
    )
    docs_df = documents(spark, TRAINING_TEXTS)
    tree = fit_suffix_tree(docs_df, max_depth=1, min_share=0.05)
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        scored = collect_by_id(score_texts(docs_df, tree))

    assert [scored[n].n_known for n in range(len(TRAINING_TEXTS))] == [
        *map(len, map(tokens, TRAINING_TEXTS))
    ]
    model_files = {
        uri.split("/")[-1]
        for uri in tree.vocabulary.inputFiles() + tree.weights.inputFiles()
    }
    assert {path.name for path in tmp_path.rglob("*.parquet")} == model_files


def test_scoring_does_not_explode_documents_per_weight_bucket(spark, tree, monkeypatch):
    texts = [*map(chain, range(400))]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    docs_df = documents(spark, texts).coalesce(1)
    observations = []
    map_in_arrow = type(docs_df).mapInArrow

    def map_and_count_rows(df, *args):
        observations.append(Observation())
        return map_in_arrow(df, *args).observe(
            observations[-1], F.count("*").alias("rows")
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_and_count_rows)
    join_only_tree = replace(tree, common_count=tree.total_tokens)
    num_buckets = 16
    with settings_applied(spark, {"spark.sql.shuffle.partitions": num_buckets}):
        scored = collect_by_id(score_texts(docs_df, join_only_tree))

    assert [scored[n].score for n in range(400)] == pytest.approx(
        [*map(reference.score, texts)], 1e-9
    )
    assert (
        len(texts)
        <= max(observation.get["rows"] for observation in observations)
        <= len(texts) + num_buckets
    )


def test_vocabulary_lookup_distinguishes_words_differing_at_any_byte(spark):
    known_words = ["a" * size for size in range(1, 42)]
    mutated_words = [
        f"{w[:i]}{c}{w[i + 1 :]}"
        for w in known_words
        for i in range(len(w))
        for c in "\0bé"
    ]
    tree = fit_suffix_tree(documents(spark, known_words), max_depth=0)
    texts = [" ".join(known_words * 500), " ".join(mutated_words)]
    scored = collect_by_id(score_texts(documents(spark, texts), tree))
    assert (scored[0].n_known, scored[1].n_known) == (500 * len(known_words) + 1, 1)
