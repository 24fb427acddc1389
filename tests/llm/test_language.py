from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_row_counts,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from varve.frames import create_small_df
from varve.llm.language import fit_language_model, identify_languages

# Synthetic languages. The second is written in two scripts, which a single centroid cannot cover.
SYLLABLES = {
    ("aa", "latin"): "ta ko mi na ru se".split(),
    ("bb", "latin"): "sch ung ver ei lich öd".split(),
    ("bb", "greek"): "κα λο μη συν ος τε".split(),
}


def generate_text(variant: tuple, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[variant]
    lengths = [rng.randint(1, 3) for _ in range(num_words)]
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string").repartition(3)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (variant[0], generate_text(variant, seed))
        for variant in SYLLABLES
        for seed in range(40)
    ]
    rows += [rows[0]] * 60 + [(None, "unlabelled"), ("cc", None), ("cc", "123 ?")]
    return with_clashing_columns(make_labelled_df(spark, rows))


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(
        examples, centroids_per_language=2, sample_per_language=30
    )


def test_fits_one_centroid_per_script(spark, examples, model):
    assert model.languages == ["aa", "aa", "bb", "bb"]
    texts = [
        generate_text(variant, 100, n).upper()
        for n in (80, 50_000)
        for variant in SYLLABLES
    ]
    predictions = collect_by_id(
        identify_languages(with_clashing_columns(documents(spark, texts)), model)
    )
    assert [predictions[doc_id].language for doc_id in range(6)] == [
        "aa",
        "bb",
        "bb",
    ] * 2

    single_centroid_model = fit_language_model(
        examples, centroids_per_language=1, sample_per_language=30
    )
    for doc_id, row in collect_by_id(
        identify_languages(documents(spark, texts), single_centroid_model)
    ).items():
        assert (
            row.nearest_language == "aa"
            or row.similarity + 0.1 < predictions[doc_id].similarity <= 1
        )


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(("aa", "latin"), 1, 300)
        + " "
        + generate_text(("bb", "latin"), 1, 100_000)
    )
    assert (
        identify_languages(documents(spark, [text]), model).first().nearest_language
        == "bb"
    )


def test_unknown_language_is_undetermined(spark, model):
    predictions_df = identify_languages(
        documents(spark, ["совсем другой язык", "zzyx qwop"]), model
    )
    for row in predictions_df.collect():
        assert row.language == "und" and row.nearest_language in ("aa", "bb")


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(
        spark, [(None, text) for text in (None, None, "", "12 + 3 \U0001f600")]
    )
    predictions_df = identify_languages(docs_df, model)
    assert collect_row_counts(
        predictions_df, "nearest_language", "similarity", "language"
    ) == {("und", 0.0, "und"): 4}


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_language_model(
        examples.repartition(5), centroids_per_language=2, sample_per_language=30
    )
    assert (
        np.array_equal(refitted_model.centroids, model.centroids)
        and refitted_model.radii == model.radii
    )


def test_handles_empty_input_and_tied_languages(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(documents(spark, ["word"]), empty_model).first().language
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    tied_model = fit_language_model(
        make_labelled_df(spark, [("bb", "word"), ("aa", "word")])
    )
    assert (
        identify_languages(documents(spark, ["word"]), tied_model).first().language
        == "aa"
    )


def test_rejects_too_many_centroids(examples):
    with pytest.raises(ValueError, match="centroids"):
        fit_language_model(examples, centroids_per_language=1000)
