"""Nearest-centroid language identification with several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.columns import with_struct_fields, text_or_empty
from varve.llm.workers import map_per_value, count_by_key

UNDETERMINED = "und"
# Character n-grams up to this length are hashed to 2 ** FEATURE_BITS features.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# The model is shipped to every task, so models larger than 256 MB are rejected.
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters learned by ``fit_language_model``.

    Attributes:
        idf: The inverse document frequency of each feature.
        centroids: Unit-length centroid vectors, one per column.
        languages: The language of each centroid.
        radii: The maximum cosine distance at which a text is assigned to each language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: dict[str, float]


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    max_deviations: float = 3.0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies and radii are computed on all rows rather than on the sample.

    Args:
        sample_per_language: Maximum number of distinct texts per language used to fit the
            centroids, sampled by hash.
        max_deviations: A language's radius is the mean distance of its texts to their nearest
            centroid, plus this many standard deviations.
    """
    examples = labelled_df.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = examples.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    lang_counts = lang_counts.limit(MAX_CENTROIDS + 1).collect()
    if len(lang_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"these languages would need more than {MAX_CENTROIDS} centroids"
        )
    if not lang_counts:
        return LanguageModel(
            np.ones(NUM_FEATURES, np.float32), np.zeros((NUM_FEATURES, 0)), [], {}
        )

    idf = _compute_idf(examples, sum(n_rows for _, n_rows, _ in lang_counts))
    sample = _sample_per_language(
        examples,
        {lang: n_distinct for lang, _, n_distinct in lang_counts},
        sample_per_language,
    )
    model = LanguageModel(
        idf, *_fit_centroids(sample, idf, centroids_per_language), radii={}
    )

    distance = 1 - F.col("similarity")
    radius = F.avg(distance) + max_deviations * F.stddev_pop(distance)
    radii = (
        identify_languages(examples, model)
        .groupBy("lang")
        .agg(F.ceil(radius * 1000) / 1000)
    )
    return replace(model, radii=dict(radii.collect()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language predictions based only on each document's full text, without a shuffle.

    - ``nearest_language``: the language of the nearest centroid, with ties broken by name.
    - ``similarity``: the cosine similarity to that centroid, from 0 to 1.
    - ``language``: the nearest language, or ``und`` if the text is outside its radius.

    If the text is null or has no letters, or the model is empty, both languages are ``und`` and
    the similarity is 0. Existing columns with these names are replaced.
    """

    def make_predictor() -> Callable[[str], tuple]:
        vectorizer = Vectorizer()

        def predict(text: str) -> tuple:
            features, weights = vectorizer.unit_vector(text, model.idf)
            if not len(features) or not model.languages:
                return UNDETERMINED, 0.0, UNDETERMINED
            similarities = weights @ model.centroids.take(features, axis=0)
            nearest = model.languages[similarities.argmax()]
            similarity = min(float(similarities.max()), 1.0)
            within_radius = 1 - similarity <= model.radii.get(nearest, 1.0)
            return nearest, similarity, nearest if within_radius else UNDETERMINED

        return predict

    result_schema = (
        "struct<nearest_language: string, similarity: double, language: string>"
    )
    return with_struct_fields(
        docs, map_per_value(make_predictor, text_or_empty(), result_schema)
    )


class Vectorizer:
    """Converts text to hashed character n-grams, treating each run of non-letters as one space."""

    def __init__(self):
        self._is_letter = np.strings.isalpha(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        )

    def counts(self, text: str) -> SparseVector:
        """Return a text's feature indices and counts; both are empty if it has no letters."""
        code_points = np.frombuffer(
            f" {text.casefold()} ".encode("utf-32-le"), np.uint32
        )
        letter_mask = self._is_letter.take(code_points)
        keep_mask = letter_mask | np.append(letter_mask.any(), letter_mask[:-1])
        code_points = (code_points * letter_mask).compress(keep_mask)

        state, hashes = np.ones_like(code_points), []
        for offset in range(MAX_NGRAM_LENGTH):
            last_chars = code_points[offset:]
            state = (state[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
            hashes.append(state >> (32 - FEATURE_BITS))
            state = state ^ (state >> 15)
        return np.unique(np.concatenate(hashes), return_counts=True)

    def unit_vector(self, text: str, idf: np.ndarray) -> SparseVector:
        """Return a text's feature indices and their L2-normalized TF-IDF weights.

        Counts use square-root scaling. Log scaling would push very long texts away from their
        language's centroids.
        """
        features, counts = self.counts(text)
        weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
        return features.view(np.int32), weights / np.sqrt(weights @ weights)


def _compute_idf(examples: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        vectorizer = Vectorizer()
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch.to_pylist():
                doc_counts[vectorizer.counts(text)[0]] += 1
        seen_features = np.flatnonzero(doc_counts)
        yield seen_features, doc_counts[seen_features]

    counts = count_by_key(
        examples, F.col("text"), count_doc_frequencies, "long"
    ).toArrow()
    frequencies = np.bincount(
        counts["key"].to_numpy(), counts["count"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Take a bottom-k hash sample of each language's texts, prefiltering to limit the shuffle."""
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    sampling_rates = F.map_from_arrays(
        F.lit(list(distinct_counts)),
        F.lit(
            [
                (2 * sample_size + 20) / max(n_distinct, 1)
                for n_distinct in distinct_counts.values()
            ]
        ),
    )
    candidates_df = examples.filter(
        hash_fraction < sampling_rates[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "text")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= sample_size)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, list[str]]:
    """Cluster each language in its own task, holding only bounded-size vectors in memory."""

    def cluster_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer, vectors = Vectorizer(), {}
        for batch in batches:
            for row in batch.to_pylist():
                vectors[row["rank"]] = vectorizer.unit_vector(row["text"], idf)
        centroids = _spherical_kmeans(
            [vectors[rank] for rank in sorted(vectors)], n_clusters
        )
        languages = [row["lang"]] * len(centroids)
        centroid_ids = np.arange(len(centroids))
        yield pa.record_batch(
            {"lang": languages, "number": centroid_ids, "centroid": list(centroids)}
        )

    schema = "lang string, number long, centroid array<float>"
    table = sample.groupBy("lang").applyInArrow(cluster_language, schema).toArrow()
    table = table.sort_by([("lang", "ascending"), ("number", "ascending")])
    values = table["centroid"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, NUM_FEATURES).T.copy(), table["lang"].to_pylist()


def _spherical_kmeans(vectors: list[SparseVector], n_clusters: int) -> np.ndarray:
    """Return up to ``n_clusters`` unit-length centroids, one per row, omitting empty clusters."""
    assignments = [index % n_clusters for index in range(len(vectors))]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums / np.where(norms > 0, norms, 1)[:, None]
        new_assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
        if new_assignments == assignments:
            break
        assignments = new_assignments
    return centroids[norms > 0]
