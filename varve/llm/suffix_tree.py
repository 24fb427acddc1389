"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenized into ASCII-lowercased words followed by one end token. The root of the tree is
the add-one smoothed unigram distribution. Deeper nodes are contexts of increasing length, each
storing the tokens that follow it at least ``min_count`` times. The remaining probability mass backs
off to the parent, which is the context without its first word.

The tree is stored as a distributed table, with tokens and n-grams keyed by 64-bit hashes. At most
``1 / min_share`` n-grams of a given length can each make up ``min_share`` of a corpus. This bounded
set of hot keys is sent to every task, since it would otherwise skew a join. The other n-grams are
joined: they are packed into arrays and shuffled to the tasks that hold their weights, and their
contributions to each text come back in arrays to be summed per batch of texts. A response never has
more entries than its request.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.llm.columns import text_or_empty
from varve.llm.workers import list_array, per_batch, count_by_key
from varve.operators.skew import compute_salt_counts, salted_join
from varve.sources.workspace import materialize, scratch_dir

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
# Performance tuning only. These never affect the results.
NGRAMS_PER_BUCKET = 1_000_000
KEYS_PER_FILTER_CELL = 4
MAX_FILTER_CELLS = 1 << 22
KEYS_PER_BLOCK = 1 << 14
SHORT_WORD_BYTES = 32

_SCORE_TERM_TYPES = {
    "n_known": "long",
    "log_counts": "double",
    "lift": "double",
    "depths": "long",
}
_NGRAM_SCORE_TERMS = ("lift", "depths")
_SUMS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, lift double, depths long"
)
_REQUEST_SCHEMA = "batch long, bucket int, keys array<long>, offsets array<int>"
_RESPONSE_SCHEMA = """n_tokens long, batch long, offsets array<int>, n_known array<long>,
    log_counts array<double>, lift array<double>, depths array<long>"""
_PACKED_NGRAM_SCHEMA = (
    "bucket long, context array<long>, suffix array<long>, count array<long>"
)
_NGRAM_SCHEMA = "key long, context long, suffix long, count long"


@dataclass(frozen=True)
class SuffixTree:
    """The fitted model returned by ``fit_suffix_tree``.

    Attributes:
        vocabulary: Every training token as ``word``, with its ``count`` and ``key``.
        weights: The ``key`` and ``count`` of each token or n-gram that affects a score, and what
            each occurrence adds to a text's ``n_known``, ``log_counts``, ``lift`` and ``depths``.
            ``depths`` is 1 for contexts that are states of the tree.
        common_count: The minimum count for a row of the weights to be sent to every task.
    """

    vocabulary: DataFrame
    total_tokens: int
    distinct_tokens: int
    weights: DataFrame
    max_depth: int
    common_count: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_share: float = 1e-6,
    min_count: int = 3,
    prior_weight: float = 16.0,
    penalty: float = 1.0,
) -> SuffixTree:
    """Fit a suffix tree on full counts over all texts, with one pass per context length.

    Duplicate rows are counted each time. A null or empty text counts as one end token.

    Args:
        max_depth: The maximum context length, in words.
        min_share: N-grams with at least this share of all tokens are scored from memory, and the
            rest through a join. The scores are the same either way.
        min_count: The minimum number of times a token must follow a context to be stored with it.
        prior_weight: The number of pseudo-counts drawn from the parent to smooth a context.
        penalty: A context is retained if its count times its Kullback-Leibler divergence from its
            parent exceeds this multiple of the Bayesian information criterion (BIC) penalty for
            its n-grams.
    """
    if min_share <= 0 or prior_weight <= 0:
        raise ValueError("min_share and prior_weight must be positive")
    token_counts = count_by_key(docs, text_or_empty(), _count_tokens, "string").toDF(
        "word", "count"
    )
    key = per_batch(lambda: _hash_words, F.col("word"), "long")
    vocabulary = materialize(token_counts.withColumn("key", key))
    total, distinct = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    root_probability = ((F.col("count") + 1) / (total + distinct + 1)).alias(
        "probability"
    )
    prev_level = vocabulary.where(F.col("count") >= min_count).select(
        "key", "count", root_probability, F.lit(None).cast("long").alias("suffix")
    )
    levels, spark = [], docs.sparkSession
    with scratch_dir(spark, "levels") as levels_dir:
        for depth in range(1, max_depth + 1):
            with scratch_dir(spark, "runs") as counts_dir:
                ngrams = _count_ngrams(
                    docs, depth, _BloomFilter(prev_level), min_count, total
                )
                smoothed = _smooth_probabilities(
                    materialize(ngrams, counts_dir), prev_level, prior_weight
                )
                prev_level = materialize(smoothed, levels_dir)
            levels.append(prev_level)

        states = _select_states(
            levels, prior_weight, penalty * math.log(total + 1) / 2, levels_dir
        )
        weights = materialize(_compute_weights(vocabulary, levels, states))
    return SuffixTree(
        vocabulary, total, distinct, weights, max_depth, math.ceil(min_share * total)
    )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score texts, conditioning each token on the longest retained suffix of the preceding words.

    Returns:
        One row per input row, including duplicates: ``doc_id``; ``n_tokens``; ``n_known``, the
        number of tokens seen in training; ``score``, the log10 probability of the whole text;
        ``root_score``, the same under the unigram model; ``perplexity``; and ``mean_depth``, the
        mean length of the contexts used. A null or empty text counts as one end token. A tree
        fitted on an empty corpus scores every text 0.
    """
    is_common = F.col("count") >= tree.common_count
    common_weights = (
        tree.weights.where(is_common).drop("count").toArrow().combine_chunks()
    )
    rare_weights = tree.weights.where(~is_common).drop("count")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions, math.ceil(rare_weights.count() / NGRAMS_PER_BUCKET)
    )
    bloom_filter = _BloomFilter(tree.weights)
    max_depth = tree.max_depth

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pd.Index(common_weights["key"].to_numpy())
        for batch in batches:
            yield from _summarize(
                common_weights, keys, bloom_filter, max_depth, num_buckets, batch
            ).to_batches()

    # Sort so that row IDs and batch boundaries are deterministic across task retries.
    texts = docs.select("doc_id", text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    sums_schema, response_schema = (
        StructType([texts.schema["doc_id"], *StructType.fromDDL(ddl)]).toNullable()
        for ddl in (_SUMS_SCHEMA, _RESPONSE_SCHEMA)
    )
    summaries = indexed_texts.mapInArrow(
        summarize, StructType([*sums_schema, *StructType.fromDDL(_REQUEST_SCHEMA)])
    )

    weights = rare_weights.withColumn(
        "bucket", F.pmod("key", F.lit(num_buckets)).cast("int")
    )
    # Spark's conversion to Arrow takes quadratic time on consecutive null arrays.
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("keys", "offsets")
    }
    totals = (
        summaries.unionByName(weights, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions(F.isnull("key"))
        .withColumns(non_null_arrays)
        .mapInArrow(_look_up_weights, response_schema)
        .groupBy("batch")
        .applyInArrow(_sum_responses, sums_schema)
    )
    log_total = math.log10(tree.total_tokens + tree.distinct_tokens + 1)
    root_score = F.col("log_counts") - F.col("n_tokens") * log_total
    score = root_score + F.col("lift")
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        score.alias("score"),
        root_score.alias("root_score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        (F.col("depths") / F.col("n_tokens")).alias("mean_depth"),
    )


def _count_ngrams(
    docs: DataFrame,
    depth: int,
    prev_level_filter: _BloomFilter,
    min_count: int,
    total_tokens: int,
) -> DataFrame:
    """Count the n-grams of ``depth + 1`` tokens that occur at least ``min_count`` times.

    ``context`` is the n-gram without its last token, and ``suffix`` the n-gram without its first.
    Most n-grams occur only once, so they are shuffled in arrays, one per batch and key bucket, and
    only those that reach ``min_count`` are expanded into rows.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(4 * num_partitions, total_tokens // NGRAMS_PER_BUCKET)
    fields = ("context", "suffix", "count")

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_batch = _NgramBatch(batch.column(0))
            for _ in range(depth - 1):
                ngram_batch.extend()
            # Prune early: an n-gram cannot be more frequent than its context or its suffix.
            ngram_batch.keep(prev_level_filter.may_hold(ngram_batch.keys))
            _, context, suffix = ngram_batch.longer_runs()
            ngrams = _sum_ngram_counts(context, suffix, np.ones_like(context))
            # The keys are sorted, so their bucket IDs are too.
            bucket_ids, sizes = np.unique(
                (ngrams["key"] >> 32) * num_buckets >> 32, return_counts=True
            )
            arrays = {field: list_array(sizes, ngrams[field]) for field in fields}
            yield pa.record_batch({"bucket": bucket_ids, **arrays})

    def merge_partial_counts(bucket: pa.Table) -> pa.Table:
        ngrams = _sum_ngram_counts(
            *(pc.list_flatten(bucket[field]).to_numpy() for field in fields)
        )
        return pa.table(ngrams).filter(ngrams["count"] >= min_count)

    packed = docs.select(text_or_empty().alias("text")).mapInArrow(
        pack_partial_counts, _PACKED_NGRAM_SCHEMA
    )
    return packed.groupBy("bucket").applyInArrow(merge_partial_counts, _NGRAM_SCHEMA)


def _smooth_probabilities(
    ngrams: DataFrame, prev_level: DataFrame, prior_weight: float
) -> DataFrame:
    """Add the ``probability`` of each n-gram's last token, smoothed towards the lower-order one.

    Also adds that lower-order probability as ``inherited``, the context's total count as
    ``visits``, and the context's own suffix as ``parent``.
    """
    suffixes = prev_level.select("key", "probability").toDF("suffix", "inherited")
    contexts = prev_level.select("key", "count", "suffix").toDF(
        "context", "visits", "parent"
    )
    joined = salted_join(ngrams, suffixes, "suffix", "key")
    joined = salted_join(
        joined, contexts, "context", "key", salts=compute_salt_counts(ngrams, "context")
    )
    smoothed_count = F.col("count") + prior_weight * F.col("inherited")
    return joined.withColumn(
        "probability", smoothed_count / (F.col("visits") + prior_weight)
    )


def _select_states(
    levels: Sequence[DataFrame],
    prior_weight: float,
    ngram_penalty: float,
    work_dir: str,
) -> list[DataFrame]:
    """Select, per level, the contexts that diverge enough from their parents, and their ancestors.

    ``backoff`` is the ratio of a token's probability in the context to that in the parent context,
    for any token that the context does not store.
    """
    residual_count = F.col("visits") - F.sum("count")
    residual_parent_mass = F.greatest(1 - F.sum("inherited"), F.lit(math.ulp(1.0)))
    backoff = (residual_count / residual_parent_mass + prior_weight) / (
        F.col("visits") + prior_weight
    )
    divergence = F.sum(F.col("count") * F.log(_lift())) + residual_count * F.log(
        backoff
    )
    states = []
    for ngrams in reversed(levels):
        contexts = ngrams.groupBy("context", "visits", "parent").agg(
            backoff.alias("backoff"),
            (divergence > ngram_penalty * F.count("*")).alias("differs"),
        )
        is_retained = F.col("differs")
        if states:
            child_counts = states[0].groupBy(F.col("parent").alias("context")).count()
            contexts = contexts.join(child_counts, "context", "left")
            is_retained |= F.isnotnull("count")
        states.insert(
            0,
            materialize(contexts.where(is_retained).drop("differs", "count"), work_dir),
        )
    return states


def _compute_weights(
    vocabulary: DataFrame, levels: Sequence[DataFrame], states: Sequence[DataFrame]
) -> DataFrame:
    """Convert the tree into additive score terms to be summed over all the n-grams of a text.

    Each state's distribution is its parent's times a factor, so the factors along the path to the
    longest retained suffix give that state's probability. Every occurrence of a state is followed
    by a token, so it adds the state's backoff weight. An n-gram stored with the state cancels that
    weight and adds its own factor instead.
    """

    def select_terms(
        rows: DataFrame, key_col: str, count_col: str, **terms: Column
    ) -> DataFrame:
        values = (
            terms.get(term, F.lit(0)).cast(dtype)
            for term, dtype in _SCORE_TERM_TYPES.items()
        )
        return rows.select(key_col, count_col, *values).toDF(
            "key", "count", *_SCORE_TERM_TYPES
        )

    log_counts = F.log10(F.col("count") + 1)
    weights = select_terms(
        vocabulary, "key", "count", n_known=F.lit(1), log_counts=log_counts
    )
    if levels:
        ngrams = reduce(DataFrame.unionByName, levels)
        contexts = reduce(DataFrame.unionByName, states)
        state_ngrams = salted_join(
            ngrams, contexts.select("context", "backoff"), "context", "key"
        )
        backoff_terms = select_terms(
            contexts, "context", "visits", lift=F.log10("backoff"), depths=F.lit(1)
        )
        ngram_terms = select_terms(
            state_ngrams, "key", "count", lift=F.log10(_lift() / F.col("backoff"))
        )
        weights = weights.union(backoff_terms).union(ngram_terms)
    sums = (F.sum(term).alias(term) for term in _SCORE_TERM_TYPES)
    return weights.groupBy("key").agg(F.max("count").alias("count"), *sums)


def _lift() -> Column:
    return F.col("probability") / F.col("inherited")


class _BloomFilter:
    """A Bloom filter of a table's keys: no false negatives, and more false positives as it fills."""

    BIT_SHIFTS = (0, 6, 12, 18)
    CELL_SHIFT = 24

    def __init__(self, rows: DataFrame):
        num_cells = min(rows.count() // KEYS_PER_FILTER_CELL + 1, MAX_FILTER_CELLS)
        cell = F.pmod(F.shiftright("key", self.CELL_SHIFT), F.lit(num_cells)).alias(
            "cell"
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in self.BIT_SHIFTS
        )
        cell_masks = (
            rows.groupBy(cell).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
        )
        self.cells = np.zeros(num_cells, np.int64)
        self.cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return _apply_blockwise(self._test, keys)

    def _test(self, keys: np.ndarray) -> np.ndarray:
        bits = reduce(np.bitwise_or, (1 << (keys >> n & 63) for n in self.BIT_SHIFTS))
        high_bits = keys >> self.CELL_SHIFT
        num_cells = len(self.cells)
        # In NumPy, division by a constant is much faster than modulo.
        return (
            self.cells.take(high_bits - high_bits // num_cells * num_cells) & bits
            == bits
        )


class _NgramBatch:
    """The n-grams of one length in a batch of texts: hash ``keys`` and end positions (``places``)."""

    def __init__(self, texts: pa.Array):
        tokens = _tokenize(texts)
        self.lengths = tokens.value_lengths().to_numpy()
        self.text_at = np.repeat(np.arange(len(texts)), self.lengths)
        self.keys = _hash_words(tokens.flatten()).to_numpy()
        self.places = np.arange(len(self.keys))
        self._continues = np.diff(self.text_at, prepend=-1) == 0

    def keep(self, mask: np.ndarray) -> None:
        indices = np.flatnonzero(mask)
        self.places, self.keys = self.places[indices], self.keys[indices]

    def longer_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end position and both keys of each pair of consecutive n-grams in a text."""
        is_adjacent = (np.diff(self.places) == 1) & self._continues[self.places[1:]]
        return (
            self.places[1:][is_adjacent],
            self.keys[:-1][is_adjacent],
            self.keys[1:][is_adjacent],
        )

    def extend(self) -> None:
        """Extend the n-grams by one token."""
        self.places, context, suffix = self.longer_runs()
        self.keys = _hash_ngrams(context, suffix)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on whitespace, appending a space to produce the empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    padded = pc.if_else(
        pc.equal(trimmed, ""),
        END_TOKEN,
        pc.binary_join_element_wise(trimmed, END_TOKEN, " "),
    )
    return pc.ascii_split_whitespace(padded)


def _count_tokens(batches: Iterator[pa.Array]) -> Iterator[tuple]:
    for texts in batches:
        yield _tokenize(texts).flatten().value_counts().flatten()


def _hash_words(words: pa.Array) -> pa.Array:
    """Hash short words in vectorized eight-byte steps, and long words individually."""
    raw = words.cast(pa.binary())
    buffer = pc.binary_join(list_array([len(raw)], raw), b"")[0].as_py() + bytes(8)
    int64_windows = np.ndarray(len(buffer) - 7, "<i8", buffer, strides=(1,))

    def hash_short_words(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        keys = _hash(~sizes)
        for offset in range(0, SHORT_WORD_BYTES, 8):
            idx = np.flatnonzero(sizes > offset)
            excess_bytes = np.maximum(offset + 8 - sizes[idx], 0)
            keys[idx] = _hash(
                keys[idx] ^ (int64_windows[starts[idx] + offset] << 8 * excess_bytes)
            )
        return keys

    sizes = pc.binary_length(raw).to_numpy().astype(np.int64)
    keys = _apply_blockwise(hash_short_words, np.cumsum(sizes) - sizes, sizes)
    long_word_idx = np.flatnonzero(sizes > SHORT_WORD_BYTES)
    keys[long_word_idx] = _hash(raw.take(long_word_idx).to_numpy(zero_copy_only=False))
    return pa.array(keys)


def _hash_ngrams(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Combine context and suffix keys, hashing the context an extra time so that order matters."""
    return _apply_blockwise(
        lambda left, right: _hash(_hash(left) + right), context, suffix
    )


def _hash(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values, categorize=False).view(np.int64)


def _apply_blockwise(
    func: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    """Apply an elementwise function in blocks so that intermediate results fit in the CPU cache."""
    split_points = range(KEYS_PER_BLOCK, len(arrays[0]), KEYS_PER_BLOCK)
    return np.concatenate(
        [*map(func, *(np.split(array, split_points) for array in arrays))]
    )


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """A faster ``argsort``: sort with indices packed into the low bits, then resolve near ties."""
    index_mask = (1 << len(keys).bit_length()) - 1
    approx_order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def _sum_ngram_counts(
    context: np.ndarray, suffix: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the distinct n-grams with their total counts, sorted by key."""
    keys = _hash_ngrams(context, suffix)
    order = _argsort_keys(keys)
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    first_idx = order[group_starts]
    totals = np.add.reduceat(counts[order], group_starts)
    return {
        "key": keys[first_idx],
        "context": context[first_idx],
        "suffix": suffix[first_idx],
        "count": totals,
    }


def _summarize(
    common_weights: pa.Table,
    common_keys: pd.Index,
    bloom_filter: _BloomFilter,
    max_depth: int,
    num_buckets: int,
    texts: pa.RecordBatch,
) -> pa.Table:
    """Sum the common weights for each text and build lookup requests for its other n-grams.

    A ``batch`` is identified by its first row ID, and its texts by their ``offsets`` within it.
    Each request holds the batch's ``keys`` for one bucket.
    """
    ngram_batch = _NgramBatch(texts["text"])
    text_offsets = []
    keys = []
    values = {term: common_weights[term].to_numpy() for term in _SCORE_TERM_TYPES}
    fields = {
        "doc_id": texts["doc_id"],
        "n_tokens": ngram_batch.lengths.astype(np.int64),
    }
    fields |= {
        term: np.zeros(len(texts), values[term].dtype) for term in _SCORE_TERM_TYPES
    }
    for depth in range(max_depth + 1):
        if depth:
            ngram_batch.extend()
        is_candidate = bloom_filter.may_hold(ngram_batch.keys)
        idx = np.flatnonzero(is_candidate)
        ngram_text_offsets = ngram_batch.text_at[ngram_batch.places[idx]]
        ngram_keys = ngram_batch.keys[idx]
        weight_idx = common_keys.get_indexer(ngram_keys)
        misses = np.flatnonzero(weight_idx < 0)
        hits = np.flatnonzero(weight_idx >= 0)
        text_offsets.append(ngram_text_offsets[misses])
        keys.append(ngram_keys[misses])
        weight_idx = weight_idx[hits]
        ngram_text_offsets = ngram_text_offsets[hits]
        for term in _NGRAM_SCORE_TERMS if depth else _SCORE_TERM_TYPES:
            sums = np.bincount(ngram_text_offsets, values[term][weight_idx], len(texts))
            fields[term] += sums.astype(values[term].dtype)
        if depth == max_depth - 1:
            # The longest n-grams are never contexts, so they have a weight only if both parts do.
            ngram_batch.keep(is_candidate)
    text_offsets = np.concatenate(text_offsets)
    keys = np.concatenate(keys)

    fields["batch"] = pa.repeat(texts["row"][0], len(texts))
    fields["bucket"] = (texts["row"].to_numpy() % num_buckets).astype(np.int32)
    fields["keys"] = list_array(np.zeros(len(texts)), keys[:0])
    fields["offsets"] = list_array(
        np.ones(len(texts)), np.arange(len(texts), dtype=np.int32)
    )

    bucket_ids = keys % num_buckets
    order = np.argsort(bucket_ids * len(texts) + text_offsets)
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    requests = {
        "batch": pa.repeat(texts["row"][0], len(nonempty_buckets)),
        "bucket": nonempty_buckets.astype(np.int32),
        "keys": list_array(sizes[nonempty_buckets], keys[order]),
        "offsets": list_array(
            sizes[nonempty_buckets], text_offsets[order].astype(np.int32)
        ),
    }
    return pa.concat_tables(
        [pa.table(fields), pa.table(requests)], promote_options="default"
    )


def _look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one response per summary and request in a bucket. Weight rows must come first."""
    weight_batches = []
    weights = None
    key_index = None
    for batch in batches:
        if weights is None:
            weight_batches.append(
                batch.select(["key", *_SCORE_TERM_TYPES]).filter(
                    batch["key"].is_valid()
                )
            )
            if len(weight_batches[-1]) == len(batch):
                continue
            weights = pa.Table.from_batches(weight_batches).combine_chunks()
            key_index = pd.Index(weights["key"].to_numpy())
        summaries = batch.filter(batch["n_tokens"].is_valid())
        requests = batch.filter(pc.greater(pc.list_value_length(batch["keys"]), 0))
        responses = [
            _summaries_to_responses(summaries),
            _build_responses(requests, weights, key_index),
        ]
        yield from pa.concat_tables(responses, promote_options="default").to_batches()


def _summaries_to_responses(summaries: pa.RecordBatch) -> pa.Table:
    """Convert each summary into a response for a single text."""
    fields = {name: summaries[name] for name in ("doc_id", "n_tokens", "batch")}
    values = {"offsets": summaries["offsets"].flatten()} | {
        t: summaries[t] for t in _SCORE_TERM_TYPES
    }
    sizes = np.ones(len(summaries))
    return pa.table(fields | {name: list_array(sizes, values[name]) for name in values})


def _build_responses(
    requests: pa.RecordBatch, weights: pa.Table, key_index: pd.Index
) -> pa.Table:
    """For each request, return the ``offsets`` of texts with matching keys and their weight sums."""
    weight_idx = key_index.get_indexer(requests["keys"].flatten().to_numpy())
    request_ids = np.arange(len(requests)).repeat(
        requests["keys"].value_lengths().to_numpy()
    )
    group_keys = request_ids << 32 | requests["offsets"].flatten().to_numpy()
    is_found = weight_idx >= 0
    weight_idx, (group_ids, group_keys) = weight_idx[is_found], pd.factorize(
        group_keys[is_found]
    )
    request_ids, offsets = np.divmod(group_keys, 1 << 32)
    sizes = np.bincount(request_ids, minlength=len(requests))
    fields = {
        "batch": requests["batch"],
        "offsets": list_array(sizes, offsets.astype(np.int32)),
    }
    for term in _SCORE_TERM_TYPES:
        values = weights[term].to_numpy()
        sums = np.bincount(group_ids, values[weight_idx], len(group_keys))
        fields[term] = list_array(sizes, sums.astype(values.dtype))
    return pa.table(fields)


def _sum_responses(answers: pa.Table) -> pa.Table:
    """Sum the responses for one batch into one row per text."""
    texts = answers.filter(answers["n_tokens"].is_valid())
    response_offsets, text_offsets = (
        pc.list_flatten(table["offsets"]).to_numpy() for table in (answers, texts)
    )
    fields = {name: texts[name] for name in ("doc_id", "n_tokens")}
    for term in _SCORE_TERM_TYPES:
        values = pc.list_flatten(answers[term]).to_numpy()
        fields[term] = np.bincount(response_offsets, values)[text_offsets].astype(
            values.dtype
        )
    return pa.table(fields)
