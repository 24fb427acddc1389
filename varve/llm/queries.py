"""Predefined queries that expose each corpus operator as a function of ``(spark, data_dir)``.

The data directory contains ``documents.parquet`` and ``benchmark.parquet``. Large outputs are
returned as SHA-256 digests so that runs can be compared cheaply. Tokenizer files are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import (
    bpe,
    chat,
    decontamination,
    language,
    line_dedup,
    quality,
    secrets,
    simhash,
    suffix_tree,
    token_counts,
)
from varve.llm.workers import per_batch

BPE_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, and a digest of its pattern-only matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [rule.kind for rule in secrets.PATTERN_RULES]
    checksum_kinds = [rule.kind for rule in secrets.CHECKSUM_RULES]
    return secrets.find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(*checksum_kinds)).cast("long").alias("n_checksummed"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus from each document's text."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree fit on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.total_tokens).cast("long").alias("train_tokens"),
        F.col("root_score").alias("base_score"),
        "score",
        "perplexity",
        "mean_depth",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir), keep_ids=False)


def encode_with_digests(docs: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Encode each row to token ``ids``, then hash the ids (little-endian uint32) and decoded text.

    A single UDF over the ids computes all outputs, and Spark runs it in the encoder's process.
    """
    tokenizer_path = tokenizer_file(BPE_TOKENIZER)
    decode = bpe.make_batch_decoder(tokenizer_path)

    def hash_buffers(buffers: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    def summarize_batch(ids: pa.ListArray) -> pa.Array:
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": hash_buffers(
                row.values.to_numpy().astype("<u4") for row in ids
            ),
            "decoded_sha256": hash_buffers(text.as_buffer() for text in decode(ids)),
            **({"ids": ids} if keep_ids else {}),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    columns = ["n_tokens long", "ids_sha256 string", "decoded_sha256 string"]
    schema = ", ".join([*columns, "ids array<int>"] if keep_ids else columns)
    summary = per_batch(lambda: summarize_batch, F.col("ids"), schema).alias(
        "described"
    )
    encoded = bpe.encode_texts(docs, tokenizer_path)
    return encoded.select("doc_id", summary).select("doc_id", "described.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words covered by benchmark 13-grams and the items hit, per document."""
    report = decontamination.measure_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram vocabulary of 32,000 pieces."""
    counted = token_counts.count_tokens(
        read_table(spark, data_dir), tokenizer_file(SENTENCEPIECE_MODEL)
    )
    return counted.select("doc_id", "n_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results per document, flagging short or repetitive text."""
    return quality.assess_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["length", "repetition"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and targets.

    SHA-256 does not support partial aggregation, so this check, unlike the formatting step,
    collects each conversation into a single row.
    """
    line_break = F.lit("\n")
    transcript = F.transform(
        "new_turns",
        lambda turn: F.concat(turn["role"], line_break, turn["text"], line_break),
    )
    window_struct = F.struct(
        "first_turn",
        F.concat_ws("", transcript).alias("transcript"),
        F.concat_ws("", "targets").alias("learned"),
    )
    conversations = (
        chat.parse_windows(chat.format_conversations(turns))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(window_struct)).alias("parts"),
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    target_text = F.concat_ws("", "parts.learned")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "parts.transcript"), 256).alias("turns_sha256"),
        F.length(target_text).cast("long").alias("loss_chars"),
        F.sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("long").alias("n_windows"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the document id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
