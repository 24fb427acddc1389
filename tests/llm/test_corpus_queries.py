"""Test the built-in queries and the pipeline on sample data against reference implementations."""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from tests.llm.test_decontamination import benchmark, reference_contamination
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_secrets import reference_scan
from tests.llm.test_simhash import (
    reference_near_duplicate_pairs,
    fingerprint_of,
    reference_components,
)
from tests.llm.test_suffix_tree import tokens
from tests.llm.test_token_counts import reference_token_counts
from varve.llm import queries
from varve.sources.workspace import materialize


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[str, list]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


@pytest.fixture
def rows_of(spark, sample_dir, sample):
    """Return a query runner that asserts one row per sample document and sorts by ``doc_id``."""

    def run_query(query) -> list:
        rows = collect_by_id(query(spark, sample_dir))
        assert sorted(rows) == sample["doc_id"]
        return [rows[doc_id] for doc_id in sample["doc_id"]]

    return run_query


def test_secret_scan(rows_of, sample):
    for row, text in zip(rows_of(queries.secret_scan), sample["text"]):
        spans = [":".join(map(str, span)) for span in reference_scan(text)]
        assert row.base_sha256 == sha256(",".join(spans))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_deduplicated_lines(rows_of, sample):
    assert [
        row.text for row in rows_of(queries.deduplicated_lines)
    ] == reference_line_dedup(sample["text"])


def test_language_id(rows_of, sample):
    rows = rows_of(queries.language_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [(row, lang) for row, lang in zip(rows, sample["lang"]) if row.held_out]
    assert sum(row.lang_pred == lang for row, lang in held_out) >= 0.97 * len(held_out)
    assert sum(row.rejected for row, _ in held_out) <= 0.06 * len(held_out)


def test_language_model_scores(rows_of, sample):
    rows = rows_of(queries.language_model_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    tokenized = [*map(tokens, sample["text"])]
    counts = Counter(
        word
        for row, words in zip(rows, tokenized)
        if not row.held_out
        for word in words
    )
    total = counts.total()
    for row, words in zip(rows, tokenized):
        assert row[2:5] == (len(words), sum(word in counts for word in words), total)
        unigram_score = sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_bpe_round_trip(rows_of, sample):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BPE_TOKENIZER))
    for row, text in zip(rows_of(queries.bpe_round_trip), sample["text"]):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row[1:] == (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded),
        )


def test_benchmark_contamination(rows_of, sample, sample_dir):
    items = [
        *zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    ]
    rows = rows_of(queries.benchmark_contamination)
    for row, (n_words, n_hit, is_contaminated, item_ids) in zip(
        rows, reference_contamination(sample["text"], items)
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))))
        assert row[1:] == (n_words, n_hit, len(item_ids), digest, is_contaminated)
    assert any(row.contaminated for row in rows)


def test_unigram_token_counts(rows_of, sample):
    counts = [row.n_tokens for row in rows_of(queries.unigram_token_counts)]
    assert counts == reference_token_counts(sample["text"])
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    assert sum(counts) == pytest.approx(
        sum(map(len, tokenizer.encode(sample["text"]))), rel=0.03
    )


def test_quality_verdicts(rows_of, sample):
    for row, text in zip(rows_of(queries.quality_verdicts), sample["text"]):
        assert reference_quality_counts(text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_near_duplicates(rows_of, sample):
    fingerprints = [*map(fingerprint_of, sample["text"])]
    component_roots = reference_components(
        len(fingerprints), reference_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (f"{value:016x}", sample["doc_id"][root])
        for value, root in zip(fingerprints, component_roots)
    ]
    assert [row[1:] for row in rows_of(queries.near_duplicates)] == expected


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    article = f"{prose(1, 40)}\n{prose(2, 40)}"
    benchmark_text = prose(3, 20)
    rows = [(1, article), (2, article), (3, prose(4)), (4, prose(4).title())]
    rows += [(None, prose(5, 50_000))]
    rows += [
        (5, f"{prose(6)} {benchmark_text}"),
        *[(6, prose(7))] * 2,
        (7, f"{prose(8)}\n{prose(7)}"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, *((9, text) for text in ODD_TEXTS)])
    )
    docs = docs.selectExpr(
        "*", "CAST(NULL AS string) AS lang", "CAST(NULL AS long) AS n_chars"
    )
    benchmark(spark, [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    dropped_ids, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(input_df, "doc_id")
                - collect_row_counts(docs, "doc_id")
            }
        )
    assert dropped_ids == [{9}, {2}, {4, 6}, {5}, set()]
    assert (collect_by_id(input_df)[7].text, collect_by_id(input_df)[7].n_chars) == (
        prose(8),
        len(prose(8)),
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BPE_TOKENIZER))
    assert collect_by_id(docs)[7].ids == tokenizer.encode(prose(8)).ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark, []).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
