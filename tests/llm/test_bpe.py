from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from varve.frames import create_small_df
from varve.llm import workers
from varve.llm.bpe import Encoder, EncodedChunk, decode_ids, encode_texts
from varve.llm.queries import tokenizer_file

FRAGMENTS = [
    *"the The ing it's 'll '' !'s 12 3456 ... é ̣ ΣΑΣ İ 한 한 日本".split(),
    *("<|endoftext|>", "<|startoftext|>", "<|end", "\U0001f600", " ", "\x1c", "\x85"),
    *(" ", " ", " ", "  ", "\n", "\n\n", "\t"),
]
# Runs longer than the initial boundary window used when concatenating chunks.
REPETITIVE_TEXTS = [
    "a" * 301,
    "ab" * 200,
    " " * 300,
    "!" * 333,
    "7" * 200,
    "a" + "̣" * 300 + "̂",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return tokenizer_file(request.param)


def test_concatenating_arbitrary_chunks_matches_full_text_encoding(path):
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Path(path).read_text())
    for case in range(600):
        parts = rng.choices(FRAGMENTS, k=rng.randint(5, 300)) + rng.sample(
            REPETITIVE_TEXTS, case % 3
        )
        text = "".join(rng.sample(parts, len(parts)))
        offsets = [0, *sorted(rng.sample(range(1, len(text)), 4)), len(text)]
        chunks = [text[start:end] for start, end in zip(offsets, offsets[1:])]
        merged = encoder.concatenate(
            [EncodedChunk(chunk, encoder.encode(chunk)) for chunk in chunks]
        )
        assert (
            merged.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), chunks


def test_batch_encoding_is_independent_of_cache_state(path, monkeypatch):
    monkeypatch.setattr(workers, "MEMO_ENTRIES", 50)
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(path)
    fragments = [*map(chr, range(256)), *" " * 150]
    fragments += "the ING é Ü . , ?! <|ENDOFTEXT|>".split() * 20
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    encoded = Encoder(Path(path).read_text()).encode_batch(pa.array(texts))
    assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


def test_encoding_and_decoding_match_reference_tokenizer(spark, path):
    tokenizer = Tokenizer.from_file(path)
    text_without_spaces = prose(2, 3000).replace(" ", "")
    texts = [
        *ODD_TEXTS,
        *REPETITIVE_TEXTS,
        "x" * 200,
        "x" * 201,
        "".join(FRAGMENTS * 50),
    ]
    texts += [text_without_spaces, prose(1, 50_000)]
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, texts)), path, leaf_chars=200
    )
    rows = collect_by_id(decode_ids(encoded_df, path))
    for doc_id, text in enumerate(texts):
        expected_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].ids == expected_ids
        assert rows[doc_id].decoded == tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )
        assert tokenizer.decoder is None or rows[doc_id].decoded == (text or "")


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *[(1, prose(1))] * 3,
        (1, prose(2)),
        *[(None, prose(1))] * 2,
        *[(2, "short")] * 2,
    ]
    encoded = encode_texts(documents(spark, rows), path, leaf_chars=100).collect()
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text in rows]
    assert sorted(map(tuple, encoded), key=str) == sorted(expected, key=str)
    assert decode_ids(encode_texts(documents(spark, []), path), path).collect() == []


def test_decoding_skips_invalid_token_ids(spark, path):
    rows = [
        (0, [None, 300, -5, 10**6, 301], "old"),
        (1, None, "old"),
        (2, [300, 301], "old"),
    ]
    encoded_df = create_small_df(
        spark, rows, "doc_id long, ids array<int>, decoded string"
    ).coalesce(1)
    decoded = collect_by_id(decode_ids(encoded_df, path))
    assert (
        decoded[0].decoded
        == decoded[2].decoded
        == Tokenizer.from_file(path).decode([300, 301])
    )
    assert decoded[1].decoded == ""
