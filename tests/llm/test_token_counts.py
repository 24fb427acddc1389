from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.corpus import (
    ODD_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from varve.llm.queries import SENTENCEPIECE_MODEL, tokenizer_file
from varve.llm.token_counts import PieceCounter, count_tokens, piece_scores


def build_unigram_model(scores: dict) -> bytes:
    """Return the serialized protobuf of a SentencePiece unigram model with the given pieces."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    return unknown_piece + b"".join(
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in scores.items()
    )


def build_reference_tokenizer(scores: dict, byte_fallback: bool) -> Tokenizer:
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    return Tokenizer(Unigram([*reserved, *scores.items()], 0, byte_fallback))


def reference_token_counts(texts: list) -> list[int]:
    model = SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))
    reference_tokenizer = build_reference_tokenizer(
        piece_scores(model), byte_fallback=True
    )
    return [
        len(reference_tokenizer.encode(model.normalize(text or ""))) for text in texts
    ]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_for_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(9)
    for case in range(200):
        pieces = ["".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(25)]
        if case % 2:
            pieces = ["▁", *(piece for piece in pieces if "▁" not in piece.lstrip("▁"))]
        scores = {
            piece: -float(len(piece) + rng.randint(0, 1)) for piece in [*pieces, "éa"]
        }
        counter = PieceCounter(scores, byte_fallback)
        reference_tokenizer = build_reference_tokenizer(scores, byte_fallback)
        for _ in range(20):
            text = "".join(rng.choices("aaabbbcc▁▁é日", k=rng.randrange(30)))
            assert counter.count(text) == len(reference_tokenizer.encode(text)), (
                scores,
                text,
            )


def test_counts_match_sentencepiece_unigram_encoder(spark, tmp_path):
    source_model = SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_MODEL)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(piece_scores(source_model)))
    encoder = SentencePieceProcessor(model_file=str(path))
    texts = [
        *map(prose, range(100)),
        "<s> <unk> <0x41>",
        " Été,  größer: \U00013000\U00013001",
    ]
    result = collect_by_id(count_tokens(documents(spark, texts), str(path)))
    counts = [result[doc_id].n_tokens for doc_id in range(len(texts))]
    assert counts == [*map(len, encoder.encode(texts))]


def test_handles_edge_case_and_long_texts(spark):
    texts = [
        *ODD_TEXTS,
        "a   b\n\n c  ",
        prose(1, 100_000),
        prose(2, 20_000).replace(" ", ""),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    result = collect_by_id(count_tokens(docs_df, tokenizer_file(SENTENCEPIECE_MODEL)))
    assert [
        result[doc_id].n_tokens for doc_id in range(len(texts))
    ] == reference_token_counts(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    counts_df = count_tokens(documents(spark, [(None, "the")] * 2), path)
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == {(None, 1): 2}
    assert count_tokens(documents(spark, []), path).collect() == []
