"""Byte-pair encoding (BPE) of arbitrarily long texts by tree concatenation, and decoding.

A long text is recursively halved, ignoring word boundaries, and the leaf chunks are encoded in
separate tasks. Adjacent chunks are then merged pairwise. A window around each chunk boundary is
re-encoded, doubling in size until its tokens exactly match the existing tokens on both sides.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varve.llm.columns import document_key, text_or_empty
from varve.llm.workers import WordCache, list_array, per_batch, cache_per_process

LEAF_CHARS = 16_384
# Initial window size on each side of a chunk boundary. Special tokens must fit within it.
INITIAL_OVERLAP_CHARS = 64
# One matching token is enough to validate a boundary for the BPE merges. The rest cover the few
# characters of context that pre-tokenization rules inspect around a word.
MIN_MATCHING_TOKENS = 8
# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_WHITE_SPACE = " \t\n\v\f\r"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(33), *range(127, 161), 173)
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class EncodedChunk(NamedTuple):
    """A chunk of text and its token IDs when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_texts(
    docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, including duplicates.

    The IDs match the ``tokenizers`` library's output for the full text, without added special
    tokens, truncation or padding. Null or empty text produces an empty array.

    Args:
        tokenizer_file: Path to a tokenizer JSON file. It is read only on the driver.
        leaf_chars: Maximum leaf chunk length; longer texts are halved until they fit. A text
            that fits in a single leaf is encoded without a shuffle.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_process(lambda: Encoder(tokenizer_json))
    ids = per_batch(lambda: get_encoder().encode_batch, text_or_empty(), "array<int>")
    is_long = F.length(text_or_empty()) > leaf_chars
    encoded_short_docs = docs.filter(~is_long).select("doc_id", ids.alias("ids"))

    long_docs = docs.filter(is_long).select(document_key().alias("document"), "text")
    leaves = long_docs.select(
        "document", F.posexplode(_split_into_leaves(leaf_chars)).alias("leaf", "text")
    )
    distinct_leaves = leaves.groupBy("document", "leaf", "text").agg(
        F.count("*").alias("copies")
    )
    leaves_by_doc = (
        distinct_leaves.withColumn("ids", ids)
        .repartition("document")
        .groupBy("document", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "text", "ids"))).alias(
                "leaves"
            )
        )
    )
    merged_ids = per_batch(
        lambda: get_encoder().join_batch, F.col("leaves"), "array<int>"
    )
    with_duplicates = leaves_by_doc.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return encoded_short_docs.unionByName(
        with_duplicates.select("document.doc_id", merged_ids.alias("ids"))
    )


def decode_ids(encoded_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column as ``tokenizers`` would, keeping special tokens.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary IDs are skipped.
    An existing ``decoded`` column is replaced.
    """
    decode = make_batch_decoder(tokenizer_file)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return encoded_docs.withColumn("decoded", per_batch(lambda: decode, ids, "string"))


def make_batch_decoder(tokenizer_file: str) -> Callable[[pa.ListArray], pa.Array]:
    """Build the function that ``decode_ids`` uses to decode a batch of token ID lists."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    native_decoder = tokenizer if tokenizer.decoder else None
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    tokens = pa.array(
        [tokenizer.id_to_token(token_id) for token_id in range(vocab_size + 1)],
        pa.string(),
    )
    in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        is_known = in_vocab[ids.clip(-1, vocab_size)]
        end_offsets = np.cumsum(batch.value_lengths().to_numpy())
        lengths = np.diff(
            end_offsets - np.searchsorted(np.flatnonzero(~is_known), end_offsets),
            prepend=0,
        )
        if native_decoder is None:
            # Without a decoder, the tokenizer joins tokens with spaces, which Arrow does faster.
            return pc.binary_join(list_array(lengths, tokens.take(ids[is_known])), " ")
        id_lists = list_array(lengths, ids[is_known])
        texts = [
            native_decoder.decode(id_list.as_py(), skip_special_tokens=False)
            for id_list in id_lists
        ]
        return pa.array(texts, pa.string())

    return decode


class Encoder:
    """Encodes leaf chunks and boundary windows, and merges encoded chunks.

    Attributes:
        encode: Returns the token IDs of one text. If the tokenizer encodes words independently,
            IDs are cached per word; otherwise the full text is passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merge = self._tokenizer.model.tokenize
        self._words = WordCache(self._encode_word)
        self.encode = (
            self._encode_by_word if self._words_stand_alone() else self._encode_whole
        )

    def concatenate(self, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
        """Recursively merge consecutive encoded chunks into one."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        left = self.concatenate(chunks[:middle])
        right = self.concatenate(chunks[middle:])
        overlap = max(
            [INITIAL_OVERLAP_CHARS, *(2 * len(token) for token in self._special)]
        )
        while (ids := self._spliced(left, right, overlap)) is None:
            overlap *= 2
        return EncodedChunk(left.text + right.text, ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text in a batch."""
        return _to_id_list_array([self.encode(text) for text in texts.to_pylist()])

    def join_batch(self, docs: pa.ListArray) -> pa.Array:
        """Return each document's token IDs by merging the ``text`` and ``ids`` of its leaves."""

        def to_chunk(leaf: pa.StructScalar) -> EncodedChunk:
            return EncodedChunk(leaf["text"].as_py(), leaf["ids"].values.to_numpy())

        return _to_id_list_array(
            [self.concatenate([*map(to_chunk, doc.values)]).ids for doc in docs]
        )

    def _spliced(
        self, left: EncodedChunk, right: EncodedChunk, overlap: int
    ) -> np.ndarray | None:
        """Return the merged token IDs of two chunks, or ``None`` if ``overlap`` is too small."""
        tail = left.text[-overlap:]
        head = right.text[:overlap]
        window_ids = self.encode(tail + head)
        prefix_ids = left.ids[:0]
        suffix_ids = right.ids[:0]
        if len(tail) < len(left.text):
            if _is_all_combining_marks(tail[overlap // 2 :]):
                return None
            prefix_ids, window_ids = _split_at_token_match(
                left.ids, self.encode(tail), window_ids
            )
        if window_ids is not None and len(head) < len(right.text):
            if _is_all_combining_marks(head[: overlap // 2]):
                return None
            suffix_ids, window_ids = _split_at_token_match(
                right.ids[::-1], self.encode(head)[::-1], window_ids[::-1]
            )
            suffix_ids = suffix_ids[::-1]
            window_ids = None if window_ids is None else window_ids[::-1]
        return (
            None
            if window_ids is None
            else np.concatenate([prefix_ids, window_ids, suffix_ids])
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _encode_by_word(self, text: str) -> np.ndarray:
        packed_ids = map(self._words.__getitem__, text.encode().split())
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def _encode_word(self, word: bytes) -> bytes:
        """Encode one word. Plain words use the BPE model directly, which is five times as fast."""
        word_match = _PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if not word_match:
            return self._encode_whole(word.decode()).tobytes()
        if (letters := word_match[1].lower().encode()) != word:
            return self._words[letters] + self._words[word_match[2].encode()]
        byte_level_word = (
            word_match[1]
            if word.isascii()
            else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return array(
            "i", [token.id for token in self._merge(byte_level_word)]
        ).tobytes()

    def _words_stand_alone(self) -> bool:
        """Check whether the tokenizer drops whitespace, lowercases, and splits off punctuation."""
        words = [
            *_LETTERS,
            _LETTERS + _PUNCTUATION,
            *(f"Word{mark}" for mark in _PUNCTUATION),
            *self._special,
        ]
        words += ["It's", "12", "3", "...", "!", "'s"]
        probes = (
            separator + separator.join(words) + 2 * separator
            for separator in _WHITE_SPACE
        )
        return not any(
            _PLAIN_WORD_PATTERN.fullmatch(token) for token in self._special
        ) and all(
            np.array_equal(self._encode_by_word(text), self._encode_whole(text))
            for text in probes
        )


def _split_into_leaves(leaf_chars: int) -> Column:
    """Halve the text until each chunk fits. A regex needs one pass, unlike slicing by offset."""
    length = F.length("text")
    chunk_size = F.ceil(length / F.pow(2, F.ceil(F.log2(length / leaf_chars))))
    return F.regexp_extract_all("text", F.format_string("(?s).{1,%d}+", chunk_size), 0)


def _split_at_token_match(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Trim chunk and window IDs at a matching token run, or return ``(chunk_ids, None)``.

    ``overlap_ids`` is their shared text encoded in isolation. It starts where the window starts
    and ends where the chunk ends, so it aligns the two without character offsets.
    """
    min_len = min(len(overlap_ids), len(window_ids))
    common_prefix_len = np.append(
        overlap_ids[:min_len] != window_ids[:min_len], True
    ).argmax()
    match_start = common_prefix_len - MIN_MATCHING_TOKENS
    num_replaced = len(overlap_ids) - match_start
    if match_start < 0 or not np.array_equal(
        chunk_ids[-num_replaced:], overlap_ids[match_start:]
    ):
        return chunk_ids, None
    return chunk_ids[:-num_replaced], window_ids[match_start:]


def _is_all_combining_marks(text: str) -> bool:
    """Check whether the text contains only Unicode combining marks.

    Normalization can move a mark past any number of others, so a window must span the whole run.
    """
    return all(unicodedata.category(character).startswith("M") for character in text)


def _to_id_list_array(id_arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        [*map(len, id_arrays)], np.concatenate([np.empty(0, np.int32), *id_arrays])
    )
