"""Token counts for a unigram tokenizer (Kudo, 2018), computed without materializing the tokens."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from varve.llm.columns import text_or_empty
from varve.llm.workers import WordCache, cache_per_process, map_per_value

# SentencePiece's whitespace marker, and its penalty for unknowns relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
_FIRST_SPACE_PATTERN = re.compile(f"(?<!{SPACE_MARKER}){SPACE_MARKER}")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best-scoring segmentation of each whole text.

    A null or empty text has zero tokens. Rows are counted independently, in time linear in their
    length and without a shuffle. An existing ``n_tokens`` column is replaced.

    Args:
        model_file: Path to a SentencePiece model, which provides the normalisation and the
            ``piece_scores``. It is read only on the driver.
    """
    model_proto = Path(model_file).read_bytes()

    def build_counter() -> Callable[[str], int]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        has_byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
        counter = PieceCounter(piece_scores(processor), byte_fallback=has_byte_fallback)
        return lambda text: counter.count(processor.normalize(text))

    return docs.withColumn(
        "n_tokens",
        map_per_value(cache_per_process(build_counter), text_or_empty(), "long"),
    )


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each piece in the model that can match text.

    A unigram model stores these directly. A byte-pair encoding (BPE) model stores integer ranks,
    which are converted to probabilities using Zipf's law, so its token counts are only approximate.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = list(range(len(model)))
    special_flags = zip(*(check(ids) for check in special_checks))
    regular_ids = [
        piece_id for piece_id, flags in zip(ids, special_flags) if not any(flags)
    ]
    scores = np.array(model.get_score(regular_ids))
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum()).astype(np.float32)
    return dict(zip(model.id_to_piece(regular_ids), scores.tolist()))


class PieceCounter:
    """A Viterbi search that tracks the best score and its piece count without storing the path.

    It follows the rules of unigram tokenizers. Ties go to the path with the longest last piece. A
    character that is not itself a piece may be treated as unknown. With ``byte_fallback`` it counts
    as one token per UTF-8 byte; otherwise consecutive unknown characters count as one token.
    Single-precision scores are summed in double precision, as in the ``tokenizers`` library, so a
    word's count does not depend on the preceding text.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = False):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, each word can be segmented independently.
        crosses_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._by_word = SPACE_MARKER in scores and not crosses_words
        self._words = WordCache(lambda word: self._search(SPACE_MARKER + word))

    def count(self, text: str) -> int:
        """Return the number of tokens in a normalised text."""
        if not self._by_word:
            return self._search(text)
        prefix, *words = (
            _FIRST_SPACE_PATTERN.split(text)
            if 2 * SPACE_MARKER in text
            else text.split(SPACE_MARKER)
        )
        return self._search(prefix) + sum(map(self._words.__getitem__, words))

    def _search(self, text: str) -> int:
        # The automaton yields matches ordered by end position, then longest first.
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            matches = heapq.merge(matches, self._unknown(text), key=itemgetter(0))
        # The score of the best path ending at each character. Index -1 holds the empty path.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(scores)
        ends_known = [True] * len(scores)
        for end, (length, score, num_tokens) in matches:
            prev_end = end - length
            if (score := score + scores[prev_end]) > scores[end]:
                scores[end], ends_known[end] = score, num_tokens > 0
                counts[end] = counts[prev_end] + (num_tokens or ends_known[prev_end])
        return counts[len(text) - 1]

    def _unknown(self, text: str) -> Iterator[tuple]:
        """Yield a match per unknown character. Adjacent zero-token matches merge into one token."""
        for position, character in enumerate(text):
            if character not in self._characters:
                num_tokens = len(character.encode()) if self._byte_fallback else 0
                yield position, (1, self._unknown_score, num_tokens)
