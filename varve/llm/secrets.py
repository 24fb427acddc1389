"""Secret detection using an Aho-Corasick keyword prefilter, anchored regexes and checksums."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from varve.llm.columns import text_or_empty
from varve.llm.workers import map_per_value

# Alphabets used to encode service tokens and wallet keys.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_KEYWORD_TRANSLATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Attributes:
        keywords: Every match starts with one of these. Case is ignored, and ``0`` matches any
            hex digit, so even secrets without a fixed prefix can have a keyword.
        pattern: A regular expression, anchored at the start of each keyword match.
        is_valid: Final validation of a match, such as a length or checksum check.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]


def has_crc32(match: re.Match) -> bool:
    """Check whether group ``check`` is the Base62-encoded CRC-32 of group ``body``."""
    return _decode_base_n(match["check"], BASE62) == zlib.crc32(match["body"].encode())


def has_base58_check(match: re.Match) -> bool:
    """Check whether the last four decoded bytes are a prefix of the payload's double SHA-256."""
    value = _decode_base_n(match[0], BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_luhn_digit(match: re.Match) -> bool:
    """Check whether the match ends with a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Secrets detected by pattern alone, with no checksum to verify.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
)
# Published formats that embed a checksum, which filters out false positives and placeholders.
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b",
        has_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        has_base58_check,
    ),
    SecretRule(
        "card",
        ("00000000000000", "0000 0000 0000", "0000-0000-0000"),
        r"\b(?<!\d[.-])(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{13})\b",
        has_luhn_digit,
    ),
)
RULES = PATTERN_RULES + CHECKSUM_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then rule order.
    For each kind, the leftmost non-overlapping matches are found and then validated; spans of
    different kinds may overlap. Null or empty text yields an empty array. Rows are scanned
    independently, in linear time and without a shuffle. An existing ``secrets`` column is
    overwritten.
    """
    schema = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "secrets",
        map_per_value(lambda: SecretScanner(rules).scan, text_or_empty(), schema),
    )


class SecretScanner:
    """Scanner that compiles rules into a shared Aho-Corasick automaton and one regex per rule."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            # Matches arrive ordered by end offset. Truncating a rule's keywords to the same length
            # orders its matches by start offset too.
            prefix_len = min(map(len, rule.keywords))
            for keyword in {
                _normalize_for_keywords(keyword[:prefix_len])
                for keyword in rule.keywords
            }:
                rule_entries = self._keywords.get(keyword, ())
                self._keywords.add_word(
                    keyword, (*rule_entries, (rule_idx, prefix_len))
                )
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret in the text."""
        spans = []
        resume_offsets = [0] * len(self._rules)
        for last_idx, rule_entries in self._keywords.iter(
            _normalize_for_keywords(text)
        ):
            for rule_idx, prefix_len in rule_entries:
                start = last_idx + 1 - prefix_len
                if start < resume_offsets[rule_idx]:
                    continue
                if match := self._patterns[rule_idx].match(text, start):
                    resume_offsets[rule_idx] = match.end()
                    if self._rules[rule_idx].is_valid(match):
                        spans.append((start, rule_idx, match.end()))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(spans)
        ]


def _normalize_for_keywords(text: str) -> str:
    """Convert text to lowercase ASCII and map hex digits to ``0``, preserving offsets."""
    return (
        text.encode("ascii", "replace")
        .translate(_KEYWORD_TRANSLATION_TABLE)
        .decode("ascii")
    )


def _decode_base_n(encoded: str, alphabet: str) -> int:
    value = 0
    for digit in encoded:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
