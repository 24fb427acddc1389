from __future__ import annotations

import hashlib
import random
import re
import zlib

from tests.llm.corpus import (
    ODD_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from varve.llm.secrets import (
    BASE58,
    BASE62,
    RULES,
    PATTERN_RULES,
    SecretScanner,
    find_secrets,
)

# All credentials in this file are fake test data.
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"password PassWD secret TOKEN api_key apiKey api__key toKen ſecret toKen".split(),
    *"AKIA akia ABCDEFGH 01234567 deadbeefdeadbeef0123 DEADBEEF é \U0001f600 = : \" ' -".split(),
    *(" ", "=", "\n"),
]


def reference_scan(text: str) -> list[tuple]:
    """Run each pattern over the full text and return the spans sorted by start offset."""
    matches = [
        *(
            (m, "assign")
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *((m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *((m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    return sorted(
        ((kind, *match.span()) for match, kind in matches), key=lambda span: span[1]
    )


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** i % len(alphabet)] for i in range(width)
    )[::-1]


def scan_secret_kinds(text: str) -> list[str]:
    return [kind for kind, *_ in SecretScanner(RULES).scan(text)]


def test_prefiltered_scan_matches_full_scan():
    rng = random.Random(1)
    scanner = SecretScanner(PATTERN_RULES)
    seen_kinds = set()
    for _ in range(5000):
        text = "".join(rng.choices(FRAGMENTS, k=25))
        assert scanner.scan(text) == reference_scan(text), text
        seen_kinds |= {kind for kind, *_ in reference_scan(text)}
    assert seen_kinds == {"assign", "access", "hex"}


def test_match_below_min_length_suppresses_overlapping_match():
    assert scan_secret_kinds("token=secret: abcdefghij") == []


def test_service_tokens_require_valid_crc():
    body = "MadeUpForTheTest" + "x" * 14
    checksum = encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    assert (
        scan_secret_kinds(f"use ghp_{body}{checksum} or npm_{body}{checksum}.")
        == ["service_token"] * 2
    )
    assert scan_secret_kinds(f"use ghp_{body[:-1]}y{checksum}") == []


def test_wallet_keys_require_valid_double_sha256_checksum():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    raw = payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    key = encode_base_n(int.from_bytes(raw), BASE58, 111)
    assert scan_secret_kinds(f"({key})") == ["wallet_key"]
    assert (
        scan_secret_kinds(key[:50] + key[50:].swapcase())
        == scan_secret_kinds(key[:-2] + key[:-3:-1])
        == []
    )


def test_card_numbers_require_valid_check_digit():
    assert (
        scan_secret_kinds("4111111111111111, 4111 1111 1111 1111 and 378282246310005")
        == ["card"] * 3
    )
    assert (
        scan_secret_kinds("4111111111111112 0.4111111111111111 41111111111111111") == []
    )


def test_handles_edge_case_and_long_texts(spark):
    long_text = (
        f"{prose(1, 200_000)} \U0001f600 password: 'made-up-pass' {'ab' * 100_000}"
    )
    texts = [*ODD_TEXTS, long_text]
    result = collect_by_id(find_secrets(with_clashing_columns(documents(spark, texts))))
    for doc_id, text in enumerate(texts):
        assert [tuple(span) for span in result[doc_id].secrets] == reference_scan(
            text or ""
        )
    assert len(result[len(ODD_TEXTS)].secrets) == 2


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "AKIA" + "X" * 16)] * 2
    secrets_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert collect_row_counts(secrets_df, "*") == {(None, "access", 0, 20): 2}
    assert find_secrets(documents(spark, [])).collect() == []
