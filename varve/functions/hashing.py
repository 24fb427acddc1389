"""Deterministic sampling and fingerprints based on hashes of row values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_RATE_BUCKETS = 10_000


def portable_hash(seed: int, key_columns: Sequence[str]) -> Column:
    """Return a 60-bit integer from the MD5 of ``seed:key...``, reproducible in any SQL engine."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key_columns))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def deterministic_delay(
    key_columns: Sequence[str], seed: int, rate: float, max_days: int = 5
) -> Column:
    """Return a delay of 1 to ``max_days`` days for a deterministic sample of keys, otherwise 0."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the late rate must lie between 0 and 1, not {rate}")
    key_hash = portable_hash(seed, key_columns)
    is_late = key_hash % _RATE_BUCKETS < round(rate * _RATE_BUCKETS)
    delay_days = F.call_function("div", key_hash, F.lit(_RATE_BUCKETS)) % max_days + 1
    return F.when(is_late, delay_days).otherwise(0).cast("int")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Null flags are included because Spark's hashes skip nulls."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
