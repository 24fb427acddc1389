"""Column expressions for text and word arrays. None of them uses a Python UDF."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace is exactly the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that distinguishes texts sharing an id and sorts by id, nulls last."""
    return named_struct(
        unnamed=F.isnull("doc_id"),
        doc_id=F.col("doc_id"),
        text_hash=F.xxhash64(text_or_empty()),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, not per reference in an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` items in an already evaluated array."""
    starts = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(0)))
    return F.transform(
        starts,
        lambda _, index: combine(*(items[index + offset] for offset in range(width))),
    )


def shingles(words: Column, width: int) -> Column:
    """Return space-joined shingles of ``width`` words. A shorter, non-empty array yields one."""
    is_short = F.size(words).between(1, width - 1)
    return F.when(is_short, F.array(F.array_join(words, " "))).otherwise(
        map_sliding_windows(words, width, lambda *ngram: F.concat_ws(" ", *ngram))
    )


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by any ``[start, end)`` span. Spans must be sorted by start."""

    def merge_span(state: Column, span: Column) -> Column:
        max_end = F.greatest(state["reach"], span["end"])
        newly_covered = max_end - F.greatest(state["reach"], span["start"])
        return named_struct(reach=max_end, total=state["total"] + newly_covered)

    return F.aggregate(spans, named_struct(reach=F.lit(0), total=F.lit(0)), merge_span)[
        "total"
    ].cast("long")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def set_aside(df: DataFrame, *names: str) -> DataFrame:
    """Rename any columns with these names so that output columns do not overwrite them."""
    return df.withColumnsRenamed({name: unique_column_name(df, name) for name in names})


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once."""
    temp_name = unique_column_name(df, "findings")
    staged_df = df.withColumn(temp_name, struct_col)
    fields = staged_df.schema[temp_name].dataType.names
    return staged_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
