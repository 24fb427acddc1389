"""Deduplicate runs of lines across a corpus by content-defined chunking. Spark built-ins only.

A rolling hash over the line hashes assigns a value to each line break, and chunk boundaries are
placed at the local minima (Bjørner, Blass and Gurevich, 2010). A boundary depends only on nearby
lines, so a passage is split the same way wherever it appears. Boundaries are never adjacent, so
chunks have at least two lines, and three on average.

Boundaries near the ends of a passage depend on the surrounding lines, and a short passage has no
others. The shortest runs of more than ``passage_words`` words that start or end at each line are
therefore chunks as well. Those contained in a passage cover all of its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.columns import (
    WORD_PATTERN,
    with_struct_fields,
    document_key,
    let,
    named_struct,
    set_aside,
    map_sliding_windows,
    unique_column_name,
    text_or_empty,
)

# A blank line counts as part of the preceding line, so blank lines never form a chunk.
LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"
ROLLING_HASH_LINES = 2
PASSAGE_WORDS = 50


def remove_repeated_chunks(
    docs: DataFrame, passage_words: int | None = PASSAGE_WORDS
) -> DataFrame:
    """Remove all but the first occurrence of each chunk, ordered by ``doc_id`` and then position.

    A first pass identifies unique chunks by hash. Only the remaining chunks are shuffled as text
    and compared byte for byte. Both passes use map-side partial aggregation, so even a chunk that
    appears in a third of all documents does not overload a task.

    Args:
        passage_words: A run of one or more whole lines with more words than this is a passage,
            and its duplicates are removed in full. With ``None``, only content-defined chunks are
            compared, and a single line is never removed on its own.

    Returns:
        All rows, with the deduplicated ``text``, ``removed_lines`` (excluding blank lines) and
        ``removed_chars``; existing columns with these names are replaced. A null or empty text is
        unchanged, and a text with every line removed becomes empty. Rows with the same id and text
        count as one occurrence and keep the same lines. Null ids sort last, and different texts
        sharing an id are ordered by hash.
    """

    def get_unretained_chunks(lines: Column) -> Column:
        return F.array_except(_build_chunks(lines, passage_words), "settled")

    def explode_unretained_chunks(rows: DataFrame, text: Column) -> DataFrame:
        def with_content(lines: Column) -> Column:
            return F.transform(
                get_unretained_chunks(lines),
                lambda chunk: named_struct(chunk=chunk, content=_content(lines, chunk)),
            )

        return rows.select("document", F.inline(let(_split_lines(text), with_content)))

    rows = docs.select(
        document_key().alias("document"),
        F.struct("*").alias("row"),
        _empty_chunk_array().alias("settled"),
    )
    rows = _add_retained_chunks(
        rows, _unique_occurrences(explode_unretained_chunks(rows, F.col("row.text")))
    )
    # Reading the struct this way prevents nested column pruning. Both remaining steps therefore
    # request the same columns and reuse one shuffle of the documents.
    text = let(F.col("row"), lambda row: row["text"])
    rows = _add_retained_chunks(
        rows, _first_occurrences(explode_unretained_chunks(rows, text))
    )

    removed_col = unique_column_name(docs, "removed")
    flagged_df = rows.withColumn(
        removed_col, let(_split_lines(text), get_unretained_chunks)
    ).select("row.*", removed_col)
    dedup_result = let(
        _split_lines(F.col("text")),
        lambda lines: _remove_chunks(lines, F.col(removed_col)),
    )
    return with_struct_fields(flagged_df, dedup_result).drop(removed_col)


def drop_repeated_chunks(
    docs: DataFrame, passage_words: int | None = PASSAGE_WORDS
) -> DataFrame:
    """Apply ``remove_repeated_chunks`` and return only the input columns.

    Documents with every line removed are dropped. Those that were already null or empty are kept.
    """
    count_cols = ("removed_lines", "removed_chars")
    deduplicated_df = remove_repeated_chunks(
        set_aside(docs, *count_cols), passage_words
    )
    retained_df = deduplicated_df.filter(
        (F.col("removed_lines") == 0) | (F.col("text") != "")
    )
    return retained_df.drop(*count_cols).toDF(*docs.columns)


def _add_retained_chunks(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Append the given occurrences to each document's retained chunks in ``settled``."""
    retained_df = occurrences.groupBy("document").agg(
        F.collect_list("chunk").alias("staying")
    )
    retained_chunks = F.concat(
        "settled", F.coalesce("staying", _empty_chunk_array())
    ).alias("settled")
    return rows.join(retained_df, "document", "left").select(
        "document", "row", retained_chunks
    )


def _unique_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the chunk occurrences whose content hash appears exactly once."""
    hash_counts_df = occurrences.groupBy(_content_hash(F.col("content"))).agg(
        F.count("*").alias("places"),
        F.min(F.struct("document", "chunk")).alias("place"),
    )
    return hash_counts_df.filter("places = 1").select("place.*")


def _first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct chunk, compared byte for byte."""
    first_occurrence = F.min(F.struct("document", "chunk")).alias("place")
    return occurrences.groupBy("content").agg(first_occurrence).select("place.*")


def _content(lines: Column, chunk: Column) -> Column:
    """Return the text of a chunk without trailing blank lines."""
    _, end = _unpack_chunk(chunk)

    def get_line(index: Column) -> Column:
        return F.when(index < end - 1, lines[index]).otherwise(
            F.substring_index(lines[index], "\n", 1)
        )

    return F.concat_ws("\n", F.transform(_line_numbers(chunk), get_line))


def _content_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK_PATTERN)


def _build_chunks(lines: Column, passage_words: int | None) -> Column:
    """Return a text's content-defined chunks and shortest passages, possibly with duplicates."""
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    rolling_hashes = let(
        hashes,
        lambda values: map_sliding_windows(values, ROLLING_HASH_LINES, _rolling_hash),
    )
    boundaries = F.concat(
        F.array(F.lit(0)), let(rolling_hashes, _cuts), F.array(F.size(lines))
    )
    chunks = let(
        boundaries, lambda offsets: map_sliding_windows(offsets, 2, _pack_chunk)
    )
    chunks = F.when(F.size(lines) > 1, chunks).otherwise(_empty_chunk_array())
    if passage_words is None:
        return chunks
    word_counts = F.transform(
        lines, lambda line: F.regexp_count(line, F.lit(WORD_PATTERN))
    )
    return F.concat(
        chunks,
        let(word_counts, lambda counts: _shortest_passages(counts, passage_words)),
    )


def _shortest_passages(words: Column, passage_words: int) -> Column:
    """Find the shortest passages starting and ending at each line, given per-line word counts."""

    def count_lines_needed(first_index: Column, last_index: Column) -> Column:
        def add_line(state: Column, index: Column) -> Column:
            next_state = named_struct(
                words=state["words"] + words[index], lines=state["lines"] + 1
            )
            return F.when(state["words"] > passage_words, state).otherwise(next_state)

        return F.aggregate(
            F.sequence(first_index, last_index),
            named_struct(words=F.lit(0), lines=F.lit(0)),
            add_line,
            lambda state: F.when(state["words"] > passage_words, state["lines"]),
        )

    def find_passages_at(_: Column, index: Column) -> Column:
        # Only a text's first line can have no words, which bounds the length of a shortest passage.
        max_offset = passage_words + 1
        n_forward = count_lines_needed(
            index, F.least(index + max_offset, F.size(words) - 1)
        )
        n_backward = count_lines_needed(index, F.greatest(index - max_offset, F.lit(0)))
        return F.array(
            _pack_chunk(index, index + n_forward),
            let(n_backward, lambda n: _pack_chunk(index + 1 - n, index + 1)),
        )

    return _drop_nulls(F.flatten(F.transform(words, find_passages_at)))


def _rolling_hash(*hashes: Column) -> Column:
    """Compute a cyclic polynomial hash, rotating each line's hash one bit per subsequent line."""

    def update_hash(state: Column, line_hash: Column) -> Column:
        rotated = F.shiftleft(state, 1).bitwiseOR(F.shiftrightunsigned(state, 63))
        return rotated.bitwiseXOR(line_hash)

    return reduce(update_hash, hashes)


def _cuts(rolled: Column) -> Column:
    """Return the starting line index of every chunk except the first."""

    def get_boundary(value: Column, index: Column) -> Column:
        is_local_min = (value < F.get(rolled, index - 1)) & (
            value <= F.get(rolled, index + 1)
        )
        return F.when(is_local_min, index + 1)

    return _drop_nulls(F.transform(rolled, get_boundary))


def _pack_chunk(start: Column, end: Column) -> Column:
    """Pack the line range ``[start, end)`` into a long, so ``array_except`` runs in linear time.

    Spark hashes the XOR of the two 32-bit halves, so the low half stores the length: storing
    ``end`` would cancel most bits of ``start``.
    """
    return F.shiftleft(start.cast("long"), 32) + (end - start)


def _unpack_chunk(chunk: Column) -> tuple[Column, Column]:
    start = F.shiftright(chunk, 32).cast("int")
    return start, start + chunk.bitwiseAND(0xFFFFFFFF).cast("int")


def _line_numbers(chunk: Column) -> Column:
    start, end = _unpack_chunk(chunk)
    return F.sequence(start, end - 1)


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    def build_result(retained_indices: Column) -> Column:
        text = _join_lines(lines, retained_indices)
        return named_struct(
            text=F.when(F.isnotnull("text"), text),
            removed_lines=(F.size(lines) - F.size(retained_indices)).cast("long"),
            removed_chars=(F.length(text_or_empty()) - F.length(text)).cast("long"),
        )

    removed_indices = F.flatten(F.transform(chunks, _line_numbers))
    return let(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_indices),
        build_result,
    )


def _join_lines(lines: Column, indices: Column) -> Column:
    return F.concat_ws("\n", F.transform(indices, lambda index: lines[index]))


def _drop_nulls(items: Column) -> Column:
    return F.filter(items, lambda item: item.isNotNull())


def _empty_chunk_array() -> Column:
    return F.array().cast("array<long>")
