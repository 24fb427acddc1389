"""Text quality filters: threshold rules compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.columns import (
    with_struct_fields,
    count_covered_positions,
    let,
    named_struct,
    shingles,
    map_sliding_windows,
    text_or_empty,
    extract_words,
)

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]\s"

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with be as by this or are at from an have not you
    de la le et les des en un du une que est pour dans qui sur par au pas avec ce il ne se
    der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als auch es
    de la que el en y los se del las un por con su una no para es al lo como más
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Thresholds on a count from ``assess_quality``, or on its ratio to the count ``per``.

    Thresholds are inclusive. Ratios are compared with integer arithmetic to avoid rounding, and
    a ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repetition", "n_repeat_words", per="n_words", at_most=0.3),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, the names of any ``failed_rules``, and a ``kept`` flag to each row.

    Words are delimited by ASCII whitespace, and blank lines are ignored.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: characters that are common in markup and rare in prose.
    - ``n_stop_words``: lowercase or capitalised stop words.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet, and ``n_cut_off_lines`` end with an ellipsis.

    All counts are zero for null or empty text, so it fails the default length rule. There is no
    maximum length. Rows are evaluated independently, and existing columns with these names are
    overwritten.
    """
    return with_struct_fields(docs, _build_assessment(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving duplicates and the input columns."""
    return docs.filter(_build_assessment(rules, stop_words)["kept"])


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = (F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        failed = F.filter(
            F.array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized = named_struct(text=text, words=extract_words(text), lines=lines)
    return let(
        let(tokenized, lambda doc: _quality_counts(doc, stop_words)), apply_rules
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    def compare_to(threshold: float) -> Column:
        ratio = Fraction(str(threshold))
        total = counts[rule.per] if rule.per else F.lit(1)
        return counts[rule.count] * ratio.denominator - total * ratio.numerator

    too_low = F.lit(False) if rule.at_least is None else compare_to(rule.at_least) < 0
    too_high = F.lit(False) if rule.at_most is None else compare_to(rule.at_most) > 0
    return too_low | too_high


def _quality_counts(tokenized: Column, stop_words: Collection[str]) -> Column:
    words = tokenized["words"]
    lines = tokenized["lines"]
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.size(extract_words(tokenized["text"], SYMBOL_PATTERN)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_cut_off_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return named_struct(**{name: count.cast("long") for name, count in counts.items()})


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. The sort is skipped if all n-gram hashes are distinct.
    """

    def find_repeated_spans(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            before = F.get(sorted_ngrams, idx - 1)
            after = F.get(sorted_ngrams, idx + 1)
            return (before["window"] == entry["window"]) | (
                after["window"] == entry["window"]
            )

        starts = F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        return F.transform(
            starts, lambda start: named_struct(start=start, end=start + REPEAT_WINDOW)
        )

    hashes = map_sliding_windows(words, REPEAT_WINDOW, F.xxhash64)
    all_distinct = let(hashes, lambda arr: F.size(F.array_distinct(arr)) == F.size(arr))
    ngrams = F.transform(
        shingles(words, REPEAT_WINDOW),
        lambda ngram, idx: named_struct(window=ngram, start=idx),
    )
    return F.when(all_distinct, 0).otherwise(
        count_covered_positions(let(F.sort_array(ngrams), find_repeated_spans))
    )
