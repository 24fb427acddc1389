"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.frames import create_small_df

STOP_WORDS = "the of and to in is".split()
# Output and intermediate column names, including case variants and one name that needs quoting.
CLASHING_NAMES = (
    "document Document_ findings rank settled more candidates Matches matches_ fingerprint first "
    "removed_lines removed_chars secrets kept n_words n_tokens ids decoded leaf language row word "
    "summary similarity chunk content key count value copies odd.name"
).split()
ODD_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "É é ß İ \U0001f600   日本語",
    "\x00\x1f",
]


def prose(seed: int, words: int = 60) -> str:
    """Generate one line of random words, about 25% of which are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(words))


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts assigned ids from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_df(spark, pairs, "doc_id long, text string").repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with names the operators use. Each column's value is its name."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_preserved(result_df: DataFrame, docs: DataFrame) -> None:
    """Assert that the input schema and the ``with_clashing_columns`` values are preserved."""
    assert result_df.dtypes == docs.dtypes
    assert {tuple(row[2:]) for row in result_df.collect()} == {tuple(CLASHING_NAMES)}


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
