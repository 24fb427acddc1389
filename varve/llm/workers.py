"""Helpers for running Python on Arrow batches inside Spark tasks with bounded memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

# Spark's default limit suits short rows. A batch of texts grows tenfold during processing.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
MEMO_ENTRIES = 1_000_000
MAX_CACHE_KEY_LENGTH = 48

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def per_batch(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    column: Column,
    return_type: str,
) -> Column:
    """Apply a function to each Arrow batch of a column. ``func_factory`` builds it once per task.

    Unlike iterator UDFs, several of these UDFs can share one Python worker process.
    """
    _limit_arrow_batch_size(SparkSession.active())
    func = None

    def apply(batch: pa.Array) -> pa.Array:
        nonlocal func
        func = func or func_factory()
        return func(batch)

    return F.arrow_udf(apply, return_type)(column)


def map_per_value(
    func_factory: Callable[[], Callable[[Any], Any]], column: Column, return_type: str
) -> Column:
    """Like ``per_batch``, but for a function that takes a single Python value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def build_batch_func() -> Callable[[pa.Array], pa.Array]:
        func = func_factory()
        return lambda batch: pa.array(
            [func(value) for value in batch.to_pylist()], arrow_type
        )

    return per_batch(build_batch_func, column, return_type)


def cache_per_process(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Cache the result of ``factory`` across a query's tasks in the same Python worker process.

    Spark gives each process its own copy of a broadcast, and evicts it when unrelated tasks arrive.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def count_by_key(
    rows: DataFrame,
    column: Column,
    count: Callable[[Iterator[pa.Array]], Iterable[tuple]],
    key_type: str,
) -> DataFrame:
    """Return the total ``count`` per ``key``, from each task's arrays of keys and partial counts."""
    _limit_arrow_batch_size(rows.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count(batch.column(0) for batch in batches):
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = rows.select(column.alias("value")).mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def list_array(lengths: Sequence[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class WordCache(dict):
    """A bounded cache of a function's results for short words.

    When full, it evicts the newer half of its entries, since common words tend to be seen first.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        result = self._compute(word)
        if len(word) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                for _ in range(MEMO_ENTRIES // 2):
                    self.popitem()
            self[word] = result
        return result


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
