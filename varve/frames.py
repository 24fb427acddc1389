"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StructField,
)
from pyspark.sql.types import StructType

MAX_BROADCAST_NAMES = 500_000

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata rows without starting Python workers."""
    schema = to_struct_type(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def merge_types(old: DataType, new: DataType, name: str = "the table") -> DataType:
    """Return a common type for reading Parquet files of either type. New fields are appended.

    Raises:
        TypeError: If the types are incompatible.
    """
    match old, new:
        case T.StructType(), T.StructType():
            fields = {field.name.lower(): field for field in old.toNullable()}
            for field in new.toNullable():
                merged = fields.setdefault(field.name.lower(), field)
                merged.dataType = merge_types(
                    merged.dataType, field.dataType, field.name
                )
            return T.StructType(
                [StructField(f.name, f.dataType) for f in fields.values()]
            )
        case ArrayType(), ArrayType():
            return ArrayType(merge_types(old.elementType, new.elementType, name))
        case MapType(), MapType():
            key_type = merge_types(old.keyType, new.keyType, name)
            return MapType(key_type, merge_types(old.valueType, new.valueType, name))
        case IntegralType(), IntegralType():
            return max(old, new, key=_INTEGER_TYPES.index)
    if old != new:
        raise TypeError(
            f"{name} is stored as {old.simpleString()}, not {new.simpleString()}"
        )
    return old


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row ``count`` is small enough. Assumes rows are short names."""
    return F.broadcast(df) if count <= MAX_BROADCAST_NAMES else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
