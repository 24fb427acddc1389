"""Record versioning operators: deduplication to the latest version, and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.ranking import top_n_per_group


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_exprs: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_exprs``. Nulls rank lowest.

    Each task deduplicates locally before the shuffle, so it shuffles at most one row per key,
    regardless of how many versions or duplicates the key has.
    """
    newest_first = [
        F.expr(expression).desc_nulls_last() for expression in version_exprs
    ]
    return top_n_per_group(df, key_columns, newest_first, 1, position="_recency").drop(
        "_recency"
    )


def get_latest_records_per_period(
    df: DataFrame, key_columns: Sequence[str], version_exprs: Sequence[str], period: str
) -> DataFrame:
    """Return the records that were their key's latest at the end of their arrival ``period``.

    Versions are first deduplicated to one per key and period, so the window over a key's history
    contains at most one row per period.
    """
    period_latest_df = get_latest_records(df, [*key_columns, period], version_exprs)
    row_version = F.struct(*(F.expr(expression) for expression in version_exprs))
    window = (
        Window.partitionBy(*key_columns)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_latest = row_version == F.max(row_version).over(window)
    return (
        period_latest_df.withColumn("_leads", is_latest).filter("_leads").drop("_leads")
    )


def as_of_join(
    facts_df: DataFrame, versions_df: DataFrame, join_key: str, date_column: str
) -> DataFrame:
    """Join each fact to the latest version of its key on or before the fact's date.

    A version with a null date is valid from the beginning. Unmatched facts are dropped. Both sides
    must have at most one row per key and date, which bounds the rows sorted for any one key.
    """
    value_columns = [
        name for name in versions_df.columns if name not in (join_key, date_column)
    ]
    timeline_df = facts_df.withColumn("_is_fact", F.lit(True)).unionByName(
        versions_df.select(
            join_key,
            date_column,
            F.struct(*value_columns).alias("_image"),
            F.lit(False).alias("_is_fact"),
        ),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(join_key).orderBy(date_column, "_is_fact")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    filled_df = timeline_df.withColumn(
        "_image", F.last("_image", ignorenulls=True).over(window)
    )
    return filled_df.filter("_is_fact AND _image IS NOT NULL").select(
        *facts_df.columns, "_image.*"
    )
