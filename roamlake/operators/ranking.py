"""Select the first, last or top N rows per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.columns import ColumnOrName


def _select_per_group(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return _select_per_group(F.min_by, df, keys, order_by)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_by``."""
    return _select_per_group(F.max_by, df, keys, order_by)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so even a very large group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value of ``value_col`` per group, breaking ties by lowest value."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    return first_per_group(value_counts, keys, [-F.col("count"), value_col]).drop(
        "count"
    )
