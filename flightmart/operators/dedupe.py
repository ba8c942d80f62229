"""Deduplicate rows by key using an explicit sort order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted by ``order``. Nulls sort first."""
    return _deduplicate(df, key, order, F.min)


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by ``order``. Nulls sort first."""
    return _deduplicate(df, key, order, F.max)


def _deduplicate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key, using partial aggregation to reduce a hot key to one row per task.

    Ties are broken by the remaining columns, so the result is deterministic across task retries.
    """
    columns = df.columns
    sort_columns = [*order, *(name for name in columns if name not in (*key, *order))]
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*sort_columns)).alias("_kept")
    )
    return deduplicated.selectExpr(
        *(name if name in key else f"_kept.{name}" for name in columns)
    )
