"""Operators for merging a batch into a keyed table. Both must have at most one row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join

MAX_PUSHDOWN_KEYS = 200

# Longer IN lists are pushed down to Parquet only as a min/max range.
_VALUES_PER_IN_LIST = 10


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches at least all rows with the given keys.

    Low-cardinality columns, such as the dates in a batch, use IN lists. Other columns use a
    min/max range.
    """

    def build_column_filter(name: str) -> Column:
        column = F.col(name)
        distinct_values = {
            value
            for (value,) in keys_df.select(name).distinct().take(MAX_PUSHDOWN_KEYS + 1)
        }
        if len(distinct_values) > MAX_PUSHDOWN_KEYS:
            stats = keys_df.agg(F.min(name), F.max(name), F.bool_or(column.isNull()))
            min_value, max_value, has_null = stats.first()
            return column.between(min_value, max_value) | (column.isNull() & has_null)
        values = sorted(distinct_values - {None})
        chunk_starts = range(0, len(values), _VALUES_PER_IN_LIST)
        predicates = (
            column.isin(values[start : start + _VALUES_PER_IN_LIST])
            for start in chunk_starts
        )
        return reduce(or_, predicates, column.isNull() & (None in distinct_values))

    return reduce(and_, map(build_column_filter, keys_df.columns))


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, using a null-safe semi join."""
    return lookup_join(
        df, other.select(*key_cols), key_cols, "left_semi", match_nulls=True
    )


def without_keys_of(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not exist in ``other``, using a null-safe anti join."""
    return lookup_join(
        df, other.select(*key_cols), key_cols, "left_anti", match_nulls=True
    )


def replace_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``batch`` upserted, replacing matching rows in full."""
    return without_keys_of(target, batch, key_cols).unionByName(batch)


def changed_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return batch rows that are new or differ from the target, joining only on ``key_cols``."""
    values = F.struct(
        F.lit(True), *(name for name in target.columns if name not in key_cols)
    )
    joined = lookup_join(
        batch,
        target.select(*key_cols, values.alias("_old")),
        key_cols,
        match_nulls=True,
    )
    return joined.filter(~F.col("_old").eqNullSafe(values)).drop("_old")


def upserted_rows(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the result of a partial upsert for each key in the batch.

    New keys use the full batch row. Existing keys take ``update_cols`` from the batch, including
    nulls, and retain their other values.
    """
    unknown_cols = set(update_cols) - set(target.columns)
    if unknown_cols:
        raise ValueError(f"Cannot update unknown columns: {sorted(unknown_cols)}")
    preserved_cols = [
        name for name in target.columns if name not in (*key_cols, *update_cols)
    ]
    if not preserved_cols:
        return batch
    existing = target.select(*key_cols, F.struct(*preserved_cols).alias("_old"))
    values = {
        name: F.expr(f"IF(_old IS NULL, {name}, _old.{name})")
        for name in preserved_cols
    }
    return (
        lookup_join(batch, existing, key_cols, match_nulls=True)
        .withColumns(values)
        .drop("_old")
    )


def newer_rows(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return batch rows that have a new key or are newer than the target by ``version_cols``.

    The existing row is included as the ``replaced`` struct, which is null for new keys.
    """
    existing = target.selectExpr(*key_cols, "struct(*) AS replaced")
    is_newer = F.struct(*version_cols) > F.struct(
        *(f"replaced.{name}" for name in version_cols)
    )
    return lookup_join(batch, existing, key_cols, match_nulls=True).filter(
        F.isnull("replaced") | is_newer
    )
