"""Exact ranks, percentiles and top-k lists that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``place``.

    Spark also applies limits of up to 1000 map-side, so few rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram of an ``int`` column for each group, ignoring null values.

    Returns the group and value columns with ``frequency``, ``last_position`` (the cumulative count
    in ascending value order) and ``group_size``. Counts are accumulated within buckets of 65,536
    values and then across buckets, so no window partition exceeds that many rows.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    bucketed = counts.withColumn("_band", F.shiftright(value_col, 16))
    bucket_cols = [*group_cols, "_band"]
    group_window = Window.partitionBy(*group_cols)
    bucket_sizes = bucketed.groupBy(*bucket_cols).agg(F.sum("frequency").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_cols,
        (F.sum("size").over(group_window.orderBy("_band")) - F.col("size")).alias(
            "_below"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    running_count = F.sum("frequency").over(
        Window.partitionBy(*bucket_cols).orderBy(value_col)
    )
    joined = lookup_join(bucketed, bucket_offsets, bucket_cols, match_nulls=True)
    return joined.withColumn("last_position", F.col("_below") + running_count).drop(
        "_band", "_below"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`histogram` to the value at rank ``ceil(group_size * percent / 100)``."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE last_position * 100 >= group_size * {percent})"
    )


def median(value_col: str) -> Column:
    """Aggregate a :func:`histogram` to its median, averaging the middle values for even counts."""
    upper_median = F.expr(
        f"min({value_col}) FILTER (WHERE last_position * 2 > group_size)"
    )
    return (percentile(value_col, 50).cast("double") + upper_median) / 2
