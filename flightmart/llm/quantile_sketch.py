"""A mergeable quantile sketch stored as rows (DDSketch: Masson, Rim and Lee, 2019).

Values are counted in logarithmic buckets, so every quantile estimate has a bounded relative error
and a sketch has a few hundred rows regardless of input size. Merging sums the bucket counts, which
makes the result independent of partitioning and retries.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: int = 1
) -> DataFrame:
    """Count the non-negative values of each group by ``bucket``. Zero maps to the null bucket."""
    bucket = F.ceil(F.log(value_col) / log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    non_null = df.filter(F.col(value_col).isNotNull())
    return non_null.groupBy(*group_cols, bucket).agg(
        (F.count("*") * weight).alias("count")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, to roll up subgroups or combine batches."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` of each group and a column for each of the named quantiles."""
    group_window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )
    bucket_value = F.zeroifnull(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    buckets = merge(sketches, group_cols).withColumns(
        {"reached": cdf, "middle": bucket_value}
    )
    estimates = (
        F.min(F.when(F.col("reached") >= probability, F.col("middle"))).alias(name)
        for name, probability in probabilities.items()
    )
    return buckets.groupBy(*group_cols).agg(F.sum("count").alias("count"), *estimates)
