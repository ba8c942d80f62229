"""Find a column's most frequent values without shuffling the full column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return ``value, frequency, total`` for values in at least ``min_support`` of non-null rows.

    The first pass builds a Misra-Gries summary of ``2 / min_support`` candidates, with no false
    negatives. The second counts only those candidates, which makes the result exact.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    (candidates,) = values.freqItems(["value"], min_support / 2).first()
    candidate = F.when(F.col("value").isin(candidates), F.col("value")).alias("value")
    counts = values.groupBy(candidate).agg(F.count("*").alias("frequency"))
    summary = counts.selectExpr(
        "collect_list(struct(*)) AS counts", "sum(frequency) AS total"
    )
    frequencies = summary.select(F.inline("counts"), "total").dropna(subset="value")
    return frequencies.filter(F.col("frequency") / F.col("total") >= min_support)
