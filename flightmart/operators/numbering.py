"""Global row numbering without shuffling the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.dedupe import keep_first
from flightmart.runtime import checkpoint_with_metrics

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers, ordered by ``order_by``.

    Rows are deduplicated on ``order_by``, numbered within each range partition, and offset by the
    row count of the preceding partitions. Range bounds are sampled and can differ between
    evaluations, so the sorted rows are checkpointed before they are counted.
    """
    deduplicated = keep_first(df.repartitionByRange(*order_by), key=order_by, order=[])
    sorted_df = deduplicated.sortWithinPartitions(*order_by)
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_BITS) + 1
    checkpointed, metrics = checkpoint_with_metrics(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_row_number}
        ),
        last_range=F.max("_range"),
    )
    if not metrics["last_range"]:
        return checkpointed.drop("_range")
    # One row per shuffle partition, regardless of table size.
    partition_counts = checkpointed.groupBy("_range").count()
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = F.broadcast(partition_counts.select("_range", offset.alias("_start")))
    numbered = checkpointed.join(offsets, "_range").withColumn(
        output_col, F.col(output_col) + F.col("_start")
    )
    return numbered.drop("_range", "_start")
