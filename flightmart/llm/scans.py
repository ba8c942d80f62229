"""Scan parallelism for corpus jobs with expensive per-document processing."""

from pyspark.sql import DataFrame


def ensure_scan_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that would otherwise leave cores idle.

    A Parquet row group is read by a single task, so a few files may use only a few cores. A scan
    with at least one file or full split per core is returned unchanged, avoiding a shuffle.
    """
    spark = scan.sparkSession
    cores = spark.sparkContext.defaultParallelism
    file_bytes = scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if file_bytes >= cores * spark._jconf.filesMaxPartitionBytes():
        return scan
    return scan.repartition(cores) if len(scan.inputFiles()) < cores else scan
