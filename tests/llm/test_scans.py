"""Tests that scans are repartitioned only when they would otherwise leave cores idle."""

from pyspark.sql import functions as F

from flightmart.llm.scans import ensure_scan_parallelism


def write_and_read_parquet(spark, path, n_files):
    spark.range(0, 5000, numPartitions=n_files).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_repartitions_single_file_to_default_parallelism_without_losing_rows(
    spark, tmp_path
):
    repartitioned_df = ensure_scan_parallelism(
        write_and_read_parquet(spark, tmp_path / "one", 1)
    ).select("id", F.spark_partition_id())
    ids, partition_ids = zip(*repartitioned_df.collect())
    assert sorted(ids) == list(range(5000))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_skips_repartition_with_enough_files_or_splits(spark, tmp_path):
    multi_file_df = write_and_read_parquet(
        spark, tmp_path / "many", spark.sparkContext.defaultParallelism
    )
    assert ensure_scan_parallelism(multi_file_df) is multi_file_df
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "16")
    multi_split_df = write_and_read_parquet(small_split_session, tmp_path / "large", 1)
    assert ensure_scan_parallelism(multi_split_df) is multi_split_df
