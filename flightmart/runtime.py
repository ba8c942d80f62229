"""Spark runtime helpers for session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    # Let AQE split skewed join partitions and use a shuffled hash join when partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query overhead, since a load runs many short queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("flightmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this session's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightmart-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage, without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the aggregates in ``metrics`` during the same pass."""
    return _materialize_with_metrics(checkpoint, rows, metrics)


def written(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read the result back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics.
    A checkpoint inherits a size estimate, which grows without bound in iterative self-joins.
    """
    folder = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with :func:`written` and evaluate ``metrics`` during the same pass."""
    return _materialize_with_metrics(written, rows, metrics)


def write_counting(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` as Parquet and return the row count. ``folder`` must not already exist."""
    observation = Observation()
    rows.observe(observation, F.expr("count(*) AS written")).write.parquet(folder)
    return observation.get["written"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no writes continue in the
    background.
    """
    # Each action needs its own copy of the local properties, where Spark keeps per-query state.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
