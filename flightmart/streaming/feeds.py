"""Helpers to start streaming jobs and feed them from folders or stored tables.

On restart, Spark replays any micro-batch that was in progress when the stream stopped. Every job
here is idempotent, whether a batch is reprocessed in full or in part. None uses a watermark,
because late-arriving rows must not be dropped.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.runtime import run_concurrently
from flightmart.sources.files import Folder
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import TableSpec

REPLAY_BATCHES = 3


def watch_folder(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the table's declared schema."""
    return spark.readStream.schema(spec.schema).parquet(
        location, recursiveFileLookup=True
    )


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    target: TableSpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch(batch_df, batch_id)`` for each micro-batch not yet applied to ``target``.

    The query polls at ``trigger_interval``, such as ``"1 minute"``. If omitted, it processes all
    available data and stops. Checkpoints are stored in the warehouse, alongside the target tables.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        apply_batch(batch_df, f"{target.name}/{epoch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option(
        "checkpointLocation", f"{_get_stream_folder(warehouse, target)}/progress"
    ).start()


def replay(
    sources: Sources,
    arrival: Mapping[TableSpec, Column],
    start: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    target: TableSpec,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay entire source tables through a streaming job in batches of roughly equal size.

    ``arrival`` maps each table to a numeric column that defines arrival order, nulls first.
    ``start`` receives one stream per table and is called once per batch to simulate a restart.
    A replay runs once per warehouse: calling this again only resumes an interrupted one.
    """
    spark = sources.spark
    feeds = {
        spec: Folder(spark, f"{_get_stream_folder(warehouse, target)}/{spec.name}")
        for spec in arrival
    }
    write_tasks = (
        partial(_write_replay_batches, sources.read(s), arrival[s], batches, feed)
        for s, feed in feeds.items()
    )
    run_concurrently(spark, *write_tasks)
    streams = [
        watch_folder(spark, feed.path("arrived"), spec) for spec, feed in feeds.items()
    ]
    pending_batches = list(
        zip_longest(*(feed.names("waiting/batch=*") for feed in feeds.values()))
    )
    for batch_names in pending_batches or [()]:
        for feed, name in zip(feeds.values(), batch_names):
            if name is not None:
                feed.rename(f"waiting/{name}", f"arrived/{name}")
        start(*streams).awaitTermination()


def _write_replay_batches(
    rows: DataFrame, arrival: Column, batches: int, feed: Folder
) -> None:
    """Write the rows as consecutive batches under ``waiting``, unless that folder exists."""
    if feed.exists("waiting"):
        return
    arrival_df = rows.withColumn("_arrival", arrival.cast("double"))
    bounds = arrival_df.approxQuantile(
        "_arrival", [n / batches for n in range(1, batches)], 0.01
    )
    above_bound_flags = (
        F.when(F.col("_arrival") > bound, 1).otherwise(0) for bound in bounds
    )
    batch_number = F.lpad(sum(above_bound_flags, F.lit(0)).cast("string"), 6, "0")
    staging_dir = f"cutting-{uuid.uuid4().hex}"
    batched_df = arrival_df.withColumn("batch", batch_number).drop("_arrival")
    batched_df.write.partitionBy("batch").parquet(feed.path(staging_dir))
    feed.make_folder("arrived")
    feed.rename(staging_dir, "waiting")


def _get_stream_folder(warehouse: Warehouse, target: TableSpec) -> str:
    return f"{warehouse.location}/_streams/{target.name}"
