"""Prepare edges for iterative joins."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.frames import union_all
from flightmart.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    row_bytes,
)
from flightmart.runtime import checkpoint_with_metrics

EDGES_PER_SLICE = 100_000


@dataclass(frozen=True)
class Links:
    """Checkpointed edges and ``stay`` self-loops, with their measured size."""

    rows: DataFrame
    size_bytes: int
    node_bytes: int

    @classmethod
    def of(cls, edges: DataFrame) -> "Links":
        """Add a self-loop to each node, flagged as ``stay`` and with null edge attributes."""
        self_loops = get_nodes(edges).selectExpr(
            "node AS src", "node AS dst", "true AS stay"
        )
        return cls.storing(
            union_all([edges.withColumn("stay", F.lit(False)), self_loops])
        )

    @classmethod
    def storing(cls, links: DataFrame) -> "Links":
        """Checkpoint edges that already include their ``stay`` self-loops."""
        row_size = row_bytes(links)
        checkpointed, metrics = checkpoint_with_metrics(
            links,
            size_bytes=F.zeroifnull(F.sum(row_size)),
            node_bytes=F.zeroifnull(F.sum(F.when(F.col("stay"), row_size))),
        )
        return cls(checkpointed, **metrics)

    @property
    def nodes(self) -> DataFrame:
        """One row per ``node``."""
        return self.rows.filter("stay").selectExpr("src AS node")

    def per_node(self, state: DataFrame) -> DataFrame:
        """Broadcast ``state`` if the ``stay`` edges are small enough; it must not exceed them."""
        return broadcast_if_small(state, self.node_bytes)

    def beside(self, state: DataFrame, key: str) -> DataFrame:
        """Repartition ``state`` into independent groups by ``key`` if edges can be broadcast."""
        can_broadcast = fits_broadcast(state.sparkSession, self.size_bytes)
        return state.repartition(key) if can_broadcast else state

    def joined_to(
        self, state: DataFrame, endpoint: str, only_if: str = "true"
    ) -> DataFrame:
        """Join the state of each ``node`` to the edges on the given ``endpoint`` column.

        Small edge tables are broadcast. For large ones, the null-safe comparison lets Spark split
        a hub's skewed partition; see :func:`~flightmart.operators.joins.lookup_join` for why.
        """
        links = broadcast_if_small(self.rows, self.size_bytes)
        return state.join(
            links, F.expr(f"node <=> {endpoint} AND (stay OR ({only_if}))")
        )


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges that are joined to their source node's state at each step without being reshuffled.

    ``nodes`` holds the number of ``slices`` (salt buckets) that each node's edges are split into.
    """

    rows: DataFrame
    nodes: DataFrame

    def joined_to(self, state: DataFrame) -> DataFrame:
        """Join the state of each ``node``, which must include ``slices``, to its outgoing edges."""
        replicated = state.withColumn(
            "copy", F.expr("explode(sequence(0L, slices - 1))")
        )
        return replicated.join(self.rows, F.expr("node = src AND copy = slice"))


@contextmanager
def placed_by_source(
    links: Links, links_per_slice: int = EDGES_PER_SLICE
) -> Iterator[PartitionedEdges]:
    """Partition and sort edges by source once for all iterations, unless they can be broadcast.

    A hub's edges are salted into slices to spread them across partitions. Caching is required for
    Spark to retain the partitioning; blocks lost with an executor are rebuilt from the checkpoint.
    """
    spark = links.rows.sparkSession
    if fits_broadcast(spark, links.size_bytes):
        edges = links.rows.selectExpr("*", "0L AS slice")
        yield PartitionedEdges(
            F.broadcast(edges), links.nodes.selectExpr("node", "1L AS slices")
        )
        return
    sources = links.rows.groupBy("src").agg(
        F.ceil(F.count("*") / links_per_slice).alias("slices")
    )
    salted = lookup_join(links.rows, sources, "src", "inner").selectExpr(
        *links.rows.columns, "pmod(xxhash64(dst), slices) AS slice"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["src", "slice"]
    partitioned = (
        salted.repartition(num_partitions, *key).sortWithinPartitions(*key).cache()
    )
    try:
        yield PartitionedEdges(partitioned, sources.toDF("node", "slices"))
    finally:
        partitioned.unpersist()


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()
