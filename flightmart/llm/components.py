"""Connected components for clustering near duplicates.

Near-duplicate graphs have many small components and a few very large, dense ones, so each task
reduces its edges to star graphs before shuffling. Across tasks, this amounts to the alternating
small-star/large-star algorithm (Kiveris et al., 2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.workers import prepare_workers
from flightmart.operators.joins import broadcast_or_merge, lookup_join
from flightmart.runtime import written

LINKS = "node long, parent long"
LINKS_PER_MERGE = 1 << 20


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    is_child = parents != np.arange(len(nodes))
    return nodes[is_child], nodes[parents[is_child]]


def find_component_roots(
    links: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Map each ``node`` to its component's minimum node, given edges to a smaller ``parent``.

    Root nodes have no output row. Edges are partitioned by their larger endpoint to avoid skew,
    so the edges to a large component's root do not all land in one task.
    """
    prepare_workers(links.sparkSession)
    while True:
        sorted_df = links.repartition("node").sortWithinPartitions("node")
        links = written(
            sorted_df.mapInArrow(
                lambda batches: _merge_edge_batches(batches, links_per_merge), LINKS
            )
        )
        if _is_star_forest(links):
            return links
        grandparents_df = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        grandparents_df = broadcast_or_merge(grandparents_df, links.count())
        links = lookup_join(links, grandparents_df, "parent").selectExpr(
            "node", "nvl(above, parent) AS parent"
        )


def _merge_edge_batches(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted edges to star graphs in chunks, keeping each node's edges in the same chunk."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        if buffer.shape[1] >= flush_threshold:
            chunk, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield pa.record_batch(list(to_star_edges(*chunk)), ["node", "parent"])
    yield pa.record_batch(list(to_star_edges(*buffer)), ["node", "parent"])


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    is_unresolved = F.expr("any(is_child) AND count(*) > 1 AS unsettled")
    return (
        not endpoints_df.groupBy("node").agg(is_unresolved).filter("unsettled").count()
    )
