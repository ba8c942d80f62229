"""Connected components, in a number of passes logarithmic in the graph size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.graph.links import get_nodes
from flightmart.operators.joins import lookup_join, with_group_figures
from flightmart.runtime import checkpoint, checkpoint_with_metrics, written

STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its ``component`` and the ``component_size``.

    Edges are treated as undirected, and a node with only a self-loop is its own component. Nodes
    may be of any orderable type, including structs; the algorithm uses numeric IDs internally.
    """
    nodes = get_nodes(edges).sortWithinPartitions("node")
    node_ids = checkpoint(nodes.withColumn("number", F.monotonically_increasing_id()))
    labels = _propagate_labels(_relabel_edges(edges, node_ids)).toDF(
        "number", "label", "pass"
    )
    aggs = [F.min("node").alias("component"), F.count("*").alias("component_size")]
    labelled_nodes = node_ids.join(labels, "number")
    components = with_group_figures(labelled_nodes, ["label", "pass"], "number", *aggs)
    return components.select("node", "component", "component_size")


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each numeric ``node`` a ``label`` and ``pass`` that together identify its component.

    The minimum hash is propagated for a few steps. If the labels have not converged, nodes sharing
    a label are contracted and the much smaller graph is labelled recursively. Hashing shrinks even
    a long chain by a constant factor per pass (Bögeholz, Brand and Todor, 2020). Disconnected nodes
    are never merged, because ``xxhash64`` is collision-free on a single 64-bit integer.
    """
    undirected = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    )
    links = written(undirected.distinct())
    labels = links.filter("src = dst").selectExpr("src", "xxhash64(src) AS label")
    for _ in range(STEPS_PER_PASS):
        messages = lookup_join(links, labels, "src", "inner").groupBy(
            F.expr("dst AS src")
        )
        min_label = F.min("label")
        labels = messages.agg(
            min_label.alias("label"), (min_label < F.max("label")).alias("open")
        )
    labels, metrics = checkpoint_with_metrics(labels, open=F.count_if("open"))
    labels = labels.selectExpr("src AS node", "label")
    if not metrics["open"]:
        return labels.withColumn("pass", F.lit(0))
    contracted = _relabel_edges(links.filter("src < dst"), labels).filter("src <> dst")
    next_labels = _propagate_labels(contracted).toDF(
        "label", "later_label", "later_pass"
    )
    return lookup_join(labels, next_labels, "label").selectExpr(
        "node",
        "coalesce(later_label, label) AS label",
        "coalesce(later_pass + 1, 0) AS pass",
    )


def _relabel_edges(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using a mapping from old to new node IDs."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, id_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return edges.selectExpr("new_src AS src", "new_dst AS dst")
