"""All-pairs shortest-path statistics, aggregated per node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.frames import union_all
from flightmart.operators.graph.links import Links
from flightmart.operators.numbering import number_rows
from flightmart.runtime import checkpoint_with_metrics

STEPS_PER_CHECKPOINT = 4


def compute_reachability(edges: DataFrame) -> DataFrame:
    """Compute reachability statistics for each ``node`` of a directed graph.

    Returns the number of other ``reachable`` nodes, the number of ``direct`` neighbours, and the
    maximum and total shortest-path length as ``max_hops`` and ``total_hops``.

    Uses multi-source breadth-first search (Then et al., 2014). Node pairs are never materialized:
    each row holds a bitset of 64 targets, indexed by ``word``, and only newly set bits propagate.
    Words are independent, so converged words are excluded from later iterations, and with a small
    edge table a word advances several hops within one task.
    """
    links = Links.of(edges)
    nodes = number_rows(links.nodes, ["node"], "number")
    state = nodes.selectExpr(
        "node",
        "number DIV 64 AS word",
        "shiftleft(1L, int(number % 64)) AS seen",
        "shiftleft(1L, int(number % 64)) AS fresh",
        "0 AS hops",
        "0 AS direct",
        "0 AS max_hops",
        "0L AS total_hops",
    )
    converged, active = [], True
    while active:
        state = links.beside(state, "word")
        for _ in range(STEPS_PER_CHECKPOINT):
            state = _expand_frontier(state, links)
        snapshot, metrics = checkpoint_with_metrics(
            state, growing=F.expr("count_if(fresh <> 0)")
        )
        active_words = links.per_node(
            snapshot.filter("fresh <> 0").select("word").distinct()
        )
        converged.append(snapshot.join(active_words, "word", "left_anti"))
        state = snapshot.join(active_words, "word", "left_semi")
        active = metrics["growing"]
    return (
        union_all(converged)
        .groupBy("node")
        .agg(
            F.expr("sum(bit_count(seen)) - 1 AS reachable"),
            F.sum("direct").alias("direct"),
            F.max("max_hops").alias("max_hops"),
            F.sum("total_hops").alias("total_hops"),
        )
    )


def _expand_frontier(state: DataFrame, links: Links) -> DataFrame:
    messages = links.joined_to(state, "dst", only_if="fresh <> 0")
    self_loop_aggs = (
        F.expr(f"bit_or(IF(stay, {name}, 0)) AS {name}")
        for name in ("seen", "direct", "max_hops", "total_hops")
    )
    aggregated = messages.groupBy("src", "word").agg(
        F.expr("bit_or(fresh) & ~bit_or(IF(stay, seen, 0)) AS fresh"),
        F.expr("max(hops) + 1 AS hops"),
        *self_loop_aggs,
    )
    return aggregated.selectExpr(
        "src AS node",
        "word",
        "seen | fresh AS seen",
        "fresh",
        "hops",
        "IF(hops = 1, bit_count(fresh), direct) AS direct",
        "IF(fresh <> 0, hops, max_hops) AS max_hops",
        "total_hops + hops * bit_count(fresh) AS total_hops",
    )
