"""Weighted PageRank with a guaranteed error bound.

When both teleportation and dangling nodes distribute their score uniformly, the scores are
proportional to the solution of ``x = 1 + A x``, where ``A`` is the damped transition matrix.
Solving this system avoids a global sum at each step.

Plain iteration needs over a hundred steps on a disconnected graph. Here each cycle runs a few steps
and then takes the linear combination that minimizes the residual, as in restarted GMRES (Gleich,
Zhukov and Berkhin, 2004). Only a small Gram matrix is collected to the driver.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.graph.links import (
    EDGES_PER_SLICE,
    Links,
    PartitionedEdges,
    placed_by_source,
)
from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint_with_metrics

TOLERANCE = 1e-9
STEPS_PER_CYCLE = 8

# The residual of ``x`` at the start of a cycle and after each of its steps.
_RESIDUAL_COLUMNS = [f"error_{step}" for step in range(STEPS_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
    links_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return a ``score`` per ``node``. Edges need non-null endpoints and a positive ``weight``.

    Scores sum to 1, and each has a relative error of at most about twice ``tolerance``.

    Args:
        links_per_slice: Edge count above which a node's edges are split across several tasks.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    share = (F.col("weight") / F.col("outgoing") * damping).alias("share")
    links = Links.of(lookup_join(edges, out_weights, "src").select("src", "dst", share))
    with placed_by_source(links, links_per_slice) as partitioned:
        return _compute_scores(partitioned, damping, tolerance)


def _compute_scores(
    links: PartitionedEdges, damping: float, tolerance: float
) -> DataFrame:
    estimate, metrics = _checkpoint_estimate(
        links.nodes.selectExpr("*", "0D AS x", "1D AS error")
    )
    use_gmres = True
    while metrics["largest_error"] > tolerance:
        state, gram = _propagate_residuals(estimate, links)
        target_error = metrics["total_error"] * damping ** (STEPS_PER_CYCLE / 2)
        weights = (
            _min_residual_weights(gram)
            if use_gmres
            else np.eye(len(_RESIDUAL_COLUMNS))[-1]
        )
        estimate, metrics = _checkpoint_estimate(_combine_estimates(state, weights))
        # GMRES can stall on rare graphs; fall back to plain iteration, which always converges.
        use_gmres = use_gmres and metrics["total_error"] <= target_error
    return estimate.select("node", (F.col("x") / metrics["total"]).alias("score"))


def _propagate_residuals(
    estimate: DataFrame, links: PartitionedEdges
) -> tuple[DataFrame, np.ndarray]:
    """Propagate the residual for one cycle. Return each step's residual and their Gram matrix.

    Every step shifts the residual columns down by one, so all steps have the same schema.
    """
    *earlier_cols, latest_col = _RESIDUAL_COLUMNS
    carried_cols = [("slices", "slices"), ("x", "x"), *pairwise(_RESIDUAL_COLUMNS)]
    aggs = [
        F.expr(f"sum(IF(stay, {value}, 0)) AS {name}") for name, value in carried_cols
    ]
    aggs.append(F.expr(f"sum(IF(stay, 0, share * {latest_col})) AS {latest_col}"))
    placeholders = (f"0D AS {name}" for name in earlier_cols)
    state = estimate.selectExpr(
        "node", "slices", "x", *placeholders, f"error AS {latest_col}"
    )
    for _ in range(STEPS_PER_CYCLE):
        state = links.joined_to(state).groupBy(F.expr("dst AS node")).agg(*aggs)
    pairs = combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    products = F.expr(
        f"array({', '.join(f'sum({left} * {right})' for left, right in pairs)})"
    )
    state, metrics = checkpoint_with_metrics(state, products=products)
    upper = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    upper[np.triu_indices(len(_RESIDUAL_COLUMNS))] = metrics["products"]
    return state, upper + np.triu(upper, 1).T


def _min_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of the weighted residual sum."""
    scaled = gram / gram.diagonal().max()
    weights = np.linalg.solve(
        scaled + 1e-14 * np.eye(len(scaled)), np.ones(len(scaled))
    )
    return weights / weights.sum()


def _combine_estimates(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Take the weighted average of the iterates. Iterate ``k`` includes all earlier residuals."""
    update_weights = 1 - np.cumsum(weights)
    new_x = (F.col("x") + _weighted_residual_sum(update_weights)).alias("x")
    return state.select(
        "node", "slices", new_x, _weighted_residual_sum(weights).alias("error")
    )


def _weighted_residual_sum(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{weight:.17e} * {name}"
            for weight, name in zip(weights, _RESIDUAL_COLUMNS)
        )
    )


def _checkpoint_estimate(estimate: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    return checkpoint_with_metrics(
        estimate,
        total=F.sum("x"),
        total_error=F.expr("sum(abs(error))"),
        largest_error=F.expr("coalesce(max(abs(error)), 0)"),
    )
