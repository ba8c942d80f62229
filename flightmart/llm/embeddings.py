"""Exact near-duplicate detection for embeddings using tiled int8 products with error bounds.

A unit vector ``u`` is quantised to int8 codes and a scale, giving ``u'`` with the known error
``e = |u - u'|``. By Cauchy-Schwarz, ``dot(u, v) <= dot(u', v') + e_u + (1 + e_u) e_v``. Only pairs
whose upper bound reaches the threshold are recomputed in double precision, so no link is missed.

Identical vectors are deduplicated first. Each pair of tiles is then compared in one task, and full
vectors are fetched only for the resulting candidates. Tasks return link counts and a spanning
forest rather than all pairs. Because the result is exact, the cost of the matrix products is
quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import unpack_items
from flightmart.llm.components import find_component_roots, to_star_edges
from flightmart.llm.workers import prepare_workers
from flightmart.operators.joins import lookup_join
from flightmart.runtime import written

MIN_COSINE = 0.95
TILE_SIZE = 4096

_ROWS_PER_CHUNK = 1024
_ELEMENTS_PER_CHUNK = 1 << 18
# Well above the rounding error of the few single-precision steps that follow the exact product.
_ROUNDING_TOLERANCE = 1e-5
_TILES_SCHEMA = """width int, n_tiles long, tile long,
    nodes binary, codes binary, scales binary, errors binary"""
_CANDIDATES_SCHEMA = "width int, low long, high long, tile long, node long"
_NODE_LINKS_SCHEMA = "node long, links long, parent long"


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked when the cosine similarity of their ``embedding`` is at least ``min_cosine``.
    Each connected component is labelled with its lowest id, and the row with that id is kept.
    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row
    with a null id is linked like any other but is never kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1.")
    prepare_workers(vectors.sparkSession)
    is_finite = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    is_valid = f"{is_finite} AND exists(embedding, x -> x <> 0)"
    rows = vectors.selectExpr("vec_id", f"if({is_valid}, embedding, NULL) AS embedding")
    grouped = rows.dropna(subset="embedding").groupBy("embedding")
    counts = grouped.agg(
        F.min("vec_id").alias("lowest_id"), F.count("*").alias("copies")
    )
    distinct = written(counts.withColumn("node", F.monotonically_increasing_id()))

    candidates = _find_candidate_nodes(
        _build_quantised_tiles(distinct, tile_size), min_cosine
    )
    tile_pairs = lookup_join(candidates, distinct, "node", "inner").groupBy(
        "width", "low", "high"
    )
    node_links = written(
        tile_pairs.applyInArrow(
            lambda pair: _verify_candidates(pair, min_cosine), _NODE_LINKS_SCHEMA
        )
    )
    degrees = node_links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_component_roots(
        node_links.filter("parent < node").select("node", "parent")
    )
    nodes = distinct.join(
        degrees.join(roots, "node", "left"), "node", "left"
    ).selectExpr(
        "embedding",
        "lowest_id",
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(parent, node) AS root",
    )
    component_ids = nodes.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    labelled = lookup_join(
        rows, lookup_join(nodes, component_ids, "root"), "embedding"
    ).selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return labelled.withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))


@dataclass(frozen=True)
class Quantised:
    """Unit vectors quantised to int8 codes, each with its scale and quantisation error norm."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise and quantise the rows of a matrix. All rows must be non-zero."""
        vectors = _rescale_vectors(vectors)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def __getitem__(self, rows: slice) -> "Quantised":
        return Quantised(self.codes[rows], self.scales[rows], self.errors[rows])

    def candidates(
        self, other: "Quantised", min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs whose cosine similarity may reach ``min_cosine``."""
        # BLAS has no integer matrix product, but floats represent these integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        products *= other.scales.astype(dtype)
        thresholds = min_cosine - _ROUNDING_TOLERANCE - self.errors
        # Prefilter each row using the maximum error in `other`, then apply the per-pair bound.
        min_products = (
            thresholds - (1 + self.errors) * other.errors.max()
        ) / self.scales
        flat_indices = np.flatnonzero(products >= min_products.astype(dtype)[:, None])
        rows, columns = np.divmod(flat_indices, products.shape[1])
        estimates = products[rows, columns] * self.scales[rows]
        mask = (
            estimates + (1 + self.errors[rows]) * other.errors[columns]
            >= thresholds[rows]
        )
        return rows[mask], columns[mask]


def _build_quantised_tiles(distinct: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition the vectors of each dimension into tiles, with one quantised row per tile."""

    def quantise(tile: pa.Table) -> pa.Table:
        arrays = {
            "nodes": tile["node"].to_numpy(),
            **vars(Quantised.of(_to_embedding_matrix(tile))),
        }
        metadata = {name: tile[name][:1] for name in ("width", "n_tiles", "tile")}
        return pa.table(
            metadata | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    with_width = distinct.select(
        "node", "embedding", F.size("embedding").alias("width")
    )
    tile_counts = with_width.groupBy("width").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    with_tile_count = lookup_join(with_width, written(tile_counts), "width", "inner")
    tiled = with_tile_count.withColumn("tile", F.expr("pmod(xxhash64(node), n_tiles)"))
    return tiled.groupBy("width", "tile").applyInArrow(quantise, _TILES_SCHEMA)


def _find_candidate_nodes(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return the nodes that may have a link within each (``low``, ``high``) tile pair."""

    def select_candidates(tile_pair: pa.Table) -> pa.Table:
        nodes, offsets = unpack_items(tile_pair["nodes"], np.int64)
        codes = unpack_items(tile_pair["codes"], np.int8)[0].reshape(len(nodes), -1)
        scales, errors = (
            unpack_items(tile_pair[name], np.float64)[0]
            for name in ("scales", "errors")
        )
        is_candidate = np.zeros(len(nodes), bool)
        for rows, columns in _iter_candidate_pairs(
            Quantised(codes, scales, errors), offsets[1], min_cosine
        ):
            is_candidate[rows] = is_candidate[columns] = True
        tile_indices = (
            np.searchsorted(offsets, np.flatnonzero(is_candidate), "right") - 1
        )
        tile_keys = tile_pair.select(["width", "low", "high", "tile"]).take(
            tile_indices
        )
        return tile_keys.append_column("node", pa.array(nodes[is_candidate]))

    replicated = tiles.withColumn(
        "partner", F.expr("explode(sequence(0, n_tiles - 1))")
    )
    pair_keys = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    return (
        replicated.withColumns(pair_keys)
        .groupBy("width", *pair_keys)
        .applyInArrow(select_candidates, _CANDIDATES_SCHEMA)
    )


def _verify_candidates(tile_pair: pa.Table, min_cosine: float) -> pa.Table:
    """Verify one tile pair's candidates in double precision and aggregate the links by node."""
    tile_pair = tile_pair.sort_by("tile")
    tiles, nodes, copies = (
        tile_pair[name].to_numpy() for name in ("tile", "node", "copies")
    )
    vectors = _rescale_vectors(_to_embedding_matrix(tile_pair))
    first_tile_size = np.count_nonzero(tiles == tiles[0])
    link_counts = np.zeros(len(nodes), np.int64)
    children = parents = np.empty(0, np.int64)
    for rows, columns in _iter_candidate_pairs(
        Quantised.of(vectors), first_tile_size, min_cosine
    ):
        is_similar = _cosine_similarities(vectors, rows, columns) >= min_cosine
        rows = rows[is_similar]
        columns = columns[is_similar]
        np.add.at(link_counts, rows, copies[columns])
        np.add.at(link_counts, columns, copies[rows])
        children, parents = to_star_edges(
            np.r_[children, nodes[rows]], np.r_[parents, nodes[columns]]
        )
    has_links = link_counts > 0
    return pa.table(
        {
            "node": np.r_[nodes[has_links], children],
            "links": np.r_[link_counts[has_links], np.zeros_like(children)],
            "parent": np.r_[nodes[has_links], parents],
        }
    )


def _iter_candidate_pairs(
    stacked: Quantised, first_tile_size: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs between two stacked tiles, or within a single tile.

    The matrix product is computed in chunks that fit in the CPU cache.
    """
    left_chunks = _chunk_slices(0, first_tile_size, _ROWS_PER_CHUNK)
    right_chunks = (
        _chunk_slices(first_tile_size, len(stacked.codes), _ROWS_PER_CHUNK)
        or left_chunks
    )
    for left, right in product(left_chunks, right_chunks):
        if left.start <= right.start:
            rows, columns = stacked[left].candidates(stacked[right], min_cosine)
            rows = rows + left.start
            columns = columns + right.start
            yield rows[rows < columns], columns[rows < columns]


def _cosine_similarities(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(rows))
    norms = np.linalg.norm(vectors, axis=1)
    for chunk in _chunk_slices(
        0, len(rows), max(1, _ELEMENTS_PER_CHUNK // vectors.shape[1])
    ):
        dot_products[chunk] = np.vecdot(vectors[rows[chunk]], vectors[columns[chunk]])
    return dot_products / (norms[rows] * norms[columns])


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, so squaring does not overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _chunk_slices(start: int, stop: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]
