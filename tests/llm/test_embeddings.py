"""Test embedding clustering against a brute-force cosine similarity matrix."""

from math import inf, nan

import numpy as np
import pytest

from flightmart.llm.embeddings import Quantised, cluster_embeddings
from tests.llm.corpus import reference_connected_components, with_clashing_columns
from tests.support import sort_rows, collect_sorted


def generate_clusters_near_threshold(width, n_vectors):
    """Generate clustered vectors with cosine similarities on both sides of 0.95."""
    rng = np.random.default_rng(width)
    centroids = rng.standard_t(2, (n_vectors // 6, width))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(0, 0.23 / width**0.5, (n_vectors, width))
    return (centroids[rng.integers(len(centroids), size=n_vectors)] + noise).astype(
        np.float32
    )


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [2, 64, 1536])
def test_quantised_candidates_have_full_recall_and_exclude_dissimilar_pairs(width):
    vectors = generate_clusters_near_threshold(width, 600)
    quantised = Quantised.of(vectors)
    similarities = cosine_similarity_matrix(vectors)
    candidate_mask = np.zeros_like(similarities, bool)
    candidate_mask[quantised.candidates(quantised, 0.95)] = True
    assert quantised.codes.dtype == np.int8
    assert candidate_mask[similarities >= 0.95].all()
    assert not candidate_mask[similarities < 0.7].any()


@pytest.mark.parametrize("tile_size", [150, 4096])
def test_clusters_match_brute_force_reference(scattered, tile_size):
    vectors = generate_clusters_near_threshold(16, 1200)
    vectors = np.vstack([vectors, [vectors[5]] * 400, vectors[:3] * 2])
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    schema = "vec_id long, embedding array<float>"
    df = scattered.createDataFrame(enumerate(vectors.tolist()), schema)
    assert collect_sorted(cluster_embeddings(df, tile_size=tile_size)) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_invalid_vectors_are_singletons_and_edge_case_rows_cluster_normally(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0, 0.0]),
        (30, [1e-300, 1e-300]),
        (31, [1e300, 1e300]),
        (None, [1.0, 1.0]),
        (40, [-1.0, 0.0]),
        (40, [-1.0, -0.0]),
    ]
    schema = "vec_id long, embedding array<double>"
    df = with_clashing_columns(
        spark.createDataFrame(rows, schema), "node", "kept", "n_links"
    )
    assert collect_sorted(cluster_embeddings(df)) == sort_rows(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 20]
            ),
            (30, 2, 30, True),
            (31, 2, 30, False),
            (None, 2, 30, False),
            *[(40, 1, 40, True)] * 2,
        ]
    )
    assert cluster_embeddings(spark.createDataFrame([], schema)).collect() == []
