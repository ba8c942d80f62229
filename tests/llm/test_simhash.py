"""Tests for SimHash grouping and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from flightmart.llm import components
from flightmart.llm.components import LINKS, find_component_roots
from flightmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    near_duplicate_groups,
)
from flightmart.llm.workers import prepare_workers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import final_plan, make_df, sort_rows, passed_to, collect_sorted


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def test_groups_match_all_pairs_comparison(scattered):
    near_duplicates = [
        f"{generate_text(seed, 900)} {generate_text(100 + n, n)}"
        for seed in (1, 2)
        for n in range(25)
    ]
    texts = [*EDGE_CASE_TEXTS, "TWO words", generate_text(3, 20_000), *near_duplicates]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = reference_connected_components(ids, similar_pairs)
    assert len(set(roots.values())) < len(set(fingerprints))
    rows = [*enumerate(texts), (3, "one"), (None, "ONE"), (None, "alone")]
    df = with_clashing_columns(
        documents(scattered, rows), "fingerprint", "root", "component_id"
    )
    assert collect_sorted(near_duplicate_groups(df)) == sort_rows(
        [
            *((n, fingerprints[n], roots[n]) for n in [*ids, 3]),
            (None, fingerprints[3], 3),
            (None, plain_fingerprint("alone"), None),
        ]
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_connects_all_pairs_within_max_distance_regardless_of_bit_positions(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def flip_bits(bits, positions, count):
        return signed(
            bits ^ sum(1 << position for position in rng.sample(positions, count))
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    neighbours = [
        flip_bits(bits, range(64), max_distance + n % 2)
        for n, bits in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[0] ^ rng.randrange(2), range(44, 64), 6) for _ in range(200)
    ]
    fingerprints = {*map(signed, centres), *neighbours, *dense_cluster}
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    expected = [
        pair
        for pair in reference_connected_components(fingerprints, similar_pairs).items()
        if pair[0] != pair[1]
    ]
    prepare_workers(spark)
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    edges_df = find_near_duplicate_edges(fingerprints_df, max_distance, block_size=16)
    assert collect_sorted(find_component_roots(edges_df)) == sorted(expected)


def test_variants_and_blocks_are_not_broadcast_despite_small_stored_size(spark):
    prepare_workers(spark)
    fingerprints_df = spark.range(20_000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    plan = final_plan(
        find_near_duplicate_edges(fingerprints_df, max_distance=3, block_size=16)
    )
    joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert joins
    assert not any("Broadcast" in line for line in joins)


@pytest.mark.parametrize(
    ("operator", "key"),
    [(drop_near_duplicates, "doc_id"), (near_duplicate_groups, "root")],
)
def test_per_document_and_per_group_tables_are_not_broadcast(spark, operator, key):
    plan = final_plan(
        operator(documents(spark, [(n, generate_text(n // 2, 100)) for n in range(20)]))
    )
    joins = [line for line in plan.splitlines() if "Join" in line and key in line]
    assert joins
    assert not any("Broadcast" in line for line in joins)


def test_near_duplicates_are_not_broadcast_despite_small_file_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    texts = [
        f"{generate_text(n % 10, 600)} {generate_text(100 + n, 6)}" for n in range(500)
    ]
    plan = final_plan(drop_near_duplicates(documents(session, enumerate(texts))))
    joins = [
        line for line in plan.splitlines() if "Join" in line and "fingerprint" in line
    ]
    assert joins
    assert not any("Broadcast" in line for line in joins)


def test_edges_are_not_broadcast_despite_small_file_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = (
        session.range(3000)
        .filter("id % 3 > 0")
        .selectExpr("id AS node", "id - 1 AS parent")
    )
    with passed_to(components, "written") as intermediate_dfs:
        assert collect_sorted(find_component_roots(edges_df)) == [
            (n, n - n % 3) for n in range(3000) if n % 3
        ]
    joins = [
        line
        for df in intermediate_dfs
        for line in final_plan(df).splitlines()
        if "Join" in line
    ]
    assert joins
    assert not any("Broadcast" in line for line in joins)


def test_long_chains_and_high_degree_nodes_converge_across_partitions(scattered):
    chain = random.Random(5).sample(range(-100, 100), 60)
    edges = [
        *pairwise(chain),
        *((500, node) for node in range(501, 700)),
        (400, 699),
        (699, 400),
    ]
    edges_df = scattered.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], LINKS
    )
    roots = reference_connected_components([*chain, 400, *range(500, 700)], edges)
    expected = sorted(pair for pair in roots.items() if pair[0] != pair[1])
    assert collect_sorted(find_component_roots(edges_df, links_per_merge=8)) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (7, text_a),
        (4, text_a.upper()),
        (5, text_b),
        (5, text_b),
        (8, None),
        (9, ""),
        (None, text_a),
    ]
    df = with_clashing_columns(documents(spark, rows), "component_id", "aside_0", "a.b")
    deduplicated_df = drop_near_duplicates(df)
    expected_df = df.filter("nvl(doc_id, 0) NOT IN (7, 9)").dropDuplicates(["doc_id"])
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(expected_df)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
