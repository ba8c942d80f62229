"""Tests for graph algorithms on worst-case topologies: chains, cycles, stars and dangling nodes."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from flightmart.network.arrivals import earliest_arrivals
from flightmart.network.routes import airport_rank
from flightmart.operators.graph.components import connected_components
from flightmart.operators.graph.links import Links, placed_by_source
from flightmart.operators.graph.pagerank import pagerank
from flightmart.operators.graph.reach import compute_reachability
from tests.rows import flight
from tests.support import final_plan, make_df, collect_sorted


def reference_pagerank(legs):
    airports = sorted({airport for leg in legs for airport in leg})
    adjacency = np.zeros((len(airports), len(airports)))
    for origin, destination in legs:
        adjacency[airports.index(destination), airports.index(origin)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(airports)) - 0.85 * adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(airports), 0.15 / len(airports))
    return dict(zip(airports, np.linalg.solve(coefficients, teleport)))


def test_airport_rank_matches_reference_pagerank(spark, make_sources):
    ring = [(f"R{stop}", f"R{(stop + 1) % 11}") for stop in range(11)]
    star = [(f"S{spoke}", "HUB") for spoke in range(30)] + [("HUB", "S0")] * 9
    edge_cases = [("HUB", "END"), ("HUB", "HUB"), ("LOOP", "LOOP"), ("", "S1")]
    legs = [*ring, *star, ("HUB", "R0"), *edge_cases]
    invalid_legs = [(None, "HUB"), ("HUB", "TOO LONG")]
    sources = make_sources(
        vuelos=[flight(f"V{n}", *leg) for n, leg in enumerate(legs + invalid_legs)]
    )

    ranked = airport_rank(spark, sources.location).collect()

    scores = {row.airport: row.score for row in ranked}
    assert scores == pytest.approx(reference_pagerank(legs), rel=2e-9)
    departures = Counter({row.airport: row.departures for row in ranked})
    assert departures == Counter(origin for origin, _ in legs)


@pytest.mark.parametrize(
    ("legs", "expected"), [([], []), ([("A", "A")], [("A", 1, 1.0)])]
)
def test_airport_rank_of_trivial_networks(spark, make_sources, legs, expected):
    sources = make_sources(vuelos=[flight("V1", *leg) for leg in legs])
    assert collect_sorted(airport_rank(spark, sources.location)) == expected


def test_pagerank_matches_reference_when_hub_edges_are_salted(scattered):
    legs = [
        *((0, spoke) for spoke in range(1, 30)),
        *((spoke, 0) for spoke in range(1, 20)),
    ]
    edges = make_df(
        scattered, "src int, dst int, weight int", [(*leg, 1) for leg in legs]
    )
    scores = dict(collect_sorted(pagerank(edges, tolerance=1e-6, links_per_slice=4)))
    assert scores == pytest.approx(reference_pagerank(legs), rel=2e-6)


def test_partitioned_edges_reduce_hub_skew_and_are_not_reshuffled(scattered):
    edges = Links.of(
        make_df(scattered, "src int, dst int", [(0, spoke) for spoke in range(1, 400)])
    )
    with placed_by_source(edges, links_per_slice=10) as partitioned:
        partition_ids = partitioned.rows.filter("src = 0").selectExpr(
            "spark_partition_id()"
        )
        assert max(Counter(collect_sorted(partition_ids)).values()) < 200
        joined = partitioned.joined_to(partitioned.nodes)
        shuffles = re.findall(
            r"hashpartitioning\(src\S+ slice.*\), (\w+)", final_plan(joined)
        )
        assert set(shuffles) == {"REPARTITION_BY_NUM"}
        assert collect_sorted(joined, "src", "dst") == collect_sorted(
            edges.rows, "src", "dst"
        )
    assert not partitioned.rows.is_cached


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(500)),
        *((spoke, 699) for spoke in range(600, 699)),
        (900, 900),
    ]
    expected = [(node, 0, 500) for node in range(500)]
    expected += [(node, 600, 100) for node in range(600, 700)] + [(900, 900, 1)]
    assert (
        collect_sorted(connected_components(make_df(spark, "src int, dst int", edges)))
        == expected
    )


def test_reachability_matches_bfs_from_each_node(spark):
    edges = [
        *pairwise(range(10)),
        *((9, n) for n in range(10, 150)),
        (149, 3),
        (5, 5),
        (200, 200),
    ]
    expected = []
    for start in sorted({node for edge in edges for node in edge}):
        hops, queue = {start: 0}, [start]
        for node in queue:
            unvisited = [dst for src, dst in edges if src == node and dst not in hops]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        lengths = list(hops.values())
        expected.append(
            (start, len(lengths) - 1, lengths.count(1), max(lengths), sum(lengths))
        )
    assert (
        collect_sorted(compute_reachability(make_df(spark, "src int, dst int", edges)))
        == expected
    )


def test_earliest_arrival_prefers_multi_leg_route_over_later_direct_flight(
    spark, make_sources
):
    first_day = date(2025, 1, 1)
    legs = [
        flight(
            f"V{stop}",
            f"A{stop}",
            f"A{stop + 1}",
            fecha_salida=first_day + timedelta(stop),
        )
        for stop in range(8)
    ]
    direct = flight("D", "A0", "A8", fecha_salida=date(2025, 3, 1))
    missed_connection = flight(
        "T", "A1", "MISS", fecha_salida=first_day, hora_salida="11:44"
    )
    valid_connection = flight(
        "J", "A1", "MADE", fecha_salida=first_day, hora_salida="11:45"
    )
    sources = make_sources(vuelos=[*legs, direct, missed_connection, valid_connection])

    arrivals_df = earliest_arrivals(spark, sources.location, start_airport="A0")

    arrivals = dict(collect_sorted(arrivals_df, "airport", "arrives_at"))
    assert arrivals["A8"] == datetime(2025, 1, 8, 11)
    assert arrivals["MADE"] == datetime(2025, 1, 1, 12, 45)
    assert not {"MISS", "A0"} & set(arrivals)
