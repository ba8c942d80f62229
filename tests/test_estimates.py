"""Tests comparing approximate aggregations with exact results."""

import math
import random
from collections import defaultdict

import pytest

from flightmart.operators.frames import literal_table
from flightmart.reports.bookings import approx_route_customers
from flightmart.reports.delays import (
    BAND_COLUMNS,
    airport_delay_bands,
    approx_delay_quantiles,
)
from tests.rows import booking, delay, flight
from tests.support import collect_sorted

ROUTES = {
    "V1": ("HUB", "AAA"),
    "V2": ("HUB", "BBB"),
    "V3": ("", "HUB"),
    "V4": (None, "HUB"),
}
FLIGHT_ROWS = [flight(flight_id, *route) for flight_id, route in ROUTES.items()]


def sample_flight_ids(rng, count):
    return rng.choices([*ROUTES, "unknown", None], [600, 300, 1, 5, 5, 5], k=count)


def test_distinct_customers_are_within_five_percent(scattered, make_sources):
    rng = random.Random(8)
    customer_ids = (
        [f"P{number}" for number in range(30_000)]
        + ["agency"] * 15_000
        + ["", None] * 500
    )
    flight_ids = sample_flight_ids(rng, 90_000)
    bookings = [
        booking(f"B{n}", rng.choice(customer_ids), flight_id)
        for n, flight_id in enumerate(flight_ids)
    ]
    customers_by_group = defaultdict(list)
    for row in bookings:
        origin, destination = ROUTES.get(row["id_vuelo"], (None, None))
        if origin is not None and row["id_cliente"] is not None:
            for rollup_key in ((origin, destination), (origin, None), (None, None)):
                customers_by_group[rollup_key].append(row["id_cliente"])
    sources = make_sources(vuelos=FLIGHT_ROWS, reservas=bookings)

    estimates = approx_route_customers(scattered, sources.location).collect()

    assert len(estimates) == len(customers_by_group)
    for origin, destination, booking_count, estimate in estimates:
        customers = customers_by_group[origin, destination]
        assert (booking_count, estimate) == (
            len(customers),
            pytest.approx(len(set(customers)), rel=0.05),
        )


def test_estimate_ignores_duplicates_and_booking_order(spark, make_sources):
    sizes = {"V1": 9_000, "V2": 900, "V3": 3_000}
    pairs = [
        (f"P{number}", flight_id)
        for flight_id, size in sizes.items()
        for number in range(size)
    ]
    estimates = []
    for input_pairs in (pairs, pairs[::-1] + pairs[::3]):
        bookings = [
            booking(f"B{number}", *pair) for number, pair in enumerate(input_pairs)
        ]
        sources = make_sources(vuelos=FLIGHT_ROWS, reservas=bookings)
        estimates.append(
            collect_sorted(
                approx_route_customers(spark, sources.location).drop("bookings")
            )
        )
    assert estimates[0] == estimates[1]


def test_grand_total_is_zero_without_bookings(spark, make_sources):
    assert collect_sorted(approx_route_customers(spark, make_sources().location)) == [
        (None, None, 0, 0)
    ]


def test_delay_quantile_rank_error_is_within_half_a_percent(scattered, make_sources):
    rng = random.Random(9)
    minutes = [None, *(int(rng.lognormvariate(6, 1)) - 50 for _ in range(9_000))]
    flight_ids = sample_flight_ids(rng, 40_000)
    delays = [
        delay(f"M{n}", flight_id, rng.choice(minutes))
        for n, flight_id in enumerate(flight_ids)
    ]
    delays_by_origin = defaultdict(list)
    for row in delays:
        origin, _ = ROUTES.get(row["id_vuelo"], (None, None))
        if origin is not None and row["minutos_retraso"] is not None:
            delays_by_origin[origin].append(row["minutos_retraso"])
    sources = make_sources(vuelos=FLIGHT_ROWS, retrasos=delays)

    airport_quantiles = approx_delay_quantiles(scattered, sources.location).collect()

    assert len(airport_quantiles) == len(delays_by_origin)
    for origin, count, *estimates in airport_quantiles:
        values = sorted(delays_by_origin[origin])
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate in values[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def test_supports_custom_delay_bands(spark, make_sources):
    delays = [delay("M1", "V1", 1), delay("M2", "V1", 2)]
    sources = make_sources(vuelos=[flight("V1"), flight("V2")], retrasos=delays)
    bands = literal_table(spark, BAND_COLUMNS, [("early", None, -1), ("late", 3, None)])
    shares = collect_sorted(airport_delay_bands(spark, sources.location, bands))
    assert shares == [("AAA", "early", 0, 0.0), ("AAA", "late", 1, 50.0)]
