"""Tests for which rows batch loads write, reject or leave unchanged, using hand-written inputs."""

from datetime import date
from decimal import Decimal

import pytest

from flightmart.plans.booking_fact import BOOKING_REJECTS, fact_booking
from flightmart.plans.date_dimension import dim_date_extend
from flightmart.plans.dimensions import (
    FLIGHT_REJECTS,
    ROUTE_REJECTS,
    load_customers,
    load_flights,
    load_labels,
    load_routes,
)
from flightmart.plans.flight_fact import DelayPolicy, load_fact, load_star
from flightmart.plans.occupancy import ROUTE_STATS_REJECTS, load_route_occupancy
from flightmart.plans.rejects import LoadReport
from flightmart.plans.star_views import build_expected_facts, read_stored_facts
from flightmart.reports.flights import calendar_rollup, top_delayed_routes
from flightmart.schemas import star
from tests.awkward import generate_edge_case_tables
from tests.rows import booking, customer, delay, flight
from tests.support import collect_sorted


def test_new_label_gets_next_surrogate_key_regardless_of_sort_order(
    make_sources, warehouse
):
    for classes in (["Turista", "Negocios"], ["Turista", "Básica", None]):
        flights = [flight(f"V{n}", clase=name) for n, name in enumerate(classes)]
        load_labels(make_sources(vuelos=flights).flights, warehouse, "clase")
    expected = [(1, "Negocios"), (2, "Turista"), (3, "Básica")]
    assert collect_sorted(warehouse.read(star.DIM_CLASS)) == expected


def test_existing_customer_keeps_surrogate_key_and_name(make_sources, warehouse):
    next_batch = [customer("P5", "Renamed"), customer("P1", "Lower id")]
    batches = [[customer("P5", "First")], next_batch, next_batch, []]
    insert_counts = [
        load_customers(make_sources(clientes=rows).customers, warehouse)
        for rows in batches
    ]
    assert insert_counts == [1, 1, 0, 0]
    stored = collect_sorted(
        warehouse.read(star.DIM_CUSTOMER), "id_cliente_pk", "id_cliente", "nombre"
    )
    assert stored == [(1, "P5", "First"), (2, "P1", "Lower id")]


def test_duplicate_customer_gets_one_surrogate_key(make_sources, warehouse):
    customers = [customer("P1", "B"), customer("P1", "A"), customer("P2", "C")]
    load_customers(make_sources(clientes=customers).customers, warehouse)
    stored = collect_sorted(
        warehouse.read(star.DIM_CUSTOMER), "id_cliente_pk", "nombre"
    )
    assert stored == [(1, "A"), (2, "C")]


def test_invalid_airports_are_rejected_without_consuming_surrogate_keys(
    make_sources, warehouse
):
    rows = [
        flight("V1", None),
        flight("V2", "SIXSIX"),
        flight("V3", "ZZZ"),
        flight("V4", "AAA"),
    ]
    flights = make_sources(vuelos=rows).flights
    for _ in range(2):
        load_routes(flights, warehouse)
        load_flights(flights, warehouse)
    assert collect_sorted(warehouse.read(star.DIM_ROUTE), "ruta_key", "origen") == [
        (1, "ZZZ"),
        (2, "AAA"),
    ]
    expected_rejects = [
        (None, "BBB", "origen:missing"),
        ("SIXSIX", "BBB", "origen:too_long"),
    ]
    assert collect_sorted(warehouse.read(ROUTE_REJECTS)) == expected_rejects
    keys = collect_sorted(warehouse.read(star.DIM_FLIGHT), "id_vuelo_pk", "id_vuelo")
    assert keys == [(1, "V1"), (2, "V3"), (3, "V4")]
    assert collect_sorted(warehouse.read(FLIGHT_REJECTS), "id_vuelo") == [("V2",)]


@pytest.mark.parametrize(
    ("policy", "minutes"),
    [(DelayPolicy.LAST, [15, 0, 0]), (DelayPolicy.SUM, [145, 30, 0])],
)
def test_delay_policies(make_sources, warehouse, policy, minutes):
    delay_entries = [
        ("V1", 40),
        ("V1", 90),
        ("V1", 15),
        ("V2", 30),
        ("V2", None),
        (None, 5),
    ]
    sources = make_sources(
        vuelos=[flight("V1"), flight("V2"), flight("V3")],
        retrasos=[delay(f"M{n}", *entry) for n, entry in enumerate(delay_entries)],
    )
    load_star(sources, warehouse, policy)
    stored = collect_sorted(warehouse.read(policy.fact), "id_vuelo", "minutos_retraso")
    assert stored == list(zip(["V1", "V2", "V3"], minutes))


def test_flight_stays_in_rejects_table_until_successfully_loaded(
    spark, make_sources, warehouse
):
    out_of_range = flight("V2", fecha_salida=date(2027, 1, 1))
    sources = make_sources(
        vuelos=[flight("V1"), out_of_range, flight("V3", None, capacidad=40_000)]
    )
    rejects = warehouse.table(DelayPolicy.LAST.rejects)
    permanent_reject = ("V3", 40_000, "ruta_key,asientos_totales")

    assert load_star(sources, warehouse) == LoadReport(loaded=1, rejected=2, changed=1)
    assert load_fact(sources, warehouse) == LoadReport(loaded=1, rejected=2, changed=0)
    assert load_fact(make_sources(), warehouse) == LoadReport(
        loaded=0, rejected=0, changed=0
    )
    rejected_rows = collect_sorted(rejects.read(), "id_vuelo", "capacidad", "reasons")
    assert rejected_rows == [("V2", 100, "fecha_key"), permanent_reject]

    dim_date_extend(spark, sources.location, warehouse.location)
    assert load_fact(sources, warehouse) == LoadReport(loaded=2, rejected=1, changed=1)
    assert collect_sorted(rejects.read(), "id_vuelo", "capacidad", "reasons") == [
        permanent_reject
    ]


def test_reports_from_warehouse_match_reports_from_sources(
    spark, make_sources, warehouse
):
    sources = make_sources(**generate_edge_case_tables(2))
    with pytest.raises(FileNotFoundError):
        calendar_rollup(spark, sources.location, warehouse.location)
    load_star(sources, warehouse)
    assert (
        collect_sorted(read_stored_facts(warehouse))
        == collect_sorted(build_expected_facts(sources))
        != []
    )
    for report in (calendar_rollup, top_delayed_routes):
        from_warehouse = report(spark, sources.location, warehouse.location)
        assert collect_sorted(from_warehouse) == collect_sorted(
            report(spark, sources.location)
        )


def test_bookings_with_missing_dimension_keys_are_rejected_with_reasons(
    spark, make_sources, warehouse
):
    bookings = [
        booking("B1", "P1", "V1"),
        booking("B2", "P9", "V1"),
        booking("B3", None, None),
    ]
    sources = make_sources(
        vuelos=[flight("V1")], clientes=[customer("P1")], reservas=bookings
    )
    facts = fact_booking(spark, sources.location, warehouse.location)
    assert collect_sorted(facts) == [("B1", 1, 1, 32, 0)]
    rejected_rows = collect_sorted(
        warehouse.read(BOOKING_REJECTS), "id_reserva", "reasons"
    )
    assert rejected_rows == [
        ("B2", "id_cliente_pk"),
        ("B3", "id_cliente_pk,id_vuelo_pk"),
    ]


def test_occupancy_is_weighted_by_flight_capacity(make_sources, warehouse):
    rows = [
        flight("V1", capacidad=100, ocupacion=10),
        flight("V2", capacidad=200, ocupacion=180, estado="Cancelado"),
        flight("V3", "aaa", capacidad=0),
        flight("V4", None),
    ]
    load_route_occupancy(make_sources(vuelos=rows).flights, warehouse)
    expected = [("AAA-BBB", 2, 300, 190, Decimal("63.33")), ("aaa-BBB", 1, 0, 80, None)]
    assert collect_sorted(warehouse.read(star.ROUTE_STATS)) == expected
    rejected_rows = collect_sorted(
        warehouse.read(ROUTE_STATS_REJECTS), "origen", "reasons"
    )
    assert rejected_rows == [(None, "ruta:missing")]
