"""Tests for the customer dimension and flight fact loads in the warehouse refresh."""

import pytest

from flightmart.plans import dimensions, flight_fact
from flightmart.schemas.operational import CUSTOMERS, FLIGHTS
from flightmart.schemas.star import (
    DIM_CLASS,
    DIM_CUSTOMER,
    DIM_ROUTE,
    FACT_FLIGHT,
    WAREHOUSE_TABLES,
)
from flightmart.sources import table as stored_tables
from flightmart.sources.operational import Sources
from tests.rows import customer, delay, flight
from tests.support import passed_to, collect_sorted


def content(warehouse):
    return {
        table.name: collect_sorted(warehouse.read(table)) for table in WAREHOUSE_TABLES
    }


@pytest.fixture(scope="module")
def sources(spark, small_sample):
    return Sources(spark, small_sample)


def test_reload_compares_customers_by_id_only(make_sources, warehouse):
    existing_customers = [customer("P1"), customer("P3")]
    dimensions.load_customers(
        make_sources(clientes=existing_customers).customers, warehouse
    )
    updated_sources = make_sources(
        clientes=[*existing_customers, customer("P2", "Orlo Dask")]
    )
    with passed_to(stored_tables, "without_keys_of") as anti_join_inputs:
        assert dimensions.load_customers(updated_sources.customers, warehouse) == 1
    assert [df.columns for df in anti_join_inputs] == [["id_cliente"]]
    assert collect_sorted(warehouse.read(DIM_CUSTOMER))[-1] == (
        3,
        "P2",
        "Orlo Dask",
        "Norlandia",
        "Jade",
    )


def test_only_reject_candidates_retain_detail_columns(make_sources, warehouse):
    invalid = [
        flight("R1"),
        flight("R2", capacidad=40_000),
        flight("R3", ocupacion=-40_000),
    ]
    sources = make_sources(
        vuelos=[
            *invalid,
            flight("R4", estado=None),
            flight("V1"),
            flight("V2"),
            flight("V3"),
        ],
        retrasos=[
            delay("M1", "R1", 40_000),
            delay("M2", "V1", 40_000),
            delay("M3", "V1", 5),
        ],
    )
    with passed_to(flight_fact, "with_measures") as join_inputs:
        flight_fact.load_star(sources, warehouse)
    assert collect_sorted(join_inputs[0].filter("hora_salida IS NULL"), "id_vuelo") == [
        ("V2",),
        ("V3",),
    ]
    fact_rows = collect_sorted(
        warehouse.read(FACT_FLIGHT), "id_vuelo", "minutos_retraso"
    )
    assert fact_rows == [("V1", 5), ("V2", 0), ("V3", 0)]
    rejects_df = warehouse.read(flight_fact.DelayPolicy.LAST.rejects)
    assert collect_sorted(rejects_df, *FLIGHTS.columns) == collect_sorted(
        sources.flights.filter("id_vuelo < 'V'")
    )
