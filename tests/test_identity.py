"""Tests for customer identity resolution. All names and typos are synthetic."""

import pytest

from flightmart.quality import identity
from flightmart.quality.identity import customer_identity_resolution
from tests.rows import booking, customer, write_tables
from tests.support import passed_to

NAME = "Zuria Belmont Quiñé"

CUSTOMERS = [
    customer("A0", NAME),
    customer("A1 case and accents", " ZURIA belmont quiñe\t", pais="norlandia "),
    customer("A2 reordered", "Belmont Quiñé, Zuria"),
    customer("A3 missing letter", "Uria Belmont Quiñé"),
    customer("A4 wrong letter", "Zuria Belmond Quiñé"),
    customer("A5 extra letter", "Zuria Belmont Quiñés"),
    customer("A6 swapped letters", "Zuria Blemont Quiñé"),
    customer("B0 other age", NAME, edad=41),
    customer("B1 other country", NAME, pais="Surlandia"),
    customer("B2 two slips", "Zaria Belmunt Quiñé"),
    customer("B3 fits two people", NAME, edad=None),
    customer("B4 aboard with one of them", NAME, edad=None, pais=None),
    customer("B5 aboard with two of them", NAME, edad=None, pais=None),
    customer("C0", "Orlo Vantrel Dask"),
    customer("C1 placeholder age", "Orlo Vantrel Dask", edad=999),
    customer("C2 no country", "Dask, Orlo Vantrel", pais=""),
    customer("C3 contradicts", "Orlo Vantrel Dask", edad=None, pais="Surlandia"),
    customer("D0", "Ana Brel"),
    customer("D1 slip in a short name", "Ava Brel"),
    customer("D2 common name without age", "Ana Brel", edad=None),
    *(
        customer(f"E{n}", name)
        for n, name in enumerate([None, None, "", "", "NULL", "NULL"])
    ),
    *(customer(f"F{n:03}", "Hoto Kluster") for n in range(300)),
    *(customer(f"G{n} no word break", "山田太郎") for n in range(2)),
    customer("G2 another given name", "山田次郎"),
    customer("H0", "Ana Belmont Ruiz"),
    customer("H1 slip in a short word", "Anna Belmont Ruiz"),
]

BOOKED_FLIGHTS = [
    ("B0 other age", "V1"),
    ("B4 aboard with one of them", "V1"),
    ("B5 aboard with two of them", "V1"),
    ("B5 aboard with two of them", "V2"),
    ("A0", "V2"),
    ("C0", "V3"),
    ("C3 contradicts", "V3"),
    ("D0", None),
    ("D2 common name without age", None),
]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    bookings = [
        booking(f"R{number}", *pair) for number, pair in enumerate(BOOKED_FLIGHTS)
    ]
    tables = {"clientes": CUSTOMERS, "reservas": bookings}
    source_dir = write_tables(tmp_path_factory.mktemp("people"), tables)
    rows = customer_identity_resolution(spark, source_dir).collect()
    assert len(rows) == len(CUSTOMERS)
    return {row.id_cliente.split()[0]: row for row in rows}


def generate_unrelated_customers(name_count, **overrides):
    """Return unrelated customers by combining ``name_count`` given names with as many surnames."""
    suffixes = [f"{number:02}" * 3 for number in range(name_count)]
    names = [
        f"Given{first} Sur{last}"
        for first in suffixes
        for last in suffixes
        if first != last
    ]
    return [customer(f"Z {name}", name, **overrides) for name in names]


def collect_identity_matches(spark, sources):
    matches = customer_identity_resolution(spark, sources.location).filter(
        "id_cliente <> person_id"
    )
    return {
        row.id_cliente: (row.person_id, row.matched_by) for row in matches.collect()
    }


def test_records_resolve_to_expected_clusters(resolved):
    clusters = {}
    for short_id, row in resolved.items():
        clusters.setdefault(row.person_id.split()[0], set()).add(short_id)
    assert {person_id: ids for person_id, ids in clusters.items() if len(ids) > 1} == {
        "A0": {f"A{number}" for number in range(7)},
        "B0": {"B0", "B4"},
        "C0": {"C0", "C1", "C2"},
        "F000": {f"F{number:03}" for number in range(300)},
        "G0": {"G0", "G1"},
        "H0": {"H0", "H1"},
    }


def test_reports_cluster_size_and_match_reason(resolved):
    expected = {
        "A2": (7, "same_details"),
        "A6": (7, "typing_error"),
        "B4": (2, "shared_flight"),
        "C1": (3, "rare_name"),
        "B3": (1, None),
    }
    actual = {
        short_id: (resolved[short_id].records, resolved[short_id].matched_by)
        for short_id in expected
    }
    assert actual == expected


@pytest.mark.parametrize("side", [20, 60])
def test_records_with_null_age_still_match_among_unrelated_customers(
    spark, make_sources, side
):
    candidates = [
        *(customer(f"A{n}", "Given000000 Sur000000", edad=None) for n in range(2)),
        customer("B0", "Given010101 Sur010101", pais="Surlandia"),
        customer("B1", "Given010101 Sur010101", pais="Surlandia", edad=None),
        *(
            customer(f"C{age} common whole name", "Mirelda", edad=age)
            for age in range(1, 100)
        ),
        *(customer(f"D{n} common whole name", "Mirelda", edad=None) for n in range(2)),
    ]
    sources = make_sources(clientes=candidates + generate_unrelated_customers(side))
    assert collect_identity_matches(spark, sources) == {
        "A1": ("A0", "same_details"),
        "B1": ("B0", "rare_name"),
    }


@pytest.mark.parametrize("registrations", [1, 2])
def test_ambiguous_name_matches_only_when_duplicate_registration_rate_is_high(
    spark, make_sources, registrations
):
    pair = [customer(f"A{n}", "Given000000 Sur000000", edad=None) for n in range(2)]
    duplicates = [customer(f"B{n}", NAME) for n in range(registrations)]
    singletons = [customer(f"C{age}", NAME, edad=age) for age in (50, 60, 70)]
    unrelated = (
        generate_unrelated_customers(20, pais=None)[20:]
        + generate_unrelated_customers(20, edad=None)[:20]
    )
    sources = make_sources(clientes=pair + duplicates + singletons + unrelated)
    assert ("A1" in collect_identity_matches(spark, sources)) == (registrations > 1)


def test_typo_in_short_name_matches_only_with_rare_name_or_shared_flight(
    spark, make_sources
):
    candidates = [
        customer("A0", "Li Wang"),
        customer("A1", "Li Wnag"),
        customer("A2 other age", "Li Wamg", edad=41, pais="Surlandia"),
        *(customer(f"B{n}", f"A{letter}a Brel") for n, letter in enumerate("nvdlmrst")),
        customer("B8", "Ava Brel"),
        customer("C0", "山田太郎"),
        customer("C1", "山田次郎"),
    ]
    booked_flights = [
        ("B0", "V1"),
        ("B8", "V1"),
        ("B2", "V2"),
        ("B3", None),
        ("B4", None),
        ("C0", "V1"),
    ]
    bookings = [
        booking(f"R{number}", *pair) for number, pair in enumerate(booked_flights)
    ]
    assert collect_identity_matches(
        spark,
        make_sources(
            clientes=candidates + generate_unrelated_customers(20), reservas=bookings
        ),
    ) == {
        "A1": ("A0", "typing_error"),
        "B1": ("B0", "same_details,typing_error"),
        "B8": ("B0", "same_details"),
    }


def test_unmatched_typo_variants_are_not_materialized(spark, make_sources):
    customers = [
        customer("A0", NAME),
        customer("A1", "Zuria Blemont Quiñé"),
        *generate_unrelated_customers(10),
    ]
    with passed_to(identity, "written") as written_dfs:
        assert collect_identity_matches(spark, make_sources(clientes=customers)) == {
            "A1": ("A0", "typing_error")
        }
    assert max(df.count() for df in written_dfs if "slip" in df.columns) == 2


def test_detects_typos_in_groups_too_large_to_sort_in_memory(
    spark, make_sources, monkeypatch
):
    monkeypatch.setattr(identity, "MAX_LETTERS_AT_ONCE", 20)
    candidates = [
        customer("A0", NAME),
        customer("A1", "Zuria Blemont Quiñé"),
        customer("B0", "Given000000 Vantrel"),
        customer("B1", "Given000000 Vantrell"),
    ]
    assert collect_identity_matches(
        spark, make_sources(clientes=candidates + generate_unrelated_customers(10))
    ) == {
        "A1": ("A0", "typing_error"),
        "B1": ("B0", "typing_error"),
    }


def test_empty_input_returns_no_rows(spark, make_sources):
    assert customer_identity_resolution(spark, make_sources().location).count() == 0
