"""Boundary-value tests for each job, using hand-written inputs and expected results."""

from datetime import date, datetime

from flightmart.network.connections import flight_connections
from flightmart.network.journeys import customer_journeys, journey_demand
from flightmart.operators.frames import literal_table
from flightmart.plans.loyalty import booking_tier_as_of, customer_tier_history
from flightmart.quality import cleaning
from flightmart.quality.audits import customer_summary_merge_audit
from flightmart.quality.cleaning import clean_sources, build_quarantine_spec
from flightmart.quality.duplicates import duplicate_delays
from flightmart.quality.spellings import label_spellings
from flightmart.reports.bookings import booking_curve, booking_market_report
from flightmart.reports.delays import BAND_COLUMNS, airport_delay_bands
from flightmart.schemas.operational import BOOKINGS
from tests.rows import booking, change, customer, delay, flight, total
from tests.support import passed_to, collect_sorted


def test_connection_departs_45_to_240_minutes_after_arrival(spark, make_sources):
    seats = {"11:44": 1, "11:45": 10, "15:00": 100, "15:01": 1000}
    onward_flights = [
        flight(time, "BBB", "CCC", hora_salida=time, capacidad=seats[time])
        for time in seats
    ]
    return_flight = flight("back", "BBB", "AAA", hora_salida="12:00")
    sources = make_sources(
        vuelos=[flight("lands at 11:00"), *onward_flights, return_flight]
    )
    connections = flight_connections(spark, sources.location)
    assert ("lands at 11:00", 2, 110, "11:45") in collect_sorted(connections)


def test_journey_includes_layovers_of_0_to_360_minutes(spark, make_sources):
    times = ["10:59", "11:00", "17:00", "17:01"]
    sources = make_sources(
        vuelos=[
            flight("V1"),
            *(flight(time, "BBB", "CCC", hora_salida=time) for time in times),
        ],
        reservas=[
            booking(f"{time}/{leg}", time, leg)
            for time in times
            for leg in ("V1", time)
        ],
    )
    journeys = customer_journeys(spark, sources.location).filter("first_flight = 'V1'")
    assert collect_sorted(journeys, "id_cliente", "legs") == list(
        zip(times, [1, 2, 2, 1])
    )
    assert collect_sorted(journey_demand(spark, sources.location)) == [
        ("AAA", "BBB", 2, 0, 60.0, None),
        ("AAA", "CCC", 2, 2, None, (120 + 480) / 2),
        ("BBB", "CCC", 2, 0, 60.0, None),
    ]


def test_tier_history_handles_ties_deletes_and_midnight_changes(spark, make_sources):
    def customer_with_tier(tier):
        return customer("P1", nivel_frecuencia=tier)

    changes = [
        change(1, 5, customer_with_tier(" jade")),
        change(2, 24, customer_with_tier("Cuarzo")),
        change(3, 24, customer_with_tier("Ónix")),
        change(4, 60, {"id_cliente": "P1"}, borrado=True),
        change(5, 80, customer_with_tier("Ónix")),
    ]
    bookings = [
        booking(f"B{n}", "P1", "V1", fecha_reserva=date(2025, 1, n))
        for n in range(1, 6)
    ]
    sources = make_sources(
        clientes=[customer_with_tier("Jade")],
        clientes_cambios=changes,
        reservas=bookings,
    )
    assert collect_sorted(customer_tier_history(spark, sources.location)) == [
        ("P1", 1, "JADE", None, datetime(2025, 1, 2)),
        ("P1", 2, "ÓNIX", datetime(2025, 1, 2), datetime(2025, 1, 3, 12)),
        ("P1", 3, "ÓNIX", datetime(2025, 1, 4, 8), None),
    ]
    booking_tiers = collect_sorted(
        booking_tier_as_of(spark, sources.location), "id_reserva", "nivel_frecuencia"
    )
    assert [tier for _, tier in booking_tiers] == [
        "Jade",
        " jade",
        "Ónix",
        None,
        "Ónix",
    ]


def test_market_report_groups_by_country_and_calendar_month(spark, make_sources):
    sources = make_sources(
        vuelos=[flight("V1")],
        clientes=[customer("P1"), customer("P2", pais=" norlandia")],
        reservas=[
            booking("32 days ahead", "P1", "V1"),
            booking(
                "2 days ahead",
                "P2",
                "V1",
                fecha_reserva=date(2025, 5, 31),
                estado="anulada",
            ),
            booking("unknown flight", "P1", "V9", estado="Cambiada"),
            booking("next month", "P1", "V1", fecha_reserva=date(2025, 6, 1)),
            booking("unknown customer", "P9", None),
            booking("undated", "P1", "V1", fecha_reserva=None),
        ],
    )
    assert collect_sorted(booking_market_report(spark, sources.location)) == [
        (None, date(2025, 5, 1), 1, 1, 0, 0, 1, None),
        ("NORLANDIA", date(2025, 5, 1), 3, 1, 1, 1, 2, 17.0),
        ("NORLANDIA", date(2025, 6, 1), 1, 1, 0, 0, 1, 1.0),
    ]


def test_merge_audit_accounts_for_every_extract_row(spark, make_sources):
    extract_rows = [
        total(1, 1, 7, 1),
        total(2, 1, 7, 2, nombre=""),
        total(3, 1, 8, 3, nombre="x" * 100),
        total(4, 1, None, 4),
        total(5, 2, 7, 2, nombre=None),
        total(6, 2, 8, 9),
        total(7, 2, 8, 3, nombre="x" * 101),
        total(8, 2, 9, 1),
    ]
    audit = customer_summary_merge_audit(
        spark, make_sources(resumen_extracto=extract_rows).location
    )
    assert collect_sorted(audit) == [(1, 4, 1, 1, 2, 0, 0, 2), (2, 4, 1, 0, 1, 1, 1, 3)]


def test_reports_split_on_any_airport_variant_but_only_on_class_accents(
    spark, make_sources
):
    spellings = [
        ("XBZ", "Básica"),
        ("XBZ", "Básica"),
        ("xbz", " BÁSICA"),
        ("XBZ", "Basica"),
    ]
    flights = [
        flight(f"V{n}", origin, clase=cabin)
        for n, (origin, cabin) in enumerate(spellings)
    ]
    variants = label_spellings(spark, make_sources(vuelos=flights).location)
    expected = [(" BÁSICA", False), ("Basica", True), ("xbz", True)]
    assert collect_sorted(variants, "spelling", "splits_reports") == expected


def test_detects_duplicate_delays_with_null_date_or_minutes(spark, make_sources):
    entries = [("V1", 30, None), ("V2", None, date(2025, 6, 2)), (None, 5, None)] * 2
    delays = [
        delay(f"M{n}", *entry, fecha=day) for n, (*entry, day) in enumerate(entries)
    ]
    sources = make_sources(retrasos=[*delays, delay("M9", "V1", 30)])
    duplicates = duplicate_delays(spark, sources.location)
    assert collect_sorted(duplicates, "kept_id", "row_count", "excess_minutes") == [
        ("M0", 2, 30),
        ("M1", 2, 0),
    ]


def test_booking_curve_normalizes_class_spellings(spark, make_sources):
    spellings = ["Básica", "basica ", "Básica"]
    bookings = [booking(cabin, "P1", "V1", clase=cabin) for cabin in spellings]
    curve = booking_curve(
        spark, make_sources(vuelos=[flight("V1")], reservas=bookings).location
    )
    assert collect_sorted(curve) == [("BASICA", 32, 3, 100.0)]


def test_supports_any_number_of_delay_bands(spark, make_sources):
    sources = make_sources(vuelos=[flight("V1")], retrasos=[delay("M1", "V1", 149)])
    bands = literal_table(spark, BAND_COLUMNS, [(f"{n:03}", n, n) for n in range(150)])
    shares = collect_sorted(
        airport_delay_bands(spark, sources.location, bands), "band", "share_pct"
    )
    assert [share for _, share in shares] == [0] * 149 + [100]


def test_cleaning_cascades_across_tables_and_is_idempotent(
    spark, make_sources, warehouse
):
    sources = make_sources(
        vuelos=[flight("V1")],
        clientes=[customer("P1"), customer("P2", "ZURIA BELMONT")],
        reservas=[
            booking("B1", "P2", "V1"),
            booking("B2", "P1", "V1", estado="emitida"),
            booking("B3", "P1", "V9"),
            booking("B4", None, "V1"),
            booking("B5", None, "V1"),
        ],
    )
    audit = clean_sources(spark, sources.location, warehouse.location)
    assert collect_sorted(
        audit.filter("outcome <> 'unchanged'"), "row_id", "outcome", "kept_id"
    ) == [
        ("B1", "changed", "B1"),
        ("B2", "merged", "B1"),
        ("B3", "orphan", None),
        ("P2", "merged", "P1"),
    ]
    quarantined = collect_sorted(
        warehouse.read(build_quarantine_spec(BOOKINGS)), "id_reserva", "estado"
    )
    assert quarantined == [("B2", "emitida"), ("B3", "Emitida")]
    assert (
        collect_sorted(clean_sources(spark, warehouse.location), "outcome")
        == [("unchanged",)] * 5
    )


def test_cleaning_groups_only_duplicates_and_keeps_originals_only_for_changed_rows(
    spark, make_sources, warehouse
):
    valid_rows = [booking(f"B{n}", "P1", f"V{n}") for n in range(30)]
    duplicate_rows = [
        booking("C1", "P1", "V1"),
        booking("C2", "P1", "V2", estado="emitida"),
    ]
    sources = make_sources(
        vuelos=[flight(f"V{n}") for n in range(30)],
        clientes=[customer("P1")],
        reservas=[*valid_rows, *duplicate_rows, booking("C3", "P9", "V3")],
    )
    with (
        passed_to(cleaning, "written") as written_dfs,
        passed_to(cleaning, "with_group_figures") as grouped_dfs,
    ):
        clean_sources(spark, sources.location, warehouse.location)
    assert sum(df.count() for df in grouped_dfs) == 4
    booking_dfs = [df for df in written_dfs if "id_reserva" in df.columns]
    assert max(df.filter("original IS NOT NULL").count() for df in booking_dfs) == 2
    quarantined = warehouse.read(build_quarantine_spec(BOOKINGS))
    assert collect_sorted(
        quarantined, "id_reserva", "id_cliente", "estado", "kept_id"
    ) == [
        ("C1", "P1", "Emitida", "B1"),
        ("C2", "P1", "emitida", "B2"),
        ("C3", "P9", "Emitida", None),
    ]
