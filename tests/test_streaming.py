"""Tests that streams restarted after a mid-batch failure match an uninterrupted run."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from flightmart.schemas.operational import FLIGHT_CHANGES
from flightmart.schemas.star import DIM_CUSTOMER, OCCUPANCY_METRICS
from flightmart.streaming.customers import (
    LIVE_SUMMARY,
    stream_customer_summary,
    stream_dim_customer,
)
from flightmart.streaming.delays import DAILY_DELAYS, stream_daily_delays
from flightmart.streaming.feeds import watch_folder
from flightmart.streaming.flight_fact import (
    CHANGE_REJECTS,
    FACT_VERSIONS,
    stream_fact_flight,
)
from flightmart.streaming.notices import (
    CANCELLATIONS,
    NOTICES,
    stream_cancellation_notices,
)
from flightmart.streaming.occupancy import (
    FLIGHT_STATES,
    LIVE_OCCUPANCY,
    start_live_occupancy,
    stream_route_occupancy,
)
from tests.awkward import generate_edge_case_tables
from tests.rows import booking, change, flight
from tests.support import (
    diff_against_sql,
    connect_duckdb,
    equivalent_sql,
    failing_once,
    collect_sorted,
)


@pytest.mark.parametrize(
    ("job", "table", "after_storing"),
    [
        (stream_fact_flight, FACT_VERSIONS, False),
        (stream_route_occupancy, FLIGHT_STATES, False),
        (stream_route_occupancy, FLIGHT_STATES, True),
        (stream_customer_summary, LIVE_SUMMARY, True),
        (stream_daily_delays, DAILY_DELAYS, True),
        (stream_cancellation_notices, NOTICES, False),
        (stream_cancellation_notices, CANCELLATIONS, True),
    ],
)
def test_stream_recovers_after_failure(
    spark, make_sources, warehouse, job, table, after_storing
):
    source_dir = make_sources(**generate_edge_case_tables(4)).location
    injected_failure = failing_once(table, successes=1, after_storing=after_storing)
    with injected_failure, pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, source_dir, warehouse.location, batches=4)
    result = job(spark, source_dir, warehouse.location).toArrow()
    assert (
        diff_against_sql(connect_duckdb(source_dir), result, equivalent_sql(job)) == []
    )


def test_customer_stream_keeps_first_attributes_and_surrogate_keys(
    spark, make_sources, warehouse
):
    tables = generate_edge_case_tables(4)
    source_dir = make_sources(**tables).location
    injected_failure = failing_once(DIM_CUSTOMER, successes=1, after_storing=True)
    with injected_failure, pytest.raises(StreamingQueryException, match="stopped"):
        stream_dim_customer(spark, source_dir, warehouse.location)
    keys_at_failure = collect_sorted(
        warehouse.read(DIM_CUSTOMER), "id_cliente_pk", "id_cliente"
    )

    result_df = stream_dim_customer(spark, source_dir, warehouse.location)

    first_seen = {}
    for row in tables["clientes"] + tables["clientes_cambios"]:
        if not row.get("borrado"):
            first_seen.setdefault(
                row["id_cliente"], row | {"is_new": "id_cambio" in row}
            )
    columns = ["id_cliente", "nombre", "pais", "nivel_frecuencia", "is_new"]
    expected = [
        tuple(row[name] for name in columns) for _, row in sorted(first_seen.items())
    ]
    assert collect_sorted(result_df, *columns) == expected
    keys = collect_sorted(result_df, "id_cliente_pk", "id_cliente")
    assert [key for key, _ in keys] == list(range(1, len(expected) + 1))
    assert len(tables["clientes"]) < len(keys_at_failure) < len(keys)
    assert keys[: len(keys_at_failure)] == keys_at_failure


def test_late_and_rejected_changes_do_not_overwrite_fact_row(
    spark, make_sources, warehouse
):
    invalid = change(3, 9, flight("V1", ocupacion=99_999))
    changes = [
        change(1, 5, flight("V1", "NEW")),
        change(2, 1, flight("V1", "OLD")),
        invalid,
        invalid,
    ]
    sources = make_sources(vuelos=[flight("V1")], vuelos_cambios=changes)
    fact_df = stream_fact_flight(spark, sources.location, warehouse.location, batches=4)
    assert collect_sorted(fact_df, "id_vuelo", "origen") == [("V1", "NEW")]
    rejected_rows = collect_sorted(
        warehouse.read(CHANGE_REJECTS), "id_cambio", "reasons"
    )
    assert rejected_rows == [(3, "asientos_ocupados")]


def test_out_of_order_cancellation_updates_notice_to_earliest_time(spark, make_sources):
    cancelled = flight("V1", estado="cancelado")
    changes = [
        change(1, 5, cancelled),
        change(2, 2, cancelled),
        change(3, 9, flight("V1")),
    ]
    sources = make_sources(reservas=[booking("B1", None, "V1")], vuelos_cambios=changes)
    notices_df = stream_cancellation_notices(spark, sources.location)
    assert collect_sorted(notices_df) == [("B1", None, "V1", datetime(2025, 1, 1, 2))]


def test_running_stream_updates_routes_as_files_arrive(
    spark, make_sources, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    sources = make_sources(vuelos=[flight("V1"), flight("V2", capacidad=None)])
    changes_df = watch_folder(spark, str(landing_dir), FLIGHT_CHANGES)
    query = start_live_occupancy(
        changes_df, sources, warehouse, every="100 milliseconds"
    )

    def ingest_and_read(change_row):
        df = make_sources(vuelos_cambios=[change_row]).read(FLIGHT_CHANGES)
        df.write.mode("append").parquet(str(landing_dir))
        query.processAllAvailable()
        return collect_sorted(
            warehouse.read(LIVE_OCCUPANCY), "origen", *OCCUPANCY_METRICS
        )

    try:
        old_route = ("AAA", 1, None, 80, None)
        new_route = ("NEW", 1, 100, 80, Decimal("80.00"))
        assert ingest_and_read(change(1, 1, flight("V1", "NEW"))) == [
            old_route,
            new_route,
        ]
        assert ingest_and_read(change(2, 5, {"id_vuelo": "V1"}, borrado=True)) == [
            old_route
        ]
        assert ingest_and_read(change(3, 2, flight("V1", "LATE"))) == [old_route]
    finally:
        query.stop()
