"""Tests for the command-line interface."""

import json
from dataclasses import replace

import pytest

from flightmart.catalog import JOBS
from flightmart.cli import main
from flightmart.schemas.operational import DELAYS, FLIGHTS
from flightmart.schemas.star import FACT_FLIGHT
from tests.rows import delay, flight
from tests.support import collect_sorted


def test_list_describes_every_job(capsys):
    main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[::2] == list(JOBS)
    assert all(summary.endswith(".") for summary in output_lines[1::2])


def test_refresh_then_report_from_the_warehouse(
    spark, make_sources, warehouse, tmp_path
):
    flights = [flight("V1"), flight("V2", "CCC")]
    sources = make_sources(
        vuelos=flights, retrasos=[delay("M1", "V1", 5), delay("M2", "V2", 50)]
    )
    path_args = ["--source", sources.location, "--warehouse", warehouse.location]
    output = str(tmp_path / "report")

    main(["refresh", *path_args])
    main(
        [
            "run",
            "top_delayed_routes",
            *path_args,
            "--set",
            "places=1",
            "--output",
            output,
        ]
    )

    assert warehouse.read(FACT_FLIGHT).count() == 2
    assert collect_sorted(spark.read.parquet(output), "place", "worst_flight") == [
        (1, "V2")
    ]


def test_registered_tables_reflect_later_refreshes_and_standalone_fact_loads(
    spark, make_sources, warehouse, caplog
):
    def run_command(command, *flights):
        source = make_sources(vuelos=list(flights)).location
        main([command, "--source", source, "--warehouse", warehouse.location])

    run_command("refresh", flight("V1"))
    main(["register", "--warehouse", warehouse.location, "--name", "operated"])
    run_command("fact", flight("V2"), flight("V3", "NEW"))
    assert "dropped 1 rows, 1 of them for missing keys" in caplog.text
    run_command("fact", flight("V3", "NEW"))
    assert "fact_vuelo: no row is left to load" in caplog.text
    run_command("refresh", flight("V1", ocupacion=5))
    facts = spark.sql("SELECT id_vuelo, asientos_ocupados FROM operated.fact_vuelo")
    assert collect_sorted(facts) == [("V1", 5), ("V2", 80)]


def test_unknown_job_option_is_rejected():
    with pytest.raises(SystemExit, match="takes no colour"):
        main(["run", "crew_workload", "--source", "anywhere", "--set", "colour=red"])


def test_mistyped_job_gets_a_suggestion(capsys):
    with pytest.raises(SystemExit):
        main(["run", "route_ocupancy", "--source", "anywhere"])
    assert "did you mean route_occupancy?" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("folder", "error"), [("typo", FileNotFoundError), ("a[1]", ValueError)]
)
def test_missing_or_invalid_warehouse_path_raises(
    make_sources, tmp_path, folder, error
):
    path_args = [
        "--source",
        make_sources().location,
        "--warehouse",
        str(tmp_path / folder),
    ]
    with pytest.raises(error):
        main(["run", "dimension_drift", *path_args])
