"""Tests comparing every job that has an exact result with its equivalent DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightmart.catalog import JOBS
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from tests.support import diff_against_sql, connect_duckdb, equivalent_sql

EXACT_JOBS = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.fixture(scope="module")
def settings(spark, scattered, small_sample, tmp_path_factory):
    """Map each input dataset to its Spark session and source directory."""
    return {
        "sample": (spark, small_sample),
        "awkward": (
            scattered,
            write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(7)
            ),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""

    def run_job(tables, name):
        return JOBS[name](*settings[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(results, settings, tables, name):
    _, source_dir = settings[tables]
    result = results[tables, name].result()
    assert (
        diff_against_sql(connect_duckdb(source_dir), result, equivalent_sql(JOBS[name]))
        == []
    )
