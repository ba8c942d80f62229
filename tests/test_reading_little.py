"""Tests for data skipping and for how much data incremental loads scan, shuffle and write."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from flightmart.operators.merge import (
    MAX_PUSHDOWN_KEYS,
    changed_rows,
    build_pushdown_filter,
)
from flightmart.schemas.operational import DUMP_LINES, FLIGHTS
from flightmart.schemas.star import FACT_FLIGHT
from flightmart.streaming.delays import DAILY_DELAYS, stream_daily_delays
from flightmart.streaming.occupancy import FLIGHT_STATES
from tests.rows import delay, flight
from tests.support import final_plan, make_df, collect_sorted

STORED_ROWS = 400_000


def count_scanned_rows(df):
    """Execute a query and return the total number of rows output by its Parquet scans."""
    df.collect()

    def sum_scan_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def shuffled_flights(spark):
    return spark.range(STORED_ROWS).selectExpr(
        f"format_string('V%06d', id * 7919 % {STORED_ROWS}) AS id_vuelo",
        "20250101 + id % 12 * 100 AS fecha_key",
    )


def test_month_filter_skips_other_months_and_rescheduled_flight_appears_once(
    spark, warehouse
):
    fact_table = warehouse.table(FACT_FLIGHT)
    fact_table.replace_by_key(shuffled_flights(spark))
    fact_table.replace_by_key(
        make_df(spark, "id_vuelo string, fecha_key int", [("V000000", 20250315)])
    )
    march_df = fact_table.read().filter("fecha_key BETWEEN 20250301 AND 20250331")
    assert count_scanned_rows(march_df.agg(F.max("id_vuelo"))) < STORED_ROWS / 4
    assert collect_sorted(
        fact_table.read().filter("id_vuelo = 'V000000'"), "fecha_key"
    ) == [(20250315,)]


def test_change_detection_partitions_by_key_only(scattered):
    df = scattered.range(10).selectExpr("id", "id * 2 AS seats")
    plan = final_plan(
        changed_rows(df, df.withColumn("seats", F.col("seats") % 7), ["id"])
    )
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles
    assert not any("seats" in line or "_old" in line for line in shuffles)


def test_small_batch_skips_most_of_large_state_table(spark, warehouse):
    state_table = warehouse.table(FLIGHT_STATES)
    state_table.overwrite(shuffled_flights(spark))
    few_keys = [("V000007",), ("V399999",)]
    matched_df = state_table.read_for(
        make_df(spark, "id_vuelo string", [*few_keys, (None,)])
    ).select("id_vuelo")
    assert count_scanned_rows(matched_df) <= STORED_ROWS / 8
    assert collect_sorted(matched_df) == few_keys
    for num_keys in (MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1):
        keys = [(f"V{i * 1000:06}",) for i in range(num_keys)]
        assert (
            collect_sorted(
                state_table.read_for(make_df(spark, "id_vuelo string", keys)),
                "id_vuelo",
            )
            == keys
        )


def test_large_batch_of_recent_flights_skips_older_flights(spark, warehouse):
    state_table = warehouse.table(FLIGHT_STATES)
    state_table.overwrite(shuffled_flights(spark))
    matched_df = state_table.read_for(
        shuffled_flights(spark).filter("id_vuelo >= 'V395000'")
    )
    assert count_scanned_rows(matched_df) <= STORED_ROWS / 8
    assert matched_df.count() == 5000


def test_large_batch_with_sparse_dates_skips_dates_in_between(spark, warehouse):
    df = spark.range(STORED_ROWS).selectExpr(
        "date_from_unix_date(int(id DIV 400)) AS fecha", "string(id % 400) AS origen"
    )
    totals_table = warehouse.table(DAILY_DELAYS)
    totals_table.overwrite(df)
    matched_df = totals_table.read_for(df.filter("unix_date(fecha) IN (0, 999)"))
    assert count_scanned_rows(matched_df) <= STORED_ROWS / 8
    assert matched_df.count() == 800


@pytest.mark.parametrize("size", [0, 3, MAX_PUSHDOWN_KEYS + 50])
def test_pushdown_filter_matches_all_batch_keys_including_nulls(spark, size):
    df = spark.range(1000).selectExpr(
        "id", "nullif(id, 1) AS many", "nullif(id % 3, 2) AS few"
    )
    predicate = build_pushdown_filter(df.filter(f"id < {size}").drop("id"))
    assert collect_sorted(df.filter(predicate), "id") == collect_sorted(
        spark.range(size)
    )


def test_delay_batch_writes_only_affected_totals(spark, make_sources, warehouse):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(20)]
    delays = [
        delay(f"M{i}", "V1", 5, fecha=day)
        for i, day in enumerate(days + days[-1:] * 18)
    ]
    sources = make_sources(vuelos=[flight("V1")], retrasos=delays)
    totals_df = stream_daily_delays(
        spark, sources.location, warehouse.location, batches=2
    )
    all_written_df = spark.read.parquet(
        f"{warehouse.location}/{DAILY_DELAYS.name}/rows-*"
    )
    assert all_written_df.count() == totals_df.count() == len(days)
