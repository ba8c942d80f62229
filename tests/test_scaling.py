"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from flightmart.catalog import JOBS
from flightmart.operators.joins import (
    broadcast_if_small,
    left_join_children,
    lookup_join,
    bloom_anti_join,
)
from flightmart.operators.ranking import top_per_group
from flightmart.runtime import CHECKPOINT_SETTING, run_concurrently, new_scratch_folder
from tests.support import final_plan, collect_sorted


@pytest.fixture(scope="module")
def skew_sensitive(spark):
    """Return a session with a 20 KB AQE skew threshold and forced skew join optimization off."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


def generate_skewed_rows(session, hot_key="0"):
    key_expr = f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    return session.range(0, 60_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_between_aggregations_uses_skew_join(skew_sensitive, hot_key):
    df = generate_skewed_rows(skew_sensitive, hot_key)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    )


def test_left_join_children_uses_skew_join_for_hot_key(skew_sensitive):
    parent_df = skew_sensitive.range(2000).toDF("key")
    joined_df = left_join_children(
        parent_df, generate_skewed_rows(skew_sensitive), "key"
    )
    assert "skew=true" in final_plan(joined_df.agg(F.max("payload")))


@pytest.mark.parametrize("words", [1, 16, 4096])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(scattered, words):
    df = scattered.range(2000).selectExpr("id", "string(nullif(id % 1000, 3)) AS key")
    keys_df = df.filter("id % 1000 % 3 = 0").select("key")
    expected = collect_sorted(df.join(keys_df, "key", "left_anti"), *df.columns)
    assert collect_sorted(bloom_anti_join(df, keys_df, words)) == expected


@pytest.mark.parametrize(
    ("measured_bytes", "broadcast"), [(1000, True), (10**9, False)]
)
def test_broadcast_hint_depends_on_measured_size(spark, measured_bytes, broadcast):
    df = spark.range(5)
    assert (broadcast_if_small(df, measured_bytes) is not df) == broadcast


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    assert "2, Partial" in final_plan(
        top_per_group(generate_skewed_rows(spark), ["key"], ["payload"], 2)
    )


@pytest.mark.parametrize(
    "name",
    [
        "booking_market_report",
        "booking_tier_as_of",
        "check_foreign_keys",
        "crew_workload",
        "customer_journeys",
        "duplicate_customers",
        "flight_connections",
        "monthly_route_kpis",
    ],
)
def test_plan_avoids_broadcast_cross_join_python_and_single_partition(
    scattered, small_sample, name
):
    plan = final_plan(JOBS[name](scattered, small_sample))
    for operator in ("Broadcast", "CartesianProduct", "Python", "SinglePartition"):
        assert operator not in plan


def test_scan_prunes_unused_columns(spark, small_sample):
    plan = final_plan(JOBS["route_occupancy_folded"](spark, small_sample))
    assert "struct<origen:string,destino:string,capacidad:int,ocupacion:int>" in plan


def test_reports_push_down_date_filter_to_scan(spark, small_sample):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = final_plan(JOBS["monthly_route_kpis"](verbose_session, small_sample))
    assert "GreaterThanOrEqual(fecha_salida,2025-01-01)" in plan


def test_scratch_folder_is_under_checkpoint_directory(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_folder(spark, "anything")


def test_concurrent_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty("owner")) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty("owner", None)


def test_concurrent_actions_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_read(owner):
        spark.sparkContext.setLocalProperty("owner", owner)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, lambda: set_and_read("a"), lambda: set_and_read("b")
    ) == ["a", "b"]
