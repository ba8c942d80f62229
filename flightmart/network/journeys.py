"""Sessionize customers' flights into journeys to find their true origin and destination.

A window partitioned only by customer would put all of an agency's legs into one task. To avoid this
skew, legs are first merged within each departure hour. Only the first and last segments of an hour
can belong to a longer journey, so the cross-hour window processes at most two rows per hour.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import epoch_minute_to_timestamp
from flightmart.network.timetable import timed_flights
from flightmart.operators.joins import lookup_join
from flightmart.schemas.operational import ROUTE
from flightmart.sources.operational import Sources

MAX_LAYOVER_MINUTES = 360


def merge_consecutive_legs(legs: DataFrame, max_layover: int) -> DataFrame:
    """Merge each customer's consecutive legs that connect within ``max_layover`` minutes."""
    connects = f"origen = before.destino AND departs - before.arrives BETWEEN 0 AND {max_layover}"
    single_legs = legs.selectExpr(
        "id_cliente",
        "floor(departs / 60) AS hour",
        "id_vuelo AS first_flight",
        *ROUTE,
        "departs",
        "arrives",
        "1L AS legs",
    )
    segments = _merge_segments(single_legs, connects)
    # Interior segments keep their hour and pass through unchanged, since `opens` is false for them.
    regrouped = segments.withColumn("hour", F.expr("IF(opens OR closes, NULL, hour)"))
    return _merge_segments(regrouped, f"opens AND {connects}").select(
        "id_cliente",
        "first_flight",
        *ROUTE,
        epoch_minute_to_timestamp("departs").alias("departs_at"),
        epoch_minute_to_timestamp("arrives").alias("arrives_at"),
        "legs",
    )


def build_journeys(
    sources: Sources, max_layover: int = MAX_LAYOVER_MINUTES
) -> DataFrame:
    """Build journeys from the distinct timed flights that each customer has booked."""
    bookings = sources.bookings.select("id_cliente", "id_vuelo").dropna().distinct()
    flights = timed_flights(sources.flights).select(
        "id_vuelo", *ROUTE, "departs", "arrives"
    )
    return merge_consecutive_legs(
        lookup_join(bookings, flights, "id_vuelo", "inner"), max_layover
    )


def customer_journeys(
    spark: SparkSession, source_dir: str, max_layover: int = MAX_LAYOVER_MINUTES
) -> DataFrame:
    """Merge each customer's connecting flights into journeys from origin to final destination."""
    return build_journeys(Sources(spark, source_dir), max_layover)


def journey_demand(
    spark: SparkSession, source_dir: str, max_layover: int = MAX_LAYOVER_MINUTES
) -> DataFrame:
    """Count journeys by true origin and destination, to find markets that lack a direct flight."""
    minutes = "bigint(CAST(arrives_at - departs_at AS INTERVAL MINUTE))"
    one_way = build_journeys(Sources(spark, source_dir), max_layover).filter(
        "origen <> destino"
    )
    return one_way.groupBy(*ROUTE).agg(
        F.expr("count(*) AS journeys"),
        F.expr("count_if(legs > 1) AS connecting"),
        F.expr(f"avg({minutes}) FILTER (WHERE legs = 1) AS direct_minutes"),
        F.expr(f"avg({minutes}) FILTER (WHERE legs > 1) AS connecting_minutes"),
    )


def _merge_segments(segments: DataFrame, condition: str) -> DataFrame:
    """Per customer and ``hour``, merge each segment into the previous one if ``condition`` holds.

    The condition refers to the previous segment as ``before``. The output columns ``opens`` and
    ``closes`` flag the first and last merged segment of each customer and hour.
    """
    window = Window.partitionBy("hour", "id_cliente").orderBy("departs", "first_flight")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagged = segments.withColumns(
        {
            "before": F.lag(F.struct("destino", "arrives")).over(window),
            "legs_so_far": F.sum("legs").over(running_window),
        }
    )
    start_struct = (
        "struct(first_flight, origen, departs, legs_so_far - legs AS earlier_legs)"
    )
    with_starts = lagged.withColumn(
        "own_start", F.expr(f"IF({condition}, NULL, {start_struct})")
    )
    with_bounds = with_starts.withColumns(
        {
            "start": F.last("own_start", ignorenulls=True).over(running_window),
            "next_starts": F.lead(F.isnotnull("own_start")).over(window),
        }
    )
    return with_bounds.filter("next_starts IS NOT FALSE").selectExpr(
        "id_cliente",
        "hour",
        "start.first_flight",
        "start.origen",
        "destino",
        "start.departs",
        "arrives",
        "legs_so_far - start.earlier_legs AS legs",
        "start.earlier_legs = 0 AS opens",
        "next_starts IS NULL AS closes",
    )
