"""Single-source earliest arrival times over the flight timetable."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import (
    datetime_to_epoch_minute,
    epoch_minute_to_timestamp,
)
from flightmart.network.connections import MIN_CONNECTION_MINUTES
from flightmart.network.timetable import timed_flights
from flightmart.operators.graph.links import Links
from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint_with_metrics
from flightmart.sources.operational import Sources

DEFAULT_START_TIME = datetime(2025, 1, 1)
LEGS_PER_CHECKPOINT = 3


def find_earliest_arrivals(
    timetable: DataFrame, start: str, start_minute: int, connection_minutes: int
) -> DataFrame:
    """Return the earliest epoch minute each other ``airport`` is ``reached`` from ``start``.

    Each iteration allows one more leg, until no arrival time improves. Flights that land no earlier
    than the best known arrival at their destination cannot improve the result and are pruned at
    each checkpoint, which quickly shrinks the edge set.
    """
    flights = timetable.filter(F.col("departs") >= start_minute)
    links = Links.of(
        flights.selectExpr("origen AS src", "destino AS dst", "departs", "arrives")
    )
    arrivals = links.nodes.filter(F.col("node") == start).selectExpr(
        "node",
        f"bigint({start_minute - connection_minutes}) AS reached",
        "true AS improved",
    )
    while True:
        for _ in range(LEGS_PER_CHECKPOINT):
            arrivals = _relax_arrivals(arrivals, links, connection_minutes)
        arrivals, metrics = checkpoint_with_metrics(
            arrivals, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            return arrivals.filter(F.col("node") != start).selectExpr(
                "node AS airport", "reached"
            )
        links_with_arrivals = lookup_join(
            links.rows,
            links.per_node(arrivals.selectExpr("node AS dst", "reached")),
            "dst",
        )
        candidate_links = links_with_arrivals.filter(
            "stay OR reached IS NULL OR arrives < reached"
        )
        links = Links.storing(candidate_links.drop("reached"))


def earliest_arrivals(
    spark: SparkSession, source_dir: str, start_airport: str | None = None
) -> DataFrame:
    """Find the earliest arrival at each airport from ``start_airport`` (default: the busiest)."""
    timetable = timed_flights(Sources(spark, source_dir).flights)
    if start_airport is None:
        busiest_airport = F.expr("min_by(origen, struct(-count, origen))")
        (start_airport,) = (
            timetable.groupBy("origen").count().agg(busiest_airport).first()
        )
    start_minute = datetime_to_epoch_minute(DEFAULT_START_TIME)
    return find_earliest_arrivals(
        timetable, start_airport, start_minute, MIN_CONNECTION_MINUTES
    ).select(
        "airport",
        F.lit(start_airport).cast("string").alias("start_airport"),
        epoch_minute_to_timestamp("reached").alias("arrives_at"),
    )


def _relax_arrivals(
    arrivals: DataFrame, links: Links, connection_minutes: int
) -> DataFrame:
    join_condition = f"improved AND departs >= reached + {connection_minutes}"
    new_arrival = "min(IF(stay, reached, arrives))"
    previous_arrival = "min(IF(stay, reached, NULL))"
    candidates = links.joined_to(
        links.per_node(arrivals), "src", join_condition
    ).groupBy(F.expr("dst AS node"))
    return candidates.agg(
        F.expr(f"{new_arrival} AS reached"),
        F.expr(f"{new_arrival} IS DISTINCT FROM {previous_arrival} AS improved"),
    )
