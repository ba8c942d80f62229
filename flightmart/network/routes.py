"""Graph analytics on the route network, limited to routes valid for the route dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.graph.components import connected_components
from flightmart.operators.graph.pagerank import TOLERANCE, pagerank
from flightmart.operators.graph.reach import compute_reachability
from flightmart.plans.dimensions import filter_valid_members
from flightmart.runtime import checkpoint
from flightmart.schemas.star import DIM_ROUTE
from flightmart.sources.operational import Sources


def airport_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the airports reachable from each airport and the legs on the shortest paths."""
    routes = _read_flight_edges(spark, source_dir).select("src", "dst").distinct()
    return compute_reachability(routes).toDF(
        "airport", "reachable", "nonstop", "max_legs", "total_legs"
    )


def airport_rank(
    spark: SparkSession, source_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Score airports as hubs with PageRank, weighting each route by its flight count.

    Each additional digit of relative accuracy in ``tolerance`` adds about the same runtime.
    """
    legs = _read_flight_edges(spark, source_dir)
    routes = checkpoint(legs.groupBy("src", "dst").agg(F.count("*").alias("weight")))
    departures = routes.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return (
        pagerank(routes, tolerance=tolerance)
        .join(departures, "node", "left")
        .selectExpr("node AS airport", "coalesce(departures, 0) AS departures", "score")
    )


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of each month's network to identify isolated airports."""
    legs = _read_flight_edges(spark, source_dir).dropna(subset="fecha_salida")
    routes = legs.select(
        F.trunc("fecha_salida", "month").alias("month"), "src", "dst"
    ).distinct()
    edges = routes.selectExpr(
        "struct(month, src AS airport) AS src", "struct(month, dst AS airport) AS dst"
    )
    return connected_components(edges).selectExpr(
        "node.month AS flight_month",
        "node.airport",
        "component.airport AS component",
        "component_size",
    )


def _read_flight_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    flights = filter_valid_members(Sources(spark, source_dir).flights, DIM_ROUTE)
    return flights.selectExpr("origen AS src", "destino AS dst", "fecha_salida")
