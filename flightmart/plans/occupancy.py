"""Route occupancy: occupied seats divided by available seats, including cancelled flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import route_label
from flightmart.functions.ratios import percent_decimal
from flightmart.functions.text import fold_case_and_accents
from flightmart.operators.constraints import filter_valid_rows, with_rejection_reasons
from flightmart.plans.rejects import update_rejects
from flightmart.runtime import checkpoint, run_concurrently
from flightmart.schemas.operational import FLIGHTS, ROUTE
from flightmart.schemas.star import OCCUPANCY_METRICS, ROUTE_STATS
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse

ROUTE_STATS_REJECTS = ROUTE_STATS.rejects(
    {**FLIGHTS.types_of(*ROUTE), **OCCUPANCY_METRICS}, ROUTE
)

_TOTAL_COLUMNS = ("vuelos_totales", "asientos_disponibles", "asientos_ocupados")


def build_seat_aggregates() -> list[Column]:
    """Build the flight count and seat sum expressions. Each sum ignores nulls independently."""
    aggregates = (F.count("*"), F.sum("capacidad"), F.sum("ocupacion"))
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, _TOTAL_COLUMNS)
    ]


def aggregate_route_totals(flights: DataFrame) -> DataFrame:
    """Count flights and sum seats for each exact (origin, destination) pair."""
    return flights.groupBy(*ROUTE).agg(*build_seat_aggregates())


def merge_route_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up :func:`build_seat_aggregates` subtotals to match :func:`aggregate_route_totals`."""
    return subtotals.groupBy(*ROUTE).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def with_occupancy(totals: DataFrame) -> DataFrame:
    """Add the occupancy percentage. It is a ratio of sums, so flights are weighted by capacity."""
    occupancy = percent_decimal("asientos_ocupados", "asientos_disponibles")
    return totals.withColumn("porcentaje_ocupacion", occupancy)


def load_route_occupancy(flights: DataFrame, warehouse: Warehouse) -> None:
    """Upsert metrics for the routes in ``flights``. Routes no longer flown are retained."""
    store_route_occupancy(checkpoint(aggregate_route_totals(flights)), warehouse)


def store_route_occupancy(totals: DataFrame, warehouse: Warehouse) -> None:
    """Add occupancy to the output of :func:`aggregate_route_totals` and upsert it by route label.

    A route with a null airport has no label and is rejected. Airports may contain hyphens, so two
    routes can share a label; the one whose origin sorts last is stored.
    """
    routes = with_occupancy(totals).withColumn("ruta", route_label())
    validated = with_rejection_reasons(routes, ROUTE_STATS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(ROUTE_STATS).replace_by_key(
            filter_valid_rows(validated), order=["origen"]
        ),
        lambda: update_rejects(validated, warehouse.table(ROUTE_STATS_REJECTS)),
    )


def route_occupancy(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the flight count, seat totals and occupancy percentage of each directed route."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_route_occupancy(Sources(spark, source_dir).flights, warehouse)
    return warehouse.read(ROUTE_STATS)


def route_occupancy_folded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report route occupancy, grouping airports case- and accent-insensitively as MySQL does."""
    route_totals = aggregate_route_totals(
        Sources(spark, source_dir).flights.dropna(subset=ROUTE)
    )
    merged = route_totals.groupBy(
        *(fold_case_and_accents(airport).alias(airport) for airport in ROUTE)
    ).agg(
        F.count("*").alias("spellings"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return with_occupancy(merged)
