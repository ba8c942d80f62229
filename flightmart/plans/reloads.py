"""Reload jobs: run an initial load of the sources, then reload with their change logs applied.

These jobs bring a warehouse up to date and report the effect of the reload.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import route_label
from flightmart.operators.constraints import list_reasons
from flightmart.operators.frames import union_all
from flightmart.plans.dimensions import (
    LABEL_DIMENSIONS,
    load_customers,
    load_fact_dimensions,
    load_labels,
    load_routes,
)
from flightmart.plans.flight_fact import (
    load_fact_only,
    load_star,
    build_unresolved_key_checks,
    with_dimension_keys,
)
from flightmart.plans.occupancy import load_route_occupancy
from flightmart.plans.star_views import read_stored_facts
from flightmart.runtime import run_concurrently
from flightmart.schemas.operational import CUSTOMERS, FLIGHTS, ROUTE
from flightmart.schemas.star import (
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER,
    DIM_ROUTE,
    FACT_FLIGHT,
    FACT_KEYS,
    ROUTE_STATS,
)
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import TableSpec


def dim_route_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload routes from the updated flights and return each surrogate key before and after."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    updated_sources = _run_first_load_and_prepare_reload(
        sources, FLIGHTS, lambda: load_routes(sources.flights, warehouse)
    )
    initial_keys = _snapshot_dimension_keys(warehouse, DIM_ROUTE)
    load_routes(updated_sources.flights, warehouse)
    routes = warehouse.read(DIM_ROUTE).join(initial_keys, list(ROUTE), "left")
    return routes.select(*ROUTE, "first_key", "ruta_key")


def dim_labels_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload classes and statuses. New spellings get the next keys, regardless of sort order."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def load_label_dimensions(flights: DataFrame) -> None:
        tasks = (
            partial(load_labels, flights, warehouse, column)
            for column in LABEL_DIMENSIONS
        )
        run_concurrently(spark, *tasks)

    updated_sources = _run_first_load_and_prepare_reload(
        sources, FLIGHTS, lambda: load_label_dimensions(sources.flights)
    )
    key_snapshots = {
        spec: _snapshot_dimension_keys(warehouse, spec)
        for spec in LABEL_DIMENSIONS.values()
    }
    load_label_dimensions(updated_sources.flights)
    return union_all(
        warehouse.read(spec)
        .join(initial_keys, list(spec.unique), "left")
        .selectExpr(
            f"'{spec.name}' AS tabla",
            f"{spec.unique[0]} AS spelling",
            f"{spec.key[0]} AS label_key",
            "IF(first_key IS NULL, 2, 1) AS first_load",
        )
        for spec, initial_keys in key_snapshots.items()
    )


def dim_customer_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload customers, ignoring updates and deletes. New customers get higher surrogate keys."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    first_load = partial(load_customers, sources.customers, warehouse)
    updated_sources = _run_first_load_and_prepare_reload(sources, CUSTOMERS, first_load)
    initial_keys = _snapshot_dimension_keys(warehouse, DIM_CUSTOMER)
    load_customers(updated_sources.customers, warehouse)
    customers = warehouse.read(DIM_CUSTOMER).join(initial_keys, "id_cliente", "left")
    return customers.select(
        "id_cliente", "first_key", "id_cliente_pk", *CUSTOMER_ATTRIBUTES
    )


def fact_flight_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the flight fact table. Deleted or newly invalid flights keep their existing row."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    updated_sources = _run_first_load_and_prepare_reload(
        sources, FLIGHTS, lambda: load_star(sources, warehouse)
    )
    load_star(updated_sources, warehouse)
    return read_stored_facts(warehouse).drop("fecha_cal")


def fact_only_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the updated flights into the fact table only, using the pre-update dimensions."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    first_load = partial(load_fact_dimensions, sources.flights, warehouse)
    load_fact_only(
        _run_first_load_and_prepare_reload(sources, FLIGHTS, first_load), warehouse
    )
    return warehouse.read(FACT_FLIGHT)


def fact_late_dimension_recovery(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List flights with keys missing from stale dimensions, and whether a reload resolves them."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def with_missing_keys(flights: DataFrame, output_column: str) -> DataFrame:
        keyed_flights = with_dimension_keys(flights, warehouse)
        return keyed_flights.withColumn(
            output_column, list_reasons(build_unresolved_key_checks())
        ).drop(*FACT_KEYS)

    first_load = partial(load_fact_dimensions, sources.flights, warehouse)
    flights = _run_first_load_and_prepare_reload(sources, FLIGHTS, first_load).flights
    unmatched = with_missing_keys(flights, "missing_before").filter(
        "missing_before <> ''"
    )
    load_fact_dimensions(flights, warehouse)
    return with_missing_keys(unmatched, "missing_after").selectExpr(
        "id_vuelo", "missing_before", "missing_after", "missing_after = '' AS recovered"
    )


def route_occupancy_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the route summary and flag routes that are no longer flown as ``stale``."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    first_load = partial(load_route_occupancy, sources.flights, warehouse)
    flights = _run_first_load_and_prepare_reload(sources, FLIGHTS, first_load).flights
    load_route_occupancy(flights, warehouse)
    active_routes = flights.select(
        route_label().alias("ruta"), F.lit(False).alias("stale")
    ).distinct()
    return (
        warehouse.read(ROUTE_STATS)
        .join(active_routes, "ruta", "left")
        .fillna({"stale": True})
    )


def _run_first_load_and_prepare_reload(
    sources: Sources, changed_table: TableSpec, first_load: Callable[[], object]
) -> Sources:
    """Run the initial load while concurrently preparing the updated sources for the reload."""
    _, updated_sources = run_concurrently(
        sources.spark, first_load, lambda: sources.after_changes(changed_table)
    )
    return updated_sources


def _snapshot_dimension_keys(warehouse: Warehouse, dimension: TableSpec) -> DataFrame:
    members = warehouse.read(dimension)
    return members.selectExpr(*dimension.unique, f"{dimension.key[0]} AS first_key")
