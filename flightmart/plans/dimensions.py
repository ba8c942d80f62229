"""The route, class, status, customer and flight dimensions.

These dimensions are insert-only. Existing members keep their surrogate keys and attributes, so
facts that reference them stay valid. Members are matched by exact string comparison.

Routes, classes and statuses are all derived from one small aggregate of the flights.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.constraints import (
    violates_any,
    declared_rules,
    with_rejection_reasons,
)
from flightmart.operators.frames import union_all
from flightmart.operators.merge import semi_join
from flightmart.operators.numbering import number_rows
from flightmart.plans.date_dimension import load_calendar
from flightmart.plans.occupancy import build_seat_aggregates
from flightmart.plans.rejects import update_rejects
from flightmart.runtime import checkpoint, run_concurrently, written
from flightmart.schemas.operational import FLIGHTS, ROUTE
from flightmart.schemas.star import (
    CUSTOMER_ATTRIBUTES,
    DIM_CLASS,
    DIM_CUSTOMER,
    DIM_FLIGHT,
    DIM_ROUTE,
    DIM_STATUS,
    DIMENSIONS,
    FLIGHT_ATTRIBUTES,
)
from flightmart.sources.operational import Sources
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import TableSpec

ROUTE_REJECTS = DIM_ROUTE.rejects(FLIGHTS.types_of(*ROUTE), key=ROUTE)
FLIGHT_REJECTS = DIM_FLIGHT.rejects(
    FLIGHTS.types_of("id_vuelo", *FLIGHT_ATTRIBUTES), FLIGHTS.key
)

# Maps each flight label column to the dimension that holds its distinct raw values.
LABEL_DIMENSIONS = {"clase": DIM_CLASS, "estado": DIM_STATUS}

# Route surrogate keys are assigned in order of first appearance.
ROUTE_ORDER = ("first_flight", *ROUTE)


def filter_valid_members(df: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return rows that satisfy the dimension's not-null and length constraints."""
    return df.filter(~violates_any(declared_rules(dimension, df.columns)))


def insert_new_members(
    warehouse: Warehouse,
    dimension: TableSpec,
    candidates: DataFrame,
    order_by: Sequence[str] = (),
    small_batch: bool = False,
    keys_first: bool = False,
) -> int:
    """Assign surrogate keys to valid, new ``candidates`` and append them to the dimension.

    Keys are consecutive, follow ``order_by`` (the natural key by default), and do not depend on
    input partitioning. Returns the number of inserted members.

    With ``keys_first``, only natural keys are joined to the existing members. This scans the
    candidates twice, but avoids shuffling existing members' attributes when few members are new.
    """
    table = warehouse.table(dimension)
    valid_members = filter_valid_members(candidates, dimension)
    if keys_first and not table.is_empty():
        new_keys = written(
            table.unseen(valid_members.select(*dimension.natural_key), small_batch)
        )
        new_members = semi_join(valid_members, new_keys, dimension.natural_key)
    else:
        new_members = table.unseen(valid_members, small_batch)
    return table.append(
        _assign_surrogate_keys(new_members, table, order_by or dimension.unique)
    )


def aggregate_flight_groups(flights: DataFrame) -> DataFrame:
    """Checkpoint the minimum flight ID and seat aggregates per raw route, class and status."""
    grouped = flights.groupBy(*ROUTE, *LABEL_DIMENSIONS)
    return checkpoint(
        grouped.agg(F.min("id_vuelo").alias("id_vuelo"), *build_seat_aggregates())
    )


def get_distinct_routes(flights: DataFrame) -> DataFrame:
    """Return each origin-destination pair with its minimum flight ID."""
    return flights.groupBy(*ROUTE).agg(F.min("id_vuelo").alias("first_flight"))


def load_routes(flights: DataFrame, warehouse: Warehouse) -> int:
    """Insert new origin-destination pairs from ``flights``, ordered by minimum flight ID."""
    routes = get_distinct_routes(flights)
    return _load_dimension_with_rejects(
        warehouse, DIM_ROUTE, ROUTE_REJECTS, routes, ROUTE_ORDER
    )


def load_labels(flights: DataFrame, warehouse: Warehouse, column: str) -> int:
    """Insert new raw values of ``clase`` or ``estado`` into the corresponding dimension."""
    dimension = LABEL_DIMENSIONS[column]
    raw_labels = flights.select(column).distinct().toDF(*dimension.unique)
    return insert_new_members(warehouse, dimension, raw_labels)


def load_customers(
    customers: DataFrame, warehouse: Warehouse, small_batch: bool = False
) -> int:
    """Insert new customers in ID order."""
    members = customers.select("id_cliente", *CUSTOMER_ATTRIBUTES)
    return insert_new_members(
        warehouse,
        DIM_CUSTOMER,
        members,
        small_batch=small_batch,
        keys_first=not small_batch,
    )


def load_flights(flights: DataFrame, warehouse: Warehouse) -> int:
    """Insert new flights in ID order. Overlong airport values are rejected, not truncated."""
    members = flights.select("id_vuelo", *FLIGHT_ATTRIBUTES)
    return _load_dimension_with_rejects(
        warehouse, DIM_FLIGHT, FLIGHT_REJECTS, members, FLIGHTS.key
    )


def load_fact_dimensions(flights: DataFrame, warehouse: Warehouse) -> None:
    """Load the four dimensions referenced by the flight fact."""
    _load_dimensions_from_groups(flights, warehouse)


def add_fact_dimension_members(flights: DataFrame, warehouse: Warehouse) -> None:
    """Insert new routes, classes and statuses from a small batch into existing dimensions."""
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_members(
            warehouse, DIM_ROUTE, get_distinct_routes(flights), ROUTE_ORDER
        ),
        *(
            partial(load_labels, flights, warehouse, column)
            for column in LABEL_DIMENSIONS
        ),
    )


def load_all_dimensions(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Load all six dimensions and return the :func:`aggregate_flight_groups` result for reuse.

    An interrupted load can be completed by rerunning it.
    """
    flight_groups, *_ = run_concurrently(
        warehouse.spark,
        lambda: _load_dimensions_from_groups(sources.flights, warehouse),
        lambda: load_flights(sources.flights, warehouse),
        lambda: load_customers(sources.customers, warehouse),
    )
    return flight_groups


def load_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all six dimensions and report the row count and maximum key of each."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_all_dimensions(Sources(spark, source_dir), warehouse)
    return union_all(
        warehouse.read(dimension).selectExpr(
            f"'{dimension.name}' AS tabla",
            "count(*) AS members",
            f"bigint(max({dimension.key[0]})) AS max_key",
        )
        for dimension in DIMENSIONS
    )


def dim_route(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the route dimension: one row per origin-destination pair, keyed by first appearance."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_routes(Sources(spark, source_dir).flights, warehouse)
    return warehouse.read(DIM_ROUTE)


def dim_class(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the cabin class dimension: one row per raw label, keyed in code-point order."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_labels(Sources(spark, source_dir).flights, warehouse, "clase")
    return warehouse.read(DIM_CLASS)


def dim_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the flight status dimension: one row per raw label, keyed in code-point order."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_labels(Sources(spark, source_dir).flights, warehouse, "estado")
    return warehouse.read(DIM_STATUS)


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension: name, country and tier with a sequential surrogate key."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_customers(Sources(spark, source_dir).customers, warehouse)
    return warehouse.read(DIM_CUSTOMER)


def dim_flight(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the flight dimension: airports and cabin class with a sequential surrogate key."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_flights(Sources(spark, source_dir).flights, warehouse)
    return warehouse.read(DIM_FLIGHT)


def _load_dimensions_from_groups(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    flight_groups, _ = run_concurrently(
        warehouse.spark,
        lambda: aggregate_flight_groups(flights),
        lambda: load_calendar(warehouse),
    )
    label_loaders = (
        partial(load_labels, flight_groups, warehouse, column)
        for column in LABEL_DIMENSIONS
    )
    run_concurrently(
        warehouse.spark, lambda: load_routes(flight_groups, warehouse), *label_loaders
    )
    return flight_groups


def _assign_surrogate_keys(
    members: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    (key_col,) = table.spec.key
    numbered = number_rows(members, order_by, key_col)
    if not (min_row_count := table.least_row_count()):
        return numbered
    # Keys start at 1, so this filter retains the maximum key and lets the scan skip most rows.
    max_key = (
        table.read()
        .filter(F.col(key_col) >= min_row_count)
        .agg(F.max(key_col))
        .scalar()
    )
    return numbered.withColumn(
        key_col, F.col(key_col) + F.coalesce(max_key, F.lit(min_row_count))
    )


def _load_dimension_with_rejects(
    warehouse: Warehouse,
    dimension: TableSpec,
    rejects: TableSpec,
    candidates: DataFrame,
    order_by: Sequence[str],
) -> int:
    table = warehouse.table(dimension)
    new_rows = written(table.unseen(candidates))
    members, _ = run_concurrently(
        warehouse.spark,
        lambda: _assign_surrogate_keys(
            filter_valid_members(new_rows, dimension), table, order_by
        ),
        lambda: update_rejects(
            with_rejection_reasons(new_rows, dimension), warehouse.table(rejects)
        ),
    )
    # Append last: a retry skips existing members, so it would never clear their stale rejects.
    return table.append(members)
