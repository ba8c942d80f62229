"""The flight fact: one row per flight with four dimension keys, seats, delay and a cancelled flag.

A flight is rejected if a dimension lookup fails or a measure overflows its column type. Every
load rereads all flights, so previously rejected flights are loaded once they pass validation.
"""

from collections.abc import Mapping
from dataclasses import replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import flight_is_cancelled
from flightmart.functions.text import normalize_label
from flightmart.operators.constraints import (
    any_of,
    violates_any,
    declared_rules,
    integer_range_rule,
    list_reasons,
)
from flightmart.operators.joins import lookup_join
from flightmart.plans.date_dimension import FIRST_DAY, LAST_DAY
from flightmart.plans.dimensions import LABEL_DIMENSIONS, load_fact_dimensions
from flightmart.plans.rejects import LoadReport, load_with_rejects
from flightmart.runtime import written
from flightmart.schemas.operational import FLIGHTS, ROUTE
from flightmart.schemas.star import (
    DIM_DATE,
    DIM_ROUTE,
    FACT_FLIGHT,
    FACT_KEYS,
    FACT_MEASURES,
)
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import REASONS_COLUMN, TableSpec

FACT_SUMMED_DELAYS = replace(
    FACT_FLIGHT,
    name="fact_vuelo_suma",
    columns={
        **FACT_FLIGHT.columns,
        "minutos_retraso": "bigint",
        "delays": "bigint",
        "last_minutes": "int",
    },
)

FLIGHT_MEASURES = TableSpec(
    "medidas_vuelo",
    {"id_vuelo": "string", **dict.fromkeys(FACT_MEASURES, "int")},
    key=("id_vuelo",),
    defaults=dict.fromkeys(FACT_MEASURES, "0"),
)

# After dimension keys are resolved, only the rejects table needs these columns.
_REJECT_DETAILS = (*ROUTE, "fecha_salida", "hora_salida", "duracion_min", "clase")


class DelayPolicy(Enum):
    """How a flight's delays aggregate into ``minutos_retraso``. Each policy has its own table."""

    LAST = ("last_minutes", FACT_FLIGHT)
    SUM = ("summed_minutes", FACT_SUMMED_DELAYS)

    def __init__(self, minutes: str, fact: TableSpec) -> None:
        self.minutes = minutes
        self.fact = fact
        self.rejects = fact.rejects(
            {**FLIGHTS.columns, "minutos_retraso": "bigint"}, FLIGHTS.key
        )


def aggregate_delays_by_flight(delays: DataFrame) -> DataFrame:
    """Aggregate delays to one row per flight to avoid join fan-out.

    ``last_minutes`` comes from the row with the highest ``id_retraso``, even if its delay is null.
    """
    return delays.groupBy("id_vuelo").agg(
        F.count("*").alias("delays"),
        F.sum("minutos_retraso").alias("summed_minutes"),
        F.max_by("minutos_retraso", "id_retraso").alias("last_minutes"),
    )


def with_measures(
    flights: DataFrame, flight_delays: DataFrame, policy: DelayPolicy = DelayPolicy.LAST
) -> DataFrame:
    """Add the fact measures and cancellation flag. Missing measures default to 0.

    ``flight_delays`` is the output of :func:`aggregate_delays_by_flight`.
    """
    source_cols = {
        "asientos_totales": "capacidad",
        "asientos_ocupados": "ocupacion",
        "minutos_retraso": policy.minutes,
        "delays": "delays",
        "last_minutes": "last_minutes",
    }
    measures = {
        name: F.expr(f"coalesce({source}, 0)") for name, source in source_cols.items()
    }
    measures["cancelado_flag"] = flight_is_cancelled().cast("int")
    return flights.join(flight_delays, "id_vuelo", "left").withColumns(measures)


def with_date_key(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``fecha_key``; null if the departure date is not in the date dimension."""
    date_lookup = warehouse.read(DIM_DATE).selectExpr(
        "fecha_cal AS fecha_salida", "fecha_key"
    )
    return lookup_join(flights, date_lookup, "fecha_salida")


def with_route_key(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``ruta_key``; null if the route dimension has no exact origin-destination match."""
    return lookup_join(
        flights, warehouse.read(DIM_ROUTE).select(*ROUTE, "ruta_key"), ROUTE
    )


def with_label_key(flights: DataFrame, warehouse: Warehouse, column: str) -> DataFrame:
    """Add the key for ``clase`` or ``estado``, ignoring case and surrounding whitespace.

    The dimension stores every raw label. If several normalize to one value, the maximum key is used.
    """
    dimension = LABEL_DIMENSIONS[column]
    (key_col,), (label_col,) = dimension.key, dimension.unique
    by_label = warehouse.read(dimension).groupBy(
        normalize_label(label_col).alias("_label")
    )
    normalized = flights.withColumn("_label", normalize_label(column))
    return lookup_join(
        normalized, by_label.agg(F.max(key_col).alias(key_col)), "_label"
    ).drop("_label")


def with_dimension_keys(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the four dimension keys, leaving unmatched keys null."""
    enriched = with_route_key(with_date_key(flights, warehouse), warehouse)
    for column in LABEL_DIMENSIONS:
        enriched = with_label_key(enriched, warehouse, column)
    return enriched


def build_unresolved_key_checks() -> dict[str, Column]:
    """Return a predicate per key that is true if :func:`with_dimension_keys` found no match."""
    return {key: F.isnull(key) for key in FACT_KEYS}


def build_unresolvable_key_checks() -> dict[str, Column]:
    """Return predicates for keys that stay unresolved even after loading a flight's dimensions."""
    in_calendar = f"fecha_salida BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"
    return {
        "fecha_key": F.expr(f"fecha_salida IS NULL OR NOT {in_calendar}"),
        "ruta_key": violates_any(declared_rules(DIM_ROUTE, ROUTE)),
        "clase_key": F.isnull("clase"),
        "estado_key": F.isnull("estado"),
    }


def build_measure_overflow_checks(fact: TableSpec = FACT_FLIGHT) -> dict[str, Column]:
    """Return a predicate per measure that is true if it overflows its column type in ``fact``."""
    return {
        name: integer_range_rule(name, fact.columns[name]).broken
        for name in FACT_MEASURES
    }


def with_reject_reasons(
    flights: DataFrame, key_checks: Mapping[str, Column], fact: TableSpec = FACT_FLIGHT
) -> DataFrame:
    """Add ``reasons``, listing missing dimension keys, then measures that overflow ``fact``."""
    return flights.withColumn(
        REASONS_COLUMN,
        list_reasons({**key_checks, **build_measure_overflow_checks(fact)}),
    )


def validate_flights(
    flights: DataFrame,
    flight_delays: DataFrame,
    warehouse: Warehouse,
    policy: DelayPolicy = DelayPolicy.LAST,
    delay_overflows: DataFrame | None = None,
) -> DataFrame:
    """Add the fact columns and any rejection ``reasons`` to each flight.

    If ``delay_overflows`` from :func:`find_delay_overflow_flights` is given, reject-only columns
    are nulled for flights known to be valid, which reduces the shuffle for the join with delays.
    """
    enriched = with_dimension_keys(flights, warehouse)
    if delay_overflows is not None:
        enriched = _mask_reject_details(enriched, delay_overflows, policy.fact)
    fact_rows = with_measures(enriched, flight_delays, policy)
    return with_reject_reasons(fact_rows, build_unresolved_key_checks(), policy.fact)


def find_delay_overflow_flights(
    delays: DataFrame, fact: TableSpec = FACT_FLIGHT
) -> DataFrame:
    """Materialize the IDs of flights with a delay that overflows its column type in ``fact``."""
    overflows = delays.filter(build_measure_overflow_checks(fact)["minutos_retraso"])
    return written(overflows.select("id_vuelo").distinct())


def load_fact(
    sources: Sources, warehouse: Warehouse, policy: DelayPolicy = DelayPolicy.LAST
) -> LoadReport:
    """Upsert flights into the fact table using existing dimensions. No fact rows are deleted."""
    flight_delays = aggregate_delays_by_flight(sources.delays)
    delay_overflows = find_delay_overflow_flights(sources.delays, policy.fact)
    validated = validate_flights(
        sources.flights, flight_delays, warehouse, policy, delay_overflows
    )
    fact = warehouse.table(policy.fact)
    rejects = warehouse.table(policy.rejects)
    return load_with_rejects(validated, fact, rejects)


def load_fact_only(sources: Sources, warehouse: Warehouse) -> LoadReport:
    """Load only the fact table. Its four dimensions must already exist and are not modified."""
    for dimension in FACT_KEYS.values():
        warehouse.require(dimension)
    return load_fact(sources, warehouse)


def load_star(
    sources: Sources, warehouse: Warehouse, policy: DelayPolicy = DelayPolicy.LAST
) -> LoadReport:
    """Update the referenced dimensions, then load the fact table."""
    load_fact_dimensions(sources.flights, warehouse)
    return load_fact(sources, warehouse, policy)


def fact_flight(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the flight fact using the latest recorded delay for each flight."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_star(Sources(spark, source_dir), warehouse)
    return warehouse.read(FACT_FLIGHT)


def fact_flight_summed_delays(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the flight fact with summed delays and return each flight's total and latest delay."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_star(Sources(spark, source_dir), warehouse, DelayPolicy.SUM)
    fact = warehouse.read(FACT_SUMMED_DELAYS)
    return fact.select(
        "id_vuelo", "fecha_key", "delays", "minutos_retraso", "last_minutes"
    )


def fact_insert_defaults(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert raw measures for new flights, distinguishing no delay (0) from unknown delay (null).

    Flights with no delay records are inserted without the delay column, so its default applies.
    """
    sources = Sources(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(FLIGHT_MEASURES)
    seats = table.unseen(sources.flights).selectExpr(
        "id_vuelo", "capacidad AS asientos_totales", "ocupacion AS asientos_ocupados"
    )
    latest_delays = aggregate_delays_by_flight(sources.delays).selectExpr(
        "id_vuelo", "last_minutes AS minutos_retraso"
    )
    table.append(seats.join(latest_delays, "id_vuelo", "left_anti"))
    table.append(seats.join(latest_delays, "id_vuelo"))
    return table.read()


def _mask_reject_details(
    flights: DataFrame, delay_overflows: DataFrame, fact: TableSpec
) -> DataFrame:
    seat_cols = {"capacidad": "asientos_totales", "ocupacion": "asientos_ocupados"}
    overflow_checks = (
        integer_range_rule(source, fact.columns[name]).broken
        for source, name in seat_cols.items()
    )
    may_be_rejected = any_of(
        [
            *build_unresolved_key_checks().values(),
            *overflow_checks,
            F.col("_far_delayed"),
        ]
    )
    flagged = flights.join(
        delay_overflows.withColumn("_far_delayed", F.lit(True)), "id_vuelo", "left"
    )
    masked_details = {
        name: F.when(may_be_rejected, F.col(name)) for name in _REJECT_DETAILS
    }
    return flagged.withColumns(masked_details).drop("_far_delayed")
