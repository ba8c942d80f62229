"""Denormalized views of the flight fact table, used by reports.

The same rows can be read from the warehouse or derived directly from the sources to preview a
load. The preview needs no surrogate keys and writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions.dates import date_key
from flightmart.functions.text import normalize_label
from flightmart.operators.constraints import any_of
from flightmart.operators.joins import lookup_join
from flightmart.plans.dimensions import LABEL_DIMENSIONS
from flightmart.plans.flight_fact import (
    aggregate_delays_by_flight,
    build_measure_overflow_checks,
    build_unresolvable_key_checks,
    with_measures,
    with_reject_reasons,
)
from flightmart.schemas.operational import ROUTE
from flightmart.schemas.star import DIM_DATE, DIM_ROUTE, FACT_FLIGHT, FACT_MEASURES
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse

_COLUMNS = (
    "id_vuelo",
    "fecha_key",
    "fecha_cal",
    *ROUTE,
    *LABEL_DIMENSIONS,
    *FACT_MEASURES,
    "cancelado_flag",
)


def read_stored_facts(warehouse: Warehouse) -> DataFrame:
    """Join the stored fact table to its dimensions, normalizing the class and status labels."""
    dates = warehouse.read(DIM_DATE).select("fecha_key", "fecha_cal")
    facts = lookup_join(warehouse.read(FACT_FLIGHT), dates, "fecha_key")
    facts = lookup_join(facts, warehouse.read(DIM_ROUTE), "ruta_key")
    for column, dimension in LABEL_DIMENSIONS.items():
        label = normalize_label(*dimension.unique).alias(column)
        labels = warehouse.read(dimension).select(*dimension.key, label)
        facts = lookup_join(facts, labels, dimension.key)
    return facts.select(*_COLUMNS)


def validate_first_load(sources: Sources) -> DataFrame:
    """Return each flight with its measures and its rejection ``reasons`` for an initial load."""
    facts = with_measures(sources.flights, aggregate_delays_by_flight(sources.delays))
    return with_reject_reasons(facts, build_unresolvable_key_checks())


def build_expected_facts(sources: Sources) -> DataFrame:
    """Build the rows :func:`read_stored_facts` would return after an initial load of ``sources``."""
    resolvable_flights = sources.flights
    for is_key_missing in build_unresolvable_key_checks().values():
        resolvable_flights = resolvable_flights.filter(~is_key_missing)
    facts = with_measures(
        resolvable_flights, aggregate_delays_by_flight(sources.delays)
    )
    valid_facts = facts.filter(~any_of(build_measure_overflow_checks().values()))
    flights = valid_facts.withColumnRenamed("fecha_salida", "fecha_cal")
    labels = {column: normalize_label(column) for column in LABEL_DIMENSIONS}
    return flights.withColumns({"fecha_key": date_key("fecha_cal"), **labels}).select(
        *_COLUMNS
    )


def read_flight_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the facts from ``warehouse_dir`` if given, otherwise derive them from the sources."""
    if warehouse_dir is None:
        return build_expected_facts(Sources(spark, source_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require(FACT_FLIGHT)
    return read_stored_facts(warehouse)
