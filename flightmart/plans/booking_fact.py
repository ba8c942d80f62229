"""The booking fact table, which links the customer and flight dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import booking_is_cancelled, days_ahead
from flightmart.operators.constraints import list_reasons
from flightmart.operators.joins import lookup_join
from flightmart.plans.dimensions import load_customers, load_flights
from flightmart.plans.rejects import LoadReport, load_with_rejects
from flightmart.runtime import run_concurrently
from flightmart.schemas.operational import BOOKINGS
from flightmart.schemas.star import DIM_CUSTOMER, DIM_FLIGHT
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import REASONS_COLUMN, TableSpec

FACT_BOOKING = TableSpec(
    "fact_reserva",
    {
        "id_reserva": "string",
        "id_cliente_pk": "bigint",
        "id_vuelo_pk": "bigint",
        "days_ahead": "int",
        "anulada_flag": "int",
    },
    key=("id_reserva",),
    required=("id_cliente_pk", "id_vuelo_pk"),
    foreign_keys={"id_cliente_pk": DIM_CUSTOMER, "id_vuelo_pk": DIM_FLIGHT},
    layout=("id_vuelo_pk", "id_reserva"),
)
BOOKING_REJECTS = FACT_BOOKING.rejects(BOOKINGS.columns, BOOKINGS.key)


def booked_flights(bookings: DataFrame) -> DataFrame:
    """Return the distinct ``id_cliente, id_vuelo`` pairs with a non-cancelled booking."""
    active_bookings = bookings.filter(~booking_is_cancelled())
    return active_bookings.select("id_cliente", "id_vuelo").dropna().distinct()


def load_bookings(sources: Sources, warehouse: Warehouse) -> LoadReport:
    """Load bookings against existing dimensions, writing rows with unresolved keys to rejects."""
    customers = warehouse.read(DIM_CUSTOMER).select("id_cliente", "id_cliente_pk")
    departures = sources.flights.select("id_vuelo", "fecha_salida")
    flights = warehouse.read(DIM_FLIGHT).select("id_vuelo", "id_vuelo_pk")
    enriched = lookup_join(sources.bookings, customers, "id_cliente")
    enriched = lookup_join(
        enriched, flights.join(departures, "id_vuelo", "left"), "id_vuelo"
    )
    validated = enriched.withColumns(
        {
            "days_ahead": days_ahead(),
            "anulada_flag": booking_is_cancelled().cast("int"),
            REASONS_COLUMN: list_reasons(
                {key: F.isnull(key) for key in FACT_BOOKING.required}
            ),
        }
    )
    return load_with_rejects(
        validated, warehouse.table(FACT_BOOKING), warehouse.table(BOOKING_REJECTS)
    )


def fact_booking(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the booking fact with customer and flight keys, lead time and a cancellation flag."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: load_customers(sources.customers, warehouse),
        lambda: load_flights(sources.flights, warehouse),
    )
    load_bookings(sources, warehouse)
    return warehouse.read(FACT_BOOKING)
