"""Single source of truth for the airline's business definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.text import has_label

# Normalized status values from the operational system.
FLIGHT_CANCELLED = "CANCELADO"
BOOKING_ISSUED = "EMITIDA"
BOOKING_CANCELLED = "ANULADA"
BOOKING_CHANGED = "CAMBIADA"

# Customer categories and the minimum flight count to qualify as frequent.
FREQUENT = "Frecuente"
OCCASIONAL = "Ocasional"
FREQUENT_MIN_FLIGHTS = 10


def flight_is_cancelled() -> Column:
    """Return whether a flight's ``estado`` is cancelled. Never null."""
    return has_label("estado", FLIGHT_CANCELLED)


def booking_is_cancelled() -> Column:
    """Return whether a booking's ``estado`` is cancelled. Never null."""
    return has_label("estado", BOOKING_CANCELLED)


def is_flagged_frequent() -> Column:
    """Return whether ``cliente_frecuente`` is exactly 1. Other small values also occur."""
    return F.col("cliente_frecuente") == 1


def customer_category(
    flight_count_col: str, threshold: int = FREQUENT_MIN_FLIGHTS
) -> Column:
    """Categorize a customer by flight count. A null count is classified as occasional."""
    return F.when(F.col(flight_count_col) >= threshold, FREQUENT).otherwise(OCCASIONAL)


def route_label() -> Column:
    """Format a directed route as ``ORIGIN-DESTINATION``; null if either airport is null."""
    return F.concat("origen", F.lit("-"), "destino")


def days_ahead() -> Column:
    """Return the booking lead time in days; negative if booked after the departure date."""
    return F.datediff("fecha_salida", "fecha_reserva")
