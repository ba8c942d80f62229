"""Flight departure and arrival times as epoch minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import epoch_minute
from flightmart.schemas.operational import ROUTE


def timed_flights(flights: DataFrame) -> DataFrame:
    """Filter to flights with both airports, a valid departure time and a positive duration.

    Adds ``departs`` and ``arrives`` as timezone-naive minutes since the Unix epoch.
    """
    with_departure = flights.withColumn(
        "departs", epoch_minute("fecha_salida", "hora_salida")
    )
    valid_flights = with_departure.dropna(subset=[*ROUTE, "departs"]).filter(
        "duracion_min > 0"
    )
    return valid_flights.withColumn("arrives", F.col("departs") + F.col("duracion_min"))
