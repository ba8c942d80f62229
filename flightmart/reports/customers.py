"""Customer reports on frequent-flyer classification and travel disruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import customer_category, flight_is_cancelled
from flightmart.functions.text import normalize_label
from flightmart.operators.joins import lookup_join
from flightmart.plans.booking_fact import booked_flights
from flightmart.plans.flight_fact import aggregate_delays_by_flight
from flightmart.sources.operational import Sources


def frequent_definitions_compared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate the three frequent-flyer definitions: flag, tier and flights booked."""
    sources = Sources(spark, source_dir)
    flights = booked_flights(sources.bookings)
    flight_counts = flights.groupBy("id_cliente").agg(F.count("*").alias("booked"))
    customers = sources.customers.join(flight_counts, "id_cliente", "left").fillna(
        {"booked": 0}
    )
    return customers.groupBy(
        "cliente_frecuente",
        normalize_label("nivel_frecuencia").alias("nivel_frecuencia"),
        customer_category("booked").alias("categoria"),
    ).agg(F.count("*").alias("customers"), F.sum("booked").alias("flights"))


def customer_disruption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cancellations and delays over each customer's distinct booked flights."""
    sources = Sources(spark, source_dir)
    flight_outcomes = (
        sources.flights.select("id_vuelo", flight_is_cancelled().alias("cancelled"))
        .join(aggregate_delays_by_flight(sources.delays), "id_vuelo", "left")
        .withColumn("delay", F.expr("IF(cancelled, 0, coalesce(summed_minutes, 0))"))
    )
    flights = lookup_join(
        booked_flights(sources.bookings), flight_outcomes, "id_vuelo", "inner"
    )
    return flights.groupBy("id_cliente").agg(
        F.count("*").alias("flights"),
        F.count_if("cancelled").alias("cancelled_flights"),
        F.count_if(F.col("delay") > 0).alias("delayed_flights"),
        F.sum("delay").alias("delay_minutes"),
        F.max("delay").alias("worst_delay"),
    )
