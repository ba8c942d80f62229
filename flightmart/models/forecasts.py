"""Forecasts of delays, occupancy and cancellations.

Each model trains on an earlier period and scores a later one, using only features known in advance.
The actual outcome is returned with the prediction so that accuracy can be monitored.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import booking_is_cancelled, days_ahead
from flightmart.functions.dates import MINUTES_PER_DAY, minute_of_day
from flightmart.functions.text import normalize_label
from flightmart.models.linear import predict_probability, predict_value
from flightmart.operators.joins import lookup_join
from flightmart.sources.operational import Sources

SCORED_YEAR = 2026
DELAY_THRESHOLD_MINUTES = 15

# Overbooking happens, but more than two passengers per seat is a data error.
MAX_LOAD_FACTOR = 2.0


def delay_risk_model(
    spark: SparkSession, source_dir: str, year: int = SCORED_YEAR
) -> DataFrame:
    """Predict the delay probability of each flight in ``year``, training on the previous year."""
    sources = Sources(spark, source_dir)
    significant_delays = sources.delays.filter(
        F.col("minutos_retraso") >= DELAY_THRESHOLD_MINUTES
    )
    delay_labels = significant_delays.selectExpr("id_vuelo", "1 AS delayed").distinct()
    flights = sources.flights.join(delay_labels, "id_vuelo", "left").fillna(
        {"delayed": 0}
    )
    features = {
        "origin": normalize_label("origen"),
        "time_of_day": F.round(minute_of_day("hora_salida") / MINUTES_PER_DAY - 0.5, 1),
        **_calendar_features(),
    }
    training_df = _filter_by_year(flights, year - 1)
    scoring_df = _filter_by_year(flights, year)
    predictions = predict_probability(training_df, scoring_df, features, "delayed")
    return predictions.select("id_vuelo", "delayed", "probability")


def occupancy_forecast(
    spark: SparkSession, source_dir: str, year: int = SCORED_YEAR
) -> DataFrame:
    """Forecast the load factor of each flight in ``year``, training on the previous year."""
    is_valid = (
        f"capacidad > 0 AND ocupacion BETWEEN 0 AND {MAX_LOAD_FACTOR}D * capacidad"
    )
    load_factor = F.expr(f"IF({is_valid}, ocupacion / capacidad, NULL)")
    flights = Sources(spark, source_dir).flights.withColumn("load_factor", load_factor)
    features = {
        "destination": normalize_label("destino"),
        "class": normalize_label("clase"),
        **_calendar_features(),
    }
    training_df = _filter_by_year(flights, year - 1)
    scoring_df = _filter_by_year(flights, year)
    predictions = predict_value(training_df, scoring_df, features, "load_factor")
    forecast = f"least(greatest(prediction, 0), {MAX_LOAD_FACTOR}) AS forecast"
    return predictions.selectExpr("id_vuelo", "load_factor", forecast)


def booking_cancellation_model(
    spark: SparkSession, source_dir: str, year: int = SCORED_YEAR
) -> DataFrame:
    """Predict cancellation probability for bookings from ``year`` on, training on earlier ones."""
    sources = Sources(spark, source_dir)
    bookings = lookup_join(sources.bookings, sources.customers, "id_cliente")
    bookings = lookup_join(
        bookings, sources.flights.select("id_vuelo", "fecha_salida"), "id_vuelo"
    )
    bookings = bookings.withColumn("cancelled", booking_is_cancelled().cast("int"))
    # Lead time is on a log2 scale centered at one month, so a null is equivalent to one month.
    months_ahead = (F.when(days_ahead() < 0, 0).otherwise(days_ahead()) + 1) / 30
    features = {
        "lead_time": F.round(F.log2(months_ahead)) / 2,
        "class": normalize_label("clase"),
        "country": normalize_label("pais"),
        "tier": normalize_label("nivel_frecuencia"),
        "frequent": F.col("cliente_frecuente").cast("string"),
    }
    is_training = F.year("fecha_reserva") < year
    training_df = bookings.filter(is_training)
    scoring_df = bookings.filter(~is_training)
    predictions = predict_probability(training_df, scoring_df, features, "cancelled")
    return predictions.select("id_reserva", "cancelled", "probability")


def _filter_by_year(flights: DataFrame, year: int) -> DataFrame:
    return flights.filter(
        f"fecha_salida BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
    )


def _calendar_features() -> dict[str, Column]:
    """Return the departure weekday and a cyclical (sine/cosine) encoding of the month."""
    month_angle = F.month("fecha_salida") * (math.tau / 12)
    return {
        "weekday": F.weekday("fecha_salida").cast("string"),
        "season_sine": F.sin(month_angle),
        "season_cosine": F.cos(month_angle),
    }
