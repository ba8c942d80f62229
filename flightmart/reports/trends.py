"""Rolling metrics with year-over-year comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.functions.ratios import percent
from flightmart.schemas.operational import ROUTE
from flightmart.sources.operational import Sources

# Offset by 52 weeks rather than a calendar year to keep weekdays aligned.
DAYS_IN_52_WEEKS = 364


def route_occupancy_trend(
    spark: SparkSession, source_dir: str, days: int = 28
) -> DataFrame:
    """Compute each route's rolling occupancy over ``days`` days, and its value 52 weeks earlier.

    The windows run over daily totals, so even the busiest route has at most one row per day.
    """
    group_keys = [*ROUTE, "fecha_salida"]
    daily_totals = (
        Sources(spark, source_dir)
        .flights.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("flights"),
            F.sum("capacidad").alias("seats"),
            F.sum("ocupacion").alias("seats_filled"),
        )
    )
    route_window = Window.partitionBy(*ROUTE).orderBy(F.unix_date("fecha_salida"))
    current_window = route_window.rangeBetween(1 - days, 0)
    prior_year_window = route_window.rangeBetween(
        1 - days - DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS
    )
    return daily_totals.select(
        *group_keys,
        "flights",
        F.sum("flights").over(current_window).alias(f"flights_{days}d"),
        _occupancy_over_window(current_window).alias(f"pct_{days}d"),
        _occupancy_over_window(prior_year_window).alias("pct_year_before"),
    )


def _occupancy_over_window(days: WindowSpec) -> Column:
    return percent(F.sum("seats_filled").over(days), F.sum("seats").over(days))
