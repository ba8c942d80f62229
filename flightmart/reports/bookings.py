"""Booking demand reports by market, cohort and route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.airline import (
    BOOKING_CANCELLED,
    BOOKING_CHANGED,
    BOOKING_ISSUED,
    booking_is_cancelled,
    days_ahead,
)
from flightmart.functions.dates import month_number
from flightmart.functions.ratios import percent
from flightmart.functions.text import normalize_label, plain_label
from flightmart.operators.frames import literal_table, union_all
from flightmart.operators.joins import lookup_join
from flightmart.operators.ranking import histogram, median
from flightmart.runtime import written
from flightmart.schemas.operational import ROUTE
from flightmart.sources.operational import Sources

# HyperLogLog sketches of 2**13 registers, with a standard error of about 1.2%.
SKETCH_BITS = 13

_COUNTED_STATUSES = {
    "issued": BOOKING_ISSUED,
    "cancelled": BOOKING_CANCELLED,
    "changed": BOOKING_CHANGED,
}


def booking_market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report bookings, customers and the exact median lead time per country and booking month."""
    sources = Sources(spark, source_dir)
    market_keys = ["pais", "booking_month"]
    countries = sources.customers.select(
        "id_cliente", normalize_label("pais").alias("pais")
    )
    dated_bookings = sources.bookings.dropna(subset="fecha_reserva").withColumns(
        {
            "booking_month": F.trunc("fecha_reserva", "month"),
            "estado": normalize_label("estado"),
        }
    )
    departures = sources.flights.select("id_vuelo", "fecha_salida")
    joined = lookup_join(
        lookup_join(dated_bookings, countries, "id_cliente"), departures, "id_vuelo"
    )
    bookings = written(
        joined.select(*market_keys, "estado", "id_cliente", days_ahead().alias("days"))
    )
    counts = bookings.groupBy(*market_keys).agg(
        F.count("*").alias("bookings"),
        *(
            F.count_if(F.col("estado") == status).alias(name)
            for name, status in _COUNTED_STATUSES.items()
        ),
        F.count_distinct("id_cliente").alias("customers"),
    )
    medians = (
        histogram(bookings, market_keys, "days")
        .groupBy(*market_keys)
        .agg(median("days").alias("median_days_ahead"))
    )
    return lookup_join(counts, medians, market_keys, match_nulls=True)


def booking_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cumulative share of bookings by days before departure for each cabin class.

    Class labels are normalized so that spelling variants share one curve. Cancelled bookings and
    bookings made after the departure date are excluded.
    """
    sources = Sources(spark, source_dir)
    active_bookings = sources.bookings.filter(~booking_is_cancelled())
    departures = sources.flights.select("id_vuelo", "fecha_salida")
    lead_times = lookup_join(
        active_bookings, departures, "id_vuelo", "inner"
    ).withColumns({"clase": plain_label("clase"), "days_ahead": days_ahead()})
    cumulative_bookings = F.expr("group_size - last_position + frequency")
    return histogram(
        lead_times.filter("days_ahead >= 0"), ["clase"], "days_ahead"
    ).select(
        "clase",
        "days_ahead",
        F.col("frequency").alias("bookings"),
        percent(cumulative_bookings, "group_size").alias("in_hand_pct"),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first booking month.

    Both windows have at most one row per calendar month in each partition.
    """
    month = F.trunc("fecha_reserva", "month").alias("month")
    active_months = (
        Sources(spark, source_dir)
        .bookings.select("id_cliente", month)
        .dropna()
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("id_cliente"))
    months_later = (month_number("month") - month_number("cohort")).alias(
        "months_later"
    )
    cohorts = active_months.withColumn("cohort", first_month).groupBy(
        "cohort", months_later
    )
    # All members are active in the first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    cohort_counts = cohorts.agg(F.count("*").alias("active")).withColumn(
        "cohort_size", cohort_size
    )
    return cohort_counts.withColumn("retention_pct", percent("active", "cohort_size"))


def approx_route_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customer counts per route, per origin and for the whole network.

    Bookings are aggregated only at route level. Higher rollup levels merge the fixed-size sketches.
    """
    sources = Sources(spark, source_dir)
    flights = sources.flights.select("id_vuelo", *ROUTE).dropna()
    bookings = lookup_join(
        sources.bookings.dropna(subset="id_cliente"), flights, "id_vuelo", "inner"
    )
    # Hash the IDs first because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id_cliente"), SKETCH_BITS).alias("sketch")
    route_sketches = bookings.groupBy(*ROUTE).agg(
        F.count("*").alias("bookings"), sketch
    )
    # Spark's rollup omits the grand total on empty input. A zero row forces it without changing it.
    zero_row = literal_table(spark, {"bookings": "bigint"}, [(0,)])
    merged_sketch = F.hll_union_agg("sketch", True)
    # Union the sketch with itself to make the estimate independent of insertion order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    rollup = union_all([route_sketches, zero_row]).rollup(*ROUTE)
    totals = rollup.agg(
        F.sum("bookings").alias("bookings"),
        estimate.alias("customers"),
        F.grouping("origen").alias("is_network"),
    )
    return totals.filter("bookings > 0 OR is_network = 1").drop("is_network")
