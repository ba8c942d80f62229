"""Delay reports by reason and departure airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import flight_is_cancelled
from flightmart.functions.ratios import percent
from flightmart.functions.text import normalize_label
from flightmart.operators.blocks import BlockWindow
from flightmart.operators.frames import literal_table
from flightmart.operators.joins import lookup_join
from flightmart.operators.ranking import histogram, percentile
from flightmart.plans.flight_fact import aggregate_delays_by_flight
from flightmart.sources.operational import Sources

# Punctuality bands with inclusive bounds in minutes of delay. Null means unbounded.
BAND_COLUMNS = {"band": "string", "first_minute": "bigint", "last_minute": "bigint"}
DEFAULT_BANDS = [
    ("on_time", None, 14),
    ("short", 15, 59),
    ("long", 60, 179),
    ("severe", 180, None),
]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def delay_reason_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank delay reasons by total minutes, with exact percentiles and a cumulative share.

    Reasons include free text, so cardinality grows with the data and they are ranked in blocks.
    """
    reason = F.coalesce(normalize_label("motivo"), F.lit("")).alias("motivo")
    delays = Sources(spark, source_dir).delays.filter("minutos_retraso > 0")
    reason_stats = (
        histogram(
            delays.select(reason, "minutos_retraso"), ["motivo"], "minutos_retraso"
        )
        .groupBy("motivo")
        .agg(
            F.sum("frequency").alias("delays"),
            F.expr("sum(frequency * minutos_retraso) AS total_minutes"),
            percentile("minutos_retraso", 50).alias("p50"),
            percentile("minutos_retraso", 90).alias("p90"),
        )
    )
    rank_window = BlockWindow([], ["negated_minutes", "motivo"])
    blocks = rank_window.cut(
        reason_stats.withColumn("negated_minutes", -F.col("total_minutes"))
    )
    ranked = rank_window.with_running_sums(
        blocks, place=F.lit(1), minutes=F.col("total_minutes")
    )
    grand_total_minutes = blocks.agg(F.sum("total_minutes")).scalar()
    cumulative_pct = percent("minutes", grand_total_minutes).alias("cumulative_pct")
    return ranked.select(*reason_stats.columns, "place", cumulative_pct)


def airport_delay_bands(
    spark: SparkSession, source_dir: str, bands: DataFrame | None = None
) -> DataFrame:
    """Bucket each airport's departures into punctuality bands by total delay per flight.

    ``bands`` is a small lookup table with the :data:`BAND_COLUMNS`. Cancelled flights are excluded.
    """
    if bands is None:
        bands = literal_table(spark, BAND_COLUMNS, DEFAULT_BANDS)
    sources = Sources(spark, source_dir)
    departures = sources.flights.dropna(subset="origen").filter(~flight_is_cancelled())
    joined = departures.join(
        aggregate_delays_by_flight(sources.delays), "id_vuelo", "left"
    )
    delay_counts = joined.groupBy(
        "origen", F.expr("coalesce(summed_minutes, 0) AS minutes")
    ).count()
    band_array = bands.agg(F.collect_list(F.struct(*BAND_COLUMNS))).scalar()
    exploded = delay_counts.withColumn("bands", band_array).select(
        "*", F.posexplode("bands")
    )
    in_band = "minutes BETWEEN nvl(col.first_minute, minutes) AND nvl(col.last_minute, minutes)"
    band_counts = exploded.groupBy("origen", "pos", "col.band").agg(
        F.expr(f"sum(IF({in_band}, count, 0)) AS flights"),
        F.sum("count").alias("departures"),
    )
    share_pct = percent("flights", "departures").alias("share_pct")
    return band_counts.select("origen", "band", "flights", share_pct)


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the delays at each departure airport."""
    sources = Sources(spark, source_dir)
    origins = sources.flights.select("id_vuelo", "origen").dropna()
    delays = lookup_join(
        sources.delays.dropna(subset="minutos_retraso"), origins, "id_vuelo", "inner"
    )
    quantiles = F.percentile_approx(
        "minutos_retraso", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    airport_stats = delays.groupBy("origen").agg(
        F.count("*").alias("delays"), quantiles.alias("q")
    )
    return airport_stats.selectExpr(
        "origen", "delays", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
