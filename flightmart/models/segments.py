"""Customer segmentation by booking frequency, lead time and cancellation rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.airline import booking_is_cancelled, days_ahead
from flightmart.models.fitting import fit
from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint_with_metrics
from flightmart.sources.operational import Sources

# Longer or negative lead times are data errors, clipped to avoid distorting a customer's mean.
MAX_DAYS_AHEAD = 365


def build_booking_features(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Aggregate bookings per customer, excluding those with no booking or departure date."""
    departures = flights.select("id_vuelo", "fecha_salida").dropna()
    valid_bookings = bookings.dropna(subset=["id_cliente", "fecha_reserva"])
    lead_time = F.least(F.greatest(days_ahead(), F.lit(0)), F.lit(MAX_DAYS_AHEAD))
    return (
        lookup_join(valid_bookings, departures, "id_vuelo", "inner")
        .groupBy("id_cliente")
        .agg(
            F.count("*").alias("bookings"),
            F.avg(lead_time).alias("mean_days_ahead"),
            F.avg(booking_is_cancelled().cast("int")).alias("cancelled_share"),
        )
    )


def customer_segments(
    spark: SparkSession, source_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on standardized booking features.

    Booking counts are log-scaled so that an outlier such as an agency does not get its own segment.
    """
    sources = Sources(spark, source_dir)
    feature_struct = F.struct("bookings", "mean_days_ahead", "cancelled_share")
    features_df, metrics = checkpoint_with_metrics(
        build_booking_features(sources.bookings, sources.flights),
        varied=F.min(feature_struct) < F.max(feature_struct),
    )
    if not metrics["varied"]:
        return features_df.withColumn("segment", F.lit(0))
    feature_cols = ["volume", "mean_days_ahead", "cancelled_share"]
    with_volume = features_df.withColumn("volume", F.log("bookings"))
    assembled_df = VectorAssembler(inputCols=feature_cols, outputCol="raw").transform(
        with_volume
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
    )
    return (
        fit(kmeans, scaled_df)
        .transform(scaled_df)
        .select(*features_df.columns, "segment")
    )
