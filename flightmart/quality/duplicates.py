"""Detect duplicate customers and delays recorded under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import fold_case_and_accents, plain_label, strip
from flightmart.operators.joins import with_group_figures
from flightmart.sources.operational import Sources


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers with the same name, country and age, and the surviving id of each group.

    Matching ignores case, accents and surrounding whitespace. Customers missing any of these
    attributes are excluded.
    """
    return find_customer_duplicates(Sources(spark, source_dir).customers)


def find_customer_duplicates(customers: DataFrame) -> DataFrame:
    """Return duplicates with ``kept_id`` and ``group_size``. See :func:`duplicate_customers`."""
    match_key = ["nombre", "pais", "edad"]
    normalized_columns = {
        name: fold_case_and_accents(strip(name)) for name in ("nombre", "pais")
    }
    complete = customers.dropna(subset=match_key)
    normalized = complete.filter(strip("nombre") != "").withColumns(normalized_columns)
    aggregates = [
        F.min("id_cliente").alias("kept_id"),
        F.count("*").alias("group_size"),
    ]
    with_stats = with_group_figures(normalized, match_key, "id_cliente", *aggregates)
    return with_stats.filter("group_size > 1").select(
        "id_cliente", "kept_id", "group_size"
    )


def duplicate_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate delays logged under different ids, and the excess minutes they add to totals.

    Delays are duplicates if they match on flight, date, minutes and normalized reason.
    Missing values compare as equal.
    """
    delays = (
        Sources(spark, source_dir)
        .delays.dropna(subset="id_vuelo")
        .fillna({"motivo": ""})
    )
    reason = plain_label("motivo").alias("motivo")
    delay_counts = delays.groupBy("id_vuelo", "fecha", reason, "minutos_retraso").agg(
        F.count("*").alias("row_count"), F.min("id_retraso").alias("kept_id")
    )
    excess_minutes = F.expr("(row_count - 1) * coalesce(minutos_retraso, 0)")
    return delay_counts.filter("row_count > 1").withColumn(
        "excess_minutes", excess_minutes
    )
