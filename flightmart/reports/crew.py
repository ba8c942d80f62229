"""Crew workload report by role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import normalize_label
from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join
from flightmart.operators.ranking import histogram
from flightmart.schemas.operational import CREW
from flightmart.sources.operational import Sources


def crew_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank crew members by monthly hours within their role, and include the role's mean hours.

    Role has low cardinality, so ranks are derived from a histogram of hours to avoid sorting all
    members of a role in a single task.
    """
    crew = (
        Sources(spark, source_dir).read(CREW).withColumn("rol", normalize_label("rol"))
    )
    crew = crew.withColumnRenamed("horas_trabajadas_mes", "hours")
    role_means = crew.groupBy("rol").agg(F.avg("hours").alias("role_mean_hours"))
    ranks = histogram(crew, ["rol"], "hours").selectExpr(
        "rol", "hours", "group_size - last_position + 1 AS role_rank"
    )
    null_hours_rows = role_means.select("rol")
    role_stats = lookup_join(
        union_all([ranks, null_hours_rows]), role_means, "rol", match_nulls=True
    )
    return lookup_join(crew, role_stats, ["rol", "hours"], match_nulls=True).selectExpr(
        "id_tripulacion",
        "rol",
        "try_divide(hours, vuelos_asignados) AS hours_per_flight",
        "role_mean_hours",
        "role_rank",
    )
