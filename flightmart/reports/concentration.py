"""Heavy-hitter report for customers, flights and airports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.frames import union_all
from flightmart.operators.heavy_hitters import heavy_hitters
from flightmart.runtime import run_concurrently
from flightmart.schemas.operational import BOOKINGS, DELAYS, FLIGHTS
from flightmart.sources.operational import Sources
from flightmart.tablespec import TableSpec

HEAVY_HITTER_COLUMNS = (
    (BOOKINGS, "id_cliente"),
    (DELAYS, "id_vuelo"),
    (FLIGHTS, "origen"),
)


def approx_heavy_hitters(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find values in at least ``share`` of a table's rows (agencies, catch-all flights, hubs)."""
    sources = Sources(spark, source_dir)

    def find_heavy_hitters(table: TableSpec, column: str) -> DataFrame:
        return heavy_hitters(sources.read(table), column, share).selectExpr(
            f"'{table.name}.{column}' AS source_column",
            "value AS heavy_value",
            "frequency AS estimated_rows",
            "total AS total_rows",
        )

    actions = (
        partial(find_heavy_hitters, table, column)
        for table, column in HEAVY_HITTER_COLUMNS
    )
    return union_all(run_concurrently(spark, *actions))
