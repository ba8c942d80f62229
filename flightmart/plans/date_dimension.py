"""The date dimension. The flight fact rejects flights whose departure date is not in it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import calendar_attributes
from flightmart.schemas.star import DIM_DATE
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse

# Initial date range for every warehouse, inclusive.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2026, 12, 31)


def build_calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build date dimension rows from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    calendar_date = F.date_add(F.expr(f"DATE '{start}'"), F.col("id").cast("int"))
    return _to_date_dimension(offsets.select(calendar_date.alias("fecha_cal")))


def build_calendar_for_years(df: DataFrame, date_col: str) -> DataFrame:
    """Build a full year of date dimension rows for each year present in ``date_col``."""
    years = df.select(F.year(date_col).alias("year")).distinct()
    dates_sql = (
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS fecha_cal"
    )
    return _to_date_dimension(years.selectExpr(dates_sql))


def load_calendar(
    warehouse: Warehouse, start: date = FIRST_DAY, end: date = LAST_DAY
) -> int:
    """Upsert a date range into the date dimension, leaving other dates unchanged."""
    return warehouse.table(DIM_DATE).replace_by_key(
        build_calendar(warehouse.spark, start, end)
    )


def dim_date_extend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension to every year with a flight, so no departure is out of range."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_calendar(warehouse)
    calendar = build_calendar_for_years(
        Sources(spark, source_dir).flights, "fecha_salida"
    )
    warehouse.table(DIM_DATE).insert_unseen(calendar)
    return warehouse.read(DIM_DATE)


def _to_date_dimension(dates: DataFrame) -> DataFrame:
    return DIM_DATE.conform(dates.withColumns(calendar_attributes("fecha_cal")))
