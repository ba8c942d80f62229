"""Dashboard reports on the flight fact table.

Each report reads the stored star schema if ``warehouse_dir`` is given. Otherwise it uses the source
flights that an initial load would accept. All reports include cancelled flights.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import is_weekend
from flightmart.functions.ratios import percent
from flightmart.operators.frames import literal_table, union_all
from flightmart.operators.ranking import top_per_group
from flightmart.plans.date_dimension import build_calendar
from flightmart.plans.star_views import read_flight_facts
from flightmart.schemas.operational import ROUTE
from flightmart.schemas.star import DIM_DATE
from flightmart.sources.warehouse import Warehouse

# Additive measures of the fact table, keyed by report column name.
_METRICS = {
    "flights": "count(*)",
    "cancelled": "sum(cancelado_flag)",
    "delayed": "count_if(minutos_retraso > 0)",
    "delay_minutes": "sum(minutos_retraso)",
    "seats": "sum(asientos_totales)",
    "seats_filled": "sum(asientos_ocupados)",
}
_SUBTOTAL_METRICS = ("flights", "seats", "seats_filled", "delay_minutes")


def monthly_route_kpis(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report flights, cancellations, delays and occupancy for each route and month."""
    month_keys = [
        F.year("fecha_cal").alias("anio"),
        F.month("fecha_cal").alias("mes_num"),
    ]
    facts = read_flight_facts(spark, source_dir, warehouse_dir)
    totals = facts.groupBy(*month_keys, *ROUTE).agg(
        *_build_metric_aggregates(*_METRICS)
    )
    return totals.withColumn("occupancy_pct", percent("seats_filled", "seats"))


def calendar_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up flight metrics for every calendar month, quarter and year, with a grand total."""
    month = F.trunc("fecha_cal", "month").alias("month")
    facts = read_flight_facts(spark, source_dir, warehouse_dir)
    monthly_totals = facts.groupBy(month, *ROUTE).agg(
        *_build_metric_aggregates(*_SUBTOTAL_METRICS)
    )
    dim_date = (
        Warehouse(spark, warehouse_dir).read(DIM_DATE)
        if warehouse_dir
        else build_calendar(spark)
    )
    periods = [
        F.date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy-QQQ", "yyyy")
    ]
    totals = (
        union_all([monthly_totals, dim_date.select(month)])
        .withColumn("period_name", F.explode(F.array(*periods, F.lit("total"))))
        .groupBy("period_name")
        .agg(F.count_distinct(*ROUTE).alias("routes"), *_build_subtotal_aggregates())
    )
    occupancy = percent("seats_filled", "seats").alias("occupancy_pct")
    return totals.select(
        "period_name",
        "flights",
        "routes",
        "seats",
        "seats_filled",
        "delay_minutes",
        occupancy,
    )


def class_status_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a cube of flight metrics by origin, class and status. Null marks a subtotal."""
    dimensions = ("origen", "clase", "estado")
    facts = read_flight_facts(spark, source_dir, warehouse_dir)
    # Pre-aggregate because the cube expands each input row into eight grouping sets.
    preaggregated = facts.groupBy(*dimensions).agg(
        *_build_metric_aggregates(*_SUBTOTAL_METRICS)
    )
    # Spark's cube omits the grand total on empty input. A zero row forces it without changing it.
    zero_row = literal_table(spark, {"flights": "bigint"}, [(0,)])
    grouping_id = F.grouping_id().alias("level")
    cube = (
        union_all([preaggregated, zero_row])
        .cube(*dimensions)
        .agg(*_build_subtotal_aggregates(), grouping_id)
    )
    return cube.filter(f"flights > 0 OR level = {2 ** len(dimensions) - 1}").drop(
        "level"
    )


def weekend_route_comparison(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare weekend and weekday flight counts, occupancy and mean delay for each route."""
    weekend = is_weekend("fecha_cal")
    count_aggs = []
    occupancy_aggs = []
    delay_aggs = []
    for day_type, condition in {"weekday": ~weekend, "weekend": weekend}.items():
        seats_filled, seats, delay_minutes = (
            F.when(condition, F.col(name))
            for name in ("asientos_ocupados", "asientos_totales", "minutos_retraso")
        )
        count_aggs.append(F.count_if(condition).alias(f"{day_type}_flights"))
        occupancy_aggs.append(
            percent(F.sum(seats_filled), F.sum(seats)).alias(f"{day_type}_pct")
        )
        delay_aggs.append(F.avg(delay_minutes).alias(f"{day_type}_delay"))
    facts = read_flight_facts(spark, source_dir, warehouse_dir)
    return facts.groupBy(*ROUTE).agg(*count_aggs, *occupancy_aggs, *delay_aggs)


def top_delayed_routes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    places: int = 10,
) -> DataFrame:
    """Return the top routes by total delay per quarter, each with its most delayed flight."""
    quarter_keys = [
        F.year("fecha_cal").alias("anio"),
        F.quarter("fecha_cal").alias("trimestre"),
    ]
    worst_flight = F.expr(
        "min_by(id_vuelo, struct(-int(minutos_retraso), id_vuelo)) AS worst_flight"
    )
    facts = read_flight_facts(spark, source_dir, warehouse_dir)
    route_totals = facts.groupBy(*quarter_keys, *ROUTE).agg(
        *_build_metric_aggregates("flights", "delay_minutes"), worst_flight
    )
    order_by = [F.desc("delay_minutes"), *ROUTE]
    ranked = top_per_group(
        route_totals.filter("delay_minutes > 0"),
        ["anio", "trimestre"],
        order_by,
        places,
    )
    return ranked.select(
        "anio", "trimestre", "place", *ROUTE, "flights", "delay_minutes", "worst_flight"
    )


def _build_metric_aggregates(*names: str) -> list[Column]:
    return [F.expr(f"{_METRICS[name]} AS {name}") for name in names]


def _build_subtotal_aggregates() -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUBTOTAL_METRICS]
