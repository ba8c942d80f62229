"""Data quality checks to run on the sources before a load. Each returns its violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.constraints import (
    find_primary_key_violations,
    declared_rules,
    integer_range_rule,
    not_null,
    find_rule_violations,
    find_duplicate_keys,
)
from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join
from flightmart.schemas.operational import (
    BOOKINGS,
    CHANGE_LOGS,
    DELAYS,
    DELIVERIES,
    FLIGHTS,
    ROUTE,
)
from flightmart.schemas.star import CUSTOMER_SUMMARY, DIM_ROUTE, FACT_FLIGHT
from flightmart.sources.operational import Sources
from flightmart.tablespec import TableSpec


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null and duplicate customer ids within each batch of customer totals.

    ``versions`` is 1 for harmless exact duplicates and higher for conflicting rows.
    """
    violations = find_primary_key_violations(
        Sources(spark, source_dir).deliveries,
        ["lote", "cliente_id"],
        F.expr(
            "count(DISTINCT struct(nombre, total_vuelos, destinos_frecuentes)) AS versions"
        ),
        F.min("posicion").alias("first_posicion"),
    )
    return violations.select(
        "lote", "cliente_id", "violation", "row_count", "versions", "first_posicion"
    )


def check_unique_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers who are booked more than once on the same flight."""
    duplicates = find_duplicate_keys(
        Sources(spark, source_dir).bookings,
        ["id_cliente", "id_vuelo"],
        F.min("id_reserva").alias("first_reserva"),
        F.max("id_reserva").alias("last_reserva"),
    )
    return duplicates.withColumnRenamed("row_count", "bookings")


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find bookings and delays that reference a missing customer or flight.

    ``arrives_later`` flags late-arriving parent rows that appear only in the change log.
    """
    sources = Sources(spark, source_dir)
    parent_ids = {parent: _get_parent_ids(sources, parent) for parent in CHANGE_LOGS}
    return union_all(
        lookup_join(
            sources.read(child).dropna(subset=column), parent_ids[parent], column
        )
        .filter("in_table IS NOT TRUE")
        .selectExpr(
            f"'{child.name}' AS tabla",
            f"{child.key[0]} AS row_id",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
            "in_table IS NOT NULL AS arrives_later",
        )
        for child in (BOOKINGS, DELAYS)
        for column, parent in child.foreign_keys.items()
    )


def check_warehouse_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source values that are null, too long or out of range for the warehouse schema."""
    sources = Sources(spark, source_dir)
    target_types = FACT_FLIGHT.columns
    rules = {
        FLIGHTS: [
            *declared_rules(DIM_ROUTE, ROUTE),
            *map(not_null, ("fecha_salida", "clase", "estado")),
            integer_range_rule("capacidad", target_types["asientos_totales"]),
            integer_range_rule("ocupacion", target_types["asientos_ocupados"]),
        ],
        DELAYS: [
            integer_range_rule("minutos_retraso", target_types["minutos_retraso"])
        ],
        DELIVERIES: declared_rules(CUSTOMER_SUMMARY, DELIVERIES.columns),
    }
    return union_all(
        find_rule_violations(sources.read(table), table.key[0], table_rules).selectExpr(
            f"'{table.name}' AS tabla", "*"
        )
        for table, table_rules in rules.items()
    )


def _get_parent_ids(sources: Sources, parent: TableSpec) -> DataFrame:
    """Return the distinct ids in a table or its change log, excluding delete records.

    ``in_table`` is true for ids present in the table itself.
    """
    table_ids = sources.read(parent).selectExpr(*parent.key, "true AS in_table")
    upserts = sources.read(CHANGE_LOGS[parent]).filter("NOT borrado")
    all_ids = table_ids.unionByName(
        upserts.selectExpr(*parent.key, "false AS in_table")
    )
    return all_ids.groupBy(*parent.key).agg(F.max("in_table").alias("in_table"))
