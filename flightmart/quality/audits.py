"""Reconcile loads against their sources, reporting rejected, deduplicated and stale data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.operators.blocks import BlockWindow
from flightmart.operators.constraints import any_of, violates_any, declared_rules
from flightmart.operators.frames import union_all
from flightmart.plans.customer_summary import without_empty_text
from flightmart.plans.dimensions import filter_valid_members
from flightmart.plans.flight_fact import DelayPolicy, build_unresolvable_key_checks
from flightmart.plans.rejects import update_rejects
from flightmart.plans.star_views import validate_first_load
from flightmart.schemas.operational import (
    CUSTOMER_TOTALS,
    CUSTOMERS,
    DELIVERIES,
    FLIGHTS,
)
from flightmart.schemas.star import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_SUMMARY,
    DIM_CUSTOMER,
    DIM_FLIGHT,
    FLIGHT_ATTRIBUTES,
)
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import REASONS_COLUMN


def fact_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the flights rejected by an initial fact load, with all their rejection reasons."""
    rejects_table = Warehouse(spark, warehouse_dir).table(DelayPolicy.LAST.rejects)
    update_rejects(validate_first_load(Sources(spark, source_dir)), rejects_table)
    return rejects_table.read().select("id_vuelo", REASONS_COLUMN)


def fact_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile flight counts and delay minutes between the sources and an initial fact load."""
    sources = Sources(spark, source_dir)
    is_loaded = F.col(REASONS_COLUMN) == ""
    is_key_missing = any_of(build_unresolvable_key_checks().values())
    joined_row_count = F.greatest("delays", F.lit(1))
    flight_metrics = validate_first_load(sources).select(
        F.lit(1).alias("flights_read"),
        is_key_missing.cast("int").alias("flights_missing_key"),
        (~is_loaded & ~is_key_missing).cast("int").alias("flights_out_of_range"),
        is_loaded.cast("int").alias("flights_loaded"),
        joined_row_count.alias("joined_rows"),
        F.when(is_key_missing, joined_row_count).alias("joined_rows_dropped"),
        F.lit(0).alias("minutes_logged"),
        F.when(is_loaded, F.col("minutos_retraso")).alias("minutes_loaded"),
    )
    delay_metrics = sources.delays.selectExpr("minutos_retraso AS minutes_logged")
    metrics = union_all([flight_metrics, delay_metrics])
    return metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )


def customer_summary_merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows by merge outcome for each batch of customer totals, without replaying the upserts.

    A customer's stored row is inferred from the last earlier batch that applied a row for them.
    """
    deliveries = without_empty_text(Sources(spark, source_dir).deliveries)
    is_rejected = violates_any(declared_rules(CUSTOMER_SUMMARY, DELIVERIES.columns))
    # Group each batch's rejected rows together under a null customer ID.
    customer_id = F.when(~is_rejected, F.col("cliente_id")).alias("customer")
    applied_rows = deliveries.groupBy("lote", customer_id).agg(
        F.count("*").alias("delivered"),
        F.max_by(F.struct(*CUSTOMER_TOTALS), "posicion").alias("applied"),
    )
    previous_totals = F.lag("applied").over(
        Window.partitionBy("customer").orderBy("lote")
    )
    merge_outcome = (
        F.when(F.isnull("customer"), "rejected")
        .when(previous_totals.isNull(), "inserted")
        .when(previous_totals == F.col("applied"), "unchanged")
        .otherwise("updated")
    )
    batch_counts = (
        applied_rows.withColumn("effect", merge_outcome)
        .groupBy("lote")
        .agg(
            F.expr("sum(delivered) AS received"),
            F.expr("sum(IF(effect = 'rejected', delivered, 0)) AS rejected"),
            F.expr("sum(IF(effect = 'rejected', 0, delivered - 1)) AS superseded"),
            F.expr("count_if(effect = 'inserted') AS inserted"),
            F.expr("count_if(effect = 'updated') AS updated"),
            F.expr("count_if(effect = 'unchanged') AS unchanged"),
        )
    )
    batch_window = BlockWindow([], ["lote"])
    running_totals = batch_window.with_running_sums(
        batch_window.cut(batch_counts), stored_rows=F.col("inserted")
    )
    return running_totals.select(*batch_counts.columns, "stored_rows")


def detect_drift(
    members: DataFrame, latest_changes: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """List member attributes that differ from the latest change record; ``*`` marks a deletion."""
    source_state = latest_changes.select(
        key, "borrado", F.struct(*attributes).alias("now")
    )
    stack_args = ", ".join(f"'{name}', {name}, now.{name}" for name in attributes)
    unpivoted = members.join(source_state, key).selectExpr(
        f"{key} AS row_id",
        "borrado",
        f"stack({len(attributes) + 1}, '*', NULL, NULL, {stack_args})"
        " AS (column_name, stored_value, source_value)",
    )
    drift_condition = (
        "IF(borrado, column_name = '*', stored_value IS DISTINCT FROM source_value)"
    )
    return unpivoted.filter(drift_condition).drop("borrado")


def dimension_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report drift between the insert-only customer and flight dimensions and the change logs.

    Without ``warehouse_dir``, uses the members that an initial load of the sources would store.
    """
    sources = Sources(spark, source_dir)
    drift_reports = []
    for dimension, table, attributes in (
        (DIM_CUSTOMER, CUSTOMERS, CUSTOMER_ATTRIBUTES),
        (DIM_FLIGHT, FLIGHTS, FLIGHT_ATTRIBUTES),
    ):
        if warehouse_dir is None:
            members = filter_valid_members(sources.read(table), dimension)
        else:
            warehouse = Warehouse(spark, warehouse_dir)
            warehouse.require(dimension)
            members = warehouse.read(dimension)
        drift = detect_drift(
            members, sources.latest_changes(table), table.key[0], attributes
        )
        drift_reports.append(drift.selectExpr(f"'{dimension.name}' AS tabla", "*"))
    return union_all(drift_reports)
