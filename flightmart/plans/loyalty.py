"""Loyalty tier history, which the insert-only customer dimension does not track."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.text import normalize_label
from flightmart.operators.blocks import BlockWindow
from flightmart.operators.dedupe import keep_last
from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint
from flightmart.schemas.operational import CHANGE_ORDER, CUSTOMER_CHANGES, CUSTOMERS
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import TableSpec

LOYALTY_COLUMNS = ("nivel_frecuencia", "cliente_frecuente")

TIER_HISTORY = TableSpec(
    "historial_niveles",
    {
        "id_cliente": "string",
        "period_no": "int",
        "tier": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=("id_cliente", "period_no"),
)


def build_customer_states(sources: Sources) -> DataFrame:
    """Union customer changes with the initial snapshot, whose rows have a null timestamp."""
    snapshot = sources.customers.withColumn("borrado", F.lit(False))
    return union_all([sources.read(CUSTOMER_CHANGES), snapshot])


def build_tier_periods(states: DataFrame) -> DataFrame:
    """Merge consecutive states with the same tier into periods. A deletion ends a period."""
    tiers = states.select(
        "id_cliente",
        *CHANGE_ORDER,
        "borrado",
        normalize_label("nivel_frecuencia").alias("tier"),
    )
    window = BlockWindow(["id_cliente"], ["registrado"])
    deduplicated = window.cut(
        keep_last(tiers, ["id_cliente", "registrado"], ["id_cambio"])
    )
    lagged = window.with_previous(deduplicated, "before", "borrado", "tier")
    has_changed = "before IS DISTINCT FROM struct(borrado, tier)"
    transitions = checkpoint(lagged.filter(has_changed).drop("before"))
    numbered = window.with_running_sums(
        transitions, period_no=F.expr("int(NOT borrado)")
    )
    periods = window.with_next(numbered, "ending", "registrado").filter("NOT borrado")
    return periods.selectExpr(
        "id_cliente",
        "period_no",
        "tier",
        "registrado AS valid_from",
        "ending.registrado AS valid_to",
    )


def with_tier_as_of_booking(bookings: DataFrame, states: DataFrame) -> DataFrame:
    """Look up the customer's loyalty columns as of the start of each booking's date.

    States and bookings are reduced to one row per customer and day before the state is
    forward-filled, so window partitions are bounded by the number of days even for skewed customers.
    """
    join_keys = ["id_cliente", "fecha_reserva"]
    effective_states = states.select(
        "id_cliente",
        F.date_add(F.to_date("registrado"), 1).alias("fecha_reserva"),
        F.struct(*CHANGE_ORDER, "borrado", *LOYALTY_COLUMNS).alias("state"),
    )
    daily_states = union_all([effective_states, bookings.select(*join_keys)])
    daily_states = daily_states.groupBy(*join_keys).agg(F.max("state").alias("state"))
    window = Window.partitionBy("id_cliente").orderBy(
        F.asc_nulls_first("fecha_reserva")
    )
    forward_filled = daily_states.withColumn(
        "state", F.last("state", ignorenulls=True).over(window)
    )
    active_states = forward_filled.filter("NOT state.borrado").selectExpr(
        *join_keys,
        "true AS customer_known",
        *(f"state.{name}" for name in LOYALTY_COLUMNS),
    )
    enriched = lookup_join(bookings, active_states, join_keys).fillna(
        {"customer_known": False}
    )
    return enriched.select("id_reserva", "customer_known", *LOYALTY_COLUMNS)


def customer_tier_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    update: Sequence[str] = LOYALTY_COLUMNS,
) -> DataFrame:
    """Upsert customer changes, updating only loyalty columns and inserting new customers in full."""
    sources = Sources(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(CUSTOMERS)
    table.insert_unseen(sources.customers)
    table.upsert_columns(sources.latest_changes(CUSTOMERS, deletions=False), update)
    return table.read()


def customer_tier_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each customer's tier history as SCD Type 2 periods with an exclusive ``valid_to``.

    Late-arriving changes can split or merge earlier periods, so the history is fully rebuilt.
    """
    table = Warehouse(spark, warehouse_dir).table(TIER_HISTORY)
    table.overwrite(
        build_tier_periods(build_customer_states(Sources(spark, source_dir)))
    )
    return table.read()


def booking_tier_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer's tier for each booking, as of the start of the booking date."""
    sources = Sources(spark, source_dir)
    return with_tier_as_of_booking(sources.bookings, build_customer_states(sources))
