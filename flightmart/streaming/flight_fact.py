"""Streaming updates to the flight fact table and its dimensions from the flight change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.constraints import filter_valid_rows, rejected
from flightmart.operators.dedupe import keep_last
from flightmart.operators.merge import newer_rows
from flightmart.plans.dimensions import add_fact_dimension_members
from flightmart.plans.flight_fact import (
    validate_flights,
    aggregate_delays_by_flight,
    load_star,
)
from flightmart.plans.star_views import read_stored_facts
from flightmart.runtime import checkpoint, run_concurrently
from flightmart.schemas.operational import CHANGE_ORDER, FLIGHT_CHANGES, FLIGHTS
from flightmart.schemas.star import FACT_FLIGHT
from flightmart.sources.operational import Sources
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming.feeds import REPLAY_BATCHES, replay, start_stream
from flightmart.tablespec import REASONS_COLUMN, TableSpec

# Tracks the change record that produced each fact row. Rows from the initial load have no entry.
FACT_VERSIONS = TableSpec(
    "fact_vuelo_versiones",
    FLIGHT_CHANGES.types_of("id_vuelo", *CHANGE_ORDER),
    FLIGHTS.key,
    layout=FLIGHTS.key,
)
FLIGHT_DELAYS = TableSpec(
    "retrasos_por_vuelo",
    {"id_vuelo": "string", "delays": "bigint", "last_minutes": "int"},
    FLIGHTS.key,
    layout=FLIGHTS.key,
)
CHANGE_REJECTS = FLIGHT_CHANGES.rejects(FLIGHT_CHANGES.columns, FLIGHT_CHANGES.key)


def apply_flight_changes(
    changes: DataFrame, delays: Table, warehouse: Warehouse
) -> None:
    """Upsert the latest valid version of each flight, unless a newer one is already stored.

    Deletions are ignored, since the fact table retains every flight ever loaded.
    """
    flights = changes.filter("NOT borrado")
    _, flight_delays = run_concurrently(
        warehouse.spark,
        lambda: add_fact_dimension_members(flights, warehouse),
        lambda: checkpoint(delays.read_for(flights)),
    )
    validated = validate_flights(flights, flight_delays, warehouse)
    columns = {**FLIGHT_CHANGES.columns, **FACT_FLIGHT.columns}
    validated = checkpoint(validated.select(*columns, REASONS_COLUMN))

    def upsert_facts() -> None:
        versions = warehouse.table(FACT_VERSIONS)
        latest = keep_last(filter_valid_rows(validated), FLIGHTS.key, CHANGE_ORDER)
        existing_versions = versions.read_for(flights)
        upserts = checkpoint(
            newer_rows(existing_versions, latest, FLIGHTS.key, CHANGE_ORDER)
        )
        # Write versions last, so a retry after a failure between writes reapplies the same rows.
        warehouse.table(FACT_FLIGHT).patch(upserts)
        versions.patch(upserts)

    def append_rejects() -> None:
        rejects = warehouse.table(CHANGE_REJECTS)
        rejects.append(rejects.unseen(rejected(validated).distinct(), small_batch=True))

    run_concurrently(warehouse.spark, upsert_facts, append_rejects)


def start_flight_fact(
    changes: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Process a stream of flight changes. An empty fact table is first loaded from ``sources``."""
    if warehouse.table(FACT_FLIGHT).is_empty():
        load_star(sources, warehouse)
    delays = sources.side_table(
        FLIGHT_DELAYS, aggregate_delays_by_flight(sources.delays)
    )

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        apply_flight_changes(batch_df, delays, warehouse)

    return start_stream(changes, process_batch, warehouse, FACT_FLIGHT, every)


def stream_fact_flight(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the flight change log into the fact table and return the denormalized facts."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start = partial(start_flight_fact, sources=sources, warehouse=warehouse)
    replay(
        sources,
        {FLIGHT_CHANGES: F.col("id_cambio")},
        start,
        warehouse,
        FACT_FLIGHT,
        batches,
    )
    return read_stored_facts(warehouse).drop("fecha_cal")
