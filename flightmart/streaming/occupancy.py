"""Live occupancy per route. Each change retracts its flight's previous contribution."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.dedupe import keep_last
from flightmart.operators.frames import union_all
from flightmart.operators.merge import newer_rows
from flightmart.plans.occupancy import with_occupancy
from flightmart.runtime import checkpoint
from flightmart.schemas.operational import CHANGE_ORDER, FLIGHT_CHANGES, FLIGHTS, ROUTE
from flightmart.schemas.star import OCCUPANCY_METRICS
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming.feeds import REPLAY_BATCHES, replay, start_stream
from flightmart.tablespec import TableSpec

# Deleted flights are kept as tombstones so that a late-arriving older change cannot restore them.
FLIGHT_STATES = TableSpec(
    "vuelos_vigentes",
    FLIGHT_CHANGES.types_of(
        "id_vuelo", *CHANGE_ORDER, "borrado", *ROUTE, "capacidad", "ocupacion"
    ),
    FLIGHTS.key,
    layout=FLIGHTS.key,
)

# The known_* columns count non-null inputs, so a sum resets to null once all are retracted.
LIVE_OCCUPANCY = TableSpec(
    "ocupacion_en_vivo",
    {
        **FLIGHTS.types_of(*ROUTE),
        **OCCUPANCY_METRICS,
        "known_capacities": "bigint",
        "known_occupancies": "bigint",
    },
    key=ROUTE,
    layout=ROUTE,
    present_if="vuelos_totales > 0",
)

# SQL expressions for one flight's contribution to its route totals.
_DELTA_EXPRESSIONS = {
    "vuelos_totales": "1",
    "asientos_disponibles": "capacidad",
    "asientos_ocupados": "ocupacion",
    "known_capacities": "capacidad IS NOT NULL",
    "known_occupancies": "ocupacion IS NOT NULL",
}


def apply_occupancy_changes(
    changes: DataFrame, batch_id: str, warehouse: Warehouse
) -> None:
    """Incrementally update the route totals from a micro-batch of flight changes."""
    state_table = warehouse.table(FLIGHT_STATES)
    occupancy_table = warehouse.table(LIVE_OCCUPANCY)
    latest_changes = keep_last(
        FLIGHT_STATES.conform(changes), FLIGHTS.key, CHANGE_ORDER
    )
    updates = checkpoint(
        newer_rows(
            state_table.read_for(changes), latest_changes, FLIGHTS.key, CHANGE_ORDER
        )
    )
    additions = _compute_route_deltas(updates, 1)
    retractions = _compute_route_deltas(updates.select("replaced.*"), -1)
    deltas = union_all([additions, retractions])
    # Write state last. After a failure between writes, the batch id prevents double counting.
    occupancy_table.patch(
        _aggregate_route_deltas(occupancy_table.read_for(deltas), deltas), batch_id
    )
    state_table.patch(updates)


def start_live_occupancy(
    changes: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the occupancy query, bootstrapping state from ``sources.flights`` on the first run."""
    state_table = warehouse.table(FLIGHT_STATES)
    if not state_table.exists():
        flights = sources.flights.withColumn("borrado", F.lit(False))
        warehouse.table(LIVE_OCCUPANCY).overwrite(
            _aggregate_route_deltas(_compute_route_deltas(flights, 1))
        )
        state_table.overwrite(flights)
    process_batch = partial(apply_occupancy_changes, warehouse=warehouse)
    return start_stream(changes, process_batch, warehouse, LIVE_OCCUPANCY, every)


def stream_route_occupancy(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the flight change log into live occupancy metrics for each route."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(start_live_occupancy, sources=sources, warehouse=warehouse)
    replay(
        sources,
        {FLIGHT_CHANGES: F.col("id_cambio")},
        start_query,
        warehouse,
        LIVE_OCCUPANCY,
        batches,
    )
    return warehouse.read(LIVE_OCCUPANCY).select(*ROUTE, *OCCUPANCY_METRICS)


def _compute_route_deltas(flight_states: DataFrame, sign: int) -> DataFrame:
    active_flights = flight_states.filter("NOT borrado").dropna(subset=ROUTE)
    delta_exprs = (
        f"{sign} * bigint({expr}) AS {name}"
        for name, expr in _DELTA_EXPRESSIONS.items()
    )
    return active_flights.selectExpr(*ROUTE, *delta_exprs)


def _aggregate_route_deltas(*dfs: DataFrame) -> DataFrame:
    by_route = union_all(dfs).groupBy(*ROUTE)
    totals = by_route.agg(*(F.sum(name).alias(name) for name in _DELTA_EXPRESSIONS))
    seat_columns = {
        "asientos_disponibles": F.expr(
            "IF(known_capacities > 0, asientos_disponibles, NULL)"
        ),
        "asientos_ocupados": F.expr(
            "IF(known_occupancies > 0, asientos_ocupados, NULL)"
        ),
    }
    return with_occupancy(totals.withColumns(seat_columns))
