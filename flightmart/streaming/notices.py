"""Emit one notice per booking on a cancelled flight, regardless of event arrival order.

Either side may be arbitrarily late, so state can never be evicted. A stream-stream join would hold
all bookings in executor state, with each flight's in a single task, so state is stored in tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.airline import booking_is_cancelled, flight_is_cancelled
from flightmart.operators.frames import union_all
from flightmart.operators.joins import broadcast_if_small, lookup_join, row_bytes
from flightmart.runtime import checkpoint, checkpoint_with_metrics, run_concurrently
from flightmart.schemas.operational import BOOKINGS, FLIGHT_CHANGES, FLIGHTS
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming.feeds import REPLAY_BATCHES, replay, start_stream
from flightmart.tablespec import TableSpec

ACTIVE_BOOKINGS = TableSpec(
    "reservas_vigentes",
    BOOKINGS.types_of("id_reserva", "id_cliente", "id_vuelo"),
    key=("id_vuelo", "id_reserva"),
    layout=("id_vuelo", "id_reserva"),
)
CANCELLATIONS = TableSpec(
    "cancelaciones",
    {"id_vuelo": "string", "cancelled_at": "timestamp_ntz"},
    FLIGHTS.key,
    layout=FLIGHTS.key,
)
NOTICES = TableSpec(
    "avisos_cancelacion",
    {**ACTIVE_BOOKINGS.columns, **CANCELLATIONS.columns},
    BOOKINGS.key,
)


def issue_notices(events: DataFrame, warehouse: Warehouse) -> None:
    """Upsert notices for a micro-batch of bookings and cancellations, and update the state tables.

    A cancellation is new (``is_news``) if it is the flight's first or predates the stored one. New
    cancellations are joined to all of the flight's bookings, existing ones only to this batch's.
    """
    bookings_table = warehouse.table(ACTIVE_BOOKINGS)
    cancellations_table = warehouse.table(CANCELLATIONS)
    batch_bookings = events.filter("id_reserva IS NOT NULL").select(
        *ACTIVE_BOOKINGS.columns
    )
    batch_cancellations = events.filter("id_reserva IS NULL").select(
        *CANCELLATIONS.columns
    )
    stored_cancellations = cancellations_table.read_for(events).withColumn(
        "known_at", F.col("cancelled_at")
    )
    by_flight = union_all([batch_cancellations, stored_cancellations]).groupBy(
        "id_vuelo"
    )
    cancellations = by_flight.agg(
        F.expr("min(cancelled_at) AS cancelled_at"),
        F.expr("min(cancelled_at) IS DISTINCT FROM min(known_at) AS is_news"),
    )
    _, (cancellations, metrics) = run_concurrently(
        warehouse.spark,
        lambda: bookings_table.append(
            bookings_table.unseen(batch_bookings, small_batch=True)
        ),
        lambda: checkpoint_with_metrics(
            cancellations, size=F.zeroifnull(F.sum(row_bytes(cancellations)))
        ),
    )
    cancellation_lookup = broadcast_if_small(cancellations, metrics["size"])
    affected_bookings = bookings_table.read_for(
        cancellations.filter("is_news"), by=FLIGHTS.key
    )
    notices = [
        lookup_join(
            affected_bookings,
            cancellation_lookup.filter("is_news"),
            "id_vuelo",
            "inner",
        ),
        lookup_join(
            batch_bookings,
            cancellation_lookup.filter("NOT is_news"),
            "id_vuelo",
            "inner",
        ),
    ]
    # Write cancellations last so a retry after a failure between writes still treats them as new.
    warehouse.table(NOTICES).patch(union_all(notices))
    cancellations_table.patch(cancellations.filter("is_news"))


def start_cancellation_notices(
    bookings: DataFrame,
    changes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start the notices query over bookings and flight changes. Cancellations are never retracted."""
    active_bookings = bookings.filter(~booking_is_cancelled()).dropna(subset="id_vuelo")
    cancellations = changes.filter(~F.col("borrado") & flight_is_cancelled())
    events = union_all(
        [
            active_bookings.select(*ACTIVE_BOOKINGS.columns),
            cancellations.selectExpr("id_vuelo", "registrado AS cancelled_at"),
        ]
    )

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        issue_notices(checkpoint(batch_df), warehouse)

    return start_stream(events, process_batch, warehouse, NOTICES, every)


def stream_cancellation_notices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream bookings and flight changes, and issue a notice per booking on a cancelled flight."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    arrival_order = {
        BOOKINGS: F.unix_date("fecha_reserva"),
        FLIGHT_CHANGES: F.col("id_cambio"),
    }
    start_query = partial(start_cancellation_notices, warehouse=warehouse)
    replay(sources, arrival_order, start_query, warehouse, NOTICES, batches)
    return warehouse.read(NOTICES)
