"""Running totals of the delays logged per day and departure airport."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint
from flightmart.schemas.operational import DELAYS, FLIGHTS
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming.feeds import REPLAY_BATCHES, replay, start_stream
from flightmart.tablespec import TableSpec

DAILY_DELAYS = TableSpec(
    "retrasos_diarios",
    {
        "fecha": "date",
        "origen": "string",
        "delays": "bigint",
        "total_minutes": "bigint",
        "max_minutes": "int",
    },
    key=("fecha", "origen"),
    layout=("fecha", "origen"),
)
FLIGHT_ORIGINS = TableSpec(
    "origenes", FLIGHTS.types_of("id_vuelo", "origen"), FLIGHTS.key, layout=FLIGHTS.key
)


def start_daily_delays(
    delays: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add each batch of delays to the totals it touches. An unknown flight has the null airport.

    Airports are looked up batch by batch. A join in the stream itself would shuffle all flights
    for every batch, and could not split a flight with very many delays.
    """
    totals = warehouse.table(DAILY_DELAYS)
    origins = sources.side_table(FLIGHT_ORIGINS, sources.flights)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        enriched_df = lookup_join(
            batch_df, origins.read_for(batch_df), "id_vuelo"
        ).selectExpr(
            *DAILY_DELAYS.key,
            "1 AS delays",
            "coalesce(minutos_retraso, 0) AS total_minutes",
            "minutos_retraso AS max_minutes",
        )
        subtotals = checkpoint(_aggregate_daily_delays(enriched_df))
        totals.patch(
            _aggregate_daily_delays(union_all([totals.read_for(subtotals), subtotals])),
            batch_id,
        )

    return start_stream(
        delays.dropna(subset="fecha"), process_batch, warehouse, DAILY_DELAYS, every
    )


def stream_daily_delays(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the logged delays into totals per day and departure airport."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start = partial(start_daily_delays, sources=sources, warehouse=warehouse)
    replay(
        sources, {DELAYS: F.unix_date("fecha")}, start, warehouse, DAILY_DELAYS, batches
    )
    return warehouse.read(DAILY_DELAYS)


def _aggregate_daily_delays(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(*DAILY_DELAYS.key).agg(
        F.sum("delays").alias("delays"),
        F.sum("total_minutes").alias("total_minutes"),
        F.max("max_minutes").alias("max_minutes"),
    )
