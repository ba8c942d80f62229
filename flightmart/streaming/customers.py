"""Streaming updates to the customer dimension and the customer summary."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.constraints import (
    filter_valid_rows,
    rejected,
    with_rejection_reasons,
)
from flightmart.operators.dedupe import keep_first, keep_last
from flightmart.operators.merge import newer_rows
from flightmart.plans.customer_summary import with_category, without_empty_text
from flightmart.plans.dimensions import load_customers
from flightmart.runtime import run_concurrently
from flightmart.schemas.operational import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_ORDER,
)
from flightmart.schemas.star import CUSTOMER_ATTRIBUTES, CUSTOMER_SUMMARY, DIM_CUSTOMER
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming.feeds import REPLAY_BATCHES, replay, start_stream

# Unlike the batch summary, this stores each row's delivery order, as rows may arrive out of order.
LIVE_SUMMARY = replace(
    CUSTOMER_SUMMARY,
    name="resumen_clientes_en_vivo",
    columns={**CUSTOMER_SUMMARY.columns, **DELIVERIES.types_of(*DELIVERY_ORDER)},
    layout=CUSTOMER_SUMMARY.key,
)
LIVE_SUMMARY_REJECTS = LIVE_SUMMARY.rejects(DELIVERIES.columns, key=DELIVERY_ORDER)


def start_customer_dimension(
    changes: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Insert new customers from their first change record, assigning surrogate keys.

    An empty dimension is first loaded from ``sources``. Existing customers are never updated.
    """
    if warehouse.table(DIM_CUSTOMER).is_empty():
        load_customers(sources.customers, warehouse)

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        first_changes_df = keep_first(
            batch_df.filter("NOT borrado"), CUSTOMERS.key, ["id_cambio"]
        )
        load_customers(first_changes_df, warehouse, small_batch=True)

    return start_stream(changes, process_batch, warehouse, DIM_CUSTOMER, every)


def start_customer_summary(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Categorize and upsert streamed customer totals. An older row never overwrites a newer one."""
    summary = warehouse.table(LIVE_SUMMARY)
    rejects = warehouse.table(LIVE_SUMMARY_REJECTS)

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        latest = keep_last(
            filter_valid_rows(batch_df), LIVE_SUMMARY.key, DELIVERY_ORDER
        )
        upserts = newer_rows(
            summary.read_for(batch_df), latest, LIVE_SUMMARY.key, DELIVERY_ORDER
        )
        run_concurrently(
            warehouse.spark,
            lambda: summary.patch(upserts),
            lambda: rejects.append(
                rejects.unseen(rejected(batch_df), small_batch=True)
            ),
        )

    validated = with_rejection_reasons(
        with_category(without_empty_text(deliveries)), LIVE_SUMMARY
    )
    return start_stream(validated, process_batch, warehouse, LIVE_SUMMARY, every)


def stream_dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the customer change log into the dimension and flag new customers in the result."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start = partial(start_customer_dimension, sources=sources, warehouse=warehouse)
    replay(
        sources,
        {CUSTOMER_CHANGES: F.col("id_cambio")},
        start,
        warehouse,
        DIM_CUSTOMER,
        batches,
    )
    source_customers = sources.customers.selectExpr("id_cliente", "false AS is_new")
    customers = warehouse.read(DIM_CUSTOMER).join(
        source_customers, "id_cliente", "left"
    )
    flagged_df = customers.fillna({"is_new": True})
    return flagged_df.select(
        "id_cliente", "id_cliente_pk", *CUSTOMER_ATTRIBUTES, "is_new"
    )


def stream_customer_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the delivered customer totals into a live summary with customer categories."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start = partial(start_customer_summary, warehouse=warehouse)
    replay(
        sources,
        {DELIVERIES: F.col("posicion")},
        start,
        warehouse,
        LIVE_SUMMARY,
        batches,
    )
    return warehouse.read(LIVE_SUMMARY).drop("posicion")
