"""Job registry. Each job takes a SparkSession and a source directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightmart.models.forecasts import (
    booking_cancellation_model,
    delay_risk_model,
    occupancy_forecast,
)
from flightmart.models.recommendations import destination_recommendations
from flightmart.models.segments import customer_segments
from flightmart.network.arrivals import earliest_arrivals
from flightmart.network.connections import flight_connections
from flightmart.network.journeys import customer_journeys, journey_demand
from flightmart.network.routes import (
    airport_rank,
    airport_reach,
    route_network_components,
)
from flightmart.plans.booking_fact import fact_booking
from flightmart.plans.customer_share import frequent_customer_share
from flightmart.plans.customer_summary import (
    customer_summary,
    customer_summary_from_bookings,
    summary_csv_ingest,
)
from flightmart.plans.database import database_publish
from flightmart.plans.date_dimension import dim_date_extend
from flightmart.plans.dimensions import (
    dim_class,
    dim_customer,
    dim_flight,
    dim_route,
    dim_status,
    load_dimensions,
)
from flightmart.plans.export import dump_export
from flightmart.plans.flight_fact import (
    fact_flight,
    fact_flight_summed_delays,
    fact_insert_defaults,
)
from flightmart.plans.loyalty import (
    booking_tier_as_of,
    customer_tier_history,
    customer_tier_upsert,
)
from flightmart.plans.occupancy import route_occupancy, route_occupancy_folded
from flightmart.plans.publishing import warehouse_publish, warehouse_sql_access
from flightmart.plans.refresh import refresh_warehouse, refresh_warehouse_restart
from flightmart.plans.reloads import (
    dim_customer_reload,
    dim_labels_reload,
    dim_route_reload,
    fact_flight_reload,
    fact_late_dimension_recovery,
    fact_only_run,
    route_occupancy_reload,
)
from flightmart.plans.restore import (
    dump_load_customers,
    dump_restore,
    refresh_from_dump,
)
from flightmart.quality.audits import (
    customer_summary_merge_audit,
    dimension_drift,
    fact_load_audit,
    fact_rejects,
)
from flightmart.quality.cleaning import clean_sources
from flightmart.quality.duplicates import duplicate_customers, duplicate_delays
from flightmart.quality.identity import customer_identity_resolution
from flightmart.quality.profile import source_profile
from flightmart.quality.source_checks import (
    check_foreign_keys,
    check_primary_key,
    check_unique_bookings,
    check_warehouse_fit,
)
from flightmart.quality.spellings import label_spellings
from flightmart.reports.bookings import (
    approx_route_customers,
    booking_curve,
    booking_market_report,
    customer_cohort_retention,
)
from flightmart.reports.concentration import approx_heavy_hitters
from flightmart.reports.crew import crew_workload
from flightmart.reports.customers import (
    customer_disruption,
    frequent_definitions_compared,
)
from flightmart.reports.delays import (
    airport_delay_bands,
    approx_delay_quantiles,
    delay_reason_pareto,
)
from flightmart.reports.flights import (
    calendar_rollup,
    class_status_cube,
    monthly_route_kpis,
    top_delayed_routes,
    weekend_route_comparison,
)
from flightmart.reports.trends import route_occupancy_trend
from flightmart.streaming.customers import stream_customer_summary, stream_dim_customer
from flightmart.streaming.delays import stream_daily_delays
from flightmart.streaming.flight_fact import stream_fact_flight
from flightmart.streaming.notices import stream_cancellation_notices
from flightmart.streaming.occupancy import stream_route_occupancy

Job = Callable[..., DataFrame]

_JOBS = (
    refresh_warehouse,
    refresh_warehouse_restart,
    load_dimensions,
    dim_route,
    dim_class,
    dim_status,
    dim_customer,
    dim_flight,
    dim_date_extend,
    fact_flight,
    fact_flight_summed_delays,
    fact_insert_defaults,
    route_occupancy,
    route_occupancy_folded,
    frequent_customer_share,
    customer_summary,
    summary_csv_ingest,
    customer_summary_from_bookings,
    dim_route_reload,
    dim_labels_reload,
    dim_customer_reload,
    fact_flight_reload,
    fact_late_dimension_recovery,
    fact_only_run,
    route_occupancy_reload,
    fact_booking,
    database_publish,
    customer_tier_upsert,
    customer_tier_history,
    booking_tier_as_of,
    dump_restore,
    dump_load_customers,
    refresh_from_dump,
    dump_export,
    warehouse_publish,
    warehouse_sql_access,
    fact_rejects,
    fact_load_audit,
    customer_summary_merge_audit,
    dimension_drift,
    duplicate_customers,
    duplicate_delays,
    customer_identity_resolution,
    source_profile,
    check_primary_key,
    check_unique_bookings,
    check_foreign_keys,
    check_warehouse_fit,
    label_spellings,
    clean_sources,
    booking_market_report,
    booking_curve,
    customer_cohort_retention,
    approx_route_customers,
    approx_heavy_hitters,
    crew_workload,
    frequent_definitions_compared,
    customer_disruption,
    delay_reason_pareto,
    airport_delay_bands,
    approx_delay_quantiles,
    monthly_route_kpis,
    calendar_rollup,
    class_status_cube,
    weekend_route_comparison,
    top_delayed_routes,
    route_occupancy_trend,
    earliest_arrivals,
    flight_connections,
    customer_journeys,
    journey_demand,
    airport_reach,
    airport_rank,
    route_network_components,
    delay_risk_model,
    occupancy_forecast,
    booking_cancellation_model,
    destination_recommendations,
    customer_segments,
    stream_dim_customer,
    stream_customer_summary,
    stream_daily_delays,
    stream_fact_flight,
    stream_cancellation_notices,
    stream_route_occupancy,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
