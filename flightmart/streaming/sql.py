"""Batch DuckDB reference queries for each streaming job's final output, named after the job."""

from flightmart.sql_fragments import (
    IS_ANNULLED,
    IS_CANCELLED,
    UPDATED_FLIGHTS,
    LATEST_TOTALS,
    OCCUPANCY_METRICS,
    DENORMALIZED_FACT_COLUMNS,
    valid_facts_sql,
)

_FLIGHT_VERSIONS = (
    "(FROM vuelos UNION ALL BY NAME FROM vuelos_cambios WHERE NOT borrado)"
)

STREAM_FACT_FLIGHT = f"""
    SELECT {DENORMALIZED_FACT_COLUMNS} FROM {valid_facts_sql(_FLIGHT_VERSIONS)}
    QUALIFY row_number() OVER (
        PARTITION BY id_vuelo ORDER BY registrado DESC NULLS LAST, id_cambio DESC
    ) = 1
"""

STREAM_ROUTE_OCCUPANCY = f"""
    SELECT origen, destino, {OCCUPANCY_METRICS} FROM {UPDATED_FLIGHTS}
    WHERE origen IS NOT NULL AND destino IS NOT NULL GROUP BY origen, destino
"""

STREAM_CUSTOMER_SUMMARY = f"SELECT * FROM {LATEST_TOTALS}"

STREAM_DAILY_DELAYS = """
    SELECT fecha, origen, count(*) AS delays,
           coalesce(sum(minutos_retraso), 0)::BIGINT AS total_minutes,
           max(minutos_retraso) AS max_minutes
    FROM retrasos LEFT JOIN vuelos USING (id_vuelo) WHERE fecha IS NOT NULL GROUP BY fecha, origen
"""

STREAM_CANCELLATION_NOTICES = f"""
    SELECT id_reserva, id_cliente, id_vuelo, cancelled_at
    FROM reservas JOIN (
        SELECT id_vuelo, min(registrado) AS cancelled_at FROM vuelos_cambios
        WHERE NOT borrado AND {IS_CANCELLED} GROUP BY id_vuelo
    ) USING (id_vuelo)
    WHERE NOT ({IS_ANNULLED})
"""
