"""DuckDB reference queries for the exact reports, each named after its job."""

from flightmart.sql_fragments import (
    FACTS,
    IS_ANNULLED,
    IS_CANCELLED,
    ACTIVE_BOOKINGS,
    SUMMED_DELAYS,
    category,
    label,
    plain_label,
)

MONTHLY_ROUTE_KPIS = f"""
    SELECT year(fecha_salida)::INT AS anio, month(fecha_salida)::INT AS mes_num, origen, destino,
           count(*) AS flights, sum(cancelado_flag)::BIGINT AS cancelled,
           count(*) FILTER (minutos_retraso > 0) AS delayed,
           sum(minutos_retraso)::BIGINT AS delay_minutes, sum(asientos_totales)::BIGINT AS seats,
           sum(asientos_ocupados)::BIGINT AS seats_filled,
           100 * seats_filled / nullif(seats, 0) AS occupancy_pct
    FROM {FACTS} GROUP BY 1, 2, 3, 4
"""

CALENDAR_ROLLUP = f"""
    WITH periods AS (
        SELECT d::DATE AS fecha_salida,
               unnest([strftime(d, '%Y-%m'), year(d) || '-Q' || quarter(d), year(d)::TEXT, 'total'])
                   AS period_name
        FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) calendar(d)
    )
    SELECT period_name, count(id_vuelo) AS flights,
           count(DISTINCT (origen, destino)) FILTER (id_vuelo IS NOT NULL) AS routes,
           coalesce(sum(asientos_totales), 0)::BIGINT AS seats,
           coalesce(sum(asientos_ocupados), 0)::BIGINT AS seats_filled,
           coalesce(sum(minutos_retraso), 0)::BIGINT AS delay_minutes,
           100 * seats_filled / nullif(seats, 0) AS occupancy_pct
    FROM periods LEFT JOIN {FACTS} USING (fecha_salida) GROUP BY period_name
"""

CLASS_STATUS_CUBE = f"""
    SELECT origen, clase, estado, count(*) AS flights,
           coalesce(sum(asientos_totales), 0)::BIGINT AS seats,
           coalesce(sum(asientos_ocupados), 0)::BIGINT AS seats_filled,
           coalesce(sum(minutos_retraso), 0)::BIGINT AS delay_minutes
    FROM {FACTS} GROUP BY CUBE (origen, clase, estado)
"""

WEEKEND_ROUTE_COMPARISON = f"""
    WITH parts AS (
        SELECT origen, destino, isodow(fecha_salida) >= 6 AS weekend, count(*) AS flights,
               100 * sum(asientos_ocupados) / nullif(sum(asientos_totales), 0) AS pct,
               avg(minutos_retraso) AS delay
        FROM {FACTS} GROUP BY 1, 2, 3
    )
    SELECT origen, destino,
           coalesce(d.flights, 0) AS weekday_flights, coalesce(e.flights, 0) AS weekend_flights,
           d.pct AS weekday_pct, e.pct AS weekend_pct,
           d.delay AS weekday_delay, e.delay AS weekend_delay
    FROM (FROM parts WHERE NOT weekend) d
    FULL JOIN (FROM parts WHERE weekend) e USING (origen, destino)
"""

TOP_DELAYED_ROUTES = f"""
    WITH routes AS (
        SELECT year(fecha_salida)::INT AS anio, quarter(fecha_salida)::INT AS trimestre,
               origen, destino, count(*) AS flights, sum(minutos_retraso)::BIGINT AS delay_minutes,
               first(id_vuelo ORDER BY minutos_retraso DESC, id_vuelo) AS worst_flight
        FROM {FACTS} GROUP BY 1, 2, 3, 4 HAVING delay_minutes > 0
    )
    SELECT anio, trimestre, (row_number() OVER worst_first)::INT AS place,
           origen, destino, flights, delay_minutes, worst_flight
    FROM routes
    WINDOW worst_first AS (
        PARTITION BY anio, trimestre ORDER BY delay_minutes DESC, origen, destino
    )
    QUALIFY place <= 10
"""

ROUTE_OCCUPANCY_TREND = """
    SELECT DISTINCT origen, destino, fecha_salida,
           count(*) OVER (PARTITION BY origen, destino, fecha_salida) AS flights,
           count(*) OVER recent AS flights_28d,
           100 * sum(ocupacion) OVER recent / nullif(sum(capacidad) OVER recent, 0) AS pct_28d,
           100 * sum(ocupacion) OVER past / nullif(sum(capacidad) OVER past, 0) AS pct_year_before
    FROM vuelos WHERE origen IS NOT NULL AND destino IS NOT NULL AND fecha_salida IS NOT NULL
    WINDOW recent AS (PARTITION BY origen, destino ORDER BY fecha_salida
                      RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW),
           past AS (PARTITION BY origen, destino ORDER BY fecha_salida
                    RANGE BETWEEN INTERVAL 391 DAY PRECEDING AND INTERVAL 364 DAY PRECEDING)
"""

DELAY_REASON_PARETO = f"""
    WITH reasons AS (
        SELECT coalesce({label("motivo")}, '') AS motivo, count(*) AS delays,
               sum(minutos_retraso)::BIGINT AS total_minutes,
               list(minutos_retraso ORDER BY minutos_retraso) AS minutes
        FROM retrasos WHERE minutos_retraso > 0 GROUP BY 1
    )
    SELECT motivo, delays, total_minutes,
           minutes[(delays + 1) // 2] AS p50, minutes[(9 * delays + 9) // 10] AS p90,
           row_number() OVER worst_first AS place,
           100 * sum(total_minutes) OVER worst_first / sum(total_minutes) OVER () AS cumulative_pct
    FROM reasons WINDOW worst_first AS (ORDER BY total_minutes DESC, motivo)
"""

AIRPORT_DELAY_BANDS = f"""
    WITH flights AS (
        SELECT origen, coalesce(minutes, 0) AS delay
        FROM vuelos LEFT JOIN {SUMMED_DELAYS} USING (id_vuelo)
        WHERE origen IS NOT NULL AND NOT ({IS_CANCELLED})
    ), banded AS (
        SELECT origen, unnest(['on_time', 'short', 'long', 'severe']) AS band,
               unnest([delay < 15, delay BETWEEN 15 AND 59, delay BETWEEN 60 AND 179, delay >= 180])
                   AS inside
        FROM flights
    )
    SELECT origen, band, count(*) FILTER (inside) AS flights, 100 * flights / count(*) AS share_pct
    FROM banded GROUP BY origen, band
"""

BOOKING_MARKET_REPORT = f"""
    SELECT {label("pais")} AS pais, date_trunc('month', fecha_reserva)::DATE AS booking_month,
           count(*) AS bookings,
           count(*) FILTER ({label("r.estado")} = 'EMITIDA') AS issued,
           count(*) FILTER ({label("r.estado")} = 'ANULADA') AS cancelled,
           count(*) FILTER ({label("r.estado")} = 'CAMBIADA') AS changed,
           count(DISTINCT id_cliente) AS customers,
           median(fecha_salida - fecha_reserva) AS median_days_ahead
    FROM reservas r LEFT JOIN clientes USING (id_cliente) LEFT JOIN vuelos USING (id_vuelo)
    WHERE fecha_reserva IS NOT NULL GROUP BY 1, 2
"""

BOOKING_CURVE = f"""
    WITH days AS (
        SELECT {plain_label("clase")} AS clase, (fecha_salida - fecha_reserva)::INT AS days_ahead,
               count(*) AS bookings
        FROM reservas JOIN (SELECT id_vuelo, fecha_salida FROM vuelos) USING (id_vuelo)
        WHERE fecha_reserva <= fecha_salida AND NOT ({IS_ANNULLED}) GROUP BY 1, 2
    )
    SELECT *, 100 * sum(bookings) OVER (PARTITION BY clase ORDER BY days_ahead DESC)
                  / sum(bookings) OVER (PARTITION BY clase) AS in_hand_pct
    FROM days
"""

CUSTOMER_COHORT_RETENTION = """
    WITH bookings AS (
        SELECT id_cliente, fecha_reserva,
               min(date_trunc('month', fecha_reserva)::DATE) OVER (PARTITION BY id_cliente)
                   AS cohort
        FROM reservas WHERE id_cliente IS NOT NULL AND fecha_reserva IS NOT NULL
    ), sizes AS (
        SELECT cohort, count(DISTINCT id_cliente) AS cohort_size FROM bookings GROUP BY cohort
    )
    SELECT cohort, date_diff('month', cohort, fecha_reserva)::INT AS months_later,
           count(DISTINCT id_cliente) AS active, cohort_size,
           100 * active / cohort_size AS retention_pct
    FROM bookings JOIN sizes USING (cohort) GROUP BY cohort, months_later, cohort_size
"""

FREQUENT_DEFINITIONS_COMPARED = f"""
    WITH booked AS (
        SELECT id_cliente, cliente_frecuente, nivel_frecuencia, count(id_vuelo) AS n
        FROM clientes LEFT JOIN {ACTIVE_BOOKINGS} USING (id_cliente) GROUP BY ALL
    )
    SELECT cliente_frecuente, {label("nivel_frecuencia")} AS nivel_frecuencia,
           {category("n")} AS categoria, count(*) AS customers, sum(n)::BIGINT AS flights
    FROM booked GROUP BY 1, 2, 3
"""

CUSTOMER_DISRUPTION = f"""
    WITH legs AS (
        SELECT id_cliente, {IS_CANCELLED} AS cancelled,
               IF(cancelled, 0, coalesce(minutes, 0)) AS delay
        FROM {ACTIVE_BOOKINGS}
        JOIN vuelos USING (id_vuelo) LEFT JOIN {SUMMED_DELAYS} USING (id_vuelo)
    )
    SELECT id_cliente, count(*) AS flights, count(*) FILTER (cancelled) AS cancelled_flights,
           count(*) FILTER (delay > 0) AS delayed_flights, sum(delay)::BIGINT AS delay_minutes,
           max(delay) AS worst_delay
    FROM legs GROUP BY id_cliente
"""

CREW_WORKLOAD = f"""
    SELECT id_tripulacion, rol, hours / nullif(vuelos_asignados, 0) AS hours_per_flight,
           avg(hours) OVER (PARTITION BY rol) AS role_mean_hours,
           IF(hours IS NULL, NULL, rank() OVER (PARTITION BY rol ORDER BY hours DESC NULLS LAST))
               AS role_rank
    FROM (SELECT * REPLACE ({label("rol")} AS rol), horas_trabajadas_mes AS hours FROM tripulacion)
"""

APPROX_HEAVY_HITTERS = """
    WITH cells AS (
        SELECT 'reservas.id_cliente' AS source_column, id_cliente AS heavy_value FROM reservas
        UNION ALL SELECT 'retrasos.id_vuelo', id_vuelo FROM retrasos
        UNION ALL SELECT 'vuelos.origen', origen FROM vuelos
    )
    SELECT source_column, heavy_value, count(*) AS estimated_rows,
           (sum(count(*)) OVER (PARTITION BY source_column))::BIGINT AS total_rows
    FROM cells WHERE heavy_value IS NOT NULL GROUP BY source_column, heavy_value
    QUALIFY 100 * estimated_rows >= total_rows
"""
