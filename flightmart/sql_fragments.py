"""Shared fragments for the ``sql`` modules, which define the jobs' expected results in DuckDB SQL.

The queries are simple, independent reference implementations for tests to compare against.
No job runs them. They read the source tables as views and assume an empty warehouse.
"""


def label(expr: str) -> str:
    """Return SQL that trims whitespace from ``expr`` and uppercases it."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"upper(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def fold_case_and_accents(expr: str) -> str:
    """Return SQL that uppercases ``expr`` and strips Spanish accents."""
    return f"translate(upper({expr}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')"


def plain_label(expr: str) -> str:
    """Return SQL that trims and uppercases ``expr`` and strips Spanish and combining accents."""
    combining_marks = r"[\x{300}-\x{36f}]"
    return f"regexp_replace({fold_case_and_accents(label(expr))}, '{combining_marks}', '', 'g')"


def category(flight_count: str) -> str:
    """Return SQL that categorizes a customer by ``flight_count``."""
    return f"CASE WHEN {flight_count} >= 10 THEN 'Frecuente' ELSE 'Ocasional' END"


def latest_changes(table: str, key: str, among: str = "true") -> str:
    """Return a subquery for the latest change log record for each key of ``table``."""
    return f"""(
        SELECT * FROM {table}_cambios WHERE {among}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY registrado DESC, id_cambio DESC) = 1
    )"""


def after_changes(table: str, key: str) -> str:
    """Return a subquery for ``table`` with its change log applied."""
    return f"""(
        SELECT * FROM {table} WHERE {key} NOT IN (SELECT {key} FROM {table}_cambios)
        UNION ALL BY NAME
        SELECT * EXCLUDE (id_cambio, registrado, borrado)
        FROM {latest_changes(table, key)} WHERE NOT borrado
    )"""


def with_last_delay(flights: str) -> str:
    """Return a subquery that adds total seats, occupied seats and latest delay to ``flights``."""
    return f"""(
        SELECT f.*,
               coalesce(capacidad, 0) AS asientos_totales,
               coalesce(ocupacion, 0) AS asientos_ocupados,
               coalesce(d.minutos_retraso, 0) AS minutos_retraso
        FROM {flights} f LEFT JOIN (
            SELECT * FROM retrasos
            QUALIFY row_number() OVER (PARTITION BY id_vuelo ORDER BY id_retraso DESC) = 1
        ) d ON d.id_vuelo = f.id_vuelo
    )"""


def valid_facts_sql(flights: str) -> str:
    """Return a subquery for ``flights`` that pass fact table validation, with normalized labels."""
    return f"""(
        SELECT * REPLACE ({label("clase")} AS clase, {label("estado")} AS estado),
               strftime(fecha_salida, '%Y%m%d')::INT AS fecha_key,
               ({IS_CANCELLED})::INT AS cancelado_flag
        FROM {with_last_delay(flights)}
        WHERE {HAS_KEYS} AND {SEATS_IN_RANGE} AND minutos_retraso {IN_SMALLINT}
    )"""


IN_SMALLINT = "BETWEEN -32768 AND 32767"
IS_VALID_ROUTE = "length(origen) <= 5 AND length(destino) <= 5"
FITS_DIM_FLIGHT = (
    "coalesce(length(origen), 0) <= 5 AND coalesce(length(destino), 0) <= 5"
)
HAS_KEYS = f"""coalesce(
    year(fecha_salida) IN (2025, 2026) AND {IS_VALID_ROUTE} AND clase IS NOT NULL AND estado IS NOT NULL,
    false
)"""
SEATS_IN_RANGE = f"asientos_totales {IN_SMALLINT} AND asientos_ocupados {IN_SMALLINT}"
IS_CANCELLED = f"{label('estado')} IS NOT DISTINCT FROM 'CANCELADO'"
IS_ANNULLED = f"{label('estado')} IS NOT DISTINCT FROM 'ANULADA'"
FITS_SUMMARY = "cliente_id IS NOT NULL AND coalesce(length(nombre), 0) <= 100"

FACTS = valid_facts_sql("vuelos")
UPDATED_FLIGHTS = after_changes("vuelos", "id_vuelo")
UPDATED_CUSTOMERS = after_changes("clientes", "id_cliente")

DENORMALIZED_FACT_COLUMNS = """
    id_vuelo, fecha_key, origen, destino, clase, estado,
    asientos_totales::SMALLINT AS asientos_totales,
    asientos_ocupados::SMALLINT AS asientos_ocupados,
    minutos_retraso::SMALLINT AS minutos_retraso,
    cancelado_flag
"""

OCCUPANCY_METRICS = """
    count(*) AS vuelos_totales,
    sum(capacidad)::BIGINT AS asientos_disponibles,
    sum(ocupacion)::BIGINT AS asientos_ocupados,
    try_cast(
        sign(sum(ocupacion)) * sign(sum(capacidad)) * 0.01 * (
            (20000 * abs(sum(ocupacion)) + abs(sum(capacidad)))
            // nullif(2 * abs(sum(capacidad)), 0)
        )::DECIMAL(30, 0) AS DECIMAL(6, 2)
    ) AS porcentaje_ocupacion
"""

LATEST_TOTALS = f"""(
    SELECT cliente_id, nullif(nombre, '') AS nombre, total_vuelos,
           nullif(destinos_frecuentes, '') AS destinos_frecuentes,
           {category("total_vuelos")} AS categoria, lote
    FROM resumen_extracto WHERE {FITS_SUMMARY}
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY lote DESC, posicion DESC) = 1
)"""

SUMMED_DELAYS = """(
    SELECT id_vuelo, count(*) AS delays, sum(minutos_retraso)::BIGINT AS minutes
    FROM retrasos GROUP BY id_vuelo
)"""

ACTIVE_BOOKINGS = f"""(
    SELECT DISTINCT id_cliente, id_vuelo FROM reservas
    WHERE id_cliente IS NOT NULL AND id_vuelo IS NOT NULL AND NOT ({IS_ANNULLED})
)"""

TIMED_FLIGHTS = """(
    SELECT *, fecha_salida + try_cast(hora_salida || ':00' AS TIME) AS departs,
           departs + to_minutes(duracion_min) AS arrives
    FROM vuelos
    WHERE origen IS NOT NULL AND destino IS NOT NULL AND fecha_salida IS NOT NULL
      AND regexp_full_match(hora_salida, '([01][0-9]|2[0-3]):[0-5][0-9]') AND duracion_min > 0
)"""
