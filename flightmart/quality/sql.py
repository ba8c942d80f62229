"""DuckDB SQL equivalents of the data quality jobs, each named after its job."""

from flightmart.quality.spellings import LABEL_COLUMNS
from flightmart.schemas.operational import OPERATIONAL_TABLES
from flightmart.sql_fragments import (
    FITS_DIM_FLIGHT,
    FITS_SUMMARY,
    HAS_KEYS,
    IN_SMALLINT,
    IS_VALID_ROUTE,
    SEATS_IN_RANGE,
    SUMMED_DELAYS,
    fold_case_and_accents,
    label,
    latest_changes,
    plain_label,
    with_last_delay,
)


def _orphans_sql(table: str, key: str, column: str, parent: str) -> str:
    return f"""
        SELECT '{table}' AS tabla, {key} AS row_id, '{column}' AS column_name,
               {column} AS missing_id,
               {column} IN (SELECT {column} FROM {parent}_cambios WHERE NOT borrado)
                   AS arrives_later
        FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL
    """


def _drift_sql(
    dimension: str, table: str, key: str, columns: list[str], load_filter: str = "true"
) -> str:
    return f"""
        SELECT * EXCLUDE (borrado) FROM (
            SELECT '{dimension}' AS tabla, {key} AS row_id, borrado,
                   unnest({["*", *columns]}) AS column_name,
                   unnest([NULL, {", ".join(f"s.{name}" for name in columns)}]) AS stored_value,
                   unnest([NULL, {", ".join(f"c.{name}" for name in columns)}]) AS source_value
            FROM (SELECT * FROM {table} WHERE {load_filter}) s
            JOIN {latest_changes(table, key)} c USING ({key})
        )
        WHERE (borrado AND column_name = '*')
           OR (NOT borrado AND stored_value IS DISTINCT FROM source_value)
    """


def _column_profile_sql(table: str, column: str, sql_type: str) -> str:
    text_expr = column if sql_type == "string" else "NULL::VARCHAR"
    numeric_expr = column if sql_type.endswith("int") else "NULL"
    return f"""
        SELECT '{table}' AS tabla, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               max(length({text_expr}))::INT AS max_length,
               min({numeric_expr})::BIGINT AS min_value, max({numeric_expr})::BIGINT AS max_value
        FROM {table}
    """


CHECK_PRIMARY_KEY = """
    SELECT lote, cliente_id, IF(cliente_id IS NULL, 'null_key', 'repeated_key') AS violation,
           count(*) AS row_count,
           count(DISTINCT (nombre, total_vuelos, destinos_frecuentes)) AS versions,
           min(posicion) AS first_posicion
    FROM resumen_extracto GROUP BY lote, cliente_id HAVING cliente_id IS NULL OR count(*) > 1
"""

CHECK_UNIQUE_BOOKINGS = """
    SELECT id_cliente, id_vuelo, count(*) AS bookings,
           min(id_reserva) AS first_reserva, max(id_reserva) AS last_reserva
    FROM reservas WHERE id_cliente IS NOT NULL AND id_vuelo IS NOT NULL
    GROUP BY id_cliente, id_vuelo HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""
    {_orphans_sql("reservas", "id_reserva", "id_cliente", "clientes")}
    UNION ALL {_orphans_sql("reservas", "id_reserva", "id_vuelo", "vuelos")}
    UNION ALL {_orphans_sql("retrasos", "id_retraso", "id_vuelo", "vuelos")}
"""

CHECK_WAREHOUSE_FIT = f"""
    WITH required AS (
        SELECT 'vuelos' AS tabla, id_vuelo AS row_id,
               unnest(['origen', 'destino', 'fecha_salida', 'clase', 'estado']) AS column_name,
               unnest([origen, destino, fecha_salida::VARCHAR, clase, estado]) AS cell
        FROM vuelos
        UNION ALL SELECT 'resumen_extracto', posicion::VARCHAR, 'cliente_id', cliente_id::VARCHAR
        FROM resumen_extracto
    ), texts AS (
        SELECT 'vuelos' AS tabla, id_vuelo AS row_id, unnest(['origen', 'destino']) AS column_name,
               unnest([origen, destino]) AS cell, 5 AS longest
        FROM vuelos
        UNION ALL SELECT 'resumen_extracto', posicion::VARCHAR, 'nombre', nombre, 100
        FROM resumen_extracto
    ), numbers AS (
        SELECT 'vuelos' AS tabla, id_vuelo AS row_id,
               unnest(['capacidad', 'ocupacion']) AS column_name,
               unnest([capacidad, ocupacion]) AS cell
        FROM vuelos
        UNION ALL SELECT 'retrasos', id_retraso, 'minutos_retraso', minutos_retraso FROM retrasos
    )
    SELECT tabla, row_id, column_name, 'missing' AS violation, NULL::BIGINT AS found
    FROM required WHERE cell IS NULL
    UNION ALL SELECT tabla, row_id, column_name, 'too_long', length(cell)
    FROM texts WHERE length(cell) > longest
    UNION ALL SELECT tabla, row_id, column_name, 'out_of_range', cell
    FROM numbers WHERE cell NOT {IN_SMALLINT}
"""

FACT_REJECTS = f"""
    SELECT id_vuelo, concat_ws(',',
        IF(year(fecha_salida) IN (2025, 2026), NULL, 'fecha_key'),
        IF({IS_VALID_ROUTE}, NULL, 'ruta_key'),
        IF(clase IS NOT NULL, NULL, 'clase_key'),
        IF(estado IS NOT NULL, NULL, 'estado_key'),
        IF(asientos_totales {IN_SMALLINT}, NULL, 'asientos_totales'),
        IF(asientos_ocupados {IN_SMALLINT}, NULL, 'asientos_ocupados'),
        IF(minutos_retraso {IN_SMALLINT}, NULL, 'minutos_retraso')
    ) AS reasons
    FROM {with_last_delay("vuelos")} WHERE reasons <> ''
"""

FACT_LOAD_AUDIT = f"""
    WITH flights AS (
        SELECT {HAS_KEYS} AS keyed, {SEATS_IN_RANGE} AND minutos_retraso {IN_SMALLINT} AS fits,
               coalesce(delays, 1) AS joined, minutos_retraso
        FROM {with_last_delay("vuelos")} LEFT JOIN {SUMMED_DELAYS} USING (id_vuelo)
    )
    SELECT count(*) AS flights_read,
           count(*) FILTER (NOT keyed) AS flights_missing_key,
           count(*) FILTER (keyed AND NOT fits) AS flights_out_of_range,
           count(*) FILTER (keyed AND fits) AS flights_loaded,
           coalesce(sum(joined), 0)::BIGINT AS joined_rows,
           coalesce(sum(joined) FILTER (NOT keyed), 0)::BIGINT AS joined_rows_dropped,
           (SELECT coalesce(sum(minutos_retraso), 0)::BIGINT FROM retrasos) AS minutes_logged,
           coalesce(sum(minutos_retraso) FILTER (keyed AND fits), 0)::BIGINT AS minutes_loaded
    FROM flights
"""

CUSTOMER_SUMMARY_MERGE_AUDIT = f"""
    WITH applied AS (
        SELECT posicion, lote, cliente_id,
               [nullif(nombre, ''), total_vuelos::VARCHAR, nullif(destinos_frecuentes, '')] AS cells
        FROM resumen_extracto WHERE {FITS_SUMMARY}
        QUALIFY row_number() OVER (PARTITION BY lote, cliente_id ORDER BY posicion DESC) = 1
    ), compared AS (
        SELECT posicion, cells, lag(cells) OVER (PARTITION BY cliente_id ORDER BY lote) AS held
        FROM applied
    ), effects AS (
        SELECT lote, CASE WHEN NOT ({FITS_SUMMARY}) THEN 'rejected'
                          WHEN cells IS NULL THEN 'superseded'
                          WHEN held IS NULL THEN 'inserted'
                          WHEN held IS DISTINCT FROM cells THEN 'updated'
                          ELSE 'unchanged' END AS effect
        FROM resumen_extracto LEFT JOIN compared USING (posicion)
    )
    SELECT lote, count(*) AS received,
           count(*) FILTER (effect = 'rejected') AS rejected,
           count(*) FILTER (effect = 'superseded') AS superseded,
           count(*) FILTER (effect = 'inserted') AS inserted,
           count(*) FILTER (effect = 'updated') AS updated,
           count(*) FILTER (effect = 'unchanged') AS unchanged,
           (sum(inserted) OVER (ORDER BY lote))::BIGINT AS stored_rows
    FROM effects GROUP BY lote
"""

DIMENSION_DRIFT = f"""
    {_drift_sql("dim_clientes", "clientes", "id_cliente", ["nombre", "pais", "nivel_frecuencia"])}
    UNION ALL
    {_drift_sql("dim_vuelo", "vuelos", "id_vuelo", ["origen", "destino", "clase"], FITS_DIM_FLIGHT)}
"""

SOURCE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.name, column, sql_type)
    for table in OPERATIONAL_TABLES
    for column, sql_type in table.columns.items()
)

DUPLICATE_CUSTOMERS = f"""
    SELECT id_cliente, min(id_cliente) OVER person AS kept_id, count(*) OVER person AS group_size
    FROM clientes WHERE {label("nombre")} <> '' AND pais IS NOT NULL AND edad IS NOT NULL
    WINDOW person AS (PARTITION BY {fold_case_and_accents(label("nombre"))}, {fold_case_and_accents(label("pais"))}, edad)
    QUALIFY group_size > 1
"""

DUPLICATE_DELAYS = f"""
    SELECT id_vuelo, fecha, coalesce({plain_label("motivo")}, '') AS motivo, minutos_retraso,
           count(*) AS row_count, min(id_retraso) AS kept_id,
           coalesce(sum(minutos_retraso) - minutos_retraso, 0)::BIGINT AS excess_minutes
    FROM retrasos WHERE id_vuelo IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

_LABEL_VALUES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS tabla, '{column}' AS column_name, {column} AS spelling"
    f" FROM {table.name}"
    for table, columns in LABEL_COLUMNS.items()
    for column in columns
)

LABEL_SPELLINGS = f"""
    SELECT *, column_name IN ('origen', 'destino')
              OR {label("spelling")} <> {label("usual_spelling")} AS splits_reports
    FROM (
        SELECT tabla, column_name, spelling, count(*) AS row_count,
               first_value(spelling) OVER commonest_first AS usual_spelling
        FROM ({_LABEL_VALUES}) WHERE spelling IS NOT NULL GROUP BY tabla, column_name, spelling
        WINDOW commonest_first AS (
            PARTITION BY tabla, column_name, {plain_label("spelling")}
            ORDER BY count(*) DESC, spelling
        )
    ) WHERE spelling <> usual_spelling
"""


def _canonical_spelling_sql(table: str, column: str) -> str:
    return f"""coalesce((
        SELECT usual_spelling FROM strays
        WHERE tabla = '{table}' AND column_name = '{column}' AND spelling = raw.{column}
    ), raw.{column})"""


_HAS_SPELLING_VARIANT = {
    table.name: " OR ".join(
        f"{_canonical_spelling_sql(table.name, column)} <> raw.{column}"
        for column in columns
    )
    for table, columns in LABEL_COLUMNS.items()
}

CLEAN_SOURCES = f"""
    WITH strays AS ({LABEL_SPELLINGS}), people AS (
        SELECT id_cliente, {_HAS_SPELLING_VARIANT["clientes"]} AS changed, IF(
            {label("nombre")} <> '' AND pais IS NOT NULL AND edad IS NOT NULL,
            min(id_cliente) OVER (PARTITION BY
                {fold_case_and_accents(label("nombre"))}, {fold_case_and_accents(label(_canonical_spelling_sql("clientes", "pais")))}, edad
            ),
            id_cliente
        ) AS person
        FROM clientes raw
    ), account (tabla, row_id, changed, kept_id) AS (
        SELECT 'vuelos', id_vuelo, {_HAS_SPELLING_VARIANT["vuelos"]}, id_vuelo FROM vuelos raw
        UNION ALL SELECT 'tripulacion', id_tripulacion, {_HAS_SPELLING_VARIANT["tripulacion"]}, id_tripulacion
        FROM tripulacion raw
        UNION ALL SELECT 'clientes', * FROM people
        UNION ALL SELECT 'reservas', id_reserva,
            {_HAS_SPELLING_VARIANT["reservas"]} OR person <> raw.id_cliente,
            CASE WHEN raw.id_cliente IS DISTINCT FROM people.id_cliente
                   OR raw.id_vuelo IS DISTINCT FROM vuelos.id_vuelo THEN NULL
                 WHEN raw.id_cliente IS NULL OR raw.id_vuelo IS NULL THEN id_reserva
                 ELSE min(id_reserva) OVER (PARTITION BY person, raw.id_vuelo, fecha_reserva,
                     {_canonical_spelling_sql("reservas", "clase")}, {_canonical_spelling_sql("reservas", "estado")}) END
        FROM reservas raw
        LEFT JOIN people ON people.id_cliente = raw.id_cliente
        LEFT JOIN vuelos ON vuelos.id_vuelo = raw.id_vuelo
        UNION ALL SELECT 'retrasos', id_retraso, false,
            CASE WHEN id_vuelo IS NULL THEN id_retraso
                 WHEN id_vuelo IN (SELECT id_vuelo FROM vuelos) THEN min(id_retraso)
                     OVER (PARTITION BY id_vuelo, motivo, minutos_retraso, fecha) END
        FROM retrasos
    )
    SELECT tabla, row_id,
           CASE WHEN kept_id IS NULL THEN 'orphan' WHEN kept_id <> row_id THEN 'merged'
                WHEN changed THEN 'changed' ELSE 'unchanged' END AS outcome,
           kept_id
    FROM account
"""
