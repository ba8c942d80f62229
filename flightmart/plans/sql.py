"""DuckDB reference queries that reproduce each load job's output, named after the job."""

from flightmart.schemas.operational import OPERATIONAL_TABLES
from flightmart.sql_fragments import (
    FITS_DIM_FLIGHT,
    FITS_SUMMARY,
    HAS_KEYS,
    IS_ANNULLED,
    IS_CANCELLED,
    IS_VALID_ROUTE,
    UPDATED_CUSTOMERS,
    UPDATED_FLIGHTS,
    LATEST_TOTALS,
    OCCUPANCY_METRICS,
    SEATS_IN_RANGE,
    DENORMALIZED_FACT_COLUMNS,
    ACTIVE_BOOKINGS,
    SUMMED_DELAYS,
    category,
    valid_facts_sql,
    fold_case_and_accents,
    label,
    latest_changes,
    with_last_delay,
)
from flightmart.tablespec import TableSpec

_BOTH_LOADS_OF_FLIGHTS = f"""(
    SELECT *, 1 AS load_no FROM vuelos UNION ALL BY NAME SELECT *, 2 AS load_no FROM {UPDATED_FLIGHTS}
)"""
_BOTH_LOADS_OF_CUSTOMERS = f"""(
    SELECT *, 1 AS load_no FROM clientes
    UNION ALL BY NAME SELECT *, 2 AS load_no FROM {UPDATED_CUSTOMERS}
)"""
_CUSTOMER_BATCH = latest_changes("clientes", "id_cliente", among="NOT borrado")


def _label_dimension_sql(column: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY {column}))::INT AS {column}_key,
               {column} AS {column}_nombre
        FROM vuelos WHERE {column} IS NOT NULL GROUP BY {column}
    """


def _route_occupancy_sql(flights: str) -> str:
    return f"""
        SELECT origen || '-' || destino AS ruta, {OCCUPANCY_METRICS}
        FROM {flights} WHERE origen IS NOT NULL AND destino IS NOT NULL
        GROUP BY origen, destino
        QUALIFY row_number() OVER (PARTITION BY ruta ORDER BY origen DESC) = 1
    """


def _row_counts_sql(flights: str, customers: str, deliveries: str) -> str:
    return f"""
        SELECT 'dim_fecha' AS tabla, 730::BIGINT AS row_count
        UNION ALL SELECT 'dim_ruta', count(DISTINCT (origen, destino)) FROM {flights}
                  WHERE {IS_VALID_ROUTE}
        UNION ALL SELECT 'dim_clase', count(DISTINCT clase) FROM {flights}
        UNION ALL SELECT 'dim_estado', count(DISTINCT estado) FROM {flights}
        UNION ALL SELECT 'dim_clientes', count(DISTINCT id_cliente) FROM {customers}
        UNION ALL SELECT 'dim_vuelo', count(DISTINCT id_vuelo) FROM {flights}
                  WHERE {FITS_DIM_FLIGHT}
        UNION ALL SELECT 'fact_vuelo', count(DISTINCT id_vuelo) FROM {valid_facts_sql(flights)}
        UNION ALL SELECT 'estadisticas_vuelos', count(DISTINCT origen || '-' || destino)
                  FROM {flights}
        UNION ALL SELECT 'estadisticas_clientes', 1
        UNION ALL SELECT 'resumen_clientes', count(DISTINCT cliente_id) FROM {deliveries}
                  WHERE {FITS_SUMMARY}
    """


DIM_DATE_EXTEND = """
    WITH years AS (
        SELECT year(fecha_salida) AS y FROM vuelos WHERE fecha_salida IS NOT NULL
        UNION SELECT 2025 UNION SELECT 2026
    ), days AS (
        SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY)) AS d
        FROM years
    )
    SELECT strftime(d, '%Y%m%d')::INT AS fecha_key, d::DATE AS fecha_cal, year(d)::SMALLINT AS anio,
           quarter(d)::TINYINT AS trimestre, month(d)::TINYINT AS mes_num,
           monthname(d) AS mes_nombre, day(d)::TINYINT AS dia_mes,
           (isodow(d) - 1)::TINYINT AS dia_semana_num, dayname(d) AS dia_semana_nom,
           (isodow(d) >= 6)::INT AS es_fin_semana
    FROM days
"""

DIM_ROUTE = f"""
    SELECT row_number() OVER (ORDER BY min(id_vuelo)) AS ruta_key, origen, destino,
           NULL::VARCHAR AS origen_region, NULL::VARCHAR AS destino_region,
           NULL::INT AS distancia_km
    FROM vuelos WHERE {IS_VALID_ROUTE} GROUP BY origen, destino
"""

DIM_CLASS = _label_dimension_sql("clase")

DIM_STATUS = _label_dimension_sql("estado")

DIM_CUSTOMER = """
    SELECT row_number() OVER (ORDER BY id_cliente) AS id_cliente_pk,
           id_cliente, nombre, pais, nivel_frecuencia
    FROM clientes
"""

DIM_FLIGHT = f"""
    SELECT row_number() OVER (ORDER BY id_vuelo) AS id_vuelo_pk, id_vuelo, origen, destino, clase
    FROM vuelos WHERE {FITS_DIM_FLIGHT}
"""

LOAD_DIMENSIONS = f"""
    SELECT 'dim_fecha' AS tabla, 730::BIGINT AS members, 20261231::BIGINT AS max_key
    UNION ALL SELECT 'dim_ruta', count(*), max(ruta_key) FROM ({DIM_ROUTE})
    UNION ALL SELECT 'dim_clase', count(*), max(clase_key) FROM ({DIM_CLASS})
    UNION ALL SELECT 'dim_estado', count(*), max(estado_key) FROM ({DIM_STATUS})
    UNION ALL SELECT 'dim_clientes', count(*), max(id_cliente_pk) FROM ({DIM_CUSTOMER})
    UNION ALL SELECT 'dim_vuelo', count(*), max(id_vuelo_pk) FROM ({DIM_FLIGHT})
"""


def _keyed_facts_sql(flights: str) -> str:
    return f"""
        WITH classes AS (
            SELECT {label("clase_nombre")} AS clase, max(clase_key) AS clase_key
            FROM ({DIM_CLASS}) GROUP BY 1
        ), statuses AS (
            SELECT {label("estado_nombre")} AS estado, max(estado_key) AS estado_key
            FROM ({DIM_STATUS}) GROUP BY 1
        )
        SELECT id_vuelo, fecha_key, ruta_key, clase_key, estado_key,
               asientos_totales, asientos_ocupados, minutos_retraso, cancelado_flag
        FROM (SELECT {DENORMALIZED_FACT_COLUMNS} FROM {valid_facts_sql(flights)})
        JOIN ({DIM_ROUTE}) USING (origen, destino)
        JOIN classes USING (clase)
        JOIN statuses USING (estado)
    """


FACT_FLIGHT = _keyed_facts_sql("vuelos")

FACT_ONLY_RUN = _keyed_facts_sql(UPDATED_FLIGHTS)

FACT_FLIGHT_SUMMED_DELAYS = f"""
    SELECT id_vuelo, strftime(fecha_salida, '%Y%m%d')::INT AS fecha_key,
           coalesce(delays, 0) AS delays, coalesce(minutes, 0) AS minutos_retraso,
           f.minutos_retraso AS last_minutes
    FROM {with_last_delay("vuelos")} f LEFT JOIN {SUMMED_DELAYS} USING (id_vuelo)
    WHERE {HAS_KEYS} AND {SEATS_IN_RANGE}
"""

FACT_INSERT_DEFAULTS = """
    SELECT v.id_vuelo, capacidad AS asientos_totales, ocupacion AS asientos_ocupados,
           CASE WHEN id_retraso IS NULL THEN 0 ELSE minutos_retraso END AS minutos_retraso
    FROM vuelos v LEFT JOIN retrasos r ON r.id_vuelo = v.id_vuelo
    QUALIFY row_number() OVER (PARTITION BY v.id_vuelo ORDER BY id_retraso DESC) = 1
"""

FACT_BOOKING = f"""
    SELECT id_reserva, id_cliente_pk, id_vuelo_pk,
           (fecha_salida - fecha_reserva)::INT AS days_ahead, ({IS_ANNULLED})::INT AS anulada_flag
    FROM reservas
    JOIN ({DIM_CUSTOMER}) USING (id_cliente)
    JOIN ({DIM_FLIGHT}) USING (id_vuelo)
    JOIN (SELECT id_vuelo, fecha_salida FROM vuelos) USING (id_vuelo)
"""

ROUTE_OCCUPANCY = _route_occupancy_sql("vuelos")

ROUTE_OCCUPANCY_FOLDED = f"""
    SELECT {fold_case_and_accents("v.origen")} AS origen, {fold_case_and_accents("v.destino")} AS destino,
           count(DISTINCT (v.origen, v.destino)) AS spellings, {OCCUPANCY_METRICS}
    FROM vuelos v WHERE v.origen IS NOT NULL AND v.destino IS NOT NULL GROUP BY 1, 2
"""

FREQUENT_CUSTOMER_SHARE = """
    SELECT 1::TINYINT AS id, count(*) AS total_clientes,
           count(*) FILTER (cliente_frecuente = 1) AS clientes_frecuentes,
           printf('%.2f', clientes_frecuentes * 100 / greatest(total_clientes, 1))::DOUBLE
               AS porcentaje_frecuentes
    FROM clientes
"""

CUSTOMER_SUMMARY = f"SELECT * EXCLUDE (lote) FROM {LATEST_TOTALS}"

CUSTOMER_SUMMARY_FROM_BOOKINGS = f"""
    WITH visits AS (
        SELECT id_cliente, destino, count(*) AS n
        FROM {ACTIVE_BOOKINGS} JOIN vuelos USING (id_vuelo)
        WHERE NOT ({IS_CANCELLED}) GROUP BY ALL
    ), totals AS (
        SELECT id_cliente, sum(n)::BIGINT AS flights,
               list(destino ORDER BY n DESC, destino) FILTER (destino IS NOT NULL) AS places
        FROM visits GROUP BY id_cliente
    )
    SELECT id_cliente, nombre, coalesce(flights, 0) AS total_vuelos,
           array_to_string(places[1:3], ', ') AS destinos_frecuentes,
           {category("flights")} AS categoria
    FROM clientes LEFT JOIN totals USING (id_cliente)
"""

_CSV_RECORD = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)
_CSV_INTEGER = "^(-?[0-9]+)([.]0)?$"

SUMMARY_CSV_INGEST = f"""
    WITH lines AS (
        SELECT posicion, regexp_full_match(texto, '{_CSV_RECORD}') AS is_record, [
            nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [
                regexp_extract(texto, '^{_CSV_RECORD}$', 1),
                regexp_extract(texto, '^{_CSV_RECORD}$', 2),
                regexp_extract(texto, '^{_CSV_RECORD}$', 3),
                regexp_extract(texto, '^{_CSV_RECORD}$', 4)
            ]
        ] AS fields
        FROM resumen_csv
        WHERE texto NOT IN ('', 'cliente_id,nombre,total_vuelos,destinos_frecuentes')
    ), records AS (
        SELECT posicion,
               try_cast(regexp_extract(fields[1], '{_CSV_INTEGER}', 1) AS BIGINT) AS cliente_id,
               fields[2] AS nombre,
               try_cast(regexp_extract(fields[3], '{_CSV_INTEGER}', 1) AS INT) AS total_vuelos,
               fields[4] AS destinos_frecuentes,
               {category("total_vuelos")} AS categoria,
               CASE WHEN NOT is_record THEN 'malformed'
                    WHEN fields[1] IS NOT NULL AND cliente_id IS NULL THEN 'bad_number'
                    WHEN fields[3] IS NOT NULL AND total_vuelos IS NULL THEN 'bad_number'
                    WHEN cliente_id IS NULL THEN 'no_key'
                    WHEN length(nombre) > 100 THEN 'too_long'
                    ELSE 'ok' END AS outcome
        FROM lines
    )
    SELECT posicion, outcome FROM records WHERE outcome <> 'ok'
    UNION ALL BY NAME SELECT * FROM records WHERE outcome = 'ok'
"""

REFRESH_WAREHOUSE = _row_counts_sql("vuelos", "clientes", "resumen_extracto")

_FIRST_DELIVERY = "(SELECT * FROM resumen_extracto QUALIFY lote = min(lote) OVER ())"

REFRESH_WAREHOUSE_RESTART = f"""
    SELECT tabla, earlier.row_count AS rows_before, later.row_count AS rows_after
    FROM ({_row_counts_sql("vuelos", "clientes", _FIRST_DELIVERY)}) earlier
    JOIN (
        {_row_counts_sql(_BOTH_LOADS_OF_FLIGHTS, _BOTH_LOADS_OF_CUSTOMERS, "resumen_extracto")}
    ) later USING (tabla)
"""

DIM_ROUTE_RELOAD = f"""
    WITH routes AS (
        SELECT origen, destino, min(load_no) AS first_load,
               row_number() OVER (ORDER BY min((load_no, id_vuelo))) AS ruta_key
        FROM {_BOTH_LOADS_OF_FLIGHTS} WHERE {IS_VALID_ROUTE} GROUP BY origen, destino
    )
    SELECT origen, destino, IF(first_load = 1, ruta_key, NULL) AS first_key, ruta_key FROM routes
"""

DIM_LABELS_RELOAD = f"""
    WITH spellings AS (
        SELECT unnest(['dim_clase', 'dim_estado']) AS tabla, unnest([clase, estado]) AS spelling,
               load_no
        FROM {_BOTH_LOADS_OF_FLIGHTS}
    )
    SELECT tabla, spelling,
           row_number() OVER (PARTITION BY tabla ORDER BY min(load_no), spelling)::INT AS label_key,
           min(load_no) AS first_load
    FROM spellings WHERE spelling IS NOT NULL GROUP BY tabla, spelling
"""

DIM_CUSTOMER_RELOAD = f"""
    WITH first_seen AS (
        SELECT * FROM {_BOTH_LOADS_OF_CUSTOMERS}
        QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY load_no) = 1
    )
    SELECT id_cliente, IF(load_no = 1, row_number() OVER arrival, NULL) AS first_key,
           row_number() OVER arrival AS id_cliente_pk, nombre, pais, nivel_frecuencia
    FROM first_seen WINDOW arrival AS (ORDER BY load_no, id_cliente)
"""

FACT_FLIGHT_RELOAD = f"""
    SELECT {DENORMALIZED_FACT_COLUMNS} FROM {valid_facts_sql(_BOTH_LOADS_OF_FLIGHTS)}
    QUALIFY row_number() OVER (PARTITION BY id_vuelo ORDER BY load_no DESC) = 1
"""


def _missing_keys_sql(loaded_flights: str) -> str:
    return f"""concat_ws(',',
        IF(year(fecha_salida) IN (2025, 2026), NULL, 'fecha_key'),
        IF(EXISTS (
            SELECT 1 FROM {loaded_flights} l
            WHERE {IS_VALID_ROUTE} AND l.origen = f.origen AND l.destino = f.destino
        ), NULL, 'ruta_key'),
        IF({label("clase")} IN (SELECT {label("clase")} FROM {loaded_flights}), NULL, 'clase_key'),
        IF({label("estado")} IN (SELECT {label("estado")} FROM {loaded_flights}), NULL, 'estado_key')
    )"""


FACT_LATE_DIMENSION_RECOVERY = f"""
    SELECT *, missing_after = '' AS recovered FROM (
        SELECT id_vuelo, {_missing_keys_sql("vuelos")} AS missing_before,
               {_missing_keys_sql(_BOTH_LOADS_OF_FLIGHTS)} AS missing_after
        FROM {UPDATED_FLIGHTS} f
    ) WHERE missing_before <> ''
"""

ROUTE_OCCUPANCY_RELOAD = f"""
    SELECT * FROM (
        SELECT *, true AS stale FROM ({ROUTE_OCCUPANCY})
        UNION ALL SELECT *, false FROM ({_route_occupancy_sql(UPDATED_FLIGHTS)})
    ) QUALIFY row_number() OVER (PARTITION BY ruta ORDER BY stale) = 1
"""

CUSTOMER_TIER_UPSERT = f"""
    SELECT id_cliente,
           arg_min_null(nombre, age) AS nombre, arg_min_null(pais, age) AS pais,
           arg_min_null(edad, age) AS edad,
           arg_max_null(cliente_frecuente, age)::TINYINT AS cliente_frecuente,
           arg_max_null(nivel_frecuencia, age) AS nivel_frecuencia
    FROM (
        SELECT *, 1 AS age FROM clientes UNION ALL BY NAME SELECT *, 2 AS age FROM {_CUSTOMER_BATCH}
    ) GROUP BY id_cliente
"""

_CUSTOMER_STATES = """(
    SELECT * FROM clientes_cambios
    QUALIFY row_number() OVER (PARTITION BY id_cliente, registrado ORDER BY id_cambio DESC) = 1
    UNION ALL BY NAME
    SELECT *, false AS borrado, '-infinity'::TIMESTAMP AS registrado FROM clientes
)"""

CUSTOMER_TIER_HISTORY = f"""
    WITH turns AS (
        SELECT id_cliente, registrado, borrado, {label("nivel_frecuencia")} AS tier
        FROM {_CUSTOMER_STATES}
        WINDOW timeline AS (PARTITION BY id_cliente ORDER BY registrado)
        QUALIFY borrado IS DISTINCT FROM lag(borrado) OVER timeline
             OR tier IS DISTINCT FROM lag(tier) OVER timeline
    )
    SELECT id_cliente, (count_if(NOT borrado) OVER timeline)::INT AS period_no, tier,
           nullif(registrado, '-infinity') AS valid_from, lead(registrado) OVER timeline AS valid_to
    FROM turns WINDOW timeline AS (PARTITION BY id_cliente ORDER BY registrado)
    QUALIFY NOT borrado
"""

BOOKING_TIER_AS_OF = f"""
    SELECT id_reserva, borrado IS FALSE AS customer_known,
           IF(customer_known, s.nivel_frecuencia, NULL) AS nivel_frecuencia,
           IF(customer_known, s.cliente_frecuente, NULL) AS cliente_frecuente
    FROM reservas r ASOF LEFT JOIN {_CUSTOMER_STATES} s
      ON s.id_cliente = r.id_cliente AND r.fecha_reserva::TIMESTAMP > s.registrado
"""

DATABASE_PUBLISH = f"""
    WITH batch AS {_CUSTOMER_BATCH}
    SELECT id_cliente, nombre, pais, nivel_frecuencia FROM batch
    UNION ALL
    SELECT id_cliente, nombre, pais, nivel_frecuencia
    FROM clientes ANTI JOIN batch USING (id_cliente)
"""

# Column types for each dumped table, and the regex matching a SQL literal of each type.
_DUMPED_TYPES = {
    "Vuelos": "TEXT TEXT TEXT DATE TEXT INT TEXT INT TEXT INT",
    "Clientes": "TEXT TEXT TEXT INT TINYINT TEXT",
    "Reservas": "TEXT TEXT TEXT DATE TEXT TEXT",
    "Tripulacion": "TEXT TEXT TEXT INT INT",
    "Retrasos": "TEXT TEXT TEXT INT DATE",
}
_LITERAL_PATTERNS = {
    "TEXT": "'(?:[^']|'')*'",
    "DATE": "'[0-9]{4}-[0-9]{2}-[0-9]{2}'",
    "INT": "-?[0-9]+",
    "TINYINT": "-?[0-9]+",
}


def _parse_inserts_sql(table: str) -> str:
    """Build a query that parses the values of one table's INSERTs into the string array ``v``."""
    types = _DUMPED_TYPES[table].split()
    prefix = f"INSERT INTO {table} VALUES "
    pattern = (
        f"^{prefix}[(]"
        + ",".join(f" *({_LITERAL_PATTERNS[dtype]}|NULL) *" for dtype in types)
        + "[)];$"
    )
    group_names = [f"c{position}" for position in range(len(types))]
    cast_checks = " AND ".join(
        f"(v[{position}] IS NULL OR try_cast(v[{position}] AS {dtype}) IS NOT NULL)"
        for position, dtype in enumerate(types, 1)
    )
    return f"""
        SELECT posicion, '{table.lower()}' AS tabla, v, IF(shaped AND {cast_checks}, v[1], NULL) AS row_id
        FROM (
            SELECT posicion, regexp_matches(texto, $re${pattern}$re$) AS shaped, [
                IF(x LIKE $$'%$$, replace(x[2:-2], $$''$$, $$'$$), nullif(x, 'NULL'))
                FOR x IN [{", ".join(f"parts.{name}" for name in group_names)}]
            ] AS v
            FROM (
                SELECT *, regexp_extract(texto, $re${pattern}$re$, {group_names}) AS parts FROM volcado_sql
            )
            WHERE starts_with(texto, '{prefix}')
        )
    """


DUMP_RESTORE = f"""
    SELECT posicion, tabla, row_id,
           CASE WHEN row_id IS NULL THEN 'malformed'
                WHEN posicion = min(posicion) OVER (PARTITION BY tabla, row_id) THEN 'loaded'
                ELSE 'repeated' END AS outcome
    FROM ({" UNION ALL ".join(map(_parse_inserts_sql, _DUMPED_TYPES))})
"""

DUMP_LOAD_CUSTOMERS = f"""
    SELECT v[1] AS id_cliente, v[2] AS nombre, v[3] AS pais, v[4]::INT AS edad,
           v[5]::TINYINT AS cliente_frecuente, v[6] AS nivel_frecuencia
    FROM ({_parse_inserts_sql("Clientes")}) WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY posicion) = 1
"""


def _export_inserts_sql(table_index: int, table: TableSpec) -> str:
    quote_template = (
        "chr(39) || replace({}::VARCHAR, chr(39), chr(39) || chr(39)) || chr(39)"
    )
    values = ", ".join(
        f"coalesce({('{}::VARCHAR' if 'int' in dtype else quote_template).format(name)}, 'NULL')"
        for name, dtype in table.columns.items()
    )
    return f"""
        SELECT {table_index} AS table_no, {table.key[0]} AS row_id,
               'INSERT INTO {table.name.title()} VALUES (' || concat_ws(', ', {values}) || ');'
                   AS texto
        FROM {table.name}
    """


DUMP_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY table_no, row_id) AS posicion, texto
    FROM ({" UNION ALL ".join(_export_inserts_sql(*indexed_table) for indexed_table in enumerate(OPERATIONAL_TABLES))})
"""
