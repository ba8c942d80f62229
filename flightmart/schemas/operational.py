"""Schemas for the airline's operational tables and supplementary inputs."""

from flightmart.tablespec import TableSpec

ROUTE = ("origen", "destino")

# Sort key for applying CDC events to a row, regardless of arrival order.
CHANGE_ORDER = ("registrado", "id_cambio")

# Sort key for applying rows from the customer-total extracts: batch, then position.
DELIVERY_ORDER = ("lote", "posicion")

FLIGHTS = TableSpec(
    "vuelos",
    {
        "id_vuelo": "string",
        "origen": "string",
        "destino": "string",
        "fecha_salida": "date",
        "hora_salida": "string",
        "duracion_min": "int",
        "estado": "string",
        "capacidad": "int",
        "clase": "string",
        "ocupacion": "int",
    },
    key=("id_vuelo",),
)

CUSTOMERS = TableSpec(
    "clientes",
    {
        "id_cliente": "string",
        "nombre": "string",
        "pais": "string",
        "edad": "int",
        "cliente_frecuente": "tinyint",
        "nivel_frecuencia": "string",
    },
    key=("id_cliente",),
)

BOOKINGS = TableSpec(
    "reservas",
    {
        "id_reserva": "string",
        "id_cliente": "string",
        "id_vuelo": "string",
        "fecha_reserva": "date",
        "clase": "string",
        "estado": "string",
    },
    key=("id_reserva",),
    foreign_keys={"id_cliente": CUSTOMERS, "id_vuelo": FLIGHTS},
)

CREW = TableSpec(
    "tripulacion",
    {
        "id_tripulacion": "string",
        "nombre": "string",
        "rol": "string",
        "vuelos_asignados": "int",
        "horas_trabajadas_mes": "int",
    },
    key=("id_tripulacion",),
)

DELAYS = TableSpec(
    "retrasos",
    {
        "id_retraso": "string",
        "id_vuelo": "string",
        "motivo": "string",
        "minutos_retraso": "int",
        "fecha": "date",
    },
    key=("id_retraso",),
    foreign_keys={"id_vuelo": FLIGHTS},
)

OPERATIONAL_TABLES = (FLIGHTS, CUSTOMERS, BOOKINGS, CREW, DELAYS)


def _build_change_log_spec(table: TableSpec) -> TableSpec:
    """Build the CDC log spec for ``table``. Each record holds the row's full after-image."""
    cdc_columns = {
        "id_cambio": "bigint",
        "registrado": "timestamp_ntz",
        "borrado": "boolean",
    }
    return TableSpec(
        f"{table.name}_cambios", {**cdc_columns, **table.columns}, key=("id_cambio",)
    )


FLIGHT_CHANGES = _build_change_log_spec(FLIGHTS)
CUSTOMER_CHANGES = _build_change_log_spec(CUSTOMERS)
CHANGE_LOGS = {FLIGHTS: FLIGHT_CHANGES, CUSTOMERS: CUSTOMER_CHANGES}

CUSTOMER_TOTALS = {
    "cliente_id": "bigint",
    "nombre": "string",
    "total_vuelos": "int",
    "destinos_frecuentes": "string",
}

DELIVERIES = TableSpec(
    "resumen_extracto",
    {"posicion": "bigint", "lote": "int", **CUSTOMER_TOTALS},
    key=("posicion",),
)

NUMBERED_LINE = {"posicion": "bigint", "texto": "string"}
SUMMARY_LINES = TableSpec("resumen_csv", NUMBERED_LINE, key=("posicion",))
DUMP_LINES = TableSpec("volcado_sql", NUMBERED_LINE, key=("posicion",))
