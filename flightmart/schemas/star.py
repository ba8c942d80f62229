"""Warehouse star schema: six dimensions, the flight fact table and three summary tables."""

from flightmart.schemas.operational import CUSTOMER_TOTALS, CUSTOMERS, FLIGHTS, ROUTE
from flightmart.tablespec import TableSpec

AIRPORT_LENGTHS = {"origen": 5, "destino": 5}

_DAY_ATTRIBUTES = {
    "fecha_cal": "date",
    "anio": "smallint",
    "trimestre": "tinyint",
    "mes_num": "tinyint",
    "mes_nombre": "string",
    "dia_mes": "tinyint",
    "dia_semana_num": "tinyint",
    "dia_semana_nom": "string",
    "es_fin_semana": "int",
}

DIM_DATE = TableSpec(
    "dim_fecha",
    {"fecha_key": "int", **_DAY_ATTRIBUTES},
    key=("fecha_key",),
    required=tuple(_DAY_ATTRIBUTES),
)

DIM_ROUTE = TableSpec(
    "dim_ruta",
    {
        "ruta_key": "bigint",
        "origen": "string",
        "destino": "string",
        "origen_region": "string",
        "destino_region": "string",
        "distancia_km": "int",
    },
    key=("ruta_key",),
    unique=ROUTE,
    required=ROUTE,
    max_length=AIRPORT_LENGTHS,
)

DIM_CLASS = TableSpec(
    "dim_clase",
    {"clase_key": "int", "clase_nombre": "string"},
    key=("clase_key",),
    unique=("clase_nombre",),
    required=("clase_nombre",),
)

DIM_STATUS = TableSpec(
    "dim_estado",
    {"estado_key": "int", "estado_nombre": "string"},
    key=("estado_key",),
    unique=("estado_nombre",),
    required=("estado_nombre",),
)

CUSTOMER_ATTRIBUTES = ("nombre", "pais", "nivel_frecuencia")

DIM_CUSTOMER = TableSpec(
    "dim_clientes",
    {
        "id_cliente_pk": "bigint",
        **CUSTOMERS.types_of("id_cliente", *CUSTOMER_ATTRIBUTES),
    },
    key=("id_cliente_pk",),
    unique=("id_cliente",),
    required=("id_cliente",),
)

FLIGHT_ATTRIBUTES = ("origen", "destino", "clase")

DIM_FLIGHT = TableSpec(
    "dim_vuelo",
    {"id_vuelo_pk": "bigint", **FLIGHTS.types_of("id_vuelo", *FLIGHT_ATTRIBUTES)},
    key=("id_vuelo_pk",),
    unique=("id_vuelo",),
    required=("id_vuelo",),
    max_length=AIRPORT_LENGTHS,
)

DIMENSIONS = (DIM_DATE, DIM_ROUTE, DIM_CLASS, DIM_STATUS, DIM_CUSTOMER, DIM_FLIGHT)

FACT_KEYS = {
    "fecha_key": DIM_DATE,
    "ruta_key": DIM_ROUTE,
    "clase_key": DIM_CLASS,
    "estado_key": DIM_STATUS,
}
FACT_MEASURES = ("asientos_totales", "asientos_ocupados", "minutos_retraso")

FACT_FLIGHT = TableSpec(
    "fact_vuelo",
    {
        "id_vuelo": "string",
        "fecha_key": "int",
        "ruta_key": "bigint",
        "clase_key": "int",
        "estado_key": "int",
        "asientos_totales": "smallint",
        "asientos_ocupados": "smallint",
        "minutos_retraso": "smallint",
        "cancelado_flag": "int",
    },
    key=("id_vuelo",),
    required=tuple(FACT_KEYS),
    defaults=dict.fromkeys((*FACT_MEASURES, "cancelado_flag"), "0"),
    foreign_keys=FACT_KEYS,
    layout=("fecha_key", "id_vuelo"),
)

OCCUPANCY_METRICS = {
    "vuelos_totales": "bigint",
    "asientos_disponibles": "bigint",
    "asientos_ocupados": "bigint",
    "porcentaje_ocupacion": "decimal(6,2)",
}

ROUTE_STATS = TableSpec(
    "estadisticas_vuelos", {"ruta": "string", **OCCUPANCY_METRICS}, key=("ruta",)
)

CUSTOMER_STATS = TableSpec(
    "estadisticas_clientes",
    {
        "id": "tinyint",
        "total_clientes": "bigint",
        "clientes_frecuentes": "bigint",
        "porcentaje_frecuentes": "double",
    },
    key=("id",),
)

CUSTOMER_SUMMARY = TableSpec(
    "resumen_clientes",
    {**CUSTOMER_TOTALS, "categoria": "string"},
    key=("cliente_id",),
    max_length={"nombre": 100},
)

SUMMARIES = (ROUTE_STATS, CUSTOMER_STATS, CUSTOMER_SUMMARY)

WAREHOUSE_TABLES = (*DIMENSIONS, FACT_FLIGHT, *SUMMARIES)
