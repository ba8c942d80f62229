"""Builders for source rows and tables. All people, airports and flights in tests are fictional."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flightmart.schemas import operational

SOURCE_TABLES = (
    *operational.OPERATIONAL_TABLES,
    *operational.CHANGE_LOGS.values(),
    operational.DELIVERIES,
    operational.SUMMARY_LINES,
    operational.DUMP_LINES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(","))
    return pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and missing values are null."""
    for spec in SOURCE_TABLES:
        arrow_table = pa.Table.from_pylist(
            tables.get(spec.name, []), arrow_schema(spec.schema)
        )
        pq.write_table(arrow_table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


def flight(id_vuelo, origen="AAA", destino="BBB", **values) -> dict:
    defaults = {
        "fecha_salida": date(2025, 6, 2),
        "hora_salida": "10:00",
        "duracion_min": 60,
        "estado": "Aterrizado",
        "capacidad": 100,
        "clase": "Turista",
        "ocupacion": 80,
    }
    return {
        "id_vuelo": id_vuelo,
        "origen": origen,
        "destino": destino,
        **defaults,
        **values,
    }


def customer(id_cliente, nombre="Zuria Belmont", **values) -> dict:
    defaults = {
        "pais": "Norlandia",
        "edad": 40,
        "cliente_frecuente": 0,
        "nivel_frecuencia": "Jade",
    }
    return {"id_cliente": id_cliente, "nombre": nombre, **defaults, **values}


def booking(id_reserva, id_cliente, id_vuelo, **values) -> dict:
    ids = {"id_reserva": id_reserva, "id_cliente": id_cliente, "id_vuelo": id_vuelo}
    return {**ids, "fecha_reserva": date(2025, 5, 1), "estado": "Emitida", **values}


def delay(id_retraso, id_vuelo, minutes, **values) -> dict:
    ids = {"id_retraso": id_retraso, "id_vuelo": id_vuelo}
    return {**ids, "minutos_retraso": minutes, "fecha": date(2025, 6, 2), **values}


def change(id_cambio, offset_hours, row, borrado=False) -> dict:
    """Build a change log record for ``row``, timestamped ``offset_hours`` hours into 2025."""
    changed_at = datetime(2025, 1, 1) + timedelta(hours=offset_hours)
    return {"id_cambio": id_cambio, "registrado": changed_at, "borrado": borrado, **row}


def total(posicion, lote, cliente_id, total_vuelos, **values) -> dict:
    keys = {"posicion": posicion, "lote": lote, "cliente_id": cliente_id}
    return {**keys, "nombre": "Zuria", "total_vuelos": total_vuelos, **values}


def lines(*texts) -> list[dict]:
    return [
        {"posicion": position, "texto": text} for position, text in enumerate(texts, 1)
    ]
