"""Restore operational tables from a SQL dump with one ``INSERT`` per line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.frames import union_all
from flightmart.operators.joins import with_group_figures
from flightmart.plans.refresh import refresh
from flightmart.runtime import checkpoint, run_concurrently, written
from flightmart.schemas.operational import (
    CUSTOMERS,
    DELIVERIES,
    DUMP_LINES,
    OPERATIONAL_TABLES,
)
from flightmart.schemas.star import WAREHOUSE_TABLES
from flightmart.sources.lines import (
    build_insert_prefix,
    parse_inserts,
    read_numbered_lines,
)
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import TableSpec

DUMP_QUARANTINE = TableSpec(
    "volcado_sql_cuarentena",
    {**DUMP_LINES.columns, "tabla": "string", "outcome": "string"},
    key=("posicion", "texto"),
)


def restore(
    lines: DataFrame,
    database: Warehouse,
    tables: Sequence[TableSpec] = OPERATIONAL_TABLES,
) -> DataFrame:
    """Load the dump's rows for ``tables`` and return the outcome of each of their statements.

    The first well-formed statement for a key is ``loaded``; later duplicates are ``repeated``.
    Duplicate and ``malformed`` statements are quarantined. Existing rows are left unchanged.
    The dump is read only once, to partition its lines by table.
    """
    table_name_exprs = (
        F.when(F.col("texto").startswith(build_insert_prefix(table)), table.name)
        for table in tables
    )
    tagged_lines = written(
        lines.withColumn("tabla", F.coalesce(*table_name_exprs)).dropna(subset="tabla"),
        "tabla",
    )
    tasks = (partial(_restore_table, tagged_lines, database, table) for table in tables)
    outcomes = checkpoint(
        _with_outcome(union_all(run_concurrently(database.spark, *tasks)))
    )
    rejected_lines = tagged_lines.join(
        outcomes.filter("outcome <> 'loaded'"), ["posicion", "tabla"]
    )
    database.table(DUMP_QUARANTINE).insert_unseen(rejected_lines)
    return outcomes.select("posicion", "tabla", "row_id", "outcome")


def dump_restore(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    dump_file: str | None = None,
) -> DataFrame:
    """Restore the five operational tables from a SQL dump and report each statement's outcome.

    Reads the text file ``dump_file`` in ``source_dir`` if given, otherwise the dump lines table.
    """
    lines = _read_dump_lines(Sources(spark, source_dir), dump_file)
    return restore(lines, Warehouse(spark, warehouse_dir))


def dump_load_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore only the customers table from a SQL dump, preserving text values exactly."""
    database = Warehouse(spark, warehouse_dir)
    restore(Sources(spark, source_dir).read(DUMP_LINES), database, [CUSTOMERS])
    return database.read(CUSTOMERS)


def refresh_from_dump(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    dump_file: str | None = None,
) -> DataFrame:
    """Build the warehouse from a SQL dump alone and return the row count of each table.

    The restored tables are stored alongside the warehouse tables. A dump has no customer totals,
    so the customer summary is created but no rows are added to it.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    restore(_read_dump_lines(sources, dump_file), warehouse)
    restored = {table: warehouse.read(table) for table in OPERATIONAL_TABLES}
    refresh(
        sources.replacing({**restored, DELIVERIES: DELIVERIES.empty(spark)}), warehouse
    )
    return warehouse.row_counts([*OPERATIONAL_TABLES, *WAREHOUSE_TABLES])


def _read_dump_lines(sources: Sources, dump_file: str | None) -> DataFrame:
    if dump_file is None:
        return sources.read(DUMP_LINES)
    return read_numbered_lines(sources.spark, f"{sources.location}/{dump_file}")


def _restore_table(
    lines: DataFrame, database: Warehouse, table: TableSpec
) -> DataFrame:
    """Load one table and return its statements with their key as ``row_id`` (null if malformed)."""
    table_lines = lines.filter(F.col("tabla") == table.name)
    statements = checkpoint(parse_inserts(table_lines, table).drop("texto"))
    valid_rows = statements.filter("well_formed").select("posicion", *table.columns)
    database.table(table).insert_unseen(valid_rows, order=["posicion"])
    row_id = f"IF(well_formed, {table.key[0]}, NULL) AS row_id"
    return statements.selectExpr("posicion", "tabla", row_id)


def _with_outcome(statements: DataFrame) -> DataFrame:
    first_position = F.min("posicion").alias("first_posicion")
    with_first_position = with_group_figures(
        statements, ["row_id", "tabla"], "posicion", first_position
    )
    outcome = (
        F.when(F.isnull("row_id"), "malformed")
        .when(F.col("posicion") > F.col("first_posicion"), "repeated")
        .otherwise("loaded")
    )
    return with_first_position.withColumn("outcome", outcome)
