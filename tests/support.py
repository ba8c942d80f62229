"""Helpers shared by the tests."""

import importlib.util
import math
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.files import Folder
from flightmart.tablespec import TableSpec
from tests.rows import SOURCE_TABLES, arrow_schema


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Build a DataFrame from tuples."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def passed_to(module, function: str):
    """Spy on a function in ``module`` and capture the DataFrames passed as its first argument."""
    original = getattr(module, function)
    captured_dfs = []

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original(df, *args, **kwargs)

    with patch.object(module, function, spy):
        yield captured_dfs


@contextmanager
def failing_once(table: TableSpec, successes: int = 0, after_storing: bool = False):
    """Allow ``successes`` loads of a table, then fail the next just before or after its commit."""
    original_publish = Folder.publish_text
    attempts = count()

    def publish_or_fail(folder, name, text):
        should_fail = (
            folder.location.endswith(f"/{table.name}") and next(attempts) == successes
        )
        if after_storing or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns of a DataFrame as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(source_dir, f"{table.name}.parquet")
        connection.read_parquet(str(path)).create_view(table.name)
    return connection


def equivalent_sql(job: Callable) -> str | None:
    """Return the query named after the job in its package's ``sql`` module, if there is one."""
    module_name = job.__module__.rpartition(".")[0] + ".sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def diff_against_sql(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, sql: str
) -> list[str]:
    """Return up to five schema or row mismatches between ``actual`` and the result of ``sql``."""
    expected = connection.sql(sql).to_arrow_table()
    actual_columns, expected_columns = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    if actual_columns != expected_columns:
        return [f"columns {actual_columns}, expected {expected_columns}"]
    columns_floats_last = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows, expected_rows = (
        sort_rows(zip(*(table[name].to_pylist() for name in columns_floats_last)))
        for table in (actual, expected)
    )
    mismatches = [
        f"{actual_row}, expected {expected_row}"
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if actual_row != expected_row and not all(map(_same, actual_row, expected_row))
    ]
    if len(actual_rows) != len(expected_rows):
        mismatches.insert(0, f"{len(actual_rows)} rows, expected {len(expected_rows)}")
    return mismatches[:5]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
