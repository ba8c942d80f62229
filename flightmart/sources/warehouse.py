"""A file-based warehouse with one subfolder per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.frames import union_all
from flightmart.runtime import run_concurrently, new_scratch_folder
from flightmart.sources.files import Folder
from flightmart.sources.table import Table
from flightmart.tablespec import TableSpec


class Warehouse:
    """The tables stored under ``location``, which is created along with the first table.

    If no location is given, uses a new, empty warehouse in the shared scratch space for trial runs.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = location or new_scratch_folder(spark, "warehouse")

    def create_tables(self, specs: Iterable[TableSpec]) -> None:
        """Create missing tables, and fail fast if an existing table has a different schema."""
        run_concurrently(
            self.spark, *(self.table(spec).create_if_missing for spec in specs)
        )

    def require(self, spec: TableSpec) -> None:
        """Raise if the table is missing, so a mistyped location is not read as an empty table."""
        if not self.table(spec).exists():
            raise FileNotFoundError(f"There is no table {spec.name} in {self.location}")

    def table(self, spec: TableSpec) -> Table:
        """Open a table for loading."""
        return Table(self.spark, f"{self.location}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current snapshot of a table."""
        return self.table(spec).read()

    def row_counts(self, specs: Iterable[TableSpec]) -> DataFrame:
        """Return the row count of each table as ``tabla, row_count``."""
        return union_all(
            self.read(spec).selectExpr(
                f"'{spec.name}' AS tabla", "count(*) AS row_count"
            )
            for spec in specs
        )

    def register(self, database: str, specs: Iterable[TableSpec]) -> None:
        """Register the tables as SQL views in a catalog database, creating it if needed.

        The views point to the current snapshots. The database is recorded in the warehouse, so
        each refresh can repoint its views once all tables have been loaded.
        """
        db_root = Folder(self.spark, f"{self.location}/_databases")
        location = db_root.path(database).replace("'", "''")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{location}'"
        )
        db_root.make_folder(database)
        for spec in specs:
            folders = self.table(spec).data_folders()
            scans = [
                f"SELECT * FROM parquet.{_quote_identifier(folder)}"
                for folder in folders
            ]
            query = (
                " UNION ALL ".join(scans)
                or f"SELECT {', '.join(spec.select_list())} LIMIT 0"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{spec.name} AS {query}"
            )

    def registered_databases(self) -> list[str]:
        """List the catalog databases in which this warehouse's tables have been registered."""
        return Folder(self.spark, f"{self.location}/_databases").names("*")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
