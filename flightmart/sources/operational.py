"""Read-only access to the operational source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.dedupe import keep_last
from flightmart.operators.joins import bloom_anti_join
from flightmart.runtime import new_scratch_folder, written
from flightmart.schemas import operational
from flightmart.sources.files import Folder
from flightmart.sources.table import Table
from flightmart.tablespec import TableSpec


class Sources:
    """Source tables at ``<location>/<name>.parquet``, each a file or a folder of files.

    Tables are read with their declared schemas. ``location`` may also be a folder containing a
    restored dump. ``overrides`` supplies individual tables from another source, such as a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        overrides: Mapping[TableSpec, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._overrides = dict(overrides or {})
        self._side_tables: dict[TableSpec, Table] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a source table."""
        if spec in self._overrides:
            return self._overrides[spec]
        folder = Folder(self.spark, str(self.location))
        file_name = f"{spec.name}.parquet"
        if not folder.exists(file_name):
            restored_table = Table(self.spark, folder.path(spec.name), spec)
            if restored_table.exists():
                return restored_table.read()
        return self.spark.read.schema(spec.schema).parquet(folder.path(file_name))

    @property
    def flights(self) -> DataFrame:
        """One row per flight."""
        return self.read(operational.FLIGHTS)

    @property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self.read(operational.CUSTOMERS)

    @property
    def bookings(self) -> DataFrame:
        """One row per booking."""
        return self.read(operational.BOOKINGS)

    @property
    def delays(self) -> DataFrame:
        """One row per logged delay; a flight can have zero or more."""
        return self.read(operational.DELAYS)

    @property
    def deliveries(self) -> DataFrame:
        """Raw customer totals; a customer may be duplicated within and across deliveries."""
        return self.read(operational.DELIVERIES)

    def side_table(self, spec: TableSpec, df: DataFrame) -> Table:
        """Materialize data derived from these sources as a scratch lookup table for a stream.

        The table is written once. To pick up later source rows, restart the stream with a new
        ``Sources`` instance.
        """
        if spec not in self._side_tables:
            table = Table(self.spark, new_scratch_folder(self.spark, spec.name), spec)
            table.overwrite(df)
            self._side_tables[spec] = table
        return self._side_tables[spec]

    def replacing(self, overrides: Mapping[TableSpec, DataFrame]) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(self.spark, self.location, {**self._overrides, **overrides})

    def latest_changes(self, spec: TableSpec, deletions: bool = True) -> DataFrame:
        """Return the latest change log record for each key, optionally ignoring deletions."""
        change_log = self.read(operational.CHANGE_LOGS[spec])
        changes = change_log if deletions else change_log.filter("NOT borrado")
        return keep_last(changes, spec.key, operational.CHANGE_ORDER)

    def after_changes(self, spec: TableSpec) -> "Sources":
        """Return a copy of these sources with one table's full change log applied.

        The updated table is materialized because a load reads it several times.
        """
        latest_df = self.latest_changes(spec)
        unchanged_df = bloom_anti_join(self.read(spec), latest_df.select(*spec.key))
        upserts_df = latest_df.filter("NOT borrado").select(*spec.columns)
        return self.replacing({spec: written(unchanged_df.unionByName(upserts_df))})
