"""Declarative specification of a table's schema and constraints."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

REASONS_COLUMN = "reasons"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and constraints.

    Attributes:
        columns: Spark SQL type of each column, in order.
        key: The primary key.
        unique: The natural key of a dimension whose primary key is a surrogate.
        required: Non-nullable columns outside the primary key.
        max_length: Maximum string length per column, in code points.
        defaults: SQL literal to use when a column is missing from a batch.
        foreign_keys: The table whose primary key each foreign key column references.
        times_of_day: String columns in ``HH:mm`` format that map to a database time type.
        layout: Sort columns for stored rows, which enable data skipping when filtered on.
        present_if: SQL predicate for stored rows. Writing a row that fails it deletes that key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, "TableSpec"] = field(default_factory=dict)
    times_of_day: tuple[str, ...] = ()
    layout: tuple[str, ...] = ()
    present_if: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def natural_key(self) -> tuple[str, ...]:
        """The columns used to match source rows to stored rows."""
        return self.unique or self.key

    def types_of(self, *names: str) -> dict[str, str]:
        """Return the named columns with their types, to declare a related table."""
        return {name: self.columns[name] for name in names}

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, matching columns by name.

        Missing columns are filled with their default, or null. Explicit nulls are preserved.
        """
        return df.selectExpr(*self.select_list(supplied=df.columns))

    def select_list(self, supplied: Collection[str] = ()) -> list[str]:
        """Return a SQL cast per column, using its default or null if it is not in ``supplied``."""
        exprs = {**self.defaults, **{name: name for name in supplied}}
        return [
            f"CAST({exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0).selectExpr(*self.select_list()).limit(0)

    def rejects(self, columns: Mapping[str, str], key: tuple[str, ...]) -> "TableSpec":
        """Return the spec of the quarantine table for rejected rows and their rejection reasons."""
        return TableSpec(
            f"{self.name}_rechazos", {**columns, REASONS_COLUMN: "string"}, key
        )
