"""Integrity constraint checks. Parquet enforces none, so rows are validated before writing."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.tablespec import REASONS_COLUMN, TableSpec

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


@dataclass(frozen=True, eq=False)
class ValueRule:
    """A column rule with its violation condition (``broken``) and offending number (``found``)."""

    column: str
    violation: str
    broken: Column
    found: Column


def not_null(column: str) -> ValueRule:
    """Require a non-null value. Empty strings are valid."""
    return ValueRule(column, "missing", F.isnull(column), F.lit(None))


def max_length_rule(column: str, max_length: int) -> ValueRule:
    """Allow strings of at most ``max_length`` code points, or null."""
    length = F.length(column)
    return ValueRule(column, "too_long", length > max_length, length)


def integer_range_rule(column: str, integer_type: str) -> ValueRule:
    """Allow values within the range of ``integer_type``, or null."""
    bound = 1 << (_INTEGER_BITS[integer_type] - 1)
    out_of_range = F.expr(f"{column} NOT BETWEEN {-bound} AND {bound - 1}")
    return ValueRule(column, "out_of_range", out_of_range, F.col(column))


def declared_rules(table: TableSpec, columns: Iterable[str]) -> list[ValueRule]:
    """Return the not-null and max-length rules that ``table`` declares for ``columns``."""
    rules = []
    for column in columns:
        if column in (*table.key, *table.required):
            rules.append(not_null(column))
        if column in table.max_length:
            rules.append(max_length_rule(column, table.max_length[column]))
    return rules


def violates_any(rules: Iterable[ValueRule]) -> Column:
    """Return whether a row violates at least one rule. Never null."""
    return any_of(rule.broken for rule in rules)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. Never null."""
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)


def list_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def with_rejection_reasons(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add a ``reasons`` column listing each violated rule of ``table`` as ``column:violation``."""
    rules = declared_rules(table, df.columns)
    conditions = {f"{rule.column}:{rule.violation}": rule.broken for rule in rules}
    return df.withColumn(REASONS_COLUMN, list_reasons(conditions))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reasons``, dropping that column."""
    return df.filter(f"{REASONS_COLUMN} = ''").drop(REASONS_COLUMN)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with rejection ``reasons``."""
    return df.filter(f"{REASONS_COLUMN} <> ''")


def find_rule_violations(
    df: DataFrame, id_column: str, rules: Sequence[ValueRule]
) -> DataFrame:
    """Return ``row_id, column_name, violation, found`` for every rule that a row violates."""

    def build_violation(rule: ValueRule) -> Column:
        details = F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.violation).alias("violation"),
            rule.found.cast("bigint").alias("found"),
        )
        return F.when(rule.broken, details)

    violations = F.inline(F.array(*map(build_violation, rules)))
    exploded = df.select(F.col(id_column).cast("string").alias("row_id"), violations)
    return exploded.dropna(subset="violation")


def find_duplicate_keys(df: DataFrame, key: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the keys that violate a unique constraint, with ``row_count`` and any extra ``aggs``.

    As in SQL, a key that contains a null is exempt.
    """
    grouped = df.dropna(subset=list(key)).groupBy(*key)
    return grouped.agg(F.count("*").alias("row_count"), *aggs).filter("row_count > 1")


def find_primary_key_violations(
    df: DataFrame, key: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with the ``violation`` type."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    violation = f"CASE WHEN {has_null} THEN 'null_key' WHEN row_count > 1 THEN 'repeated_key' END"
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"), *aggs)
    return key_counts.withColumn("violation", F.expr(violation)).dropna(
        subset="violation"
    )


def find_orphan_rows(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Return the child rows whose non-null foreign key ``column`` matches no parent."""
    return lookup_join(
        children.dropna(subset=column), parents.select(column), column, "left_anti"
    )
