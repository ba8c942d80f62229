"""Column profiling, for choosing warehouse data types and detecting missing values."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.frames import union_all
from flightmart.runtime import written
from flightmart.schemas.operational import OPERATIONAL_TABLES
from flightmart.sources.operational import Sources
from flightmart.tablespec import TableSpec

# Approximate number of distinct values that one task holds in memory.
VALUES_PER_TASK = 1_000_000

# Values at or above this frequency would skew a partition, so they bypass the shuffle.
FREQUENT_SHARE = 0.001

_PROFILE_KEY = ["tabla", "column_name"]


def profile(
    tables: dict[TableSpec, DataFrame], values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Profile every string, integer and date column of the tables, including empty ones.

    The first scan computes counts and min/max values, and estimates the number of tasks needed for
    each column's distinct values. The second computes exact distinct counts separately per column.
    """
    stats = written(
        union_all(_compute_column_stats(table, df) for table, df in tables.items())
    )
    tables_by_name = {table.name: df for table, df in tables.items()}
    distinct_counts = union_all(
        distinct_values(
            tables_by_name[table], column, ceil(estimate / values_per_task)
        ).selectExpr(
            f"'{table}' AS tabla",
            f"'{column}' AS column_name",
            "count(*) AS distinct_count",
        )
        for table, column, estimate in stats.select(*_PROFILE_KEY, "estimate").collect()
    )
    size_columns = ["row_count", "null_count", "distinct_count", "max_length"]
    return stats.join(distinct_counts, _PROFILE_KEY).select(
        *_PROFILE_KEY, *size_columns, "min_value", "max_value"
    )


def distinct_values(df: DataFrame, column: str, tasks: int) -> DataFrame:
    """Return a column's distinct non-null values, spreading the work over at least ``tasks`` tasks.

    A plain ``distinct`` holds all values of a file split in memory before the shuffle, which only
    suits low-cardinality columns.
    """
    values = df.select(column).dropna()
    if tasks <= 1:
        return values.distinct()
    frequent_items = values.freqItems([column], FREQUENT_SHARE).toDF(column)
    frequent = written(frequent_items.select(F.explode(column).alias(column)))
    infrequent = values.join(F.broadcast(frequent), column, "left_anti")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        infrequent.repartition(max(tasks, parallelism), column)
        .distinct()
        .union(frequent)
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max statistics for every operational column."""
    sources = Sources(spark, source_dir)
    return profile({table: sources.read(table) for table in OPERATIONAL_TABLES})


def _compute_column_stats(table: TableSpec, df: DataFrame) -> DataFrame:
    """Return one row per column with the statistics that can be computed in constant memory."""

    def build_stats_struct(name: str, sql_type: str) -> Column:
        length_expr = f"length({name})" if sql_type == "string" else "NULL"
        numeric_expr = "NULL" if sql_type in ("string", "date") else name
        return F.struct(
            F.lit(table.name).alias("tabla"),
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({name}) AS null_count"),
            F.expr(f"approx_count_distinct({name}) AS estimate"),
            F.expr(f"max(int({length_expr})) AS max_length"),
            F.expr(f"min(bigint({numeric_expr})) AS min_value"),
            F.expr(f"max(bigint({numeric_expr})) AS max_value"),
        )

    column_stats = F.array(
        *(build_stats_struct(*column) for column in table.columns.items())
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
