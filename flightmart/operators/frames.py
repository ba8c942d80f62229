"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Build a small typed DataFrame from literal rows of strings, numbers and nulls.

    Unlike ``createDataFrame``, this needs no Python worker and the optimizer knows it is small.
    """
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in schema.items())
    parsed = F.from_json(
        F.lit(records_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
