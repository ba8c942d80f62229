"""Tests that column statistics are exact and the distinct values per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from flightmart.quality.profile import distinct_values, profile
from flightmart.tablespec import TableSpec
from tests.support import collect_sorted

COLUMNS = {"code": "string", "owner": "int", "day": "date", "note": "string"}
TICKETS = TableSpec("tickets", COLUMNS, key=("code",))


def tickets(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "concat('T', id) AS code",
        "int(CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id END) AS owner",
        "date_from_unix_date(int(id % 1500)) AS day",
        "string(NULL) AS note",
    )


@pytest.mark.parametrize("values_per_task", [500, 1_000_000])
def test_statistics_are_exact_regardless_of_partitioning(spark, values_per_task):
    assert collect_sorted(
        profile({TICKETS: tickets(spark, 9000)}, values_per_task)
    ) == [
        ("tickets", "code", 9000, 0, 9000, 5, None, None),
        ("tickets", "day", 9000, 0, 1500, None, None, None),
        ("tickets", "note", 9000, 9000, 0, None, None, None),
        ("tickets", "owner", 9000, 3000, 3001, None, -7, 8998),
    ]


@pytest.mark.parametrize("size", [30_000, 90_000])
def test_values_per_task_stay_bounded_as_cardinality_grows(spark, size):
    df = distinct_values(tickets(spark, size), "code", tasks=size // 1000)
    partition_sizes = [
        count
        for (count,) in collect_sorted(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == size
    assert max(partition_sizes) < 1500
