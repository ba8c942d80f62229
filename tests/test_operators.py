"""Tests comparing the generic operators with brute-force results on skewed data."""

import math
import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from flightmart.operators.blocks import BLOCK_COLUMN, BlockWindow
from flightmart.operators.constraints import (
    find_primary_key_violations,
    find_orphan_rows,
    find_duplicate_keys,
)
from flightmart.operators.dedupe import keep_first, keep_last
from flightmart.operators.frames import literal_table
from flightmart.operators.heavy_hitters import heavy_hitters
from flightmart.operators.joins import (
    left_join_children,
    lookup_join,
    with_group_figures,
)
from flightmart.operators.numbering import number_rows
from flightmart.operators.ranking import histogram, median, percentile, top_per_group
from tests.support import make_df, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def events():
    """Return (owner, moment, amount) rows; half share one owner and some have a null owner."""
    rng = random.Random(3)
    owners = ["hot"] * 10 + [None] * 3 + list("abcdxyz")
    return [
        (rng.choice(owners), moment, rng.randint(-(2**18), 2**18))
        for moment in range(600)
    ]


@pytest.fixture(scope="module")
def event_rows(scattered, events):
    return make_df(
        scattered, "owner string, moment int, amount int", events
    ).repartition(5)


def group_by_owner(events):
    return [
        list(rows) for _, rows in groupby(sort_rows(events), key=lambda event: event[0])
    ]


def test_row_numbers_are_dense_and_independent_of_partitioning(spark, scattered):
    names = [f"{letter}{number}" for letter in "aZé😀～" for number in range(100)]
    expected = [(name, number) for number, name in enumerate(sorted(names), 1)]
    for session, num_partitions in ((spark, 1), (scattered, 7)):
        df = make_df(session, "name string", zip(names + names[::7])).repartition(
            num_partitions
        )
        assert collect_sorted(number_rows(df, ["name"], "number")) == expected


def test_block_window_splits_hot_key_and_matches_standard_window(events, event_rows):
    window = BlockWindow(["owner"], ["moment"])
    blocks_df = window.cut(event_rows)
    assert blocks_df.filter("owner = 'hot'").select(BLOCK_COLUMN).distinct().count() > 1

    df = window.with_running_sums(blocks_df, so_far=F.col("amount"))
    df = window.with_next(
        window.with_previous(df, "before", "moment"), "after", "moment"
    )
    expected = []
    for rows in group_by_owner(events):
        _, moments, amounts = zip(*rows)
        expected += zip(
            moments, (None, *moments), (*moments[1:], None), accumulate(amounts)
        )
    assert collect_sorted(
        df, "moment", "before.moment", "after.moment", "so_far"
    ) == sort_rows(expected)


def test_block_window_carries_values_across_empty_blocks(scattered):
    window = BlockWindow([], ["id"])
    blocks_df = window.cut(scattered.range(400)).filter("id IN (3, 398)")
    df = window.with_running_sums(
        window.with_previous(blocks_df, "before", "id"), sum=F.col("id")
    )
    assert collect_sorted(df, "id", "before.id", "sum") == [(3, None, 3), (398, 3, 401)]


def test_percentiles_are_exact(events, event_rows):
    histogram_df = histogram(event_rows, ["owner"], "amount")
    result_df = histogram_df.groupBy("owner").agg(
        percentile("amount", 90), median("amount")
    )
    expected = []
    for rows in group_by_owner(events):
        amounts = sorted(amount for _, _, amount in rows)
        p90 = amounts[math.ceil(len(amounts) * 9 / 10) - 1]
        expected.append((rows[0][0], p90, statistics.median(amounts)))
    assert collect_sorted(result_df) == expected


def test_first_last_and_top_n_rows_per_group(events, event_rows):
    groups = group_by_owner(events)
    assert collect_sorted(keep_first(event_rows, ["owner"], ["moment"])) == [
        rows[0] for rows in groups
    ]
    assert collect_sorted(keep_last(event_rows, ["owner"], ["moment"])) == [
        rows[-1] for rows in groups
    ]
    top_two = [(*row, rank) for rows in groups for rank, row in enumerate(rows[:2], 1)]
    assert (
        collect_sorted(top_per_group(event_rows, ["owner"], ["moment"], 2)) == top_two
    )


def test_keep_last_preserves_entire_row_and_breaks_ties(spark):
    versions = [(1, 1, "old"), (1, 2, None), (2, 1, "b"), (2, 1, "a")]
    df = make_df(spark, "id int, version int, text string", versions)
    assert collect_sorted(keep_last(df, ["id"], ["version"])) == [
        (1, 2, None),
        (2, 1, "b"),
    ]


def test_lookup_join_is_null_safe_only_with_match_nulls(spark):
    df = make_df(spark, "id string", zip(["", "b", None]))
    lookup_df = make_df(spark, "id string, found int", [("", 1), (None, 2)])
    assert collect_sorted(lookup_join(df, lookup_df, "id")) == [
        (None, None),
        ("", 1),
        ("b", None),
    ]
    assert collect_sorted(lookup_join(df, lookup_df, "id", match_nulls=True)) == [
        (None, 2),
        ("", 1),
        ("b", None),
    ]


def test_group_aggregates_are_added_to_every_row_without_partition_skew(
    events, event_rows
):
    result_df = with_group_figures(
        event_rows, ["owner"], "moment", F.count("*").alias("size")
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    sizes = Counter(owner for owner, _, _ in events)
    assert sort_rows(row[:-1] for row in rows) == sort_rows(
        (*row, sizes[row[0]]) for row in events
    )
    assert (
        max(Counter(row.task for row in rows if row.owner == "hot").values())
        < sizes["hot"] / 2
    )


def test_left_join_children_returns_all_matches_and_unmatched_parents(spark):
    parent_df = make_df(spark, "id int", zip([1, 2]))
    child_df = make_df(
        spark, "id int, child string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    assert collect_sorted(left_join_children(parent_df, child_df, "id")) == [
        (1, "a"),
        (1, "b"),
        (2, None),
    ]


def test_nulls_violate_primary_keys_but_not_unique_or_foreign_keys(spark):
    df = make_df(spark, "id int", zip([1, 1, 2, 3, None, None]))
    expected_violations = [(None, 2, "null_key"), (1, 2, "repeated_key")]
    assert (
        collect_sorted(find_primary_key_violations(df, ["id"])) == expected_violations
    )
    assert collect_sorted(find_duplicate_keys(df, ["id"])) == [(1, 2)]
    assert collect_sorted(
        find_orphan_rows(df, make_df(spark, "id int", zip([1, 2])), "id")
    ) == [(3,)]


def test_heavy_hitters_are_exact_among_many_rare_values(spark):
    values = (
        ["hot"] * 1000 + ["just"] * 40 + ["short"] * 39 + [str(n) for n in range(2921)]
    )
    random.Random(1).shuffle(values)
    df = make_df(spark, "id string", zip(values + [None] * 500)).repartition(6)
    expected = [
        (value, n, 4000) for value, n in sorted(Counter(values).items()) if n >= 40
    ]
    assert collect_sorted(heavy_hitters(df, "id", 0.01)) == expected


def test_literal_table_preserves_types_nulls_and_quotes(spark):
    rows = [('it\'s "é"\\', None), (None, 2**40)]
    df = literal_table(spark, {"text": "string", "number": "bigint"}, rows)
    assert (df.dtypes, df.collect()) == (
        [("text", "string"), ("number", "bigint")],
        rows,
    )
