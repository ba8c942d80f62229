"""Tests for atomic, key-based writes to warehouse tables."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightmart.sources import table as table_module
from flightmart.sources.files import Folder
from flightmart.sources.table import SchemaMismatch
from flightmart.tablespec import TableSpec
from tests.support import make_df, sort_rows, collect_sorted

PEOPLE = TableSpec(
    "people",
    {"id": "int", "name": "string", "points": "int"},
    ("id",),
    defaults={"points": "0"},
)
INITIAL_ROWS = [(1, "one", 10), (2, "two", 20)]


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, PEOPLE.schema, rows)


@pytest.fixture
def people(warehouse, batch):
    table = warehouse.table(PEOPLE)
    table.append(batch(*INITIAL_ROWS))
    return table


def list_version_files(warehouse):
    return sorted(Path(warehouse.location).glob("*/_version-*"))


def test_empty_initial_load_creates_table_with_schema(warehouse, batch):
    table = warehouse.table(PEOPLE)
    assert not table.exists()
    table.replace_by_key(batch())
    assert table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        list(PEOPLE.columns.items()),
        0,
    )


def test_insert_skips_existing_keys_and_keeps_first_duplicate(people, batch):
    assert (
        people.insert_unseen(batch((2, "x", 0), (3, "b", 2), (3, "c", 1)), ["points"])
        == 1
    )
    assert collect_sorted(people.read()) == [*INITIAL_ROWS, (3, "c", 1)]


def test_replace_keeps_last_duplicate_and_preserves_other_keys(people, batch):
    assert (
        people.replace_by_key(batch((2, None, 2), (2, "x", 1), (3, "c", 1)), ["points"])
        == 2
    )
    assert collect_sorted(people.read()) == [INITIAL_ROWS[0], (2, None, 2), (3, "c", 1)]


def test_upsert_updates_only_selected_columns_even_to_null(people, batch):
    people.upsert_columns(
        batch((2, "renamed", None), (3, "three", 30)), update=["points"]
    )
    assert collect_sorted(people.read()) == [
        INITIAL_ROWS[0],
        (2, "two", None),
        (3, "three", 30),
    ]
    with pytest.raises(ValueError, match="pints"):
        people.upsert_columns(batch(), update=["pints"])


def test_missing_columns_use_defaults_and_explicit_nulls_are_preserved(spark, people):
    people.append(make_df(spark, "id int", [(3,)]))
    people.append(make_df(spark, "points int, id int", [(None, 4)]))
    assert collect_sorted(people.read()) == [
        *INITIAL_ROWS,
        (3, None, 0),
        (4, None, None),
    ]


def test_empty_and_unchanged_batches_commit_no_new_version(warehouse, people, batch):
    versions_before = list_version_files(warehouse)
    for batch_df in (batch(), batch(*INITIAL_ROWS)):
        assert people.insert_unseen(batch_df) == people.replace_by_key(batch_df) == 0
        assert people.upsert_columns(batch_df, ["name"]) == 0
    assert list_version_files(warehouse) == versions_before
    assert people.unused_folders() == []


def test_failed_write_leaves_table_unchanged(people, batch):
    failing_df = batch((1, "new", 0)).withColumn("name", F.raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        people.patch(failing_df)
    assert collect_sorted(people.read()) == INITIAL_ROWS
    people.patch(batch((1, "new", 0)))
    assert collect_sorted(people.read()) == [(1, "new", 0), INITIAL_ROWS[1]]


def test_reader_snapshot_is_isolated_from_later_writes(people, batch):
    snapshot_df = people.read()
    snapshot_folders = people.data_folders()
    people.overwrite(batch((9, "nine", 90)))
    assert collect_sorted(snapshot_df) == INITIAL_ROWS
    assert people.unused_folders() == snapshot_folders


def test_conflicting_write_fails_without_losing_committed_rows(
    people, batch, monkeypatch
):
    original_publish = Folder.publish_text

    def publish_after_concurrent_write(folder, name, text):
        monkeypatch.undo()
        people.append(batch((3, "quick", 0)))
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        people.append(batch((4, "slow", 0)))
    assert collect_sorted(people.read()) == [*INITIAL_ROWS, (3, "quick", 0)]


def test_schema_mismatch_raises_instead_of_altering_table(warehouse, people):
    widened_spec = replace(PEOPLE, columns={**PEOPLE.columns, "points": "bigint"})
    with pytest.raises(SchemaMismatch):
        warehouse.table(widened_spec).append(people.read())


def test_batch_replay_is_idempotent(people):
    for _ in range(2):
        people.overwrite(
            people.read().withColumn("points", F.col("points") + 1), batch_id="b/0"
        )
    assert collect_sorted(people.read(), "points") == [(11,), (21,)]


def test_mixed_write_sequence_matches_reference_dict(warehouse, batch, monkeypatch):
    monkeypatch.setattr(table_module, "MERGE_ABOVE_FOLDERS", 3)
    rng = random.Random(5)
    table = warehouse.table(PEOPLE)
    expected = {key: (key, "first", 0) for key in range(5, 60)}
    table.append(batch(*expected.values()))
    for step, operation in enumerate("ripprippidpri"):
        rows = {
            key: (key, operation, step) for key in rng.sample([None, *range(10)], 3)
        }
        if operation == "i":
            table.insert_unseen(batch(*rows.values()))
            expected = rows | expected
        elif operation == "d":
            table.remove_keys(batch(*rows.values()))
            expected = {key: row for key, row in expected.items() if key not in rows}
        else:
            (table.patch if operation == "p" else table.replace_by_key)(
                batch(*rows.values())
            )
            expected |= rows
        assert collect_sorted(table.read()) == sort_rows(expected.values())


def test_many_small_appends_trigger_compaction(people, batch, monkeypatch):
    monkeypatch.setattr(table_module, "MERGE_ABOVE_FOLDERS", 3)
    new_rows = [(key, "new", 0) for key in range(3, 9)]
    for row in new_rows:
        people.append(batch(row))
    assert len(people.data_folders()) <= 3
    assert collect_sorted(people.read()) == [*INITIAL_ROWS, *new_rows]


def test_register_exposes_tables_as_sql_views(spark, warehouse, people, batch):
    people.patch(batch((2, "patched", 0)))
    unwritten_spec = replace(PEOPLE, name="nobody")
    warehouse.register("dashboards", [PEOPLE, unwritten_spec])
    assert collect_sorted(spark.table("dashboards.people")) == [
        INITIAL_ROWS[0],
        (2, "patched", 0),
    ]
    assert spark.table("dashboards.nobody").dtypes == list(PEOPLE.columns.items())
