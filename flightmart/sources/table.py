"""Atomic, key-based loads into Parquet tables.

Spark can neither merge into plain Parquet nor overwrite a table that it is reading. A load
therefore writes a new folder and then commits a small version file listing the table's folders.
Readers see the previous snapshot until the commit, so a load can safely be interrupted at any time.

A load writes only new or changed rows. Small folders are compacted as they accumulate, and the
whole table is rewritten once enough of it has changed. Each table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.dedupe import keep_first, keep_last
from flightmart.operators.frames import union_all
from flightmart.operators.merge import (
    changed_rows,
    replace_rows,
    build_pushdown_filter,
    upserted_rows,
    semi_join,
    without_keys_of,
)
from flightmart.runtime import write_counting
from flightmart.sources.files import Folder
from flightmart.tablespec import TableSpec

MERGE_ABOVE_FOLDERS = 16
REWRITE_ABOVE_PATCHED_SHARE = 0.25
# For smaller tables, a full scan is faster than building a pushdown filter from the batch keys.
SKIP_PAGES_ABOVE_ROWS = 200_000

_Scan = Callable[[Collection[str]], DataFrame]


class SchemaMismatch(Exception):
    """The stored schema differs from the declared one. Tables are never migrated automatically."""


@dataclass(frozen=True)
class _Version:
    """The contents of a version file. Folder names are mapped to their row counts.

    A row in ``patches`` supersedes any row with the same key in ``base`` or in earlier patches.
    """

    schema: str
    number: int = 0
    base: Mapping[str, int] = field(default_factory=dict)
    patches: Mapping[str, int] = field(default_factory=dict)
    batch_id: str | None = None


class Table:
    """A versioned Parquet table. A missing table reads as empty and is created on first load.

    A batch must have unique keys, unless the load is given an ordering to deduplicate by. Loads
    return the number of rows inserted or updated, and leave an existing table unchanged if it is 0.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, location)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later loads do not affect it."""
        return self._rows(self._current(), self._scan)

    def create_if_missing(self) -> None:
        """Create an empty table with the declared schema, unless the table already exists."""
        version = self._current()
        if version.number == 0:
            self._publish(version)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._current().number > 0

    def is_empty(self) -> bool:
        """Return whether the table is empty, using only metadata."""
        return not self._current().base

    def least_row_count(self) -> int:
        """Return the base row count, excluding patches, using only metadata."""
        return sum(self._current().base.values())

    def read_for(self, batch_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows whose natural key is in ``batch_df``, without shuffling the rest.

        For a large table clustered by key, predicate pushdown skips pages that cannot match.
        ``by`` specifies alternative join columns, which must be immutable for a stored row.
        """
        version = self._current()
        if not version.base:
            return self.spec.empty(self.spark)
        keys = batch_df.select(*(by or self.spec.natural_key))
        is_large = sum(version.base.values()) > SKIP_PAGES_ABOVE_ROWS
        predicate = build_pushdown_filter(keys) if is_large else F.lit(True)

        def scan_matching(folders: Collection[str]) -> DataFrame:
            return semi_join(
                self._scan(folders).filter(predicate), keys.distinct(), keys.columns
            )

        return self._rows(version, scan_matching)

    def unseen(self, batch_df: DataFrame, small_batch: bool = False) -> DataFrame:
        """Return the rows of ``batch_df`` whose natural key is not in the table.

        Set ``small_batch`` when the batch is much smaller than the table; see :meth:`read_for`.
        """
        if self.is_empty():
            return batch_df
        existing_df = self.read_for(batch_df) if small_batch else self.read()
        return without_keys_of(batch_df, existing_df, self.spec.natural_key)

    def insert_unseen(self, batch_df: DataFrame, order: Sequence[str] = ()) -> int:
        """Insert only rows with new keys, keeping the first row per key by ``order``."""
        rows = keep_first(batch_df, self.spec.natural_key, order) if order else batch_df
        return self.append(self.unseen(rows))

    def replace_by_key(self, batch_df: DataFrame, order: Sequence[str] = ()) -> int:
        """Upsert full rows, keeping the last row per key by ``order``."""
        rows = self.spec.conform(
            keep_last(batch_df, self.spec.key, order) if order else batch_df
        )
        if not self.is_empty():
            rows = changed_rows(self.read(), rows, self.spec.key)
        return self.patch(rows)

    def upsert_columns(self, batch_df: DataFrame, update: Sequence[str]) -> int:
        """Insert full rows for new keys and set only the ``update`` columns for existing keys."""
        rows = upserted_rows(
            self.read(), self.spec.conform(batch_df), self.spec.key, update
        )
        return self.replace_by_key(rows)

    def overwrite(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``batch_id`` is committed with the data, and the call is a no-op if it matches the last
        committed batch. This makes replaying a streaming batch idempotent.
        """
        version = self._current()
        if batch_id is None or batch_id != version.batch_id:
            self._publish(
                replace(version, base=self._write(rows), patches={}, batch_id=batch_id)
            )

    def remove_keys(self, keys: DataFrame) -> None:
        """Delete rows by key. Intended for small tables, as any match triggers a full rewrite."""
        if self.is_empty():
            return
        existing_df = self.read()
        keys_to_delete = semi_join(keys, existing_df, self.spec.key)
        if not keys_to_delete.isEmpty():
            self.overwrite(without_keys_of(existing_df, keys_to_delete, self.spec.key))

    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new."""
        return self._add(rows, supersedes=False)

    def patch(self, rows: DataFrame, batch_id: str | None = None) -> int:
        """Upsert rows by key without comparing them to existing rows.

        ``batch_id`` has the same effect as in :meth:`overwrite`.
        """
        return self._add(rows, supersedes=True, batch_id=batch_id)

    def data_folders(self) -> list[str]:
        """Compact any patches and return the Parquet folders that make up the current snapshot."""
        version = self._current()
        if version.patches:
            version = self._rewritten(version)
            self._publish(version)
        return [self._folder.path(name) for name in version.base]

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions or interrupted loads.

        Loads never delete them, because a reader may still be using an earlier version.
        """
        version = self._current()
        unused = set(self._folder.names("rows-*")) - {*version.base, *version.patches}
        return [self._folder.path(name) for name in sorted(unused)]

    def _add(
        self, rows: DataFrame, supersedes: bool, batch_id: str | None = None
    ) -> int:
        version = self._current()
        if batch_id is not None and batch_id == version.batch_id:
            return 0
        version = replace(version, batch_id=batch_id or version.batch_id)
        new_folders = self._write(rows, in_ranges=not version.base)
        if supersedes and version.base:
            version = replace(version, patches={**version.patches, **new_folders})
        else:
            version = replace(version, base={**version.base, **new_folders})
        if new_folders or version.number == 0:
            self._publish(self._tidied(version))
        return sum(new_folders.values())

    def _tidied(self, version: _Version) -> _Version:
        base, patches = version.base, version.patches
        if sum(patches.values()) > REWRITE_ABOVE_PATCHED_SHARE * sum(base.values()):
            return self._rewritten(version)
        if len(patches) > MERGE_ABOVE_FOLDERS:
            return replace(
                version, patches=self._write(self._latest_patches(version, self._scan))
            )
        if len(base) > MERGE_ABOVE_FOLDERS:
            to_compact = sorted(base, key=base.get)[: len(base) // 2]
            retained = {
                name: count for name, count in base.items() if name not in to_compact
            }
            return replace(version, base=retained | self._write(self._scan(to_compact)))
        return version

    def _rewritten(self, version: _Version) -> _Version:
        return replace(
            version, base=self._write(self._rows(version, self._scan)), patches={}
        )

    def _write(self, rows: DataFrame, in_ranges: bool = True) -> dict[str, int]:
        """Write a folder in the table's layout. Incremental writes only sort within partitions."""
        rows = self.spec.conform(rows)
        layout = self.spec.layout
        if layout:
            partitioned_df = rows.repartitionByRange(*layout) if in_ranges else rows
            rows = partitioned_df.sortWithinPartitions(*layout)
        return self._folder.fill_new("rows", partial(write_counting, rows))

    def _rows(self, version: _Version, scan: _Scan) -> DataFrame:
        rows = scan(version.base)
        if version.patches:
            rows = replace_rows(
                rows, self._latest_patches(version, scan), self.spec.key
            )
        return rows.filter(self.spec.present_if) if self.spec.present_if else rows

    def _latest_patches(self, version: _Version, scan: _Scan) -> DataFrame:
        patches = [scan([name]) for name in version.patches]
        if len(patches) == 1:
            return patches[0]
        sequenced_dfs = (
            patch.withColumn("_load", F.lit(seq)) for seq, patch in enumerate(patches)
        )
        return keep_last(union_all(sequenced_dfs), self.spec.key, ["_load"]).drop(
            "_load"
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spec.empty(self.spark)
        return self.spark.read.schema(self.spec.schema).parquet(
            *map(self._folder.path, folders)
        )

    def _last_number(self) -> int:
        """Find the latest version by exponential search, since streams create too many to list."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file(number))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1

    def _current(self) -> _Version:
        if not (number := self._last_number()):
            return _Version(self.spec.schema)
        version = _Version(**json.loads(self._folder.read_text(_version_file(number))))
        if version.schema != self.spec.schema:
            raise SchemaMismatch(
                f"{self._folder.location} holds ({version.schema}), not ({self.spec.schema})"
            )
        return version

    def _publish(self, changed: _Version) -> None:
        """Commit ``changed`` as the next version. Fails if that version already exists."""
        version = replace(changed, number=changed.number + 1)
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )


def _version_file(number: int) -> str:
    return f"_version-{number:012d}.json"
