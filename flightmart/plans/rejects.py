"""Load valid rows into a target table and quarantine invalid rows in a rejects table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.constraints import filter_valid_rows, any_of, rejected
from flightmart.runtime import run_concurrently, write_with_metrics
from flightmart.sources.table import Table
from flightmart.tablespec import REASONS_COLUMN

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded, rejected and changed (inserted or updated) rows for a batch."""

    loaded: int
    rejected: int
    changed: int


def update_rejects(validated: DataFrame, rejects_table: Table) -> None:
    """Upsert a batch's rejected rows and delete earlier rejects that are now valid."""
    rejects_table.remove_keys(filter_valid_rows(validated))
    rejects_table.replace_by_key(rejected(validated))


def load_with_rejects(
    validated: DataFrame, target: Table, rejects_table: Table
) -> LoadReport:
    """Upsert a batch's valid rows into ``target`` and its invalid rows into ``rejects_table``.

    Logs a warning if any rows are rejected or the batch has no valid rows.
    """
    is_valid = F.col(REASONS_COLUMN) == ""
    required_columns = {**rejects_table.spec.columns, **target.spec.columns}
    # Only the few rejected rows need the source-only columns, so null them out for valid rows.
    source_only = required_columns.keys() - {
        *target.spec.columns,
        *rejects_table.spec.key,
        REASONS_COLUMN,
    }
    pruned = validated.withColumns(
        {name: F.when(~is_valid, F.col(name)) for name in source_only}
    )
    validated, counts = write_with_metrics(
        pruned.select(*required_columns),
        loaded=F.count_if(is_valid),
        rejected=F.count_if(~is_valid),
        unkeyed=F.count_if(any_of(map(F.isnull, target.spec.foreign_keys))),
    )
    changed_count, _ = run_concurrently(
        target.spark,
        lambda: target.replace_by_key(filter_valid_rows(validated)),
        lambda: update_rejects(validated, rejects_table),
    )
    name = target.spec.name
    report = LoadReport(counts["loaded"], counts["rejected"], changed_count)
    log.info("%s: %s", name, report)
    if report.rejected:
        message = "%s: dropped %d rows, %d of them for missing keys; see %s"
        log.warning(
            message, name, report.rejected, counts["unkeyed"], rejects_table.spec.name
        )
    if not report.loaded:
        log.warning("%s: no row is left to load", name)
    return report
