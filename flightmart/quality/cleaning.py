"""Clean the operational tables before they are loaded, recording an outcome for every row.

Four steps run in order: standardize label spellings, quarantine rows that reference a missing
customer or flight, deduplicate customers, and deduplicate the bookings and delays that are then
identical except for their id.

Few rows need cleaning, so each step first identifies the affected rows from keys or hashes alone
and joins only those back to the full rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.constraints import any_of
from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join, with_group_figures
from flightmart.quality.duplicates import find_customer_duplicates
from flightmart.quality.spellings import LABEL_COLUMNS, find_spelling_variants
from flightmart.runtime import run_concurrently, written
from flightmart.schemas.operational import CUSTOMERS, OPERATIONAL_TABLES
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.tablespec import TableSpec


def build_quarantine_spec(table: TableSpec) -> TableSpec:
    """Build the quarantine table spec for the original values of orphaned and merged rows."""
    columns = {**table.columns, "outcome": "string", "kept_id": "string"}
    return TableSpec(f"{table.name}_cuarentena", columns, table.key)


def clean_sources(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write cleaned copies of the five operational tables and return the outcome of every row.

    The target directory can then be used as the source of any job that reads only those tables.
    """
    sources = Sources(spark, source_dir)
    target = Warehouse(spark, target_dir)
    variants = written(find_spelling_variants(sources))
    cleaned: dict[TableSpec, DataFrame] = {}

    def clean_table(table: TableSpec) -> None:
        null_original = F.lit(None).cast(f"struct<{table.schema}>")
        rows = _standardize_spellings(
            sources.read(table).withColumn("original", null_original), table, variants
        )
        if table.foreign_keys:
            rows = _with_survivor_id(
                written(_remap_foreign_keys(rows, table, cleaned)), table
            )
        elif table is CUSTOMERS:
            duplicates = written(find_customer_duplicates(rows).drop("group_size"))
            rows = written(rows.join(duplicates, "id_cliente", "left"))
            rows = rows.withColumn("kept_id", F.coalesce("kept_id", "id_cliente"))
        else:
            rows = written(rows).withColumn("kept_id", F.col(table.key[0]))
        cleaned[table] = rows = _with_outcome(rows, table)
        target.table(table).overwrite(rows.filter("original IS NULL"))
        quarantined = rows.filter("original IS NOT NULL").select(
            "original.*", "outcome", "kept_id"
        )
        target.table(build_quarantine_spec(table)).overwrite(quarantined)

    for has_parents in (False, True):
        tables = (
            table
            for table in OPERATIONAL_TABLES
            if bool(table.foreign_keys) == has_parents
        )
        run_concurrently(spark, *(partial(clean_table, table) for table in tables))
    return union_all(
        cleaned[table].selectExpr(
            f"'{table.name}' AS tabla",
            f"{table.key[0]} AS row_id",
            "outcome",
            "kept_id",
        )
        for table in OPERATIONAL_TABLES
    )


def _update_column(
    rows: DataFrame, table: TableSpec, column: str, value: Column
) -> DataFrame:
    """Update a column, saving a row's previous values in ``original`` on its first change."""
    snapshot = F.when(~value.eqNullSafe(F.col(column)), F.struct(*table.columns))
    return rows.withColumns(
        {"original": F.coalesce("original", snapshot), column: value}
    )


def _standardize_spellings(
    rows: DataFrame, table: TableSpec, variants: DataFrame
) -> DataFrame:
    for column in LABEL_COLUMNS.get(table, ()):
        mapping = variants.filter(
            f"tabla = '{table.name}' AND column_name = '{column}'"
        )
        rows = lookup_join(
            rows, mapping.selectExpr(f"spelling AS {column}", "usual_spelling"), column
        )
        canonical = F.coalesce("usual_spelling", column)
        rows = _update_column(rows, table, column, canonical).drop("usual_spelling")
    return rows


def _remap_foreign_keys(
    rows: DataFrame, table: TableSpec, parents: dict[TableSpec, DataFrame]
) -> DataFrame:
    """Remap foreign keys to the surviving parent ids and flag unmatched rows as ``orphan``."""
    remapped = rows.withColumn("orphan", F.lit(False))
    for column, parent in table.foreign_keys.items():
        referenced_ids = rows.select(column).dropna().distinct()
        # Force a sort-merge join: Spark underestimates the size of a wide table's key columns
        # and would broadcast them even when they are too large.
        parent_ids = parents[parent].select(column, "kept_id").hint("merge")
        stale_ids = written(
            referenced_ids.join(parent_ids, column, "left").filter(
                f"NOT kept_id <=> {column}"
            )
        )
        joined = lookup_join(
            remapped, stale_ids.withColumn("lost", F.isnull("kept_id")), column
        )
        joined = joined.withColumn("orphan", F.expr("orphan OR lost IS TRUE"))
        resolved_id = F.expr(f"IF(lost IS NULL, {column}, kept_id)")
        remapped = _update_column(joined, table, column, resolved_id).drop(
            "kept_id", "lost"
        )
    return remapped


def _with_survivor_id(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``kept_id``, the lowest id among duplicate rows, or null for orphans.

    Other rows with a null foreign key keep their own id. A row with a unique hash has no
    duplicates, so only rows that share a hash are compared by value.
    """
    (key,) = table.key
    value_columns = [name for name in table.columns if name != key]
    has_foreign_keys = ~any_of(map(F.isnull, table.foreign_keys))
    hashed = rows.withColumn(
        "row_hash", F.when(has_foreign_keys, F.xxhash64(*value_columns))
    )
    duplicate_hashes = written(hashed.groupBy("row_hash").count().filter("count > 1"))
    with_counts = written(
        lookup_join(hashed, duplicate_hashes, "row_hash").drop("row_hash")
    )
    min_id = F.min(key).alias("kept_id")
    candidates = written(
        with_group_figures(with_counts.filter("count > 1"), value_columns, key, min_id)
    )
    own_id = F.when(~F.col("orphan"), F.col(key))
    return (
        with_counts.filter("count IS NULL")
        .withColumn("kept_id", own_id)
        .unionByName(candidates)
    )


def _with_outcome(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``outcome`` and populate ``original`` only for the rows to quarantine."""
    is_removed = ~F.col("kept_id").eqNullSafe(F.col(table.key[0]))
    outcome = (
        F.when(F.isnull("kept_id"), "orphan")
        .when(is_removed, "merged")
        .when(F.isnotnull("original"), "changed")
        .otherwise("unchanged")
    )
    original = F.when(
        is_removed, F.coalesce("original", F.struct(*table.columns))
    ).alias("original")
    return rows.select(*table.columns, "kept_id", outcome.alias("outcome"), original)
