"""Detect spelling variants in label columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import normalize_label, plain_label
from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint
from flightmart.schemas.operational import BOOKINGS, CREW, CUSTOMERS, FLIGHTS, ROUTE
from flightmart.sources.operational import Sources

LABEL_COLUMNS = {
    FLIGHTS: ["origen", "destino", "clase", "estado"],
    CUSTOMERS: ["pais", "nivel_frecuencia"],
    BOOKINGS: ["clase", "estado"],
    CREW: ["rol"],
}


def label_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each label's spelling variants with its canonical spelling, for use in cleaning.

    ``splits_reports`` flags variants that appear as a separate label in reports. This includes all
    airport variants, since airports are compared exactly. For other labels, loads and reports
    ignore case and surrounding whitespace but are accent-sensitive.
    """
    differs_when_normalized = normalize_label("spelling") != normalize_label(
        "usual_spelling"
    )
    splits_reports = F.col("column_name").isin(*ROUTE) | differs_when_normalized
    return find_spelling_variants(Sources(spark, source_dir)).withColumn(
        "splits_reports", splits_reports
    )


def find_spelling_variants(sources: Sources) -> DataFrame:
    """Map each non-canonical spelling to the most frequent spelling of its label in that column."""
    values = union_all(
        sources.read(table)
        .withColumn("tabla", F.lit(table.name))
        .unpivot("tabla", columns, "column_name", "spelling")
        for table, columns in LABEL_COLUMNS.items()
    )
    spelling_counts = (
        values.dropna().groupBy(*values.columns).agg(F.count("*").alias("row_count"))
    )
    spellings = checkpoint(spelling_counts.withColumn("label", plain_label("spelling")))
    label_key = ["tabla", "column_name", "label"]
    canonical = F.expr(
        "min_by(spelling, struct(-row_count, spelling)) AS usual_spelling"
    )
    with_canonical = lookup_join(
        spellings, spellings.groupBy(*label_key).agg(canonical), label_key
    ).drop("label")
    return with_canonical.filter("spelling <> usual_spelling")
