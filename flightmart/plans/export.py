"""Export the operational tables as a SQL dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.frames import union_all
from flightmart.operators.numbering import number_rows
from flightmart.runtime import new_scratch_folder
from flightmart.schemas.operational import OPERATIONAL_TABLES
from flightmart.sources.files import VersionedFolder
from flightmart.sources.lines import build_insert_statement
from flightmart.sources.operational import Sources


def dump_export(
    spark: SparkSession, source_dir: str, dump_dir: str | None = None
) -> DataFrame:
    """Export the five operational tables as single-row INSERT statements, parent tables first.

    Reading the output files in filename order yields the statements in order. A later export to
    the same directory supersedes the previous one.
    """
    sources = Sources(spark, source_dir)
    statements = union_all(
        sources.read(table).select(
            F.lit(table_index).alias("table_no"),
            F.col(table.key[0]).alias("row_id"),
            build_insert_statement(table).alias("texto"),
        )
        for table_index, table in enumerate(OPERATIONAL_TABLES)
    )
    dump = number_rows(statements, ["table_no", "row_id"], "posicion").select(
        "posicion", "texto"
    )
    # number_rows leaves the rows sorted within and across partitions.
    VersionedFolder(spark, dump_dir or new_scratch_folder(spark, "dump")).replace(
        dump.select("texto").write.text
    )
    return dump
