"""Parse typed values from raw text lines: SQL dumps and CSV records.

Spark's ``from_csv`` tolerates stray quotes and cannot distinguish ``NULL`` from ``'NULL'``. Lines
that need individual validation are matched against a strict regex instead. The patterns use
possessive quantifiers, so they run in linear time and do not overflow the stack on long values.
"""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import empty_as_null
from flightmart.operators.numbering import number_rows
from flightmart.tablespec import TableSpec

_SQL_TEXT = "'(?:[^']++|'')*+'"
_SQL_INTEGER = "-?[0-9]++"
_SQL_LITERALS = {"string": _SQL_TEXT, "date": "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"}

_CSV_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_INTEGER = r"\A(-?[0-9]++)(?:\.0)?\z"


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as ``posicion, texto``, numbering the lines from 1 in file-name order."""
    lines = spark.read.text(location).selectExpr(
        "value AS texto",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    return number_rows(lines, ["file", "split", "line"], "posicion").select(
        "posicion", "texto"
    )


def build_insert_prefix(spec: TableSpec) -> str:
    """Return the prefix of a table's ``INSERT`` statement, up to the opening parenthesis."""
    return f"INSERT INTO {spec.name.capitalize()} VALUES "


def build_insert_statement(spec: TableSpec) -> Column:
    """Serialize a table row as an ``INSERT`` statement that :func:`parse_inserts` can parse."""

    def to_sql_literal(name: str, sql_type: str) -> Column:
        text = F.col(name).cast("string")
        quote = F.lit("'")
        if sql_type in _SQL_LITERALS:
            text = F.concat(quote, F.replace(text, quote, F.lit("''")), quote)
        return F.coalesce(text, F.lit("NULL"))

    values = F.concat_ws(", ", *starmap(to_sql_literal, spec.columns.items()))
    return F.concat(F.lit(f"{build_insert_prefix(spec)}("), values, F.lit(");"))


def parse_inserts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter to lines that start a single-row ``INSERT`` into the table and parse its columns.

    ``well_formed`` indicates whether the statement has one correctly typed value per column and a
    non-null key. The parsed columns are only meaningful for well-formed statements.
    """
    prefix = build_insert_prefix(spec)
    values = F.substr("texto", F.lit(len(prefix) + 1))
    patterns = (
        _SQL_LITERALS.get(sql_type, _SQL_INTEGER) for sql_type in spec.columns.values()
    )
    values_pattern = ",".join(f" *+(?:{pattern}|NULL) *+" for pattern in patterns)
    is_match = values.rlike(rf"\A\({values_pattern}\);\z")
    literals = F.regexp_extract_all(
        values, F.lit(f"{_SQL_TEXT}|{_SQL_INTEGER}|NULL"), 0
    )
    statements = lines.filter(F.col("texto").startswith(prefix))
    tokenized_df = _with_column_evaluated_once(
        statements, "_literals", F.when(is_match, literals)
    )

    columns = {}
    checks = [f"{name} IS NOT NULL" for name in spec.key]
    for index, (name, sql_type) in enumerate(spec.columns.items()):
        literal = f"_literals[{index}]"
        text = _unquote_sql(literal, "'") if sql_type in _SQL_LITERALS else literal
        columns[name] = F.expr(
            f"IF({literal} = 'NULL', NULL, try_cast({text} AS {sql_type}))"
        )
        if sql_type != "string":
            checks.append(f"({literal} = 'NULL' OR {name} IS NOT NULL)")
    parsed_df = tokenized_df.withColumns(columns)
    return parsed_df.withColumn("well_formed", F.expr(" AND ".join(checks))).drop(
        "_literals"
    )


def with_csv_record(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add string and integer ``columns`` parsed from the CSV record in ``texto``.

    Empty fields become null, and integers may end in ``.0``. ``well_formed`` indicates whether the
    line is valid CSV with the expected field count; ``numbers_fit``, whether all integers parsed.
    """
    is_match = F.col("texto").rlike(rf"\A{','.join([_CSV_FIELD] * len(columns))}\z")
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "texto"), F.lit(f",({_CSV_FIELD})"), 1
    )

    values = {}
    integers_valid = F.lit(True)
    for index, (name, sql_type) in enumerate(columns.items()):
        values[name] = text = empty_as_null(
            F.expr(_unquote_sql(f"_fields[{index}]", '"'))
        )
        if sql_type != "string":
            values[name] = F.regexp_extract(text, _CSV_INTEGER, 1).try_cast(sql_type)
            integers_valid &= text.isNull() | values[name].isNotNull()
    flags = {"well_formed": F.isnotnull("_fields"), "numbers_fit": integers_valid}
    tokenized_df = _with_column_evaluated_once(
        lines, "_fields", F.when(is_match, fields)
    )
    return tokenized_df.withColumns({**values, **flags}).drop("_fields")


def _unquote_sql(expr: str, quote: str) -> str:
    """Return SQL that strips the enclosing quotes from ``expr`` and unescapes doubled quotes."""
    quote_sql = f"chr({ord(quote)})"
    inner = f"replace(substr({expr}, 2, length({expr}) - 2), repeat({quote_sql}, 2), {quote_sql})"
    return f"IF(startswith({expr}, {quote_sql}), {inner}, {expr})"


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it.
    Wrapping the expression in a single-row generator prevents this.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
