"""Percentage expressions. The warehouse stores decimals and doubles, which round ties differently."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cast_column(value: Column | str, sql_type: str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(sql_type)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` as an unrounded double; null when ``total`` is 0."""
    return F.try_divide(
        _cast_column(part, "double") * 100, _cast_column(total, "double")
    )


def percent_decimal(part: Column | str, total: Column | str) -> Column:
    """Return the percentage of two integers as ``decimal(6,2)``, rounding ties away from zero.

    1 of 32 gives 3.13. The result is null when ``total`` is 0 or the percentage overflows.
    Uses integer division in hundredths to avoid double rounding: decimal division already rounds
    its result, and rounding again gives incorrect values for sums in the trillions.
    """
    part = _cast_column(part, "decimal(20,0)")
    total = _cast_column(total, "decimal(20,0)")
    rounding_offset = F.signum(part).cast("int") * F.abs(total)
    hundredths = F.call_function("div", part * 20000 + rounding_offset, total * 2)
    percentage = (hundredths.cast("decimal(20,0)") / 100).try_cast("decimal(6,2)")
    return F.when(F.abs(part) < F.abs(total) * 100, percentage)


def percent_float(part: Column | str, total: Column | str) -> Column:
    """Return the percentage as a double, rounding its exact binary value to two decimal places.

    1 of 32 gives 3.12, and a ``total`` of 0 gives 0. ``bround`` is unsuitable because it rounds a
    double's shortest decimal representation, so 3 of 4000 would become 0.08 instead of 0.07.
    """
    formatted = F.format_number(F.coalesce(percent(part, total), F.lit(0.0)), 2)
    return F.translate(formatted, ",", "").cast("double")
