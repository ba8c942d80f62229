"""Calendar attributes and timezone-naive time helpers, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

_EPOCH = datetime(1970, 1, 1)
_CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer ``yyyymmdd`` key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date falls on a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Month and day names are English; Monday is 0."""
    return {
        "fecha_key": date_key(date_col),
        "anio": F.year(date_col),
        "trimestre": F.quarter(date_col),
        "mes_num": F.month(date_col),
        "mes_nombre": F.date_format(date_col, "MMMM"),
        "dia_mes": F.dayofmonth(date_col),
        "dia_semana_num": F.weekday(date_col),
        "dia_semana_nom": F.date_format(date_col, "EEEE"),
        "es_fin_semana": is_weekend(date_col).cast("int"),
    }


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def minute_of_day(time_col: Column | str) -> Column:
    """Parse ``HH:mm`` into minutes since midnight; null for invalid values such as ``24:00``."""
    hours = F.substring(time_col, 1, 2).try_cast("int")
    minutes = F.substring(time_col, 4, 2).try_cast("int")
    return F.when(
        F.regexp_like(time_col, F.lit(_CLOCK_TIME_PATTERN)), hours * 60 + minutes
    )


def epoch_minute(date_col: Column | str, time_col: Column | str) -> Column:
    """Convert a date and an ``HH:mm`` time to minutes since the Unix epoch."""
    return F.unix_date(date_col).cast("bigint") * MINUTES_PER_DAY + minute_of_day(
        time_col
    )


def datetime_to_epoch_minute(dt: datetime) -> int:
    """Convert a naive datetime to an :func:`epoch_minute`, rounding up."""
    return -((_EPOCH - dt) // timedelta(minutes=1))


def epoch_minute_to_timestamp(minute_col: Column | str) -> Column:
    """Convert an :func:`epoch_minute` to a timestamp without time zone."""
    return F.timestamp_add("MINUTE", minute_col, F.expr(f"TIMESTAMP_NTZ '{_EPOCH}'"))
