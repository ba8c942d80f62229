"""Tests comparing column expressions with pure Python reference implementations."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from flightmart.functions.airline import (
    customer_category,
    flight_is_cancelled,
    route_label,
)
from flightmart.functions.dates import (
    epoch_minute,
    datetime_to_epoch_minute,
    epoch_minute_to_timestamp,
)
from flightmart.functions.ratios import percent_decimal, percent_float
from flightmart.functions.text import WHITE_SPACE, plain_label, strip
from flightmart.plans.date_dimension import build_calendar
from tests.support import make_df

few_examples = settings(max_examples=8, deadline=None, database=None)
bigints = st.integers(-(2**63), 2**63 - 1) | st.integers(-500, 500)


def evaluate(spark, ddl, rows, expression):
    return [
        value for (value,) in make_df(spark, ddl, rows).select(expression).collect()
    ]


def exact_percent(numerator, denominator):
    if denominator == 0:
        return None
    hundredths = int(abs(Fraction(10000 * numerator, denominator)) + Fraction(1, 2))
    sign = -1 if numerator * denominator < 0 else 1
    return Decimal(sign * hundredths) / 100 if hundredths < 1_000_000 else None


@few_examples
@given(st.lists(st.tuples(bigints, bigints), min_size=20))
@example(
    [(1, 32), (-1, 32), (1, -32), (3, 4000), (5, 0), (1999999, 20000), (999999, 10000)]
)
@example([(10**17 - 1, 32 * 10**17), (2**63 - 1, 1), (-(2**63), -(2**63))])
def test_decimal_percentage_is_exact_and_rounds_half_away_from_zero(spark, ratios):
    actual = evaluate(
        spark, "part bigint, whole bigint", ratios, percent_decimal("part", "whole")
    )
    assert actual == [exact_percent(*ratio) for ratio in ratios]


def test_float_percentage_matches_python_near_rounding_ties(spark):
    ratios = [
        (part, whole) for whole in (1, 32, 4000, 20000) for part in range(1500)
    ] + [(0, 0)]
    actual = evaluate(
        spark, "part bigint, whole bigint", ratios, percent_float("part", "whole")
    )
    assert actual == [round(100 * part / max(whole, 1), 2) for part, whole in ratios]


@few_examples
@given(st.lists(st.text(WHITE_SPACE + "a!~é\x00\u200b😀"), min_size=20))
def test_strip_matches_python(spark, texts):
    actual = evaluate(spark, "text string", zip(texts), strip("text"))
    assert actual == [text.strip() for text in texts]


def test_plain_label_normalizes_case_accents_and_whitespace(spark):
    spellings = ["Básica", "básica", "\tBASICA "]
    assert set(evaluate(spark, "text string", zip(spellings), plain_label("text"))) == {
        "BASICA"
    }


def test_cancellation_flag_is_never_null(spark):
    statuses = zip([" cancelado\t", "Cancelada", None])
    assert evaluate(spark, "estado string", statuses, flight_is_cancelled()) == [
        True,
        False,
        False,
    ]


def test_frequent_customer_threshold_is_ten_flights(spark):
    actual = evaluate(
        spark, "flights int", zip([9, 10, None]), customer_category("flights")
    )
    assert actual == ["Ocasional", "Frecuente", "Ocasional"]


def test_route_label_is_null_when_an_airport_is_null(spark):
    routes = [("A", "B"), ("", ""), ("A", None)]
    actual = evaluate(spark, "origen string, destino string", routes, route_label())
    assert actual == ["A-B", "-", None]


def test_epoch_minute_accepts_only_valid_times_and_ignores_dst(spark):
    dst_start_date = date(2025, 9, 7)
    rows = [
        (dst_start_date, time)
        for time in ("00:30", "24:00", "7:00", "10:00\n", "ab:cd")
    ]
    rows.append((date(1969, 12, 31), "23:59"))
    timestamp = epoch_minute_to_timestamp(epoch_minute("day", "time"))
    expected = [
        datetime(2025, 9, 7, 0, 30),
        None,
        None,
        None,
        None,
        datetime(1969, 12, 31, 23, 59),
    ]
    assert evaluate(spark, "day date, time string", rows, timestamp) == expected
    assert datetime_to_epoch_minute(datetime(1970, 1, 1, 1, 0, 1)) == 61


def test_default_calendar_covers_every_day_of_two_years(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(730)]
    assert [row.asDict() for row in build_calendar(spark).collect()] == [
        {
            "fecha_key": int(day.isoformat().replace("-", "")),
            "fecha_cal": day,
            "anio": day.year,
            "trimestre": (day.month + 2) // 3,
            "mes_num": day.month,
            "mes_nombre": f"{day:%B}",
            "dia_mes": day.day,
            "dia_semana_num": day.weekday(),
            "dia_semana_nom": f"{day:%A}",
            "es_fin_semana": int(day.isoweekday() in (6, 7)),
        }
        for day in days
    ]
