"""Onward connections available to the passengers of each flight.

Joining arrivals to departures would be quadratic at a hub. Instead, departures are aggregated per
minute and summed over a sliding connection window. Flights back to the origin are aggregated the
same way per route and subtracted.

Windows are partitioned by airport and day, with an overlap into the following departures, so a hub
is distributed over one window partition per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import MINUTES_PER_DAY
from flightmart.network.timetable import timed_flights
from flightmart.operators.joins import lookup_join
from flightmart.sources.operational import Sources

MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 240


def count_onward_connections(
    flights: DataFrame, shortest: int, longest: int
) -> DataFrame:
    """Count the connections departing ``shortest`` to ``longest`` minutes after each arrival."""
    if shortest > longest:
        raise ValueError("The shortest connection cannot be longer than the longest.")
    span = longest - shortest
    timetable = timed_flights(flights).withColumn("ready", F.col("arrives") + shortest)
    onward_counts = _count_onward_by_route(
        _aggregate_by_route_minute(timetable, span), span
    )
    arrivals = timetable.selectExpr(
        "id_vuelo", "destino AS airport", "origen AS other", "ready AS minute"
    )
    joined = lookup_join(arrivals, onward_counts, ["airport", "other", "minute"])
    return joined.select("id_vuelo", "connections", "onward_seats", "first_connection")


def flight_connections(
    spark: SparkSession,
    source_dir: str,
    shortest: int = MIN_CONNECTION_MINUTES,
    longest: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Return each flight's connection count, total onward seats and earliest connection."""
    return count_onward_connections(
        Sources(spark, source_dir).flights, shortest, longest
    )


def _aggregate_by_route_minute(timetable: DataFrame, span: int) -> DataFrame:
    """Aggregate flight events per minute for each pair of ``airport`` and ``other`` airport.

    ``wanted`` flags the minutes in which passengers from ``other`` become ready to board. Each
    departure is replicated to every earlier ``day`` whose connection windows can include it.
    """
    events = timetable.selectExpr(f"""stack(2,
            origen, destino, departs, departs - {span}, false, 1, coalesce(capacidad, 0), id_vuelo,
            destino, origen, ready, ready, true, 0, 0, NULL
        ) AS (airport, other, minute, since, wanted, flights, seats, first_flight)""")
    days = (
        f"sequence(floor(since / {MINUTES_PER_DAY}), floor(minute / {MINUTES_PER_DAY}))"
    )
    return (
        events.withColumn("day", F.explode(F.expr(days)))
        .groupBy("minute", "day", "airport", "other")
        .agg(
            F.max("wanted").alias("wanted"),
            F.sum("flights").alias("flights"),
            F.sum("seats").alias("seats"),
            F.min("first_flight").alias("first_flight"),
        )
    )


def _count_onward_by_route(route_minutes: DataFrame, span: int) -> DataFrame:
    """Count departures in the ``span`` minutes from each ``wanted`` minute, excluding returns.

    Range sums are computed as differences of running sums, because Spark would recompute a sliding
    frame for every row. All windows share one shuffle.
    """
    airport_day = Window.partitionBy("day", "airport")
    route_day = Window.partitionBy("day", "airport", "other")

    def sum_onward(name: str) -> Column:
        sums = []
        for partition in (airport_day, route_day):
            window = partition.orderBy("minute")
            through_end = F.sum(name).over(
                window.rangeBetween(Window.unboundedPreceding, span)
            )
            before_start = F.sum(name).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )
            sums.append(through_end - F.coalesce(before_start, F.lit(0)))
        return sums[0] - sums[1]

    totals = route_minutes.repartition("day", "airport").withColumns(
        {"connections": sum_onward("flights"), "onward_seats": sum_onward("seats")}
    )
    cases = "CASE WHEN connections = 0 THEN NULL WHEN next.other = other THEN next.alternative"
    arrivals = _with_next_departure(totals).filter("wanted")
    return arrivals.withColumn(
        "first_connection", F.expr(f"{cases} ELSE next.first_flight END")
    )


def _with_next_departure(route_minutes: DataFrame) -> DataFrame:
    """Add the earliest departure at or after each minute as the struct ``next``.

    Its ``alternative`` field is the first subsequent flight with a different destination.
    """
    airport_day = Window.partitionBy("day", "airport")
    desc_window = airport_day.orderBy(F.desc("minute"), F.desc("first_flight"))
    exclusive_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    inclusive_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    next_flight = F.expr(
        "last(IF(flights > 0, struct(other, first_flight), NULL), true)"
    )
    destination_changes = "flights > 0 AND after.other <> other"
    alternative = F.expr(
        f"last(IF({destination_changes}, after.first_flight, NULL), true)"
    )
    departure = "struct(minute, first_flight, other, alternative)"
    earliest_departure = F.expr(f"min(IF(flights > 0, {departure}, NULL))")
    return (
        route_minutes.withColumn("after", next_flight.over(exclusive_window))
        .withColumn("alternative", alternative.over(inclusive_window))
        .withColumn(
            "next", earliest_departure.over(airport_day.orderBy(F.desc("minute")))
        )
    )
