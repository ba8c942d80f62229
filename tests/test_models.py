"""Tests for model quality on out-of-time holdout data and for handling of sparse data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.models.forecasts import (
    booking_cancellation_model,
    delay_risk_model,
    occupancy_forecast,
)
from flightmart.models.recommendations import (
    destination_recommendations,
    recommend_destinations,
)
from flightmart.models.segments import customer_segments
from flightmart.schemas.operational import BOOKINGS
from flightmart.sources.operational import Sources
from flightmart.sql_fragments import IS_ANNULLED
from tests.awkward import generate_edge_case_tables
from tests.rows import booking, customer, delay, flight
from tests.support import diff_against_sql, connect_duckdb, collect_sorted

NEXT_YEAR = date(2026, 6, 1)

# Reference SQL for each model's non-prediction output columns.
EXPECTED_SQL_BY_MODEL = {
    delay_risk_model: """
        SELECT id_vuelo, coalesce(max(minutos_retraso) >= 15, false)::INT AS delayed
        FROM vuelos LEFT JOIN retrasos USING (id_vuelo) WHERE year(fecha_salida) = 2026 GROUP BY 1
    """,
    occupancy_forecast: """
        SELECT id_vuelo,
               CASE WHEN capacidad > 0 AND ocupacion / capacidad BETWEEN 0 AND 2
                    THEN ocupacion / capacidad END AS load_factor
        FROM vuelos WHERE year(fecha_salida) = 2026
    """,
    booking_cancellation_model: f"""
        SELECT id_reserva, ({IS_ANNULLED})::INT AS cancelled
        FROM reservas WHERE year(fecha_reserva) >= 2026
    """,
    customer_segments: f"""
        SELECT id_cliente, count(*) AS bookings,
               avg(least(greatest(fecha_salida - fecha_reserva, 0), 365)) AS mean_days_ahead,
               avg(({IS_ANNULLED})::INT) AS cancelled_share
        FROM reservas JOIN (SELECT id_vuelo, fecha_salida FROM vuelos) USING (id_vuelo)
        WHERE id_cliente IS NOT NULL AND fecha_salida - fecha_reserva IS NOT NULL GROUP BY 1
    """,
}


def run_and_check_model(model, spark, source_dir):
    """Run a model, check all but the last column against SQL, and return a pandas DataFrame."""
    result = model(spark, source_dir).toArrow()
    observed = result.drop_columns(result.column_names[-1])
    assert (
        diff_against_sql(
            connect_duckdb(source_dir), observed, EXPECTED_SQL_BY_MODEL[model]
        )
        == []
    )
    return result.to_pandas()


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_delay_risk_model_meets_holdout_auc_threshold(spark, medium_sample):
    scored = run_and_check_model(delay_risk_model, spark, medium_sample)
    assert area_under_curve(scored.delayed, scored.probability) > 0.65


def test_cancellation_model_meets_holdout_auc_threshold(spark, medium_sample):
    scored = run_and_check_model(booking_cancellation_model, spark, medium_sample)
    assert area_under_curve(scored.cancelled, scored.probability) > 0.68


def test_occupancy_forecast_beats_median_baseline(spark, medium_sample):
    labeled = run_and_check_model(occupancy_forecast, spark, medium_sample).dropna()
    mae = (labeled.load_factor - labeled.forecast).abs().mean()
    assert (
        mae < 0.65 * (labeled.load_factor - labeled.load_factor.median()).abs().mean()
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, medium_sample):
    customers = run_and_check_model(customer_segments, spark, medium_sample)
    points = np.c_[
        np.log(customers.bookings), customers.mean_days_ahead, customers.cancelled_share
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.98
    assert (
        distances[np.arange(len(points)), customers.segment].sum()
        < 0.45 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("model", "highest"), list(zip(EXPECTED_SQL_BY_MODEL, (1, 2, 1, 4)))
)
def test_predictions_are_in_range_for_edge_case_rows(
    spark, make_sources, model, highest
):
    result = run_and_check_model(
        model, spark, make_sources(**generate_edge_case_tables(6)).location
    )
    assert len(result) > 0
    assert result.iloc[:, -1].between(0, highest).all()


@pytest.mark.parametrize(
    ("model", "neutral"), list(zip(EXPECTED_SQL_BY_MODEL, (0.5, 0.0, 0.5, 0)))
)
def test_insufficient_training_data_returns_neutral_prediction(
    spark, make_sources, model, neutral
):
    sources = make_sources(
        vuelos=[flight("V1", fecha_salida=NEXT_YEAR)],
        reservas=[booking("B1", "P1", "V1", fecha_reserva=NEXT_YEAR)],
    )
    assert [row[-1] for row in model(spark, sources.location).collect()] == [neutral]
    assert model(spark, make_sources().location).count() == 0


@pytest.mark.parametrize(("minutes", "chance"), [(0, 0.0), (60, 1.0)])
def test_single_class_training_data_predicts_that_class(
    spark, make_sources, minutes, chance
):
    flights = [flight("V1"), flight("V2", fecha_salida=NEXT_YEAR)]
    sources = make_sources(vuelos=flights, retrasos=[delay("M1", "V1", minutes)])
    assert collect_sorted(delay_risk_model(spark, sources.location)) == [
        ("V2", 0, chance)
    ]


def test_recommends_unvisited_destinations_from_closest_peer_group(make_sources):
    routes = {"sun": ("HOME", "SUN"), "sea": ("home ", "SEA"), "ice": ("FAR", "ICE")}
    trips = [
        ("P1", "sun"),
        ("P2", "sun"),
        ("P2", "sea"),
        ("P3", "sun"),
        *[("P4", "ice")] * 50,
    ]
    bookings = [booking(f"B{i}", *trip) for i, trip in enumerate(trips)]
    ignored = [booking("X", "P1", "ice", estado="Anulada"), booking("Y", None, "ice")]
    sources = make_sources(
        vuelos=[flight(flight_id, *route) for flight_id, route in routes.items()],
        clientes=[*map(customer, ["P1", "P2", "P3", "P5"]), customer("P4", pais=None)],
        reservas=[*bookings, *ignored],
    )
    assert collect_sorted(recommend_destinations(sources, 1, prior_peers=0)) == [
        ("P1", 1, "SEA", 1 / 3, "home_airport"),
        ("P2", 1, "ICE", 1 / 4, "everyone"),
        ("P3", 1, "SEA", 1 / 3, "home_airport"),
        ("P4", 1, "SUN", 3 / 4, "everyone"),
        ("P5", 1, "SUN", 1.0, "country"),
    ]


def make_trip_sources(make_sources, trips):
    """Build sources from (customer ID, origin, destination) tuples."""
    return make_sources(
        vuelos=[
            flight("-".join(route), *route) for route in {trip[1:] for trip in trips}
        ],
        clientes=list(map(customer, {trip[0] for trip in trips})),
        reservas=[
            booking(f"B{i}", trip[0], "-".join(trip[1:]))
            for i, trip in enumerate(trips)
        ],
    )


def test_recommendations_fall_back_to_broader_groups_for_any_group_size(
    spark, make_sources
):
    trips = [
        (f"{size}/{i}", f"H{size}", f"D{size}")
        for size in (1, 49, 50)
        for i in range(size)
    ]
    result_df = destination_recommendations(
        spark, make_trip_sources(make_sources, trips).location
    )
    expected = sorted((trip[0], rank) for trip in trips for rank in (1, 2))
    assert collect_sorted(result_df, "id_cliente", "place") == expected


def test_peer_preference_outranks_overall_popularity(spark, make_sources):
    skiers = [
        (f"S{i}", "HOME", resort)
        for i in range(150)
        for resort in ("ALPS", "ALPS", "FJORD")
    ]
    others = [(f"O{i}", "HOME", "CITY") for i in range(200)]
    sources = make_trip_sources(
        make_sources, [*skiers, *others, ("new", "HOME", "ALPS")]
    )
    result_df = destination_recommendations(spark, sources.location).where(
        "id_cliente = 'new'"
    )
    assert collect_sorted(result_df, "place", "destino") == [(1, "FJORD"), (2, "CITY")]


def test_recommendations_meet_holdout_recall_threshold(spark, medium_sample):
    sources = Sources(spark, medium_sample)
    is_train = F.col("fecha_reserva") < F.lit(NEXT_YEAR)
    train = sources.replacing({BOOKINGS: sources.bookings.where(is_train)})
    trips_df = sources.bookings.join(sources.flights, "id_vuelo")
    holdout = set(collect_sorted(trips_df.where(~is_train), "id_cliente", "destino"))
    for airport_col in ("origen", "destino"):
        holdout -= set(
            collect_sorted(trips_df.where(is_train), "id_cliente", airport_col)
        )
    recommended = set(
        collect_sorted(recommend_destinations(train, 5), "id_cliente", "destino")
    )
    assert len(holdout & recommended) > 0.4 * len(holdout)


def test_no_recommendations_without_bookings(spark, make_sources):
    sources = make_sources(clientes=[customer("P1")])
    assert destination_recommendations(spark, sources.location).count() == 0
