"""Recommend new destinations to each customer based on where similar customers fly.

Customers are similar when they share a favorite destination, a home airport or a country.
Pairwise comparison, or scoring every destination for every customer, would be quadratic. Instead,
destinations are ranked once per peer group, and each customer takes just enough top candidates
from each of their groups to allow for excluding visited airports. One group contains all customers,
so a list is full as long as enough booked destinations are unvisited. Each traveler counts once
per destination, regardless of booking volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.airline import booking_is_cancelled
from flightmart.functions.text import plain_label
from flightmart.operators.joins import lookup_join
from flightmart.operators.ranking import top_per_group
from flightmart.runtime import checkpoint, written
from flightmart.schemas.operational import ROUTE
from flightmart.sources.operational import Sources

# Pseudo-count that smooths peer group scores toward the global share, stabilizing small groups.
PRIOR_PEERS = 100

# Attributes that define the peer groups, from most to least specific.
_PEER_GROUP_TYPES = ["favourite", "home_airport", "country", "everyone"]
_PEER_GROUP_KEY = ["basis", "peer_group"]


def recommend_destinations(
    sources: Sources, per_customer: int, prior_peers: int = PRIOR_PEERS
) -> DataFrame:
    """Return each customer's top-scoring airports among those they have not flown to or from.

    ``score`` is the smoothed share of travelers who have booked a flight there, in the peer group
    where that share is highest. ``basis`` is that group's type; ties go to the most specific.
    """
    visits = written(_count_airport_visits(sources))
    memberships = written(_assign_peer_groups(sources.customers, visits))
    rankings = written(_rank_destinations(memberships, visits, prior_peers))
    rank_range = F.sequence(F.lit(1), F.col("known_airports") + per_customer)
    candidate_ranks = memberships.withColumn("popularity_rank", F.explode(rank_range))
    candidates = lookup_join(
        candidate_ranks, rankings, [*_PEER_GROUP_KEY, "popularity_rank"], "inner"
    )
    scored = candidates.groupBy("id_cliente", "airport").agg(
        *(
            F.expr(f"max(IF(basis = '{basis}', score, NULL)) AS {basis}")
            for basis in _PEER_GROUP_TYPES
        )
    )
    unvisited = scored.join(visits, ["id_cliente", "airport"], "left_anti")
    order_by = [F.desc("score"), "airport"]
    recommendations = top_per_group(
        unvisited.withColumn("score", F.greatest(*_PEER_GROUP_TYPES)),
        ["id_cliente"],
        order_by,
        per_customer,
    )
    basis = F.coalesce(
        *(F.when(F.col(basis) == F.col("score"), basis) for basis in _PEER_GROUP_TYPES)
    )
    destination = F.col("airport").alias("destino")
    return recommendations.select(
        "id_cliente", "place", destination, "score", basis.alias("basis")
    )


def destination_recommendations(
    spark: SparkSession, source_dir: str, per_customer: int = 5
) -> DataFrame:
    """Recommend new destinations to each customer based on similar customers' bookings."""
    return recommend_destinations(Sources(spark, source_dir), per_customer)


def _count_airport_visits(sources: Sources) -> DataFrame:
    """Count each customer's booked ``departures`` from and ``arrivals`` at each airport."""
    flights = sources.flights.select(
        "id_vuelo", *(plain_label(column).alias(column) for column in ROUTE)
    )
    active_bookings = sources.bookings.filter(~booking_is_cancelled()).dropna(
        subset="id_cliente"
    )
    endpoints = lookup_join(active_bookings, flights, "id_vuelo", "inner").selectExpr(
        "id_cliente",
        "stack(2, origen, 1, 0, destino, 0, 1) AS (airport, departures, arrivals)",
    )
    return (
        endpoints.filter("airport <> ''")
        .groupBy("id_cliente", "airport")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


def _assign_peer_groups(customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Assign customers to peer groups, using their country and top destination and origin."""
    travel_stats = visits.groupBy("id_cliente").agg(
        F.expr("min_by(airport, struct(-arrivals, departures, airport)) AS favourite"),
        F.expr(
            "min_by(airport, struct(-departures, arrivals, airport)) AS home_airport"
        ),
        F.count("*").cast("int").alias("known_airports"),
    )
    countries = customers.select(
        "id_cliente", plain_label("pais").alias("country"), F.lit("").alias("everyone")
    )
    profiles = countries.join(travel_stats, "id_cliente", "left").fillna(
        {"known_airports": 0}
    )
    memberships = profiles.unpivot(
        ["id_cliente", "known_airports"], _PEER_GROUP_TYPES, *_PEER_GROUP_KEY
    )
    return memberships.dropna(subset="peer_group")


def _rank_destinations(
    memberships: DataFrame, visits: DataFrame, prior_peers: int
) -> DataFrame:
    """Rank destinations within each peer group, returning one row per group and airport."""
    group_visits = lookup_join(
        visits.filter("arrivals > 0"), memberships, "id_cliente", "inner"
    )
    visitor_counts = group_visits.groupBy(*_PEER_GROUP_KEY, "airport").agg(
        F.count("*").alias("visitors")
    )
    group_sizes = memberships.groupBy(*_PEER_GROUP_KEY).agg(
        F.expr("count_if(known_airports > 0) AS peers")
    )
    group_stats = checkpoint(
        lookup_join(visitor_counts, group_sizes, _PEER_GROUP_KEY, "inner")
    )
    global_shares = group_stats.filter("basis = 'everyone'").selectExpr(
        "airport", "visitors / peers AS share"
    )
    score = F.expr(f"(visitors + {prior_peers} * share) / (peers + {prior_peers})")
    rank_window = Window.partitionBy(*_PEER_GROUP_KEY).orderBy(
        F.desc("score"), "airport"
    )
    scored = lookup_join(group_stats, global_shares, "airport").withColumn(
        "score", score
    )
    return scored.withColumn("popularity_rank", F.row_number().over(rank_window))
