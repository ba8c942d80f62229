"""Identity resolution: link customer records that belong to the same person.

There are no pairwise comparisons. Each rule generates match keys that are equal only when the
records satisfy the rule, and links every record to one representative id per key. Each connected
component of the resulting graph is one person, so the cost stays linear even when millions of
records share a name.

Match rules, strongest first:

``same_details``
    Same country, age and name words, ignoring word order and accents.
``typing_error``
    Same country and age, and names that differ by one substitution, deletion, insertion or
    adjacent transposition. For short names, the records must also share a flight, or the names
    must be rare enough that a false match is unlikely.
``shared_flight``
    A record missing its country or age has the same name as a complete record, has no conflicting
    attributes, and is booked on one of the same flights.
``rare_name``
    A record missing its country or age matches the only person with that name on the other
    attribute.

Different people often share a name and a country. When age is missing, a name match is therefore
accepted only if a name collision among the compared records is no more likely than a
re-registration. The compared records are the country's other records without an age for
``same_details``, and its complete records for ``rare_name``. An incomplete record is linked only if
it matches exactly one person, so it never merges two people.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import empty_as_null, plain_label
from flightmart.operators.frames import union_all
from flightmart.operators.graph.components import connected_components
from flightmart.operators.joins import lookup_join, with_group_figures
from flightmart.runtime import written
from flightmart.sources.operational import Sources

# Ages outside this range are placeholders such as 0, -1 and 999.
PLAUSIBLE_AGES = (1, 120)

# Placeholders for a missing name, in normalized form.
PLACEHOLDER_NAMES = ("", "A N", "DESCONOCIDO", "NOMBRE SIN", "NONE", "NULL", "UNKNOWN")

# Maximum fraction of a name that a typo may change before a match needs further evidence.
MAX_MISTYPED_SHARE = 0.12

# Lower bound on the re-registration rate measured from the data.
MIN_REREGISTRATION_RATE = 0.01

# Groups with up to this many letters sort their typo patterns in memory. Larger ones shuffle them.
MAX_LETTERS_AT_ONCE = 10_000

_DETAILS = ["name", "country", "age"]
_ALL_BUT_ONE_WORD = ["other_words", "country", "age"]
_SLIP_KEY = ["slip", *_ALL_BUT_ONE_WORD]
_COMPLETE = "country IS NOT NULL AND age IS NOT NULL"


def resolve_identities(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Assign each customer a ``person_id``, the lowest customer id of the same person.

    ``records`` counts that person's ids, and ``matched_by`` lists the rules that link this record
    to another. Records with a missing or placeholder name are never matched.
    """
    records = written(_with_profile_id(written(_normalize_customers(customers))))
    candidates = written(_find_incomplete_match_candidates(records))
    pairs_by_rule = {
        "same_details": records.filter("id_cliente <> profile").select(
            "id_cliente", "profile"
        ),
        "typing_error": _match_name_typos(records.filter("complete"), bookings),
        "shared_flight": _match_incomplete_by_flight(candidates, bookings),
        "rare_name": _match_incomplete_by_name(
            candidates.filter("id_cliente = profile")
        ),
    }
    edges = written(
        union_all(
            pairs.toDF("src", "dst").withColumn("rule", F.lit(rule))
            for rule, pairs in pairs_by_rule.items()
        )
    )
    components = connected_components(edges).toDF("id_cliente", "person_id", "records")
    matched_rules = (
        edges.selectExpr("explode(array(src, dst)) AS id_cliente", "rule")
        .groupBy("id_cliente")
        .agg(F.array_join(F.sort_array(F.collect_set("rule")), ",").alias("matched_by"))
    )
    return customers.join(
        components.join(matched_rules, "id_cliente"), "id_cliente", "left"
    ).selectExpr(
        "id_cliente",
        "coalesce(person_id, id_cliente) AS person_id",
        "coalesce(records, 1) AS records",
        "matched_by",
    )


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link records of the same person despite typos, reordered names or missing attributes."""
    sources = Sources(spark, source_dir)
    return resolve_identities(sources.customers, sources.bookings)


def _normalize_customers(customers: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(plain_label("nombre"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    age = F.col("edad")
    return customers.select(
        "id_cliente",
        F.array_join(F.sort_array(words), " ").alias("name"),
        empty_as_null(plain_label("pais")).alias("country"),
        F.when(age.between(*PLAUSIBLE_AGES), age).alias("age"),
    )


def _with_profile_id(records: DataFrame) -> DataFrame:
    """Add ``profile``, the lowest id among records with the same name, country and age.

    A record keeps its own id if those attributes are not enough to identify a person.
    """
    named_records = records.filter(~F.col("name").isin(*PLACEHOLDER_NAMES))
    key_counts = written(named_records.groupBy(*_DETAILS).count())
    duplicate_keys = written(key_counts.filter("count > 1"))
    duplicates = lookup_join(
        named_records, duplicate_keys, _DETAILS, "left_semi", match_nulls=True
    )
    min_ids = written(
        duplicates.groupBy(*_DETAILS).agg(F.min("id_cliente").alias("lowest"))
    )
    with_stats = _with_match_statistics(
        lookup_join(named_records, min_ids, _DETAILS, match_nulls=True), key_counts
    )
    is_identifiable = (
        "age IS NOT NULL OR chance * ageless_in_country <= reregistration_rate"
    )
    return with_stats.selectExpr(
        "* EXCEPT (lowest)",
        f"IF({is_identifiable}, coalesce(lowest, id_cliente), id_cliente) AS profile",
        f"{_COMPLETE} AS complete",
    )


def _with_match_statistics(records: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add the statistics used to distinguish a name collision from a re-registration.

    They are computed from ``key_counts``, which has one row per name, country and age, so that
    duplicate records are not counted as different people.
    """
    country_counts = key_counts.groupBy("country").agg(
        F.expr("count_if(age IS NULL) AS ageless_in_country"),
        F.count("age").alias("complete_in_country"),
    )
    observed_rate = (
        key_counts.filter(_COMPLETE).agg(F.expr("avg(int(count > 1))")).scalar()
    )
    rate = F.greatest(observed_rate, F.lit(MIN_REREGISTRATION_RATE))
    with_probability = lookup_join(
        records, _estimate_name_probabilities(key_counts), "name"
    )
    country_stats = written(country_counts.withColumn("reregistration_rate", rate))
    return lookup_join(with_probability, country_stats, "country")


def _estimate_name_probabilities(key_counts: DataFrame) -> DataFrame:
    """Estimate ``chance``, the probability that an unrelated person has each name.

    Words are assumed to be independent, unless the observed frequency of the full name is higher.
    """
    names = key_counts.groupBy("name").agg(F.expr(f"count_if({_COMPLETE}) AS bearers"))
    words = names.withColumn("word", F.explode(F.split("name", " ")))
    name_count = names.agg(F.count("*")).scalar()
    person_count = key_counts.filter(_COMPLETE).agg(F.count("*")).scalar()
    word_frequencies = (
        words.groupBy("word")
        .count()
        .select("word", (F.col("count") / name_count).alias("share"))
    )
    by_name = lookup_join(words, word_frequencies, "word").groupBy("name", "bearers")
    probabilities = by_name.agg(F.product("share").alias("at_random"))
    observed_frequency = F.try_divide(F.col("bearers") - 1, person_count)
    return probabilities.select(
        "name", F.greatest("at_random", observed_frequency).alias("chance")
    )


def _match_name_typos(records: DataFrame, bookings: DataFrame) -> DataFrame:
    """Link profiles that differ only by a single edit in one word of the name."""
    profiles = records.filter("id_cliente = profile")
    candidates = written(_find_shared_typo_patterns(profiles, _ALL_BUT_ONE_WORD))
    short_candidates = written(candidates.filter("short"))
    short_name_records = written(
        lookup_join(
            records.select("id_cliente", "profile"),
            short_candidates,
            "profile",
            "inner",
        )
    )
    customer_flights = bookings.select("id_cliente", "id_vuelo").dropna()
    candidate_flights = lookup_join(
        customer_flights, short_name_records, "id_cliente", "inner"
    )
    # Only short names that are not rare need a flight id in their match key.
    strong_candidates = candidates.filter("NOT short").unionByName(
        _find_rare_short_name_patterns(profiles)
    )
    match_keys = written(
        candidate_flights.drop("id_cliente").unionByName(
            strong_candidates, allowMissingColumns=True
        )
    )
    min_profile = F.min("profile").alias("lowest")
    # Force a sort-merge join: materialized typo patterns compress so well that Spark would
    # otherwise broadcast millions of them.
    matched = with_group_figures(
        match_keys.hint("merge"), [*_SLIP_KEY, "id_vuelo"], "profile", min_profile
    )
    return matched.filter("lowest < profile").select("profile", "lowest")


def _find_rare_short_name_patterns(profiles: DataFrame) -> DataFrame:
    """Return short-name typo patterns unlikely to match another person of that country and age.

    An unrelated person may have the same name or an equally similar one. That rate is estimated
    from the country's profiles of any age that match the pattern, excluding the two being compared.
    """
    short_names = profiles.filter(_is_short_name(F.col("name")))
    stat_columns = ["chance", "reregistration_rate", "complete_in_country"]
    blocking_key = ["other_words", "country"]
    patterns = written(
        _find_shared_typo_patterns(short_names, blocking_key, *stat_columns)
        .filter("short")
        .distinct()
    )
    match_count = F.count("*").alias("fitting")
    with_counts = with_group_figures(
        patterns.hint("merge"), ["slip", *blocking_key], "profile", match_count
    )
    peer_counts = profiles.groupBy("country", "age").agg(
        (F.count("*") - 1).alias("peers")
    )
    expected_false_matches = "peers * (chance + (fitting - 2) / complete_in_country)"
    return (
        lookup_join(
            with_counts.filter("fitting > 1"), peer_counts, ["country", "age"], "inner"
        )
        .filter(f"{expected_false_matches} <= reregistration_rate")
        .select("profile", *_SLIP_KEY, "short")
    )


def _explode_name_words(profiles: DataFrame) -> DataFrame:
    words_before = "substring_index(name, ' ', position)"
    words_after = "substring_index(name, ' ', position + 1 - size(words))"
    return (
        profiles.withColumn("words", F.split("name", " "))
        .selectExpr("*", "posexplode(words) AS (position, word)")
        .withColumn(
            "other_words", F.expr(f"trim(concat({words_before}, ' ', {words_after}))")
        )
    )


def _find_shared_typo_patterns(
    profiles: DataFrame, blocking_key: list[str], *passthrough_columns: str
) -> DataFrame:
    """Return the typo patterns shared by multiple words with the same ``blocking_key``.

    Each word generates three patterns per letter, nearly all unique to it. Words are therefore
    grouped first and expanded in place. Only groups too large for that shuffle their patterns.
    """
    columns = ["profile", *_ALL_BUT_ONE_WORD, *passthrough_columns]
    words = _explode_name_words(profiles).select(
        "word", *columns, F.xxhash64(*blocking_key).alias("group_hash")
    )
    group_sizes = words.groupBy("group_hash").agg(
        F.sum(F.length("word")).alias("letters")
    )
    large_groups = written(group_sizes.filter(F.col("letters") > MAX_LETTERS_AT_ONCE))
    large_group_words, small_group_words = (
        lookup_join(words, large_groups, "group_hash", how).drop("group_hash")
        for how in ("left_semi", "left_anti")
    )
    patterns = large_group_words.select(
        F.explode(F.expr(_typo_patterns_sql("word"))).alias("slip"), *columns
    )
    shared = union_all(
        [
            _prefilter_duplicate_keys(patterns, ["slip", *blocking_key]),
            _find_shared_patterns_in_small_groups(small_group_words, blocking_key),
        ]
    )
    name = F.expr("trim(concat(other_words, ' ', replace(slip, '~')))")
    return shared.select(
        "profile", *_SLIP_KEY, _is_short_name(name).alias("short"), *passthrough_columns
    )


def _find_shared_patterns_in_small_groups(
    words: DataFrame, blocking_key: list[str]
) -> DataFrame:
    """Sort each small group's typo patterns in a single array and keep the adjacent duplicates."""
    members = F.collect_set(F.struct(*words.drop(*blocking_key).columns)).alias(
        "members"
    )
    groups = (
        words.repartition(*blocking_key)
        .groupBy(*blocking_key)
        .agg(members)
        .filter("size(members) > 1")
    )
    member_patterns = f"member -> transform({_typo_patterns_sql('member.word')}, slip -> struct(slip, member))"
    sorted_patterns = (
        f"sort_array(flatten(transform(members, {member_patterns}))) AS slips"
    )
    is_duplicate = (
        "(this, i) -> this.slip IN (get(slips, i - 1).slip, get(slips, i + 1).slip)"
    )
    return (
        groups.selectExpr(*blocking_key, sorted_patterns)
        .selectExpr(
            *blocking_key, f"inline(filter(slips, {is_duplicate})) AS (slip, member)"
        )
        .select(*blocking_key, "slip", "member.*")
    )


def _is_short_name(name: Column) -> Column:
    return F.length(name) * MAX_MISTYPED_SHARE < 1


def _prefilter_duplicate_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Drop rows with a unique key hash, a cheap way to rule out the many non-duplicates."""
    hashed = rows.withColumn("key_hash", F.xxhash64(*key))
    duplicate_hashes = hashed.groupBy("key_hash").count().filter("count > 1")
    return lookup_join(hashed, duplicate_hashes, "key_hash", "left_semi")


def _typo_patterns_sql(word: str) -> str:
    """Return SQL for the typo patterns of ``word``. Words within one edit share a pattern."""
    prefix = f"left({word}, i - 1)"
    current_char = f"substr({word}, i, 1)"
    next_char = f"substr({word}, i + 1, 1)"
    substitution = f"concat({prefix}, '?', substr({word}, i + 1))"
    insertion = f"concat({prefix}, '?', substr({word}, i))"
    sorted_pair = f"least({current_char}, {next_char}), '~', greatest({current_char}, {next_char})"
    transposition = f"concat({prefix}, {sorted_pair}, substr({word}, i + 2))"
    patterns = f"i -> array({substitution}, {insertion}, {transposition})"
    return f"array_distinct(flatten(transform(sequence(1, length({word}) + 1), {patterns})))"


def _match_incomplete_by_name(profiles: DataFrame) -> DataFrame:
    representative = F.min(F.struct("profile", "country", "age")).alias("bearer")
    complete = profiles.filter("complete")
    unique_names = (
        complete.groupBy("name")
        .agg(representative, F.count("*").alias("bearers"))
        .filter("bearers = 1")
    )
    candidates = lookup_join(
        profiles.filter("NOT complete"), unique_names, "name", "inner"
    )
    is_rare = "chance * complete_in_country <= reregistration_rate"
    matched = candidates.filter(
        f"age = bearer.age OR (country = bearer.country AND {is_rare})"
    )
    return matched.select("profile", "bearer.profile")


def _match_incomplete_by_flight(records: DataFrame, bookings: DataFrame) -> DataFrame:
    customer_flights = bookings.select("id_cliente", "id_vuelo").dropna()
    candidates = records.select("id_cliente", *_DETAILS, "profile", "complete")
    candidate_flights = written(
        lookup_join(customer_flights, candidates, "id_cliente", "inner").drop(
            "id_cliente"
        )
    )
    # Expand each complete record into its incomplete variants: null age, null country, or both.
    null_masks = "stack(3, country, NULL, NULL, age, NULL, NULL) AS (country, age)"
    variants = candidate_flights.filter("complete").selectExpr(
        "id_vuelo", "name", "profile", null_masks
    )
    join_key = ["id_vuelo", *_DETAILS]
    profile_bounds = variants.groupBy(*join_key).agg(
        F.min("profile").alias("lowest"), F.max("profile").alias("highest")
    )
    matched = lookup_join(
        candidate_flights.filter("NOT complete"),
        profile_bounds,
        join_key,
        "inner",
        match_nulls=True,
    )
    match_bounds = matched.groupBy("profile").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    return match_bounds.filter("lowest = highest").select("profile", "lowest")


def _find_incomplete_match_candidates(records: DataFrame) -> DataFrame:
    names = records.filter("NOT complete").select("name").distinct()
    return lookup_join(records, written(names), "name", "left_semi")
