"""Assemble web archive (WARC) records into one nested row per capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.runtime import written

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
RECORDS_PER_ROW = 10_000


def assemble_captures(
    records_df: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group records by ``capture_id`` into a ``response`` and ``requests``/``metadata`` arrays.

    Two records match if either references the other in ``concurrent_to``, since the direction
    varies by crawler. They may be in different files, and metadata may reference only the request.
    All columns of ``records_df`` are nested, so drop ``payload`` first if it is not needed.

    An unmatched request or metadata record gets its own row with a null response. Records are
    deduplicated by id, and those with a null id or any other record type are dropped. The arrays
    are sorted by record id.

    Args:
        records_per_row: Captures with more request and metadata records than this are split
            across rows. The additional rows have ``part > 0`` and a null response.
    """
    filtered_df = records_df.filter(
        F.col("record_type").isin(*CAPTURE_TYPES, *COMPANION_TYPES)
    )
    nested_df = filtered_df.select("record_id", F.struct("*").alias("record"))
    valid_df = written(nested_df.dropna(subset="record_id"))
    is_capture = F.col("record.record_type").isin(*CAPTURE_TYPES)
    captures_df = (
        valid_df.filter(is_capture)
        .dropDuplicates(["record_id"])
        .toDF("capture_id", "response")
    )
    companions_df = valid_df.filter(~is_capture).dropDuplicates(["record_id"])

    matches_df = written(_match_companions_to_captures(valid_df))
    part_counts_df = matches_df.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    capture_lookup_df = lookup_join(
        matches_df, written(part_counts_df.filter("parts > 1")), "capture_id"
    )
    assigned_df = companions_df.join(capture_lookup_df, "record_id", "left").selectExpr(
        "nvl(capture_id, record_id) AS capture_id",
        "int(pmod(xxhash64(record_id), nvl(parts, 1))) AS part",
        "record",
    )
    agg_exprs = (
        F.array_sort(
            F.collect_list(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            ),
            lambda left, right: F.when(left.record_id < right.record_id, -1).otherwise(
                1
            ),
        ).alias(name)
        for record_type, name in zip(COMPANION_TYPES, ("requests", "metadata"))
    )
    join_keys = ["capture_id", "part"]
    grouped_df = assigned_df.groupBy(*join_keys).agg(*agg_exprs)
    return (
        captures_df.withColumn("part", F.lit(0))
        .join(grouped_df, join_keys, "full")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture that a revisit refers to.

    The column is null for non-revisits and when the original capture is missing from the input.
    """
    captures_df = written(captures_df).withColumn(
        "refers_to", F.col("response.refers_to")
    )
    referenced_ids_df = captures_df.select(
        F.col("refers_to").alias("capture_id")
    ).distinct()
    originals_df = (
        captures_df.filter("part = 0")
        .join(referenced_ids_df, "capture_id", "left_semi")
        .select(
            F.col("capture_id").alias("refers_to"),
            F.struct("response", "metadata").alias("original"),
        )
    )
    # Join only revisits to avoid skew: all other captures have a null join key.
    revisits_df = lookup_join(
        captures_df.filter("refers_to IS NOT NULL"), originals_df, "refers_to"
    )
    non_revisits_df = captures_df.filter("refers_to IS NULL")
    return revisits_df.unionByName(non_revisits_df, allowMissingColumns=True).drop(
        "refers_to"
    )


def _match_companions_to_captures(records_df: DataFrame) -> DataFrame:
    """Map each request or metadata ``record_id`` to its ``capture_id``.

    Records match on the join key ``handle``, exploded from their own and ``concurrent_to`` ids.
    """
    keys_df = records_df.selectExpr(
        "record_id",
        "record.record_type AS kind",
        "explode(concat(array(record_id), nvl(record.concurrent_to, array()))) AS handle",
    )
    capture_keys_df = keys_df.filter(F.col("kind").isin(*CAPTURE_TYPES))
    direct_df = capture_keys_df.selectExpr("handle", "record_id AS capture_id")
    request_keys_df = keys_df.filter("kind = 'request'")
    requests_df = written(_resolve_capture_ids(request_keys_df, direct_df))
    indirect_df = request_keys_df.join(requests_df, "record_id").select(
        "handle", "capture_id"
    )
    return requests_df.union(
        _resolve_capture_ids(
            keys_df.filter("kind = 'metadata'"), direct_df.union(indirect_df)
        )
    )


def _resolve_capture_ids(keys_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Pick one capture per record, preferring one it references directly, then the lowest id."""
    best_match = F.expr(
        "min(struct(handle <> capture_id AS indirect, capture_id)) AS choice"
    )
    matches_df = lookup_join(
        keys_df, candidates_df.groupBy("handle").agg(best_match), "handle", "inner"
    )
    return matches_df.groupBy("record_id").agg(
        F.min("choice")["capture_id"].alias("capture_id")
    )
