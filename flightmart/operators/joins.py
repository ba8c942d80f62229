"""Skew-tolerant joins and broadcast helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 256

# Bloom filter size in 64-bit words. This caps the size of its broadcast.
BLOOM_FILTER_WORDS = 1 << 19

# Bytes per numeric pair in a broadcast hash table, including key and empty-slot overhead.
HASHED_PAIR_BYTES = 128


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise AQE splits
    skewed partitions, but only when both sides read directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain equi-join next to a ``groupBy`` on the
    same key meets neither condition. A null-safe join has its own partitioning expressions and
    meets both, so it is used even when nulls must not match. Consecutive lookups on the same key
    do share a partitioning, so join their lookup tables to each other first.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether null join keys match each other.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        )
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_figures(
    df: DataFrame, group_cols: Sequence[str], id_col: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    Rows are salted by a stable ``id_col``. Aggregates are replicated only to the salt buckets that
    a group uses, so large groups spread across tasks and single-row groups add no overhead.
    Null keys form their own group.
    """
    salted = df.withColumn("_salt", F.expr(f"pmod(hash({id_col}), {NUM_SALT_BUCKETS})"))
    aggregated = salted.groupBy(*group_cols).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    replicated = aggregated.withColumn("_salt", F.explode("_salt"))
    return lookup_join(
        salted, replicated, [*group_cols, "_salt"], "inner", match_nulls=True
    ).drop("_salt")


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join ``parents`` to ``children``, whose join keys may be skewed.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an inner
    join with the unmatched parents instead.
    """
    unmatched = parents.join(children.select(on).distinct(), on, "left_anti")
    return lookup_join(children, parents, on, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Anti join ``df`` on all columns of ``keys_df``. Column names and types must match.

    A Bloom filter lets definite non-matches skip the shuffle, so only possible matches are joined.
    Too many keys raise the filter's false positive rate but do not affect correctness.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"pmod({hash_sql}, {num_words}) AS _word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (48, 54)
    )
    bloom_filter = keys_df.groupBy(word_index).agg(F.expr(f"bit_or({mask}) AS _bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.expr(f"(_bits & ({mask})) <=> ({mask})")
    false_positives = probed.filter(might_match).join(
        keys_df, keys_df.columns, "left_anti"
    )
    return probed.filter(~might_match).unionByName(false_positives).select(*df.columns)


def row_bytes(df: DataFrame) -> Column:
    """Estimate a flat row's in-memory size: a header, 8 bytes per column, and string contents."""
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return F.expr(" + ".join([str(8 * (1 + len(df.columns))), *string_sizes]))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the session's broadcast threshold.

    Intended for checkpoints, whose size Spark can only estimate. Larger inputs shuffle as usual.
    """
    return F.broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def broadcast_or_merge(pairs: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the numeric pairs fit the threshold in memory, else sort-merge.

    Intended for stored tables, where Spark's file-based size estimate can be far too low.
    """
    can_broadcast = fits_broadcast(pairs.sparkSession, max_rows * HASHED_PAIR_BYTES)
    return pairs.hint("broadcast" if can_broadcast else "merge")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= spark._jconf.autoBroadcastJoinThreshold()
