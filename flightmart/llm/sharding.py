"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the rows that share its hash prefix. Only oversized buckets are split, on the next
bit, so shards within the limit stay stable as the corpus grows. A bucket's id is its prefix with a
leading 1 bit: bucket 1 is the root, and ``n`` splits into ``2n`` and ``2n + 1``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.columns import (
    null_as_empty,
    restore_columns,
    alias_passthrough_columns,
)
from flightmart.operators.frames import union_all
from flightmart.operators.joins import lookup_join
from flightmart.runtime import written

SHARD_BYTES = 32 << 20
HASH_BITS = 62
BITS_PER_PASS = 8


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add or replace ``shard``, limiting each shard to ``max_bytes`` of UTF-8 text.

    Rows are hashed by ``doc_id``, so sources and duplicates are distributed evenly. A null text
    counts as zero bytes. Rows with the same id, including null, always share a shard: if they or a
    single document exceed the limit, they get a dedicated shard.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte.")
    address = F.expr(
        f"shiftrightunsigned(xxhash64(doc_id), {64 - HASH_BITS}) | {1 << HASH_BITS}"
    )
    rows = alias_passthrough_columns(documents, "doc_id", "text").withColumn(
        "address", address
    )
    sizes = written(
        rows.select("address", F.octet_length(null_as_empty("text")).alias("n_bytes"))
    )
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    global_depth = (total_bytes // max_bytes).bit_length() + 1
    directory = written(
        _build_bucket_directory(
            _find_leaf_buckets(sizes, max_bytes, global_depth), global_depth
        )
    )
    joined = lookup_join(
        rows.withColumn("entry", _hash_prefix(global_depth)),
        directory,
        "entry",
        "inner",
    )
    return restore_columns(
        joined.filter(_hash_prefix("depth") == F.col("shard")), documents, "shard"
    )


def write_shards(
    documents: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under a new folder, and return the rows read back."""
    assigned = assign_shards(documents, max_bytes)
    by_shard = assigned.repartition("shard").sortWithinPartitions("shard", "doc_id")
    by_shard.write.parquet(folder, partitionBy="shard", compression="zstd")
    return documents.sparkSession.read.schema(assigned.schema).parquet(folder)


def hash_prefix(shard: Column | str) -> Column:
    """Return a shard's hash prefix as a bit string."""
    return F.substring(F.bin(shard), 2, HASH_BITS)


def _hash_prefix(depth: int | str, address_col: str = "address") -> Column:
    return F.expr(f"shiftright({address_col}, {HASH_BITS} - {depth})")


def _find_leaf_buckets(
    sizes: DataFrame, max_bytes: int, global_depth: int
) -> DataFrame:
    """Return the ``shard`` and ``depth`` of each leaf in the bucket tree.

    Each pass evaluates several depths at once. The next descends only into oversized buckets.
    """
    leaves, min_depth, max_depth = [], 0, global_depth
    while True:
        tree = written(_evaluate_bucket_splits(sizes, max_bytes, min_depth, max_depth))
        leaves.append(tree.filter("NOT splits").select("shard", "depth"))
        oversized = tree.filter(f"splits AND depth = {max_depth}").select("shard")
        if oversized.isEmpty():
            return union_all(leaves)
        bucketed = sizes.withColumn("shard", _hash_prefix(max_depth))
        sizes = written(
            lookup_join(bucketed, oversized, "shard", "left_semi").drop("shard")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)


def _evaluate_bucket_splits(
    sizes: DataFrame, max_bytes: int, min_depth: int, max_depth: int
) -> DataFrame:
    """Return the tree's buckets within a depth range, flagging those that must be split."""
    total_bytes = F.sum("n_bytes")
    min_address = F.min("lowest")
    max_address = F.max("highest")
    aggregates = [
        total_bytes.alias("n_bytes"),
        min_address.alias("lowest"),
        max_address.alias("highest"),
    ]
    with_bounds = sizes.withColumns(
        {"lowest": F.col("address"), "highest": F.col("address")}
    )
    deepest_buckets = with_bounds.groupBy(_hash_prefix(max_depth)).agg(*aggregates)
    ancestors = deepest_buckets.withColumn(
        "depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
    )
    tree = ancestors.groupBy(
        "depth", _hash_prefix("depth", "lowest").alias("shard")
    ).agg(*aggregates)
    siblings = Window.partitionBy(F.shiftright("shard", 1))
    parent_splits = (total_bytes.over(siblings) > max_bytes) & (
        min_address.over(siblings) < max_address.over(siblings)
    )
    flagged = tree.select(
        "shard",
        "depth",
        F.expr(f"n_bytes > {max_bytes} AND lowest < highest AS splits"),
        parent_splits.alias("parent_splits"),
    )
    return flagged.filter("parent_splits OR depth = 0")


def _build_bucket_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each directory ``entry``, a prefix of ``global_depth`` bits, to its bucket.

    Shallower buckets have several entries. The rare deeper buckets share an entry, so that one
    skewed prefix cannot repeatedly double the size of the directory.
    """
    depth_diff = f"({global_depth} - depth)"
    entry_range = f"sequence(shiftleft(shard, {depth_diff}), shiftleft(shard + 1, {depth_diff}) - 1)"
    entries = (
        f"if({depth_diff} >= 0, {entry_range}, array(shiftright(shard, -{depth_diff})))"
    )
    return buckets.withColumn("entry", F.explode(F.expr(entries)))
