"""SimHash near-duplicate detection using deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs in at most one bit. Each distinct segment value is indexed once per bit, with that
bit as a wildcard. An equi-join on those variants finds the values one bit apart, and only
fingerprints with equal or neighbouring values are compared. Each variant matches just two values,
so that join cannot be skewed.

Variants and blocks always use sort-merge joins. Spark estimates the size of exploded rows from
their much smaller input, and would otherwise collect hundreds of megabytes on the driver to
broadcast them. Groups also use sort-merge joins, since there are nearly as many as documents.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from flightmart.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from flightmart.llm.columns import restore_columns, alias_passthrough_columns
from flightmart.llm.components import LINKS, find_component_roots, to_star_edges
from flightmart.llm.workers import prepare_workers
from flightmart.operators.joins import broadcast_or_merge, lookup_join
from flightmart.runtime import written

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 1024

_COMPARISONS_PER_CHUNK = 1 << 20


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is labelled with its minimum id. A text without words, including null, has fingerprint
    zero and is matched like any other. Duplicate rows are preserved. A row with a null id still
    connects its neighbours, and a component with only null ids gets a null ``component_id``.

    Args:
        block_size: Fingerprints that share a segment are compared in blocks of about this size.
    """
    prepare_workers(documents.sparkSession)
    fingerprint_col = _fingerprints(F.col("text"), shingle_words).alias("fingerprint")
    rows = written(documents.select("doc_id", fingerprint_col))
    distinct_fingerprints = written(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )
    edges = find_near_duplicate_edges(distinct_fingerprints, max_distance, block_size)
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    roots = broadcast_or_merge(roots, roots.count())

    def add_root(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, roots, "fingerprint")
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    component_ids = (
        add_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("lowest_id").alias("component_id"))
    )
    labelled = lookup_join(add_root(rows), component_ids.hint("merge"), "root")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated. Rows with a null id cannot be identified and are all kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = (
        groups.filter("doc_id = component_id").select("doc_id").distinct().hint("merge")
    )
    rows = alias_passthrough_columns(documents, "doc_id", "text")
    # Break ties between rows with the same id by hash, because not all column types are orderable.
    content_hash = F.xxhash64("text", F.to_json(F.struct(*rows.drop("text").columns)))
    unique_by_id = rows.groupBy("doc_id").agg(
        F.min_by(F.struct(*rows.columns), content_hash).alias("row")
    )
    canonical_rows = unique_by_id.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    deduplicated = canonical_rows.union(rows.filter("doc_id IS NULL"))
    return restore_columns(deduplicated, documents)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges connecting ``fingerprint`` values within Hamming distance ``max_distance``.

    The edges give the same connected components as the full list of matching pairs, which is never
    emitted.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _segment_masks(max_distance))
    )
    segments = distinct_fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    segments = segments.withColumn("value", F.expr("fingerprint & mask"))
    segment_counts = written(segments.groupBy("mask", "value").count())
    segment_values = segment_counts.withColumn(
        "blocks", F.ceil(F.col("count") / block_size).cast("int")
    )

    skewed_values = segment_values.filter("blocks > 1").drop("count")
    block_id = F.expr("int(pmod(xxhash64(fingerprint), nvl(blocks, 1))) AS block")
    by_block = lookup_join(segments, skewed_values, ["mask", "value"]).groupBy(
        "mask", "value", block_id
    )
    blocks = by_block.agg(F.collect_list("fingerprint")).hint("merge")

    pairs = _candidate_block_pairs(segment_values)
    for side in ("low", "high"):
        join_keys = ["mask", side, f"{side}_block"]
        pairs = lookup_join(
            pairs, blocks.toDF(*join_keys, f"{side}_members"), join_keys, "inner"
        )
    candidates = pairs.select("low_members", "high_members")
    return candidates.mapInArrow(
        lambda batches: _verify_block_pairs(batches, max_distance), LINKS
    )


def _fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return simhash(text)


def _segment_masks(max_distance: int) -> list[int]:
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    return [
        int(segment.sum()) for segment in np.array_split(bits, max_distance // 2 + 1)
    ]


def _candidate_block_pairs(segment_values: DataFrame) -> DataFrame:
    """Pair the blocks whose segment values are equal or differ in exactly one bit."""
    variants = (
        segment_values.selectExpr(
            "mask", "value", "blocks", "explode(sequence(0, 63)) AS wildcard"
        )
        .filter("getbit(mask, wildcard) = 1")
        .withColumn("signature", F.expr("value & ~shiftleft(1L, wildcard)"))
    )
    bit_clear, bit_set = (
        variants.filter(f"getbit(value, wildcard) = {bit}") for bit in (0, 1)
    )
    join_keys = ["signature", "wildcard"]
    high_variants = bit_set.selectExpr(*join_keys, "blocks AS high_blocks").hint(
        "merge"
    )
    neighbour_pairs = bit_clear.join(high_variants, join_keys).selectExpr(
        "mask",
        "signature",
        "signature | shiftleft(1L, wildcard)",
        "blocks",
        "high_blocks",
    )
    equal_pairs = segment_values.filter("count > 1").select(
        "mask", "value", "value", "blocks", "blocks"
    )
    return (
        neighbour_pairs.union(equal_pairs)
        .toDF("mask", "low", "high", "low_blocks", "high_blocks")
        .withColumn("low_block", F.expr("explode(sequence(0, low_blocks - 1))"))
        .withColumn("high_block", F.expr("explode(sequence(0, high_blocks - 1))"))
        .filter("low <> high OR low_block <= high_block")
    )


def _verify_block_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two blocks by Hamming distance, and reduce the matches to star edges."""
    for batch in batches:
        low_members, high_members = (
            column.flatten().to_numpy() for column in batch.columns
        )
        low_sizes, high_sizes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        candidate_starts = np.repeat(lengths_to_offsets(high_sizes)[:-1], low_sizes)
        candidate_counts = np.repeat(high_sizes, low_sizes)
        for chunk in bounded_slices(
            lengths_to_offsets(candidate_counts), _COMPARISONS_PER_CHUNK
        ):
            left = np.repeat(low_members[chunk], candidate_counts[chunk])
            right = high_members[
                concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(to_star_edges(left[is_match], right[is_match])), ["node", "parent"]
            )
