"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

from xxhash import xxh64_intdigest

from flightmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted


def hash_bit(doc_id, depth):
    # Spark's xxhash64 uses seed 42 and returns the seed for null input.
    hash_value = (
        42
        if doc_id is None
        else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return hash_value >> 63 - depth & 1


def split(rows, max_bytes, shard=1):
    if (
        sum(len((text or "").encode()) for _, text in rows) <= max_bytes
        or len(dict(rows)) == 1
    ):
        return [(doc_id, shard) for doc_id, _ in rows]
    buckets = ([], [])
    for row in rows:
        buckets[hash_bit(row[0], shard.bit_length() - 1)].append(row)
    return split(buckets[0], max_bytes, 2 * shard) + split(
        buckets[1], max_bytes, 2 * shard + 1
    )


def test_only_oversized_buckets_are_split(scattered):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 1000),
        *(generate_text(n, n % 150) for n in range(700)),
    ]
    rows = [*enumerate(texts), *[(3, "x" * 400)] * 4, (None, "no id"), (None, None)]
    expected = split(rows, 1000)
    depths = [shard.bit_length() for _, shard in expected]
    assert max(depths) - min(depths) > 8
    df = with_clashing_columns(
        documents(scattered, rows), "shard", "entry", "depth", "address"
    )
    sharded_df = assign_shards(df, max_bytes=1000).filter(
        "depth = 'depth' AND entry = 'entry'"
    )
    assert collect_sorted(sharded_df, "doc_id", "shard") == sort_rows(expected)


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    df = documents(spark, [(1, "é" * 3), (2, "abcd")])
    assert collect_sorted(assign_shards(df, max_bytes=10), "shard") == [(1,), (1,)]


def test_writes_one_file_per_shard_without_losing_rows(spark, tmp_path):
    rows = [(n, generate_text(n, 40)) for n in range(60)]
    stored_df = write_shards(
        documents(spark, rows), str(tmp_path / "shards"), max_bytes=3000
    )
    assert collect_sorted(stored_df, "doc_id", "text") == rows
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        {f"shard={shard}" for _, shard in split(rows, 3000)}
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []
