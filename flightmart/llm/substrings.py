"""Corpus-wide substring deduplication with a count-min sketch prefilter.

Grouping every window would shuffle many times the corpus size, although most windows are unique.
Instead, documents are hash-partitioned into blocks once, and repeats are found in two stages:

1. Each block emits a sparse count-min sketch, at four bytes per distinct window. The corpus sketch
   is too large for one machine, so it is partitioned into slices. Each slice merges its part of
   every block's sketch and returns one bit per window, set if the estimated count is at least two.
   Counters can only overestimate, so there are no false negatives.
2. Each block emits a 128-bit digest for those candidate windows only. An exact grouping of the
   digests then identifies the windows that actually repeat.

Windows are deduplicated within each block before the shuffle, so a common passage cannot cause
skew. Block assignment and ordering depend only on content, so any task can be safely retried.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.llm.arrays import (
    split_bytes,
    unpack_items,
    lengths_to_offsets,
    concat_ranges,
)
from flightmart.llm.columns import restore_columns, alias_passthrough_columns
from flightmart.llm.word_windows import DIGEST_DTYPE, HASH_MULTIPLIERS, WordWindows
from flightmart.llm.workers import prepare_workers

WINDOW_WORDS = 35
MIN_BLOCK_BYTES = 6 << 20
BLOCKS_PER_SLICE = 2
# Each block-to-slice message covers at least this much text, or per-row overhead would dominate.
MIN_BYTES_PER_MESSAGE = 200
# With three sketch rows, this keeps the false positive rate under 2%.
COUNTERS_PER_WINDOW = 4

_SKETCHES_SCHEMA = "slice long, block long, keys binary, counts binary"
_ESTIMATES_SCHEMA = "slice long, block long, repeated binary"
_CANDIDATES_SCHEMA = "slice long, block long, digests binary, counts binary, windows binary, known binary"
_REPEATS_SCHEMA = "block long, windows binary"
_REMOVED_SPANS_SCHEMA = (
    "n_words long, removed_spans array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every word in a window that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and repeats are detected on
    the original input. Adds or replaces ``n_words``, ``n_removed`` and ``removed_spans`` (``start``
    and ``length`` in input words). Texts without repeats are unchanged, and nulls stay null. Each
    row is a separate document regardless of id, so duplicate rows count as repeats of each other.

    Args:
        block_bytes: Approximate bytes of text a task holds at once. Does not affect the result.
            Defaults to :func:`compute_block_size` of the corpus size.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word.")
    spark = documents.sparkSession
    prepare_workers(spark)
    corpus_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = block_bytes or compute_block_size(corpus_bytes)
    n_blocks = max(
        ceil(corpus_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    processor = _BlockProcessor(window_words, ceil(n_blocks / BLOCKS_PER_SLICE))

    rows = alias_passthrough_columns(documents, "doc_id", "text")
    # All three passes read the same shuffle of the texts, as Spark reuses exchanges within a query.
    bucketed = rows.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    blocks = bucketed.groupBy("block")
    # Wrap methods in lambdas: Spark counts parameters and would mistake self for the grouping key.
    sketches = blocks.applyInArrow(
        lambda block: processor.sketch(block), _SKETCHES_SCHEMA
    )
    estimates = sketches.groupBy("slice").applyInArrow(
        estimate_repeats, _ESTIMATES_SCHEMA
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, block_estimates: processor.digest(block, block_estimates),
        _CANDIDATES_SCHEMA,
    )
    repeats = candidates.groupBy("slice").applyInArrow(_verify_repeats, _REPEATS_SCHEMA)
    schema = StructType([*rows.schema, *StructType.fromDDL(_REMOVED_SPANS_SCHEMA)])
    deduplicated = blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        lambda block, block_repeats: processor.cut(block, block_repeats).cast(
            to_arrow_schema(schema)
        ),
        schema,
    )
    n_removed = F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.length)"
    )
    with_counts = deduplicated.withColumn("n_removed", n_removed)
    return restore_columns(
        with_counts, documents, "n_words", "n_removed", "removed_spans"
    )


def compute_block_size(corpus_bytes: int) -> int:
    """Return a block size in bytes that keeps the message count proportional to the corpus size.

    Every block writes to every slice. Above about 400 GB, the block size therefore grows with the
    square root of the corpus size, reaching 100 MB at 100 TB.
    """
    return max(
        MIN_BLOCK_BYTES, isqrt(corpus_bytes * MIN_BYTES_PER_MESSAGE // BLOCKS_PER_SLICE)
    )


def estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one slice's sketches, and return a bitmap per block of the keys that may repeat."""
    keys, offsets = unpack_items(sketches["keys"], np.uint32)
    counts = unpack_items(sketches["counts"], np.uint8)[0].astype(np.uint32)
    width_bits = max(1, COUNTERS_PER_WINDOW * len(keys) - 1).bit_length()
    may_repeat = np.ones(len(keys), bool)
    for columns in _count_min_columns(keys, width_bits):
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, columns, counts)
        may_repeat &= counters[columns] > 1
    bitmaps = [
        np.packbits(block_flags).tobytes()
        for block_flags in np.split(may_repeat, offsets[1:-1])
    ]
    return sketches.select(["slice", "block"]).append_column("repeated", [bitmaps])


def _count_min_columns(keys: np.ndarray, width_bits: int) -> Iterator[np.ndarray]:
    for multiplier in HASH_MULTIPLIERS:
        yield (keys * multiplier >> 64 - width_bits).view(np.int64)


def _verify_repeats(candidates: pa.Table) -> pa.Table:
    """Group one slice's digests, and return the confirmed repeated windows of each block."""
    digests, offsets = unpack_items(candidates["digests"], DIGEST_DTYPE)
    group_ids = (
        split_bytes(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = (
        np.bincount(group_ids, unpack_items(candidates["counts"], np.uint8)[0])[
            group_ids
        ]
        > 1
    )
    windows = unpack_items(candidates["windows"], np.uint32)[0][is_repeated]
    confirmed = split_bytes(windows, lengths_to_offsets(is_repeated)[offsets])
    return pa.concat_tables(
        pa.table({"block": candidates["block"], "windows": packed_windows})
        for packed_windows in (confirmed, candidates["known"])
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Processes one block of documents in each of the three passes."""

    window_words: int
    n_slices: int

    def sketch(self, block: pa.Table) -> pa.Table:
        """Return the block's sorted distinct keys per slice, with their counts capped at two."""
        _, hashes = WordWindows(
            block["text"].combine_chunks(), self.window_words
        ).hashed()
        slice_keys, counts = np.unique(self._cells(hashes), return_counts=True)
        slice_ids = slice_keys >> 32
        keys = slice_keys.astype(np.uint32)
        return _pack_by_slice(block, slice_ids, keys=keys, counts=_clip_counts(counts))

    def digest(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return the distinct digests of the candidate windows per slice.

        Windows that repeat within the block are already confirmed and go in ``known``. They are
        routed to a slice by block id rather than by digest.
        """
        word_windows = WordWindows(
            _sort_block(block)["text"].combine_chunks(), self.window_words
        )
        candidates = self._suspects(word_windows, estimates)
        digests = word_windows.digests(candidates)
        encoded_digests = split_bytes(
            digests, np.arange(len(digests) + 1)
        ).dictionary_encode()
        group_ids = encoded_digests.indices.to_numpy()
        _, first_indices, counts = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        slice_ids = digests[first_indices].view(np.uint64)[::2] % self.n_slices
        order = np.argsort(slice_ids)
        rows = _pack_by_slice(
            block,
            slice_ids[order],
            digests=digests[first_indices[order]],
            counts=_clip_counts(counts[order]),
            windows=candidates[first_indices[order]].astype(np.uint32),
        )
        local_repeats = candidates[counts[group_ids] > 1].astype(np.uint32)
        empty_values = pa.array([b""] * len(rows), pa.binary())
        block_id = block["block"][0].as_py()
        local_repeats_row = {
            "slice": block_id % self.n_slices,
            "block": block_id,
            "known": local_repeats.tobytes(),
        }
        rows = rows.append_column("known", empty_values)
        return pa.concat_tables(
            [rows, pa.Table.from_pylist([local_repeats_row], rows.schema)]
        )

    def cut(self, block: pa.Table, repeats: pa.Table) -> pa.Table:
        """Remove the repeated windows from the block's texts."""
        block = _sort_block(block).drop_columns("block")
        original = block["text"].combine_chunks()
        word_windows = WordWindows(original, self.window_words)
        repeated_windows = np.sort(
            unpack_items(repeats["windows"], np.uint32)[0]
        ).astype(np.int64)
        texts, spans = word_windows.without(repeated_windows)
        texts = pc.if_else(original.is_valid(), texts, original)
        return (
            block.set_column(block.column_names.index("text"), "text", texts)
            .append_column("n_words", pa.array(word_windows.word_counts))
            .append_column("removed_spans", spans)
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a slice id (upper 32 bits) and a key within it (lower 32 bits)."""
        return (hashes >> 32) * self.n_slices >> 32 << 32 | hashes & 0xFFFFFFFF

    def _suspects(self, word_windows: WordWindows, estimates: pa.Table) -> np.ndarray:
        """Return the windows flagged by the bitmaps, which follow the key order of :meth:`sketch`."""
        windows, hashes = word_windows.hashed()
        slice_keys, inverse_indices = np.unique(
            self._cells(hashes), return_inverse=True
        )
        keys_per_slice = np.unique(slice_keys >> 32, return_counts=True)[1]
        bitmaps, offsets = unpack_items(
            estimates.sort_by("slice")["repeated"], np.uint8
        )
        may_repeat = np.unpackbits(bitmaps)[
            concat_ranges(8 * offsets[:-1], keys_per_slice)
        ].view(bool)
        return windows[may_repeat[inverse_indices]]


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its word indices are the same in every pass."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _pack_by_slice(
    block: pa.Table, slice_ids: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Pack arrays that are already sorted by slice into one row per slice."""
    distinct_slice_ids, sizes = np.unique(
        slice_ids.astype(np.int64), return_counts=True
    )
    packed = {
        name: split_bytes(values, lengths_to_offsets(sizes))
        for name, values in arrays.items()
    }
    block_ids = pa.repeat(block["block"][0], len(distinct_slice_ids))
    return pa.table({"slice": distinct_slice_ids, "block": block_ids, **packed})


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2).astype(np.uint8)
