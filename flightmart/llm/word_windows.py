"""Sliding word windows (n-grams) over a batch of texts, backed by flat arrays."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from flightmart.llm.arrays import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DIGEST_DTYPE = np.dtype("S16")
# Odd 64-bit multipliers from SplitMix64.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_DIGESTS_PER_BATCH = 1 << 16


class WordWindows:
    """Indexes words sequentially across texts. A window is identified by its first word's index."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._width = width
        self._data, self._text_offsets = flatten_bytes(texts)
        in_word = (self._data != 0x20) & ((self._data < 0x09) | (self._data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self._first_words = np.searchsorted(self._starts, self._text_offsets)

    @property
    def word_counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self._first_words)

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all window indices and a fast hash of each. Identical n-grams hash equally."""
        hashes, current_width = self._word_hashes(), 1
        while current_width < self._width:
            step = min(current_width, self._width - current_width)
            hashes = _mix_hash(hashes[:-step] * HASH_MULTIPLIERS[0] + hashes[step:])
            current_width += step
        windows = concat_ranges(
            self._first_words[:-1], np.maximum(self.word_counts - self._width + 1, 0)
        )
        return windows, hashes[windows]

    def digests(self, windows: np.ndarray) -> np.ndarray:
        """Return a 128-bit hash of each window's space-joined words. ``windows`` must be sorted."""
        result = np.empty(len(windows), DIGEST_DTYPE)
        for batch_start in range(0, len(windows), _DIGESTS_PER_BATCH):
            batch = windows[batch_start : batch_start + _DIGESTS_PER_BATCH]
            span_starts, span_stops = self._spans(batch)
            word_indices = concat_ranges(span_starts, span_stops - span_starts)
            lengths = self._ends[word_indices] - self._starts[word_indices] + 1
            offsets = lengths_to_offsets(lengths)
            normalized = self._data.take(
                concat_ranges(self._starts[word_indices], lengths), mode="clip"
            )
            normalized[offsets[1:] - 1] = 0x20
            positions = np.searchsorted(word_indices, batch)
            slices = map(
                slice,
                offsets[positions].tolist(),
                offsets[positions + self._width].tolist(),
            )
            digests = map(
                xxh3_128_digest, map(normalized.tobytes().__getitem__, slices)
            )
            result[batch_start : batch_start + len(batch)] = np.frombuffer(
                b"".join(digests), DIGEST_DTYPE
            )
        return result

    def without(self, windows: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the given windows and return the resulting texts and their removed word spans.

        ``windows`` must be sorted. Whitespace around a removed span is preserved, so the words on
        either side are never merged.
        """
        starts, stops = self._spans(windows)
        span_offsets = np.searchsorted(starts, self._first_words)
        base_indices = np.repeat(self._first_words[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base_indices, stops - starts], ["start", "length"]
        )

        byte_starts = self._starts[starts]
        byte_ends = self._ends[stops - 1]
        boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self._data))
        retained_bytes = self._data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        texts = split_bytes(
            retained_bytes,
            self._text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        return texts.cast(pa.string()), pa.ListArray.from_arrays(span_offsets, spans)

    def _spans(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows within each text into word spans."""
        text_indices = np.searchsorted(self._first_words, windows, "right")
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (np.diff(windows) > self._width) | (
            np.diff(text_indices) > 0
        )
        return windows[is_boundary[:-1]], windows[is_boundary[1:]] + self._width

    def _word_hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data) + 1, "<u8", padded, strides=1)
        lengths = self._ends - self._starts
        hashes = uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = hashes * HASH_MULTIPLIERS[0] + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        hashes[long_word_indices] += _mix_hash(
            uint64_view[self._ends[long_word_indices] - 8]
        )
        return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values ^= values >> 31
    values *= HASH_MULTIPLIERS[1]
    return values
