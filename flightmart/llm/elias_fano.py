"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value."""

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64

# Header fields: value count, low-bit width and number of high-bit blocks.
_HEADER = struct.Struct("<IBI")
# Lookup table from each byte value to its set-bit positions in ascending order.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned integers with random access.

    The low ``width`` bits of each value are bit-packed. The high bits are unary-coded: value ``i``
    sets bit ``i + (value >> width)`` of ``high``. To select the ``i``-th set bit without scanning,
    ``ranks`` holds a 32-bit count of the set bits before each block of ``high``.
    """

    count: int
    width: int
    ranks: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of integers."""
        values, count = values.astype(np.uint64), len(values)
        if not count or (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs numbers in ascending order.")
        width = max(0, (int(values[-1]) // count).bit_length() - 1)
        low = np.unpackbits(values[:, None].view(np.uint8), axis=1, bitorder="little")[
            :, :width
        ]
        set_bits = (values >> width).astype(np.int64) + np.arange(count)
        high = np.zeros((set_bits[-1] // (8 * BLOCK_BYTES) + 1, 8 * BLOCK_BYTES), bool)
        high.flat[set_bits] = True
        ranks = np.searchsorted(
            set_bits, np.arange(len(high)) * 8 * BLOCK_BYTES
        ).astype("<u4")
        packed_high = np.packbits(high, axis=1, bitorder="little")
        return cls(
            count, width, ranks, packed_high, np.packbits(low, bitorder="little")
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes` without decoding any values."""
        count, width, num_blocks = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        ranks, high, low = np.split(
            body, [4 * num_blocks, (4 + BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count, width, ranks.view("<u4"), high.reshape(num_blocks, BLOCK_BYTES), low
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by the ranks, high bits and low bits."""
        header = _HEADER.pack(self.count, self.width, len(self.high))
        return header + self.ranks.tobytes() + self.high.tobytes() + self.low.tobytes()

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        if ((positions < 0) | (positions >= self.count)).any():
            raise IndexError(f"There are {self.count} numbers.")
        values = (self._select(positions) - positions).astype(np.uint64) << self.width
        for bit in range(self.width):
            bit_offsets = positions * self.width + bit
            values |= (self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, positions: np.ndarray) -> np.ndarray:
        """Locate set bits in ``high`` by rank, searching by block, then byte, then bit."""
        block = np.searchsorted(self.ranks, positions.astype(np.uint32), "right") - 1
        rank_in_block = positions - self.ranks[block]
        cumulative_counts = np.bitwise_count(self.high[block]).cumsum(
            axis=1, dtype=np.int16
        )
        byte = (cumulative_counts > rank_in_block[:, None]).argmax(axis=1)
        byte_value = self.high[block, byte]
        count_before_byte = cumulative_counts[
            np.arange(len(byte)), byte
        ] - np.bitwise_count(byte_value)
        return (block * BLOCK_BYTES + byte) * 8 + _SET_BITS[
            byte_value, rank_in_block - count_before_byte
        ]
