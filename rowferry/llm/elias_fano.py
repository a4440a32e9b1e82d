"""Bit-packed integer arrays and Elias-Fano sequences with vectorized lookups on the encoded data.

Each structure is a single array of 64-bit words with a size header, so it can be read from a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from rowferry.llm.arrays import counts_to_offsets

# Above this many queries per word of upper bits, a full scan is faster than a binary search per query.
_SCAN_FROM = 2
_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)
# Lookup table from (byte, rank) to the position of the set bit with that rank.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def _bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so reads can safely run past the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")


class PackedIntegers:
    """Frame-of-reference encoding: offsets from the minimum, packed at the smallest bit width that fits (max 57)."""

    def __init__(self, words: np.ndarray) -> None:
        self._least, self._width = words[:2].view(np.int64).tolist()
        self._at_every_byte = np.ndarray(
            words[2:].nbytes - 7, "<i8", words[2:], strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<u8")
        width = int(offsets.max(initial=0)).bit_length()
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        return np.append(
            np.array([min_value, width]).view(np.uint64), _bits_to_words(bits)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._at_every_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        ) + self._least


class EliasFano:
    """A non-decreasing sequence of non-negative integers, stored in about ``2 + log2(max / length)`` bits each.

    The lower bits are bit-packed. The upper bits are unary-coded: element ``i`` sets bit ``upper + i``. A cumulative
    popcount per word supports selecting the n-th set or clear bit without a scan.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.length, self._low_width, self._greatest, n_high, n_counts = (
            words[:5].view(np.int64).tolist()
        )
        self._high, counts, low = np.split(words[5:], [n_high, n_high + n_counts])
        self._ones_before = PackedIntegers(counts)[np.arange(n_high)]
        self._low = PackedIntegers(low)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.zeros(len(values) + (max_value >> low_width) + 1, bool)
        bits[(values >> low_width) + np.arange(len(values))] = True
        high = _bits_to_words(bits)
        counts = PackedIntegers.encode(counts_to_offsets(np.bitwise_count(high))[:-1])
        header = np.array(
            [len(values), low_width, max_value, len(high), len(counts)], np.uint64
        )
        return np.concatenate(
            [header, high, counts, PackedIntegers.encode(values & (1 << low_width) - 1)]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, True) - indices) << self._low_width | self._low[
            indices
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        upper = np.minimum(values, self._greatest) >> self._low_width
        lower = values - (upper << self._low_width)
        # Elements with the same upper bits lie between two clear bits; binary search their lower bits.
        left = np.where(
            upper > 0, self._select(np.maximum(upper - 1, 0), False) - upper + 1, 0
        )
        bucket_end = self._select(upper, False) - upper
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_less = self._low[mid] < lower[active]
            left[active[is_less]], right[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low[left] == lower)

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Return the position of the set (or clear) bit with each rank in the upper bit vector."""
        if len(ranks) > _SCAN_FROM * len(self._high):
            return np.flatnonzero(
                np.unpackbits(self._high.view(np.uint8), bitorder="little") == bit
            )[ranks]
        base_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._high)) - self._ones_before
        )
        idx = np.searchsorted(base_ranks, ranks, "right") - 1
        words = self._high[idx] if bit else ~self._high[idx]
        ranks = (ranks - base_ranks[idx]).view(np.uint64)
        # Byte k of ``sums`` is the popcount of bytes 0 to k. One subtraction compares all eight with the rank.
        sums = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
        shift = (
            np.bitwise_count(
                ((ranks * _EACH_BYTE | _TOP_BITS) - sums) & _TOP_BITS
            ).astype(np.uint64)
            << 3
        )
        lookup_idx = (words >> shift & 255) << 3 | ranks - (sums << 8 >> shift & 255)
        return (
            (idx << 6)
            + shift.view(np.int64)
            + _SET_BIT_POSITIONS[lookup_idx.view(np.int64)]
        )
