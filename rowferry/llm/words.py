"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import counts_to_offsets, mix64, concat_ranges

# Lookup tables marking which byte values are part of a word. Non-ASCII bytes always are.
NON_BLANK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges in a single buffer of newline-terminated texts."""

    data: np.ndarray
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text. Text ``i`` covers word indices ``bounds[i]:bounds[i + 1]``."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow array of UTF-8 bytes."""
        return binary_array(
            self.data[: len(self.in_word)][self.in_word], self.ends - self.starts
        )

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.load(self.starts, lengths))
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        block_idx = concat_ranges(1, n_blocks)
        offsets = np.repeat(self.starts[long_words], n_blocks) + 8 * block_idx
        block_hashes = mix64(
            self.load(offsets, np.repeat(self.ends[long_words], n_blocks) - offsets)
            ^ mix64(block_idx.view(np.uint64))
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, counts_to_offsets(n_blocks)[:-1]
        )
        return mix64(hashes)


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    word_bytes: bytes = NON_BLANK,
    lower: bool = False,
) -> Words:
    """Split texts into maximal runs of ``word_bytes``. Texts must not be null. ``lower`` only lowercases ASCII."""
    lengths = pc.binary_length(texts).to_numpy()
    data = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b"\n" * 8])
    in_word = np.frombuffer(data.translate(word_bytes), bool)[:-8]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = counts_to_offsets(lengths + 1)
    buffer = np.frombuffer(data.lower() if lower else data, np.uint8)
    return Words(
        buffer, in_word, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and the length of each value."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths)),
        pa.py_buffer(data.astype(np.uint8, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each word sequence's rolling hash by one word."""
    return hashes * _HASH_MULTIPLIER + word_hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, size):
        ngram_hashes = extend_hashes(ngram_hashes, hashes[offset : offset + count])
    return mix64(ngram_hashes)
