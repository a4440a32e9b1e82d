"""NumPy helpers for ragged arrays within a task, stored as many short runs concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def split_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Return consecutive slices with a total weight of at most ``max_weight``; an oversized element gets its own."""
    cumulative = counts_to_offsets(weights)
    slices = []
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
        )
        slices.append(slice(start, end))
        start = end
    return slices


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Serialize integer arrays into one compressed blob, which is much cheaper to shuffle than one row per element.

    Values are split into byte planes before compression. Full 64-bit values, such as hashes, are not split.
    """
    header, planes = [len(columns)], []
    for column in columns:
        values = column.astype("<u8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        planes += (
            [values]
            if width == 8
            else list(values.view(np.uint8).reshape(-1, 8).T[:width])
        )
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for plane in [np.array(header, "<i8"), *planes]:
        chunks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into signed 64-bit integer arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    header = np.frombuffer(data, "<i8", 2 * int.from_bytes(data[:8], "little"), 8)
    columns, offset = [], 8 + header.nbytes
    for length, width in header.reshape(-1, 2).tolist():
        raw_bytes = np.frombuffer(data, np.uint8, length * width, offset)
        values = np.zeros((length, 8), np.uint8)
        values[:, :width] = (
            raw_bytes.reshape(length, 8)
            if width == 8
            else raw_bytes.reshape(width, length).T
        )
        columns.append(values.view("<i8").ravel())
        offset += length * width
    return columns
