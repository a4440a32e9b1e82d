"""An n-gram trie whose levels are Elias-Fano sequences in a memory-mapped file (Pibiri and Venturini, 2017).

Level k lists the k-grams in sorted order. Its *pointers* hold the offset at which each parent node's children start.
Its *words* hold each node's word id plus the last value before its sibling range, which makes the whole level one
non-decreasing sequence. A child is therefore found by a successor search for its id relative to that base. Each level
may also store columns of small integers, such as quantised probabilities.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from rowferry.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    lookup_indices,
    find_runs,
)
from rowferry.llm.elias_fano import EliasFano, PackedIntegers


class Level(NamedTuple):
    """One trie level: the parent index and word id of each node, in node order."""

    parents: np.ndarray
    words: np.ndarray


class Paths(NamedTuple):
    """An uncompressed trie of distinct n-grams. A word's id is the index of its hash in ``vocabulary``."""

    vocabulary: np.ndarray
    levels: list[Level]
    shared: int = 0
    """Number of leading vocabulary words that have the same ids in all tries of a model and are not stored per trie."""


def build_paths(
    vocabulary: np.ndarray, ngrams: np.ndarray, shared: int = 0
) -> tuple[Paths, np.ndarray]:
    """Build a trie from n-grams given as one row of word ids per level. Return it with each n-gram's leaf index."""
    levels = []
    nodes = np.zeros(ngrams.shape[1], np.int64)
    id_bits = len(vocabulary).bit_length()
    index_bits = len(nodes).bit_length()
    for word_ids in ngrams:
        keys = nodes << id_bits | word_ids
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        if 2 * index_bits + id_bits < 64:
            order = (
                np.sort(keys << index_bits | np.arange(len(keys)))
                & (1 << index_bits) - 1
            )
        else:
            order = np.argsort(keys)
        keys = keys[order]
        run_starts, run_lengths = find_runs(keys)
        nodes[order] = counts_to_run_ids(run_lengths)
        levels.append(
            Level(keys[run_starts] >> id_bits, keys[run_starts] & (1 << id_bits) - 1)
        )
    return Paths(vocabulary, levels, shared), nodes


def prune_and_count_paths(
    paths: Paths, leaves: np.ndarray
) -> tuple[Paths, list[np.ndarray]]:
    """Prune a trie to the paths ending in ``leaves``, and count those leaves under each node, level by level."""
    counts = [np.bincount(leaves, minlength=len(paths.levels[-1].words))]
    for level in paths.levels[:0:-1]:
        counts.insert(0, np.bincount(level.parents, counts[0]).astype(np.int64))
    retained_nodes = [np.flatnonzero(level_counts) for level_counts in counts]
    is_used = np.arange(len(paths.vocabulary)) < paths.shared
    for level, nodes in zip(paths.levels, retained_nodes):
        is_used[level.words[nodes]] = True
    new_ids = counts_to_offsets(is_used)
    new_parents = [
        np.zeros(1, np.int64),
        *(counts_to_offsets(level_counts > 0) for level_counts in counts[:-1]),
    ]
    levels = [
        Level(parent_map[level.parents[nodes]], new_ids[level.words[nodes]])
        for level, nodes, parent_map in zip(paths.levels, retained_nodes, new_parents)
    ]
    return Paths(paths.vocabulary[is_used], levels, paths.shared), [
        level_counts[nodes] for level_counts, nodes in zip(counts, retained_nodes)
    ]


def write_trie(
    path: str, paths: Paths, columns: Iterable[Mapping[str, np.ndarray]]
) -> None:
    """Write the trie levels and their named columns. The write is atomic, so task retries are safe."""
    arrays, n_parents = {
        "shared": np.array([paths.shared]),
        "vocabulary": paths.vocabulary[paths.shared :],
    }, 1
    for depth, (level, level_columns) in enumerate(zip(paths.levels, columns)):
        pointers = counts_to_offsets(np.bincount(level.parents, minlength=n_parents))
        max_child_ids = np.append(0, level.words)[pointers[1:]] * (
            np.diff(pointers) > 0
        )
        arrays[f"{depth}.pointers"] = EliasFano.encode(pointers)
        arrays[f"{depth}.words"] = EliasFano.encode(
            level.words + counts_to_offsets(max_child_ids)[level.parents]
        )
        arrays |= {
            f"{depth}:{name}": PackedIntegers.encode(values)
            for name, values in level_columns.items()
        }
        n_parents = len(level.words)
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    filesystem, target_path = fs.FileSystem.from_uri(path)
    parent_dir, _, _ = target_path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, target_path)


class Trie:
    """Reader for a stored trie. Files on a mounted file system are memory-mapped; remote files are read into memory."""

    def __init__(self, path: str) -> None:
        filesystem, source_path = fs.FileSystem.from_uri(path)
        with (
            pa.memory_map(source_path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(source_path)
        ) as stream:
            batch = pa.ipc.open_file(stream).get_batch(0)
        self._parts = {
            name: batch[name].values.to_numpy() for name in batch.schema.names
        }

    def first_words(self, shared_words: np.ndarray) -> np.ndarray:
        """Return the hashes of the words on the first level."""
        word_ids = EliasFano(self._parts["0.words"])
        return np.append(shared_words, self._parts["vocabulary"])[
            word_ids[np.arange(word_ids.length)]
        ]

    def columns(self, depth: int) -> dict[str, PackedIntegers]:
        """Return a level's columns by name, each indexed by node."""
        column_keys = (name for name in self._parts if name.startswith(f"{depth}:"))
        return {
            name.partition(":")[2]: PackedIntegers(self._parts[name])
            for name in column_keys
        }

    def walk(self, query: Paths) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the indices of the query nodes found in this trie and of the matching stored nodes."""
        (shared,) = self._parts["shared"]
        local_ids = lookup_indices(query.vocabulary[shared:], self._parts["vocabulary"])
        id_map = np.append(np.arange(shared), local_ids + shared * (local_ids >= 0))
        nodes = np.zeros(1, np.int64)
        for depth, level in enumerate(query.levels):
            parents = nodes[level.parents]
            word_ids = id_map[level.words]
            candidates = np.flatnonzero((parents >= 0) & (word_ids >= 0))
            nodes = np.full(len(word_ids), -1)
            nodes[candidates] = self._children(
                depth, parents[candidates], word_ids[candidates]
            )
            matched = np.flatnonzero(nodes >= 0)
            yield matched, nodes[matched]

    def _children(
        self, depth: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the index of each parent's child with the given word id, or -1 if there is none."""
        pointers, words = (
            EliasFano(self._parts[f"{depth}.{name}"]) for name in ("pointers", "words")
        )
        start = pointers[parents]
        end = pointers[parents + 1]
        targets = word_ids + np.where(start > 0, words[np.maximum(start - 1, 0)], 0)
        indices, is_match = words.successor(targets)
        # Id 0 is encoded as the base value itself, so the successor search stops in an earlier sibling range.
        before_start = np.flatnonzero((indices < start) & (start < end))
        indices[before_start], is_match[before_start] = (
            start[before_start],
            words[start[before_start]] == targets[before_start],
        )
        return np.where(is_match & (start <= indices) & (indices < end), indices, -1)
