"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowferry.llm.arrays import (
    counts_to_offsets,
    mix64,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
)
from rowferry.llm.words import extend_hashes, hash_ngrams, split_words

_MAX_MATRIX_CELLS = 1 << 22
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with a probability of 3 in a million, and pruning
    has a similar false negative rate. Both fall steeply as similarity increases. Every accepted pair is verified.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 5
    hashes_per_step: int = 32
    tolerance: float = 1e-6
    """A pair is pruned once its probability of meeting the threshold falls below this value."""


class Shingles(NamedTuple):
    """Flattened 64-bit shingle hashes for a batch of texts, including duplicates, with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray


def compute_shingles(texts: pa.Array, size: int) -> Shingles:
    """Compute word shingles, splitting on ASCII whitespace and lowercasing A to Z.

    A text with fewer than ``size`` words produces a single shingle.
    """
    words = split_words(texts, lower=True)
    padding = np.maximum(size - words.counts, 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = words.counts + padding - size + 1
    return Shingles(
        hash_ngrams(hashes, size)[
            concat_ranges(counts_to_offsets(counts + size - 1)[:-1], counts)
        ],
        counts_to_offsets(counts),
    )


def compute_signatures(shingles: Shingles, settings: JaccardSettings) -> np.ndarray:
    """Return one MinHash signature row per text. The hashes are already random, so odd multipliers permute well."""
    multipliers = (
        mix64(
            np.arange(1, settings.bands * settings.band_hashes + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    values = shingles.hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    minhashes = [
        np.minimum.reduceat(np.multiply(values, m, out=permuted), shingles.bounds[:-1])
        for m in multipliers
    ]
    return np.stack(minhashes, axis=1)


def compute_band_keys(signatures: np.ndarray, settings: JaccardSettings) -> np.ndarray:
    """Compute an LSH bucket key per text and band by hashing the band number and its MinHash values."""
    keys = np.arange(1, settings.bands + 1, dtype=np.uint64)
    for values in signatures.reshape(
        -1, settings.bands, settings.band_hashes
    ).transpose(2, 0, 1):
        keys = mix64(extend_hashes(keys, values))
    return keys.view(np.int64)


def min_required_matches(n_compared: int, settings: JaccardSettings) -> int:
    """Return the minimum number of matches among ``n_compared`` MinHash values for a pair to remain a candidate.

    Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass above
    the threshold t equals the probability of at most m successes in n + 1 trials with success probability t.
    """
    t, trials = settings.threshold, n_compared + 1
    cdf = accumulate(
        math.comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(trials)
    )
    return next(
        (m for m, probability in enumerate(cdf) if probability >= settings.tolerance),
        n_compared,
    )


def build_pruning_steps(settings: JaccardSettings) -> list[tuple[slice, int]]:
    """Return the signature slice to compare and the cumulative matches required at each pruning step."""
    n_hashes = settings.bands * settings.band_hashes
    step = settings.hashes_per_step
    return [
        (slice(i, i + step), min_required_matches(min(i + step, n_hashes), settings))
        for i in range(0, n_hashes, step)
    ]


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, steps: list[tuple[slice, int]]
) -> np.ndarray:
    """Prune a 2 x N array of text index pairs. Each step compares more MinHash values, for the remaining pairs only."""
    retained = [pairs[:, :0]]
    for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
        candidates = pairs[:, start : start + _PAIR_BATCH_SIZE]
        matches = 0
        for columns, min_matches in steps:
            matches = matches + (
                signatures[candidates[0], columns] == signatures[candidates[1], columns]
            ).sum(axis=1)
            candidates = candidates[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        retained.append(candidates)
    return np.hstack(retained)


def exact_jaccard(shingles: Shingles, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity using products of a binary matrix of texts by shared shingles."""
    text_ids, (left, right) = np.unique(pairs, return_inverse=True)
    counts = shingles.bounds[text_ids + 1] - shingles.bounds[text_ids]
    _, shingle_ids = np.unique(
        shingles.hashes[concat_ranges(shingles.bounds[text_ids], counts)],
        return_inverse=True,
    )
    cells = np.sort(shingle_ids * len(text_ids) + counts_to_run_ids(counts))
    shingle_ids, rows = np.divmod(cells[find_runs(cells)[0]], len(text_ids))
    set_sizes = np.bincount(rows)
    doc_freqs = find_runs(shingle_ids)[1]
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = counts_to_run_ids(doc_freqs[doc_freqs > 1])

    intersection_sizes = np.zeros(len(left))
    n_columns = np.count_nonzero(doc_freqs > 1)
    width = max(1, min(n_columns, _MAX_MATRIX_CELLS // len(text_ids)))
    for start in range(0, n_columns, width):
        block = slice(*np.searchsorted(columns, (start, start + width)))
        matrix = np.zeros((len(text_ids), width), np.float32)
        matrix[rows[block], columns[block] - start] = 1
        intersection_sizes += (matrix @ matrix.T)[left, right]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
