"""Exact top-k search by inner product, using global score histograms instead of sorting all scores.

Queries are broadcast in blocks of bounded size, and each task scores a block against its partition of the vectors.
Each pass aggregates a histogram per query across tasks and narrows the query's range to the bin containing its k-th
score. Once the bin width is 1, a final pass keeps the candidates at or above that score. The score matrix is never
persisted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from rowferry.llm.arrays import counts_to_run_ids, concat_ranges, find_runs
from rowferry.operators.numbering import assign_row_numbers
from rowferry.session import new_scratch_path

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_SCORES_PER_TILE = 1 << 20
_MAX_SCORE = 2**63 - 1
_EXACT_DOUBLE_LIMIT = 2.0**52


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, as doubles to avoid integer overflow."""

    def scale_and_floor(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled).cast("double")
        ).otherwise(scaled)

    return transform(vector, scale_and_floor)


def top_k_by_inner_product(
    queries: DataFrame, vectors: DataFrame, k: int, block_components: int = 1 << 18
) -> DataFrame:
    """Return each query's ``k`` highest-scoring vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``. Ties are broken by the smaller id. Rows with the
    query's id are excluded as self-matches; a query with fewer than ``k`` candidates returns all of them. Rows with a
    null id, vector or component, or a non-finite component, are ignored. Shorter vectors are zero-padded, duplicate
    rows count separately, and scores are clamped to the 64-bit range. Each broadcast block of queries has at most
    ``block_components`` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries, n_queries = assign_row_numbers(_filter_valid_vectors(queries), "number")
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    max_query_norm, dim = queries.agg(F.max(norm), F.max(size("vector"))).first()
    max_vector_norm = vectors.agg(F.max(norm)).first()[0]
    if max_query_norm is None or max_vector_norm is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    # An inner product is bounded by the product of the norms (Cauchy-Schwarz); the margin covers rounding error.
    score_bound = math.ceil(
        min((max_query_norm + 1) * (max_vector_norm + 1) * 1.001, _MAX_SCORE)
    )

    queries_per_block = max(1, block_components // max(dim, _BINS // 4))
    path = new_scratch_path(spark, "top-k")
    for offset in range(0, n_queries, queries_per_block):
        rows = queries.filter(
            col("number").between(offset + 1, offset + queries_per_block)
        ).toArrow()
        matrix = _to_matrix(rows["vector"].combine_chunks(), dim)
        block = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), matrix))
        cutoffs = _find_kth_scores(vectors, block, k, score_bound)
        candidates = vectors.mapInArrow(
            partial(_filter_by_cutoff, block, cutoffs, k),
            "query long, query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        top_k = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)
        top_k.write.mode("append").parquet(path)
        block.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(path)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _find_kth_scores(
    vectors: DataFrame, block: Broadcast, k: int, score_bound: int
) -> np.ndarray:
    """Return each query's k-th highest score, or ``-score_bound`` if it has fewer than ``k`` candidates."""
    lows = np.full(len(block.value[0]), -score_bound, np.int64)
    desc_window = Window.partitionBy("query").orderBy(desc("bin"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        kth_bins = (
            vectors.mapInArrow(
                partial(_build_score_histograms, block, lows.copy(), shift, k),
                "query long, bin long, scores long",
            )
            .groupBy("query", "bin")
            .agg(F.sum("scores").alias("scores"))
            .withColumn("reached", F.sum("scores").over(desc_window))
            .filter(col("reached") >= k)
            .groupBy("query")
            .agg(F.max("bin").alias("bin"))
            .toArrow()
        )
        lows[kth_bins["query"].to_numpy()] += kth_bins["bin"].to_numpy() << shift
    return lows


def _build_score_histograms(
    block: Broadcast,
    lows: np.ndarray,
    shift: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's scores per query in bins of width ``2 ** shift``. The top bin includes all higher scores."""
    counts = np.zeros(len(lows) * _BINS, np.int64)
    for query_idx, _, scores in _iter_tile_scores(block, lows, batches):
        bins = np.minimum(
            (scores - lows[query_idx]).view(np.uint64) >> np.uint64(shift), _BINS - 1
        )
        counts += np.bincount(
            query_idx * _BINS + bins.view(np.int64), minlength=len(counts)
        )
    counts = counts.reshape(-1, _BINS)
    # Prune bins with at least k higher scores in this partition: they cannot contain the global k-th score.
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (counts_above < k))
    yield pa.record_batch(
        {"query": query_idx, "bin": bins, "scores": counts[query_idx, bins]}
    )


def _filter_by_cutoff(
    block: Broadcast, cutoffs: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates at or above their query's cutoff, keeping only the partition's top ``k`` when many are tied."""
    top_k = np.empty((3, 0), np.int64)
    for candidates in _iter_tile_scores(block, cutoffs, batches):
        top_k = np.concatenate([top_k, candidates], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        top_k = top_k[:, concat_ranges(0, find_runs(top_k[0])[1]) < k]
    query_idx, vec_ids, scores = top_k
    yield pa.record_batch(
        {
            "query": query_idx,
            "query_id": block.value[0][query_idx],
            "vec_id": vec_ids,
            "score": scores,
        }
    )


def _iter_tile_scores(
    block: Broadcast, lows: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate ids and scores per tile, for scores at or above the query's lower bound."""
    query_ids, query_vectors = block.value
    tile_rows = max(1, _SCORES_PER_TILE // max(query_vectors.shape))
    for batch in batches:
        for offset in range(0, len(batch), tile_rows):
            tile = batch.slice(offset, tile_rows)
            vec_ids = tile["vec_id"].to_numpy()
            scores = _inner_products(
                query_vectors, _to_matrix(tile["vector"], query_vectors.shape[1])
            )
            mask = (scores >= lows[:, None]) & (query_ids[:, None] != vec_ids)
            yield counts_to_run_ids(mask.sum(axis=1)), np.broadcast_to(
                vec_ids, mask.shape
            )[mask], scores[mask]


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dim`` components.

    Truncation is safe because the extra components would only be multiplied by a query's zero padding.
    """
    lengths = vectors.value_lengths().to_numpy()
    rows = counts_to_run_ids(lengths)
    columns = concat_ranges(0, lengths)
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products in doubles, falling back to Python integers for pairs that could lose precision."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (left @ right.T).astype(np.int64)
        left_norms = np.linalg.norm(left, axis=1)
        right_norms = np.linalg.norm(right, axis=1)
        for row in np.flatnonzero(
            left_norms * right_norms.max() >= _EXACT_DOUBLE_LIMIT
        ):
            for column in np.flatnonzero(
                left_norms[row] * right_norms >= _EXACT_DOUBLE_LIMIT
            ):
                exact_score = sum(
                    int(x) * int(y) for x, y in zip(left[row], right[column])
                )
                scores[row, column] = max(-_MAX_SCORE, min(exact_score, _MAX_SCORE))
    return scores
