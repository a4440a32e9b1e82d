"""Tests that histogram-based top-k selection matches a full sort of the scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from rowferry.llm.top_k import quantise, top_k_by_inner_product
from tests.support.compare import assert_same_rows


def brute_force(rows, k):
    valid_rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in (row for row in valid_rows if row[0] % 20 == 0):
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def search(spark, rows, k, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn(
        "score", lit("clash")
    )
    vectors_df = df.withColumn("vector", quantise(col("embedding"), 64))
    return top_k_by_inner_product(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **options
    )


def test_matches_brute_force_with_multiple_blocks_and_duplicate_vectors(spark):
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.gauss(0, 1) for _ in range(6)] if vec_id % 3 else [1.5] * 6)
        for vec_id in range(-100, 400)
    ]
    assert_same_rows(
        search(spark, rows, 20, block_components=1_000), brute_force(rows, 20)
    )


@pytest.mark.parametrize("k", [3, 50])
def test_handles_malformed_vectors_score_overflow_and_fewer_than_k_candidates(spark, k):
    rows = [
        (0, [1.0, -0.001]),
        (20, None),
        (40, [math.nan, 1.0]),
        (60, []),
        (80, [1e7 + 0.25, 3.0]),
    ]
    rows += [(100, [3e38, 1.0])]
    rows += [
        (1, [None, 1.0]),
        (2, [math.inf, 0.0]),
        (3, [2.0]),
        (4, [1.0, 2.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(5, [-1.0, -1.0])] * 2 + [
        (0, [1.0, -0.001]),
        (6, [1e7 + 0.75, 1 / 64]),
        (7, [-3e38, 0.0]),
    ]
    assert_same_rows(search(spark, rows, k), brute_force(rows, k))


def test_query_without_candidates_returns_no_rows(spark):
    assert search(spark, [(0, [1.0])], 5).isEmpty()
