"""Tests that the external shuffle produces a uniform, reproducible permutation split into balanced shards."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowferry.llm import sharding
from rowferry.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import documents, edge_case_documents
from tests.support.compare import assert_same_rows, to_tuples


def assert_shards_balanced(sharded_df, n_shards):
    positions = to_tuples(sharded_df.select("shard", "slot"))
    sizes = Counter(
        dict.fromkeys(range(n_shards), 0) | Counter(shard for shard, _ in positions)
    )
    assert len(sizes) == n_shards and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(positions) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_fisher_yates_permutations_are_uniform(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    assert {tuple(order) for order, _ in permutation_counts} == set(
        permutations(range(4))
    )
    # The 99.9th percentile of chi-squared with 23 degrees of freedom.
    assert sum((count - 1_000) ** 2 / 1_000 for _, count in permutation_counts) < 49.7


@pytest.mark.parametrize("plain_rows", [0, 500])
def test_write_shards_writes_each_row_once_in_slot_order(spark, tmp_path, plain_rows):
    docs_df = documents(
        spark,
        [
            *edge_case_documents(),
            *((doc_id, f"text {doc_id}") for doc_id in range(plain_rows)),
        ],
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), shards=24)
    assert_shards_balanced(written_df, 24)
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard"))
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(n_partitions, seed):
        docs_df = documents(
            spark, ((doc_id, "same") for doc_id in range(600)), n_partitions
        )
        sharded_df = shuffle_into_shards(docs_df, 7, seed, bucket_rows=50)
        return [
            doc_id
            for _, _, doc_id in sorted(
                to_tuples(sharded_df.select("shard", "slot", "doc_id"))
            )
        ]

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(5, seed=1) != get_shuffled_ids(5, seed=2)
    assert 260 < sum(a < b for a, b in zip(baseline, baseline[1:])) < 340


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs_df = documents(
        spark, [(1, "copy")] * 1_000 + [(doc_id, None) for doc_id in range(2_000)]
    )
    assert (
        sharding._assign_buckets(docs_df, ["doc_id", "text"], 0, 60, 50)[1]
        .agg(F.max("size"))
        .first()[0]
        < 100
    )
    assert_shards_balanced(shuffle_into_shards(docs_df, 24, bucket_rows=50), 24)


def test_shuffle_plan_has_no_python_udfs(spark, capsys):
    shuffle_into_shards(documents(spark, [(1, "a")]), 2).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
