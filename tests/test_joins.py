"""Tests that joins return the same rows under every strategy chosen by the size of the smaller side."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from rowferry.operators import joins
from rowferry.operators.joins import (
    BROADCAST_KEY_BYTES_CONF,
    build_pushdown_filters,
    matching,
)
from tests.support.compare import assert_same_rows
from tests.support.session import configured


@pytest.fixture
def rows(spark):
    return spark.range(200_000).selectExpr(
        "string(id % 3) as kind", "string(id) as key"
    )


@pytest.mark.parametrize(
    "limit", [2**26, 20_000, 0], ids=["keys fit", "Bloom filter fits", "nothing fits"]
)
@pytest.mark.parametrize("salt_by", [(), ("key",)])
def test_semi_join_returns_exactly_the_matching_rows(spark, rows, limit, salt_by):
    keys_df = rows.filter("key % 100 = 0")
    with configured(spark, {BROADCAST_KEY_BYTES_CONF: str(limit)}):
        assert_same_rows(
            matching(rows, keys_df.union(keys_df), ["kind", "key"], salt_by), keys_df
        )


@pytest.mark.parametrize("salt_by", [(), ("key",)])
def test_keys_over_size_limit_are_not_auto_broadcast(spark, rows, salt_by):
    with configured(
        spark,
        {BROADCAST_KEY_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "1g"},
    ):
        matched_df = matching(
            rows, rows.filter("key % 100 = 0"), ["kind", "key"], salt_by
        )
        assert (
            "Broadcast"
            not in matched_df._jdf.queryExecution().executedPlan().toString()
        )


def test_bloom_filter_with_four_keys_per_word_has_few_false_positives(rows):
    assert (
        2_000
        <= joins._apply_bloom_filter(
            rows, rows.filter("key % 100 = 0"), words=500
        ).count()
        < 6_000
    )


@pytest.mark.parametrize(
    "copies", [0, 1, 100], ids=["no keys", "compared one by one", "covered by a range"]
)
def test_pushdown_filters_retain_all_matching_keys(spark, copies):
    keys = [
        ("it's", -(2**63)),
        ("a\\b${c}", 2**63 - 1),
        ("\U0001f600", 0),
        ("\uffff", 1),
        ("", 2),
        (None, None),
    ]
    df = spark.createDataFrame(keys, "text string, number long")
    keys_df = df.withColumn("copy", explode(array_repeat(lit(0), copies))).drop("copy")
    assert [
        df.filter(predicate).count()
        for predicate in build_pushdown_filters(keys_df, df.columns)
    ] == [5 * bool(copies)] * 2
