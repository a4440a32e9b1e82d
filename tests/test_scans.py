"""Tests for skew handling: hot keys are detected and split across partitions without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    last,
    lit,
    spark_partition_id,
    when,
)

from rowferry.operators.numbering import assign_row_numbers
from rowferry.operators.scans import scan_last_non_null
from rowferry.operators.skew import find_hot_keys, salted_join
from tests.support.compare import assert_same_rows
from tests.support.session import configured

ROW_COUNT = 300_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have key 0.

    AQE and automatic broadcast joins are disabled so that skew is visible in the shuffle partition sizes.
    """
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, spark_conf):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000 + 1)
        yield spark.range(ROW_COUNT).withColumns(
            {"key": key, "value": when(col("id") % 1_001 == 0, col("id"))}
        )


def max_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / ROW_COUNT
    )


def test_find_hot_keys_reports_only_skewed_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_same_rows(skewed.filter(hot_keys.is_hot()).select("key").distinct(), [(0,)])
    assert not find_hot_keys(skewed.filter("key > 0"), ["key"])


@pytest.mark.parametrize(
    "ids", ["id", "shiftleft(id, 40)", "if(id = 0, -shiftleft(1L, 62), id)"]
)
def test_scan_distributes_hot_key_despite_id_gaps_and_matches_window_function(
    skewed, ids
):
    skewed = skewed.withColumn("id", expr(ids))
    scanned_df = scan_last_non_null(
        skewed, ["key"], ["id"], {"value": col("value")}
    ).select("id", "earlier.value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id", last("value", ignorenulls=True).over(preceding_window)
    )
    assert scanned_df.count() == scanned_df.intersect(expected_df).count() == ROW_COUNT
    assert max_partition_fraction(scanned_df.checkpoint()) < 0.1


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, skewed):
    lookup_df = spark.range(0, 5_000, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("found")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "left", salt_by=["id"])
    assert (
        joined_df.count()
        == joined_df.intersect(skewed.join(lookup_df, "key", "left")).count()
        == ROW_COUNT
    )
    assert max_partition_fraction(joined_df.checkpoint()) < 0.15


@pytest.mark.parametrize("order", [(), ("key", "id")])
def test_row_numbering_is_consecutive_and_keeps_partitions_balanced(skewed, order):
    numbered_df, total = assign_row_numbers(skewed.repartition(32), "number", order)
    assert total == ROW_COUNT
    assert tuple(
        numbered_df.agg(
            F.min("number"), F.max("number"), count_distinct("number")
        ).first()
    ) == (1, ROW_COUNT, ROW_COUNT)
    assert max_partition_fraction(numbered_df) < 0.1


def test_row_numbering_follows_sort_order_across_full_int64_range(spark):
    ids = [-(2**63), -(2**20) - 1, -1, 0, 1, 2**20, 2**53, 2**53 + 1, 2**63 - 1]
    df = spark.range(1).select(explode(lit(ids[::-1])).alias("id"))
    assert_same_rows(
        assign_row_numbers(df, "number", ["id"]).rows,
        ((key, row_number) for row_number, key in enumerate(ids, start=1)),
    )
