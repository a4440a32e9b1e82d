"""Global row numbers and running totals without a single-partition window.

Rows are sorted into range partitions and checkpointed. The driver then computes a small list of prefix
sums, one per partition, which are added to the row numbers or running totals within each partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rowferry.operators.frames import create_literal_df
from rowferry.session import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """Checkpointed rows numbered from 1 to ``total``."""

    rows: DataFrame
    total: int


def assign_row_numbers(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str] = ()
) -> NumberedRows:
    """Add consecutive row numbers as ``output_column``. Rows are not shuffled if ``order_by`` is empty."""
    partitioned = _partition_and_checkpoint(df, order_by)
    (prefix_counts,) = _compute_partition_prefix_sums(partitioned, [lit(1)])
    df = _with_prefix_sums(partitioned, [prefix_counts]).withColumn(
        output_column, col("_before")[0] + col("_place") + 1
    )
    return NumberedRows(df.drop("_part", "_place", "_before"), prefix_counts[-1])


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each named integer expression in ``measures``."""
    partitioned = _partition_and_checkpoint(df, order_by)
    window = Window.partitionBy("_part").orderBy("_place")
    totals = {
        name: col("_before")[i] + F.sum(measures[name]).over(window)
        for i, name in enumerate(measures)
    }
    joined = _with_prefix_sums(
        partitioned,
        _compute_partition_prefix_sums(partitioned, list(measures.values())),
    )
    return joined.withColumns(totals).drop("_part", "_place", "_before")


def _partition_and_checkpoint(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's partition ID and index, then checkpoint so that task retries cannot change them."""
    position_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    return checkpoint(
        (df.orderBy(*order_by) if order_by else df).withColumns(position_columns)
    )


def _compute_partition_prefix_sums(
    partitioned: DataFrame, measures: Sequence[Column]
) -> list[list[int]]:
    """Return each measure's exclusive prefix sums by partition, followed by its grand total."""
    partition_sums = dict(
        partitioned.groupBy("_part").agg(array(*map(F.sum, measures))).collect()
    )
    ordered_sums = [
        partition_sums.get(i, [0] * len(measures))
        for i in range(max(partition_sums, default=0) + 1)
    ]
    return [
        list(accumulate(measure_sums, initial=0)) for measure_sums in zip(*ordered_sums)
    ]


def _with_prefix_sums(
    partitioned: DataFrame, prefix_sums: Sequence[Sequence[int]]
) -> DataFrame:
    """Add ``_before``, the sums over all preceding partitions. The broadcast lookup has one row per partition."""
    lookup = create_literal_df(
        partitioned.sparkSession,
        "_part int, _before array<bigint>",
        enumerate(zip(*prefix_sums)),
    )
    return partitioned.join(broadcast(lookup), "_part")
