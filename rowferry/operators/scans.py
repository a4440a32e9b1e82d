"""Skew-tolerant, per-key prefix scans that spread each hot key across multiple tasks.

Replication often needs the state accumulated over a key's preceding rows. A window partitioned by key
computes this, but processes each key in a single task. Here, each row is a *step*, and a ``Fold`` defines
how to reduce consecutive steps to one equivalent step. A hot key can then be split into ordered chunks:
the chunks are reduced in parallel, a small window over the partial aggregates computes each chunk's
prefix, and that prefix seeds the scan of the chunk's own rows. All other keys need only a single
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, struct, when

from rowferry.functions.reuse import built_once
from rowferry.operators.frames import union_all
from rowferry.operators.skew import HotKeys, find_hot_keys, max_hot_key_splits

# Number of rows sampled per chunk to estimate the chunk boundaries.
_PROBES_PER_CHUNK = 64


@dataclass(frozen=True, eq=False)
class Fold:
    """An aggregation that reduces consecutive steps to a single step. It must be associative.

    Attributes:
        aggregates: named aggregates over the steps. They may reference ``step``, ``place`` (the sort
            key) and ``so_far`` (the running totals of ``counters``, including the current step).
        counters: the numeric fields of ``step`` whose running totals the aggregates need. If any are
            given, ``place`` is numeric.
        finish: optional finalizer that converts the struct of aggregates to a step.
    """

    aggregates: Mapping[str, Column]
    counters: Sequence[str] = ()
    finish: Callable[[Column], Column] | None = None

    def collapse(self, steps: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
        """Reduce each group to one ``step``. Without counters, rows are partially aggregated before the shuffle."""
        helper_columns = (
            self._windowed(group_keys, "_order")[0]
            if self.counters
            else {"place": col("_order")}
        )
        agg_struct = struct(
            *(value.alias(name) for name, value in self.aggregates.items())
        )
        return self._finished(
            steps.withColumns(helper_columns)
            .groupBy(*group_keys)
            .agg(agg_struct.alias("step")),
            "step",
        )

    def preceding(
        self, steps: DataFrame, group_keys: tuple[str, ...], order_by: str
    ) -> DataFrame:
        """Replace ``step`` with its row number, ``place``, and the aggregate of the preceding steps, ``earlier``.

        Nulls in ``order_by`` sort first.
        """
        helper_columns, prefix = self._windowed(group_keys, order_by)
        scanned = steps.withColumns(helper_columns).withColumn("earlier", prefix)
        return self._finished(scanned, "earlier").drop("step", "so_far")

    @built_once
    def _windowed(
        self, group_keys: tuple[str, ...], order_by: str
    ) -> tuple[dict[str, Column], Column]:
        window = Window.partitionBy(*group_keys).orderBy(order_by)
        exclusive_window, inclusive_window = (
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (-1, Window.currentRow)
        )
        running_totals = (
            F.sum(coalesce(f"step.{name}", lit(0))).over(inclusive_window).alias(name)
            for name in self.counters
        )
        helper_columns = {
            "place": row_number().over(window),
            "so_far": struct(*running_totals),
        }
        return helper_columns, struct(
            *(
                value.over(exclusive_window).alias(name)
                for name, value in self.aggregates.items()
            )
        )

    def _finished(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, self._finishing(column)) if self.finish else df

    @built_once
    def _finishing(self, column: str) -> Column:
        return self.finish(col(column))


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Column,
    fold: Fold,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add ``earlier``, the aggregate of a key's preceding steps, and ``turn``, an increasing per-key sequence number.

    Args:
        df: the input rows. Evaluated more than once, so it should be a table scan or a checkpoint.
        keys: the grouping columns.
        order_by: the columns that define a total, ascending order within each key. Hot keys are split
            on the first column, which must be numeric.
        step: a struct expression for each row's step.
        fold: the aggregation used to combine steps.
        initial_state: the ``keys`` columns and a ``step`` that precedes all rows of that key.
    """
    steps = df.withColumns({"step": step, "_order": struct(*order_by)})
    seeds = [] if initial_state is None else [initial_state]
    group_keys = tuple(keys)
    sequence_expr = "bigint(place)"

    if hot_keys := find_hot_keys(df, keys):
        is_hot = hot_keys.is_hot()
        steps = _chunk_hot_keys(steps, hot_keys, order_by[0])
        group_keys = (*keys, "_chunk")
        sequence_expr = "shiftleft(zeroifnull(_chunk), 32) + place"
        partial_aggregates = [
            fold.collapse(steps.filter(is_hot), group_keys),
            *(seed.filter(is_hot) for seed in seeds),
        ]
        chunk_prefixes = fold.preceding(
            union_all(partial_aggregates), tuple(keys), "_chunk"
        ).filter("_chunk is not null")
        seeds = [
            chunk_prefixes.selectExpr(*group_keys, "earlier as step"),
            *(seed.filter(~is_hot) for seed in seeds),
        ]

    scanned = fold.preceding(union_all([steps, *seeds]), group_keys, "_order").filter(
        "_order is not null"
    )
    return scanned.selectExpr(
        *(f"`{name}`" for name in df.columns if name != "turn"),
        "earlier",
        f"{sequence_expr} as turn",
    )


def _chunk_hot_keys(
    steps: DataFrame, hot_keys: HotKeys, split_column: str
) -> DataFrame:
    """Assign a ``_chunk`` to the rows of hot keys by bucketing ``split_column``.

    Boundaries are approximate quantiles, so gaps and bursts do not unbalance the chunks. The scan result
    does not depend on the boundaries.
    """
    num_chunks = min(
        max_hot_key_splits(steps.sparkSession), sum(hot_keys.parts.values())
    )
    sample = (
        steps.filter(hot_keys.is_hot())
        .select(split_column)
        .sample(min(1.0, _PROBES_PER_CHUNK * num_chunks / hot_keys.rows), seed=0)
    )
    discretizer = QuantileDiscretizer(
        numBuckets=num_chunks,
        relativeError=0.25 / num_chunks,
        inputCol=split_column,
        outputCol="_chunk",
    )
    bucketed = discretizer.fit(sample).transform(steps)
    return bucketed.withColumn(
        "_chunk", when(hot_keys.is_hot(), col("_chunk").cast("bigint"))
    )


def last_non_null(value: str, order_by: str) -> Column:
    """Build an aggregate that returns the last non-null ``value``, ordered by ``order_by``."""
    return expr(f"max_by({value}, if({value} is null, null, {order_by}))")


def scan_last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Run a ``prefix_scan`` where ``earlier`` holds the key's last preceding non-null value for each of ``values``."""
    step = struct(*(value.alias(name) for name, value in values.items()))
    return prefix_scan(
        df,
        keys,
        order_by,
        step,
        _build_last_non_null_fold(tuple(values)),
        initial_state,
    )


@built_once
def _build_last_non_null_fold(names: tuple[str, ...]) -> Fold:
    return Fold({name: last_non_null(f"step.{name}", "place") for name in names})
