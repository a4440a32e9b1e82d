"""Split a backlog into bounded batches so that a failure reprocesses at most one batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, zeroifnull

from rowferry.functions.times import to_epoch_micros
from rowferry.operators.numbering import NumberedRows
from rowferry.session import stage_as_parquet
from rowferry.sources.store import Store, Write, append
from rowferry.tables import BATCH_LOG


class Batch(NamedTuple):
    """Rows numbered by ``seq`` from 1 to ``size``, and the ``BATCH_LOG`` entry to commit with them."""

    rows: DataFrame
    size: int
    report: tuple[Write, ...] = ()


def split_into_batches(
    store: Store,
    service: str,
    backlog: NumberedRows,
    batch_size: int,
    position_col: str,
    timestamp_col: str,
) -> Iterator[Batch]:
    """Yield the backlog in ``seq`` order, in batches of ``batch_size`` rows. Only the last may be smaller.

    The backlog is staged in that order, so each batch reads only its own Parquet pages. One aggregate row per batch
    is collected to the driver. Each log entry records the batch's range of ``position_col``, the number of rows
    still pending and the oldest ``timestamp_col`` among them.
    """
    if not backlog.total:
        return
    backlog_df = (
        stage_as_parquet(backlog.rows) if backlog.total > batch_size else backlog.rows
    )
    per_batch = backlog_df.groupBy(expr(f"(seq - 1) div {batch_size}"))
    _, min_positions, max_positions, min_times = zip(
        *sorted(
            per_batch.agg(
                F.min(position_col),
                F.max(position_col),
                F.min(to_epoch_micros(timestamp_col)),
            ).collect()
        )
    )
    oldest_pending = _suffix_min_times(min_times)
    last_batch_no = (
        store.read(BATCH_LOG)
        .filter(col("service") == service)
        .agg(zeroifnull(F.max("batch_no")))
        .first()[0]
    )
    for i, offset in enumerate(range(0, backlog.total, batch_size)):
        size = min(batch_size, backlog.total - offset)
        values = (
            service,
            last_batch_no + i + 1,
            size,
            min_positions[i],
            max_positions[i],
            backlog.total - offset - size,
        )
        oldest = timestamp_micros(lit(oldest_pending[i]).cast("bigint"))
        log_entry = (
            store.spark.range(1, numPartitions=1)
            .select(*map(lit, values), oldest)
            .toDF(*BATCH_LOG.columns)
        )
        batch_df = backlog_df.filter(
            col("seq").between(offset + 1, offset + size)
        ).withColumn("seq", col("seq") - offset)
        yield Batch(batch_df, size, (append(BATCH_LOG, log_entry),))


def _suffix_min_times(times: tuple[int | None, ...]) -> list[int | None]:
    """Return the minimum non-null time after each index, or None if there is none."""

    def min_non_null(acc: int | None, x: int | None) -> int | None:
        return min((time for time in (acc, x) if time is not None), default=None)

    return list(accumulate([None, *times[:0:-1]], min_non_null))[::-1]
