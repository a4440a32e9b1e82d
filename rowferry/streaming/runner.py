"""Helpers for running a batch job on each micro-batch of a stream and replaying a stored log through a service."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from rowferry.session import disposable_staging
from rowferry.sources.store import Snapshot, Store, Write, append, retry_on_conflict
from rowferry.tables import Table

# Opens a service's input stream given its checkpoint directory, for example ``Topics.stream``.
Source = Callable[[str], DataFrame]


def start_service(
    source: Source,
    batch_handler: Callable[[DataFrame, int], object],
    store: Store,
    name: str,
    interval_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, at the given interval or, if there is none, until caught up.

    Spark commits a batch only after ``batch_handler`` returns, so the handler must be idempotent.
    The streaming checkpoint is kept inside ``store`` so that it always stays with the data.
    """

    def process_batch_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        with disposable_staging(store.spark):
            retry_on_conflict(lambda: batch_handler(batch_df, batch_id))

    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    checkpoint_dir = f"{store.root}/progress/{name}"
    return (
        source(checkpoint_dir)
        .writeStream.foreachBatch(process_batch_with_retry)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def commit_once(
    store: Store, name: str, build_writes: Callable[[Snapshot, DataFrame], list[Write]]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent batch handler that commits each batch's writes atomically with its batch id."""
    batch_id_key = f"batch:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot()
        if batch_id > snapshot.marks.get(batch_id_key, -1):
            snapshot.commit(
                *build_writes(snapshot, batch_df), marks={batch_id_key: batch_id}
            )

    return process_batch


def split_into_ranges(
    df: DataFrame, order_col: Column, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_ranges`` consecutive ranges of ``order_col`` with roughly equal row counts."""
    if num_ranges < 1:
        raise ValueError("there must be at least one slice")
    (quantiles,) = df.agg(
        percentile_approx(
            order_col, [i / num_ranges for i in range(1, num_ranges + 1)], 1_000
        )
    ).first()
    boundaries = set(quantiles) - {quantiles[-1]} if quantiles else ()
    upper_bound_filters = [
        lit(False),
        *(order_col <= boundary for boundary in sorted(boundaries)),
        lit(True),
    ]
    return [
        df.filter(~up_to_start & up_to_end)
        for up_to_start, up_to_end in pairwise(upper_bound_filters)
    ]


def replay(
    df: DataFrame,
    table: Table,
    order_col: Column,
    input_store: Store,
    start: Callable[[Source], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a service by replaying a stored log in batches ordered by ``order_col``.

    Each batch is appended to ``table`` in ``input_store``. The service is then started on that table's stream
    and runs until it has caught up, so every batch after the first is processed by a restarted service.
    """
    for batch_df in split_into_ranges(df, order_col, num_batches):
        input_store.commit(append(table, batch_df))
        start(partial(input_store.stream, table)).awaitTermination()
