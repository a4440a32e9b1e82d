"""A feed of full row images, one per accepted change, for consumers that do not handle versions or conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, when
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.images import key_columns
from rowferry.operators.apply import CHANGE_COLUMNS, compute_row_states
from rowferry.operators.conflicts import resolve_conflicts
from rowferry.operators.dedup import (
    delivery,
    get_first_deliveries,
    find_processed_ids,
    build_ledger_entries,
    received_events,
)
from rowferry.operators.frames import ensure_parallelism
from rowferry.operators.mixed import concerns
from rowferry.session import checkpoint
from rowferry.settings import Clock, utc_now
from rowferry.sources.store import Snapshot, Store, Write, append, merge
from rowferry.streaming.runner import Source, commit_once, start_service
from rowferry.tables import LEDGER, POSITION_COLUMNS, Table, TableSpec, struct_type


def row_feed_table(spec: TableSpec) -> Table:
    """Define the feed table for ``spec``: each accepted event with its after-image ``row``, which is null for deletes."""
    columns = {
        "event_id": "string",
        **POSITION_COLUMNS,
        "row_key": "string",
        "outcome": "string",
    }
    return Table(
        f"{spec.name}_row_feed",
        {**columns, "row": struct_type(spec.stored_columns)},
        ("event_id",),
    )


def start_row_feed(
    source: Source,
    store: Store,
    spec: TableSpec,
    specs: Sequence[TableSpec],
    contour: str,
    clock: Clock = utc_now,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append the accepted changes for ``spec``, which must be one of ``specs``, to its ``row_feed_table``.

    The state consists of the table itself and a ledger, in a ``store`` dedicated to the feed. It never expires
    and, unlike Spark's keyed state, does not route all events for a hot key through a single task.
    """
    feed = row_feed_table(spec)

    def build_writes(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        events = received_events(
            ensure_parallelism(batch_df, "msg_offset"), specs, contour
        )
        projected_df = events.select(*CHANGE_COLUMNS).withColumn(
            "after", when(concerns(spec), col("after"))
        )
        first_deliveries = checkpoint(get_first_deliveries(projected_df))
        new_events = checkpoint(
            first_deliveries.join(
                find_processed_ids(snapshot.read(LEDGER), first_deliveries),
                "event_id",
                "left_anti",
            )
        )

        changes = new_events.filter(concerns(spec))
        existing_rows = snapshot.read_named([spec], changes)
        mixed_states = compute_row_states(
            existing_rows, checkpoint(resolve_conflicts(changes, existing_rows))
        )
        states = checkpoint(
            mixed_states.withColumn("row", col("row")[spec.name]).select(*feed.columns)
        )
        non_key_cols = (
            f"row.{name}" for name in spec.stored_columns if name not in spec.keys
        )
        latest_states = states.groupBy("row_key").agg(
            max_by("row", delivery()).alias("row")
        )
        current_df = latest_states.select(
            *key_columns(spec), *non_key_cols, isnull("row").alias("_deleted")
        )
        return [
            append(feed, states),
            merge(spec, current_df, deleted=col("_deleted")),
            append(LEDGER, build_ledger_entries(new_events, clock())),
        ]

    return start_service(
        source,
        commit_once(store, feed.name, build_writes),
        store,
        feed.name,
        interval_seconds,
    )
