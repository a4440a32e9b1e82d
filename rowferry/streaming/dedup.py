"""A deduplicated event feed for consumers that cannot tolerate redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rowferry.jobs.maintenance import build_expiry_writes
from rowferry.operators.decode import decode_events
from rowferry.operators.dedup import get_first_deliveries, find_processed_ids
from rowferry.operators.frames import ensure_parallelism
from rowferry.operators.retention import LEDGER_RETENTION_DAYS, older_than
from rowferry.session import checkpoint, stage_as_parquet
from rowferry.settings import Clock, utc_now
from rowferry.sources.store import Snapshot, Store, Write, append
from rowferry.streaming.runner import Source, commit_once, start_service
from rowferry.tables import MESSAGES, POSITION, Table, TableSpec

FIRST_DELIVERIES = Table(
    "first_deliveries",
    {
        "event_id": "string",
        "table_name": "string",
        "operation": "string",
        **MESSAGES.columns,
    },
    POSITION,
)
SEEN_EVENT_IDS = Table(
    "remembered_ids",
    {"event_id": "string", "received_at": "timestamp"},
    ("event_id",),
    aged_by="received_at",
)


def start_dedup(
    source: Source,
    store: Store,
    specs: Sequence[TableSpec],
    retention_days: float = LEDGER_RETENTION_DAYS,
    clock: Clock = utc_now,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append the first delivery of every event id to ``FIRST_DELIVERIES``.

    Id retention is based on processing time, so no event is dropped for being old. Spark's built-in
    ``dropDuplicatesWithinWatermark`` is unsuitable because it keeps an arbitrary duplicate within a batch.
    """

    def build_writes(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        now = clock()
        seen_ids = snapshot.read(SEEN_EVENT_IDS)
        is_expired = older_than("received_at", retention_days, now)
        events = decode_events(
            ensure_parallelism(batch_df, "msg_offset"), specs
        ).filter(col("event_id") != "")
        first_deliveries = checkpoint(
            get_first_deliveries(events.select(*FIRST_DELIVERIES.columns))
        )
        # Staging gives Spark accurate size statistics for the few processed ids, avoiding a second payload shuffle.
        new_events = first_deliveries.join(
            stage_as_parquet(
                find_processed_ids(seen_ids.filter(~is_expired), first_deliveries)
            ),
            "event_id",
            "left_anti",
        )

        new_ids = new_events.select("event_id", lit(now).alias("received_at"))
        # Expired ids are ignored immediately, but only purged once a day's worth has accumulated.
        is_purge_due = not seen_ids.filter(
            older_than("received_at", retention_days + 1, now)
        ).isEmpty()
        expiry_writes = (
            build_expiry_writes(snapshot, SEEN_EVENT_IDS, is_expired)
            if is_purge_due
            else []
        )
        return [
            *expiry_writes,
            append(FIRST_DELIVERIES, new_events),
            append(SEEN_EVENT_IDS, new_ids),
        ]

    return start_service(
        source,
        commit_once(store, "dedup", build_writes),
        store,
        "dedup",
        interval_seconds,
    )
