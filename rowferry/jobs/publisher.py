"""Publish this site's changes to the topics, from the outbox or by polling."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowferry.jobs.batches import Batch, split_into_batches
from rowferry.operators.frames import union_all
from rowferry.operators.mixed import Replicas
from rowferry.operators.numbering import NumberedRows, assign_row_numbers
from rowferry.operators.outbox import pending
from rowferry.operators.polling import (
    advance_cursors,
    get_cursor,
    poll_changes,
    build_polled_events,
)
from rowferry.operators.publish import encode_events, in_batches, outbox_events
from rowferry.settings import Clock, PublisherSettings, utc_now
from rowferry.sources.outbox import mark_published, read_outbox
from rowferry.sources.store import Store, merge, retry_on_conflict
from rowferry.sources.topics import Topics
from rowferry.tables import PERIODIC, SYNC_STATE, TRIGGER, TableSpec

log = logging.getLogger(__name__)

_SENT_COLUMNS = (
    "event_id",
    "topic",
    "table_name",
    "operation",
    "row_key",
    "version",
    "changed_at",
)


@dataclass
class PublisherCounts:
    """Cumulative counters for a publisher instance."""

    rows_sent: int = 0
    batches_sent: int = 0
    batches_failed: int = 0


@dataclass(frozen=True)
class Publisher:
    """Publishes changes with at-least-once delivery.

    Messages are persisted before outbox rows are marked as published or the cursor advances. After a crash
    between the two steps, they are resent with the same event ids, and consumers deduplicate them.
    """

    store: Store
    topics: Topics
    specs: Sequence[TableSpec]
    settings: PublisherSettings
    clock: Clock = utc_now
    counts: PublisherCounts = field(default_factory=PublisherCounts)

    def publish_pending(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Publish pending outbox rows for ``tables`` (all by default) and return them as ``publish`` does."""
        pending_rows = pending(read_outbox(self.store.snapshot()))
        return self.publish(
            pending_rows
            if tables is None
            else pending_rows.filter(col("table_name").isin(list(tables)))
        )

    def publish(self, outbox_rows: DataFrame) -> DataFrame:
        """Send outbox rows in id order, mark them as published and return them with their ``batch_no``.

        If a send fails, its batches and all later ones stay pending and the error is re-raised.
        """
        backlog = assign_row_numbers(outbox_rows, "seq", ["id"])
        batch_size = self.settings.batch_size
        if batches_per_commit := self.settings.batches_per_commit:
            chunks = split_into_batches(
                self.store,
                "publisher",
                backlog,
                batch_size * batches_per_commit,
                "id",
                "created_at",
            )
        else:
            chunks = [Batch(*backlog)] if backlog.total else []
        pending_count = backlog.total
        for chunk in chunks:
            try:
                self._send_and_mark(chunk)
            except Exception:
                self.counts.batches_failed += math.ceil(chunk.size / batch_size)
                log.error("%d outbox rows stay pending; %s", pending_count, self.counts)
                raise
            pending_count -= chunk.size
            self.counts.rows_sent += chunk.size
            self.counts.batches_sent += math.ceil(chunk.size / batch_size)
            log.info("published %d outbox rows; %s", chunk.size, self.counts)
        return in_batches(backlog.rows, batch_size)

    def poll(self, tables: Replicas, page_size: int | None = None) -> DataFrame:
        """Publish rows changed since each table's cursor, advance the cursors and return the events sent.

        If ``page_size`` is set, each page is sent and committed separately.
        """
        pages = []
        while True:
            snapshot = self.store.snapshot()
            now = self.clock()
            state = snapshot.read(SYNC_STATE)
            polled_events = union_all(
                build_polled_events(
                    poll_changes(df, get_cursor(state, spec), page_size),
                    spec,
                    self.settings,
                )
                for spec, df in tables.items()
            )
            events, count = assign_row_numbers(polled_events, "seq")
            pages.append(events.select(*_SENT_COLUMNS))
            if count:
                self._send(events, count, now)
                snapshot.commit(merge(SYNC_STATE, advance_cursors(state, events, now)))
                self.counts.rows_sent += count
                log.info("published %d polled rows; %s", count, self.counts)
            if not count or page_size is None:
                return union_all(pages)

    def publish_whole(self, tables: Replicas) -> DataFrame:
        """Publish a full load of ``tables`` as polled events without advancing the cursors, and return the events.

        Topics retain only recent changes, so this backfills a new site with rows that have not changed recently.
        Sites that already have a row skip it.
        """
        versioned = {spec: df.fillna({"version": 1}) for spec, df in tables.items()}
        full_load = union_all(
            build_polled_events(df, spec, self.settings)
            for spec, df in versioned.items()
        )
        events, count = assign_row_numbers(full_load, "seq")
        self._send(events, count, self.clock())
        self.counts.rows_sent += count
        log.info("published %d whole rows; %s", count, self.counts)
        return events.select(*_SENT_COLUMNS)

    def publish_by_mode(self) -> DataFrame:
        """Publish each enabled table using its capture mode, leaving outbox rows of other tables pending.

        Returns the events sent, with their ``capture_mode`` and, where applicable, their ``outbox_id``.
        """
        enabled_specs = [spec for spec in self.specs if spec.enabled]
        outbox_rows = self.publish_pending(
            [spec.name for spec in enabled_specs if spec.mode == TRIGGER]
        )
        sent_events = (
            outbox_events(outbox_rows, self.specs, self.settings)
            .withColumnsRenamed({"created_at": "changed_at", "id": "outbox_id"})
            .select(lit(TRIGGER).alias("capture_mode"), "outbox_id", *_SENT_COLUMNS)
        )
        if polled_tables := {
            spec: self.store.read(spec)
            for spec in enabled_specs
            if spec.mode == PERIODIC
        }:
            sent_events = union_all(
                [
                    sent_events,
                    self.poll(polled_tables).withColumn("capture_mode", lit(PERIODIC)),
                ]
            )
        return sent_events

    def _send_and_mark(self, batch: Batch) -> None:
        now = self.clock()
        self._send(
            outbox_events(batch.rows, self.specs, self.settings), batch.size, now
        )
        retry_on_conflict(
            lambda: self.store.commit(mark_published(batch.rows, now), *batch.report)
        )

    def _send(self, events: DataFrame, count: int, now: datetime) -> None:
        self.topics.send(
            NumberedRows(encode_events(events, self.specs, self.settings, now), count),
            now,
        )
