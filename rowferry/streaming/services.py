"""Streaming services for a site: capture, publisher and consumer.

Each service runs its batch job on every micro-batch. The jobs commit their progress atomically with
their output, so replaying a batch after a restart is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rowferry.jobs.capture import capture_writes
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.database_replica import apply_to_database
from rowferry.jobs.publisher import Publisher
from rowferry.operators.dead_letters import extract_dead_letters
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.dedup import skip_own_events
from rowferry.operators.frames import ensure_parallelism
from rowferry.operators.mixed import find_tables_in_feed
from rowferry.operators.offsets import filter_unread
from rowferry.operators.outbox import pending
from rowferry.session import checkpoint
from rowferry.settings import REPLICATION_WRITER
from rowferry.sources.jdbc import Database
from rowferry.sources.outbox import read_outbox
from rowferry.sources.store import Store
from rowferry.sources.topics import Topics
from rowferry.streaming.runner import Source, start_service
from rowferry.tables import OFFSETS, OUTBOX, TableSpec


def start_capture(
    writes: Source,
    store: Store,
    specs: Sequence[TableSpec],
    writer: str = REPLICATION_WRITER,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start capturing a stream of writes. Writes that arrive out of order for their table are rejected."""

    def capture_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.turn:
            capture_writes(store, ensure_parallelism(batch_df, "seq"), specs, writer)

    return start_service(writes, capture_batch, store, "capture", interval_seconds)


def start_publisher(publisher: Publisher, follow: bool = False) -> StreamingQuery:
    """Start publishing rows appended to the outbox. With ``follow``, keep running at the configured poll interval.

    The stream identifies new and requeued rows. The stored outbox is the source of truth for whether they
    are still pending, so a replayed batch is resent only if it was never marked as published.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_ids_df = pending(batch_df).select("id")
        min_id, max_id = batch_ids_df.agg(F.min("id"), F.max("id")).first()
        if min_id is not None:
            pending_df = pending(read_outbox(publisher.store.snapshot())).filter(
                col("id").between(min_id, max_id)
            )
            publisher.publish(pending_df.join(batch_ids_df, "id", "left_semi"))

    interval = publisher.settings.poll_interval_seconds if follow else None
    return start_service(
        partial(publisher.store.stream, OUTBOX),
        publish_batch,
        publisher.store,
        "publisher",
        interval,
    )


def start_consumer(
    consumer: Consumer, topics: Topics, interval_seconds: float | None = None
) -> StreamingQuery:
    """Start applying topic messages to the replicas. Per-batch counts are written to ``consumer_metrics``."""

    def consume_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with consumer.store.turn:
            consumer.drain(batch_df)

    source = partial(
        topics.stream, names=consumer.settings.topics, start=consumer.join(topics)
    )
    return start_service(
        source,
        consume_batch,
        consumer.store,
        f"consumer-{consumer.settings.group}",
        interval_seconds,
    )


def start_database_consumer(
    consumer: Consumer,
    topics: Topics,
    database: Database,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start applying topic messages to replicas in a relational database, one transaction per batch.

    The database's ledger makes replays idempotent. The consumer's store holds only the streaming checkpoint
    and the starting offsets of a group that starts at ``latest``. Invalid messages are published as dead letters
    but not stored. A batch is retried if a concurrent local write changes one of its rows.
    """
    settings = consumer.settings
    start = consumer.join(topics)

    def consume_batch(batch_df: DataFrame, _batch_id: int) -> None:
        unread_df = filter_unread(
            ensure_parallelism(batch_df, "msg_offset"),
            consumer.store.read(OFFSETS),
            settings.group,
        )
        events_df = checkpoint(decode_and_validate(unread_df, consumer.specs))
        now = consumer.clock()
        consumer.announce(extract_dead_letters(events_df, settings.contour, now), now)
        valid_df = skip_own_events(events_df, settings.contour).filter(is_valid())
        if affected_tables := find_tables_in_feed(valid_df, consumer.specs):
            apply_to_database(
                database,
                valid_df,
                affected_tables,
                now,
                settings.policy,
                transactions=1,
            )

    source = partial(topics.stream, names=settings.topics, start=start)
    return start_service(
        source,
        consume_batch,
        consumer.store,
        f"database-consumer-{settings.group}",
        interval_seconds,
    )
