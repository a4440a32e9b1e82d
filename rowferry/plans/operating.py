"""Operational tasks for a stored site: runbook reports, catch-up, storage cleanup, schema migration and failover."""

from __future__ import annotations

import dataclasses
import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rowferry.functions.images import row_name
from rowferry.jobs import maintenance
from rowferry.jobs.capture import capture_writes, read_captured_rows
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.failover import fail_over
from rowferry.jobs.migration import add_columns
from rowferry.jobs.publisher import Publisher
from rowferry.jobs.runbook import Runbook
from rowferry.operators.frames import union_all
from rowferry.operators.mixed import ROW_ID_COLUMNS
from rowferry.operators.offsets import filter_unread
from rowferry.operators.outbox import pending
from rowferry.plans.shop import (
    AS_OF,
    CLOCK,
    CONSUMER,
    PUBLISHER,
    SPECS,
    TRIGGER_SPECS,
    USERS,
    ParquetExport,
    summarize_replicas,
)
from rowferry.sources.topics import FolderTopics
from rowferry.streaming.services import start_consumer, start_publisher
from rowferry.tables import (
    BATCH_LOG,
    DEAD_LETTERS,
    LEDGER,
    MESSAGES,
    OFFSETS,
    OUTBOX,
    TAKEOVER_CHANGES,
    WRITES,
)

# Columns that the peer has added to all its tables.
PEER_COLUMNS = {"loyalty_tier": "string", "region_code": "bigint"}


def live_site_runbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the day's writes and return the runbook summary as of the end of that day."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*TRIGGER_SPECS, OUTBOX, LEDGER)
    capture_writes(store, export.read_to_parse(WRITES), TRIGGER_SPECS)
    return Runbook(
        store.snapshot(), SPECS, AS_OF + timedelta(days=1), watched=(USERS, "name")
    ).summary()


def outage_catch_up(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Drain the publisher and consumer backlogs in bounded batches and return the batch log."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*SPECS, OUTBOX, LEDGER, OFFSETS)
    topics = export.new_topics(retained=True)
    backlogs = (
        pending(export.read(OUTBOX)),
        filter_unread(topics.read(), export.read(OFFSETS), CONSUMER.group),
    )
    max_rows, max_messages = (
        max(1, math.ceil(backlog.count() / batches)) for backlog in backlogs
    )
    publisher_settings = dataclasses.replace(
        PUBLISHER, batch_size=max_rows, batches_per_commit=1
    )
    consumer_settings = dataclasses.replace(CONSUMER, max_batch_messages=max_messages)
    queries = (
        start_publisher(
            Publisher(store, export.new_topics(), SPECS, publisher_settings, CLOCK)
        ),
        start_consumer(Consumer(store, SPECS, consumer_settings, CLOCK), topics),
    )
    for query in queries:
        query.awaitTermination()
    return store.read(BATCH_LOG)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old outbox, ledger and topic rows, and report each day's removals and whether it was rewritten."""
    export = ParquetExport(spark, data_dir)
    topics = FolderTopics(export.copied_store(MESSAGES))
    return maintenance.reclaim_storage(
        export.copied_store(OUTBOX, LEDGER), topics, AS_OF
    )


def replica_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the peer's new columns, reprocess the events rejected because of them, catch up and return the replicas."""
    export = ParquetExport(spark, data_dir)
    consumer = Consumer(
        export.new_store(*SPECS, LEDGER, OFFSETS, DEAD_LETTERS), SPECS, CONSUMER, CLOCK
    )
    migrated = add_columns(
        consumer,
        export.new_topics(retained=True),
        {spec.name: PEER_COLUMNS for spec in SPECS},
    )
    snapshot = migrated.store.snapshot()
    return union_all(
        snapshot.read(spec).select(
            *row_name(spec),
            "version",
            "updated_at",
            col(spec.amount_column).alias("amount"),
            *PEER_COLUMNS,
        )
        for spec in migrated.specs
    )


def site_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up with the peer, capture the day's writes, and return each row with its peer and local change counts."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*SPECS, OUTBOX, LEDGER, OFFSETS)
    fail_over(
        Consumer(store, SPECS, CONSUMER, CLOCK),
        export.new_topics(retained=True),
        export.read_to_parse(WRITES),
    )
    summary = summarize_replicas(store)
    changes = {
        "peer_changes": store.read(TAKEOVER_CHANGES),
        "captured_writes": read_captured_rows(store, SPECS),
    }
    for name, df in changes.items():
        summary = summary.join(
            df.groupBy(*ROW_ID_COLUMNS).agg(count("*").alias(name)),
            list(ROW_ID_COLUMNS),
            "left",
        )
    return summary.fillna(0, list(changes))
