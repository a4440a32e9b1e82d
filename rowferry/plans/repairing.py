"""Recovery plans for audit findings: undelivered rows, skipped messages and replica drift."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs import recovery
from rowferry.jobs.publisher import Publisher
from rowferry.operators.checksums import compare_checksums, compute_range_checksums
from rowferry.plans.shop import (
    BACKED_UP_AT,
    CLOCK,
    CONSUMER,
    PUBLISHER,
    SPECS,
    USERS,
    USERS_BACKUP,
    ParquetExport,
)
from rowferry.tables import OFFSETS, OUTBOX

REWIND_TO = datetime(2024, 1, 24, tzinfo=UTC)
CHECKSUM_WIDTH = 8


def requeue_undelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue and return the outbox rows that are marked as published but missing from the topics."""
    export = ParquetExport(spark, data_dir)
    publisher = Publisher(
        export.new_store(OUTBOX),
        export.new_topics(retained=True),
        SPECS,
        PUBLISHER,
        CLOCK,
    )
    return recovery.requeue_undelivered(publisher, BACKED_UP_AT).select(
        "id", "table_name", "operation", "published"
    )


def consumer_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind the consumer's offsets to ``REWIND_TO`` and return each partition's old and new offset."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(OFFSETS)
    topics = export.new_topics(retained=True)
    rewound_offsets = recovery.rewind_offsets(
        store, topics, CONSUMER.group, REWIND_TO, CLOCK()
    )
    return rewound_offsets.select(
        "topic", "partition_no", "former_offset", "next_offset"
    )


def publish_whole_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full snapshot to bootstrap a site that needs more than the topics retain, and return the events."""
    export = ParquetExport(spark, data_dir)
    publisher = Publisher(
        export.new_store(), export.new_topics(), SPECS, PUBLISHER, CLOCK
    )
    published = publisher.publish_whole({spec: export.read(spec) for spec in SPECS})
    return published.select("table_name", "row_key", "topic", "operation", "version")


def checksum_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the users table with its backup using only checksums of id ranges."""
    export = ParquetExport(spark, data_dir)
    current, backup = (
        compute_range_checksums(export.read(table), USERS, CHECKSUM_WIDTH)
        for table in (USERS, USERS_BACKUP)
    )
    return compare_checksums(current, backup)
