"""Retention and backup of the service tables and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs import maintenance, recovery
from rowferry.operators.retention import topic_expiry_summary
from rowferry.plans.shop import AS_OF, PEER, SITE, ParquetExport
from rowferry.session import new_scratch_path
from rowferry.sources.csv_backup import read_csv
from rowferry.sources.outbox import read_outbox
from rowferry.sources.topics import FolderTopics
from rowferry.tables import LEDGER, MESSAGES, OFFSETS, OUTBOX


def retention_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly outbox and ledger cleanup, and return the deleted and retained row counts per table."""
    return maintenance.purge_expired(
        ParquetExport(spark, data_dir).copied_store(OUTBOX, LEDGER), AS_OF
    )


def purge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the nightly cleanup, and return the number of outbox and ledger rows it would delete."""
    report = maintenance.purge_expired(
        ParquetExport(spark, data_dir).new_store(OUTBOX, LEDGER), AS_OF, dry_run=True
    )
    return report.select(
        "service_table", report["deleted_count"].alias("expired_count")
    )


def purge_outbox_by_publish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete outbox rows published over a week ago, and return the remaining rows."""
    store = ParquetExport(spark, data_dir).copied_store(OUTBOX)
    maintenance.purge_published(store, AS_OF)
    return read_outbox(store.snapshot()).select(
        "id", "table_name", "created_at", "published", "published_at"
    )


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire week-old messages, and report per partition how many expired and how many each site lost unconsumed."""
    export = ParquetExport(spark, data_dir)
    topics = FolderTopics(export.copied_store(MESSAGES))
    report = topic_expiry_summary(
        topics.read(),
        export.read(OFFSETS),
        {"lost_by_a": SITE, "lost_by_b": PEER},
        AS_OF,
    )
    maintenance.expire_messages(topics, AS_OF)
    return report


def outbox_backup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the pending outbox rows to CSV, and return the contents of the backup."""
    path = new_scratch_path(spark, "outbox-backup")
    recovery.back_up_outbox(ParquetExport(spark, data_dir).read(OUTBOX), path)
    return read_csv(spark, OUTBOX, path)
