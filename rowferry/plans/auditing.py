"""Audits that detect lost, duplicate, conflicting and out-of-order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rowferry.operators import delivery_audits, inspection, log_audits
from rowferry.operators.decode import decode_events
from rowferry.operators.dedup import received_events
from rowferry.operators.mixed import ROW_ID_COLUMNS
from rowferry.operators.offsets import filter_committed
from rowferry.plans.shop import (
    BACKED_UP_AT,
    CONSUMER,
    ORDER_ITEMS,
    ORDERS,
    PEER,
    SITE,
    SPECS,
    USERS,
    USERS_BACKUP,
    ParquetExport,
)
from rowferry.sources.store import replace
from rowferry.tables import DEAD_LETTERS, LEDGER, MESSAGES, OFFSETS, OUTBOX, Table


def record_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbox rows per record and operation to detect replication loops and runaway writers."""
    return inspection.record_event_count(
        ParquetExport(spark, data_dir).read_to_parse(OUTBOX), SPECS
    )


def column_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of the captured updates."""
    return inspection.column_diffs(
        ParquetExport(spark, data_dir).read_to_parse(OUTBOX), SPECS
    )


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every locally written row version with its image, and return each version's validity period."""
    export = ParquetExport(spark, data_dir)
    history = inspection.row_history(export.read_to_parse(OUTBOX), SPECS)
    table = Table("row_history", dict(history.dtypes), ("outbox_id",))
    return export.new_store().commit(replace(table, history)).read(table).drop("image")


def publish_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each outbox row published within topic retention was delivered once, duplicated or lost."""
    export = ParquetExport(spark, data_dir)
    outbox = export.read_to_parse(OUTBOX)
    events = export.valid_events()
    return delivery_audits.count_publish_deliveries(
        outbox, events, SPECS, SITE, BACKED_UP_AT
    )


def lost_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events below the consumer's committed offsets that were neither applied nor dead-lettered."""
    export = ParquetExport(spark, data_dir)
    committed = filter_committed(
        export.read_to_parse(MESSAGES), export.read(OFFSETS), CONSUMER.group
    )
    ledger = export.read(LEDGER)
    dead_letters = export.read(DEAD_LETTERS)
    return delivery_audits.find_lost_events(
        received_events(committed, SPECS, SITE), ledger, dead_letters
    )


def failover_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with local changes that the peer would be missing after an immediate failover."""
    export = ParquetExport(spark, data_dir)
    outbox = export.read_to_parse(OUTBOX)
    events = export.valid_events()
    return delivery_audits.failover_exposure(
        outbox, events, export.read(OFFSETS), SPECS, SITE, PEER
    )


def uncaptured_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user changes since the backup that neither capture nor replication recorded."""
    export = ParquetExport(spark, data_dir)
    outbox = export.read_to_parse(OUTBOX)
    received = export.received_events()
    recorded_keys = delivery_audits.get_recorded_keys(
        USERS, outbox, received, export.read(LEDGER), BACKED_UP_AT
    )
    return delivery_audits.find_uncaptured_changes(
        export.read(USERS_BACKUP), export.read(USERS), USERS, recorded_keys
    )


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row versions missing from the topics, which indicate lost or stuck changes."""
    return delivery_audits.find_version_gaps(
        ParquetExport(spark, data_dir).valid_events()
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and value types in each table's events to detect schema drift at the peer."""
    return log_audits.detect_schema_drift(
        decode_events(ParquetExport(spark, data_dir).read_to_parse(MESSAGES), SPECS),
        SPECS,
        SITE,
    )


def concurrent_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row versions that both sites wrote independently, which a version check cannot resolve."""
    return log_audits.find_concurrent_writes(
        ParquetExport(spark, data_dir).valid_events(), SPECS, SITE, PEER
    )


def site_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that still differ between the two sites after both have caught up."""
    export = ParquetExport(spark, data_dir)
    divergent_rows = log_audits.find_divergent_rows(
        export.read(USERS_BACKUP), export.valid_events(), USERS, SITE, PEER
    )
    same_version = col("a.version").eqNullSafe(col("b.version"))
    return divergent_rows.select(
        "a.id",
        when(same_version, "same_version")
        .otherwise("version_differs")
        .alias("divergence"),
        *(
            col(f"{site}.{name}").alias(f"{name}_{site}")
            for name in ("version", "balance")
            for site in "ab"
        ),
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates delivered after a newer update to the same row from the same site."""
    return log_audits.find_out_of_order_changes(
        ParquetExport(spark, data_dir).valid_events()
    )


def resurrected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending updates that would resurrect a deleted row, because deletes leave no tombstone."""
    return log_audits.find_resurrected_rows(
        ParquetExport(spark, data_dir).fresh_events(
            *ROW_ID_COLUMNS, "operation", "version"
        )
    )


def repeated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes resent under a new event id, which the ledger cannot deduplicate."""
    return log_audits.find_duplicate_changes(
        ParquetExport(spark, data_dir).valid_events()
    )


def early_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and order items that arrived before their parent row, with their wait times."""
    fk_columns = {ORDERS: "user_id", ORDER_ITEMS: "order_id"}
    early_inserts = log_audits.find_early_child_inserts(
        ParquetExport(spark, data_dir).valid_events(), fk_columns, CONSUMER.retry
    )
    return early_inserts.withColumnRenamed("parent_key", "parent_id").withColumn(
        "parent_id", col("parent_id").cast("bigint")
    )


def active_site_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each site was active, with the passive site's write volume."""
    return log_audits.find_active_site_periods(
        ParquetExport(spark, data_dir).valid_events(), SITE, PEER
    )
