"""Reconciliation checks across the outbox, topics and ledger to verify that every change was delivered.

In this module, *events* are valid events including redeliveries; *received* events are those from other sites.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rowferry.operators.capture import diff_snapshots
from rowferry.operators.dedup import dedup_processed, delivery, is_from
from rowferry.operators.frames import first_per_key, union_all
from rowferry.operators.mixed import ROW_JOIN_KEYS, ROW_ID_COLUMNS
from rowferry.operators.offsets import with_unread_flag
from rowferry.operators.outbox import pending, with_images
from rowferry.operators.scans import scan_last_non_null
from rowferry.operators.skew import salted_join
from rowferry.session import checkpoint
from rowferry.tables import DELETE, INSERT, POSITION, TableSpec

_CHANGE_KEY = ("table_name", "operation", "row_key", "version")


def count_publish_deliveries(
    outbox: DataFrame,
    events: DataFrame,
    specs: Sequence[TableSpec],
    contour: str,
    since: datetime,
) -> DataFrame:
    """Count the topic deliveries of each outbox row published at or after ``since``."""
    published = outbox.filter(col("published") & (col("published_at") >= since))
    published_keys = checkpoint(
        with_images(published, specs)
        .filter(isnotnull("row_key"))
        .select("id", *_CHANGE_KEY)
    )
    delivery_counts = (
        events.filter(is_from(contour))
        .groupBy(*_CHANGE_KEY)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("event_id").alias("event_ids"),
            F.min("msg_time").alias("first_arrival"),
        )
    )
    status = (
        when(isnull("deliveries"), "missing")
        .when(col("deliveries") == 1, "once")
        .otherwise("repeated")
    )
    return salted_join(
        published_keys, delivery_counts, _CHANGE_KEY, "left", salt_by=["id"]
    ).select(
        "id",
        *ROW_ID_COLUMNS,
        "version",
        zeroifnull("deliveries").alias("deliveries"),
        zeroifnull("event_ids").alias("event_ids"),
        "first_arrival",
        status.alias("status"),
    )


def find_lost_events(
    consumed_events: DataFrame, ledger: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return received events below the committed offset that are in neither the ledger nor the dead letters."""
    recorded_ids = union_all(
        [ledger.select("event_id"), dead_letters.select("event_id").distinct()]
    )
    columns = ["event_id", *POSITION, *_CHANGE_KEY, "msg_time"]
    return dedup_processed(consumed_events.select(*columns), recorded_ids).select(
        *columns
    )


def failover_exposure(
    outbox: DataFrame,
    events: DataFrame,
    offsets: DataFrame,
    specs: Sequence[TableSpec],
    contour: str,
    peer_group: str,
) -> DataFrame:
    """Return rows with local changes that are unpublished, or published but not yet consumed by ``peer_group``."""
    unpublished = (
        with_images(pending(outbox), specs)
        .filter(isnotnull("row_key"))
        .select(
            *_CHANGE_KEY, col("created_at").alias("since"), lit(False).alias("sent")
        )
    )
    local_events = with_unread_flag(
        events.filter(is_from(contour)), offsets, peer_group
    )
    deliveries = local_events.select(
        *POSITION, "event_id", *_CHANGE_KEY, "msg_time", "unread"
    )
    unconsumed = (
        first_per_key(
            deliveries, ["event_id"], delivery(), bool_and("unread").alias("unseen")
        )
        .filter("unseen")
        .select(*_CHANGE_KEY, col("msg_time").alias("since"), lit(True).alias("sent"))
    )
    return (
        union_all([unpublished, unconsumed])
        .groupBy(*ROW_ID_COLUMNS)
        .agg(
            count_if(~col("sent")).alias("unpublished"),
            count_if("sent").alias("unread_events"),
            F.max("version").alias("highest_version"),
            bool_or(col("operation") == DELETE).alias("has_delete"),
            F.min("since").alias("exposed_since"),
        )
    )


def get_recorded_keys(
    spec: TableSpec,
    outbox: DataFrame,
    received: DataFrame,
    ledger: DataFrame,
    since: datetime,
) -> DataFrame:
    """Return a table's row keys that were captured at or after ``since`` or appear in a processed remote event."""
    in_table = col("table_name") == spec.name
    captured = outbox.filter(
        in_table & (isnull("created_at") | (col("created_at") >= since))
    )
    processed = (
        received.filter(in_table)
        .select("event_id", "row_key")
        .distinct()
        .join(ledger, "event_id", "left_semi")
    )
    return union_all(
        [with_images(captured, [spec]).select("row_key"), processed.select("row_key")]
    ).distinct()


def find_uncaptured_changes(
    old: DataFrame, new: DataFrame, spec: TableSpec, recorded_keys: DataFrame
) -> DataFrame:
    """Return rows that differ between two snapshots but whose key is not in ``recorded_keys``."""
    operation = col("operation")
    change_kind = (
        when(operation == INSERT, "appeared")
        .when(operation == DELETE, "vanished")
        .otherwise("modified")
    )
    return (
        diff_snapshots(old, new, spec)
        .join(recorded_keys, "row_key", "left_anti")
        .select(
            *(coalesce(f"new.{key}", f"old.{key}").alias(key) for key in spec.keys),
            change_kind.alias("change_kind"),
            col("old.version").alias("old_version"),
            col("new.version").alias("new_version"),
        )
    )


def find_version_gaps(events: DataFrame) -> DataFrame:
    """Return each row's missing version ranges between the versions seen in its INSERT and UPDATE events."""
    upserts = events.filter((col("operation") != DELETE) & (col("version") > 0))
    versions = checkpoint(upserts.select(*ROW_ID_COLUMNS, "version").distinct())
    version = col("version")
    previous_version = col("earlier.version")
    return (
        scan_last_non_null(versions, ROW_JOIN_KEYS, ["version"], {"version": version})
        .filter(version - previous_version > 1)
        .select(
            *ROW_ID_COLUMNS,
            (previous_version + 1).alias("first_missing"),
            (version - 1).alias("last_missing"),
            (version - previous_version - 1).alias("missing_count"),
        )
    )
