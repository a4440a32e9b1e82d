"""Query-based change data capture that polls ``updated_at`` instead of using triggers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    when,
)

from rowferry.functions.images import struct_to_json, row_key
from rowferry.functions.times import EPOCH, to_epoch_micros
from rowferry.operators.numbering import assign_row_numbers
from rowferry.operators.publish import event_id
from rowferry.settings import PublisherSettings
from rowferry.tables import DELETE, UPDATE, TableSpec


def get_cursor(sync_state: DataFrame, spec: TableSpec) -> datetime:
    """Return the table's latest published ``updated_at``, or the epoch if nothing has been published."""
    table_state = sync_state.filter(col("table_name") == spec.name)
    cursor_row = table_state.select(to_epoch_micros("last_sync_timestamp")).first()
    return EPOCH + timedelta(microseconds=cursor_row[0]) if cursor_row else EPOCH


def poll_changes(
    table: DataFrame, cursor: datetime, page_size: int | None = None
) -> DataFrame:
    """Return the rows changed after ``cursor``, optionally limited to the earliest ``page_size``.

    A page also includes all rows tied on its last timestamp. The cursor advances to that timestamp, so
    those rows would otherwise never be published.
    """
    changed = table.filter(col("updated_at") > cursor)
    if page_size is None:
        return changed
    timestamps = changed.select(to_epoch_micros("updated_at").alias("time"))
    page_end_micros = (
        timestamps.orderBy("time").limit(page_size).agg(F.max("time")).first()[0]
    )
    return changed.filter(
        col("updated_at") <= timestamp_micros(lit(page_end_micros).cast("bigint"))
    )


def with_polling_rank(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``rank_no`` to polled rows, ordered by ``updated_at``, version (nulls last) and primary key."""
    return assign_row_numbers(
        rows, "rank_no", ["updated_at", asc_nulls_last("version"), *spec.keys]
    ).rows


def build_polled_events(
    rows: DataFrame, spec: TableSpec, settings: PublisherSettings
) -> DataFrame:
    """Convert polled rows to outgoing events with full row images, ``version`` and ``changed_at``.

    Soft-deleted rows become DELETE events. All other rows become UPDATE events, which the replica
    applies as upserts.
    """
    is_deleted = (
        isnotnull(spec.soft_delete_column) if spec.soft_delete_column else lit(False)
    )
    before, after = (
        struct_to_json(struct(struct(*spec.columns).alias(name)))
        for name in ("before", "after")
    )
    key = row_key(spec)
    return rows.select(
        event_id(
            settings, lit(spec.name), key, col("version"), to_epoch_micros("updated_at")
        ).alias("event_id"),
        lit(spec.topic_name).alias("topic"),
        lit(spec.name).alias("table_name"),
        when(is_deleted, DELETE).otherwise(UPDATE).alias("operation"),
        key.alias("row_key"),
        key.alias("natural_key"),
        when(is_deleted, before).otherwise(after).alias("images"),
        "version",
        col("updated_at").alias("changed_at"),
    )


def advance_cursors(
    sync_state: DataFrame, published_events: DataFrame, now: datetime
) -> DataFrame:
    """Return updated ``sync_state`` rows for the tables in ``published_events``. Other tables are omitted."""
    new_cursors = published_events.groupBy("table_name").agg(
        F.max("changed_at").alias("last_sync_timestamp")
    )
    existing_versions = sync_state.select("table_name", "last_sync_version")
    return new_cursors.join(existing_versions, "table_name", "left").withColumn(
        "updated_at", lit(now)
    )
