"""Outbox storage: the rows as originally written, plus a narrow table marking those published since."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowferry.sources.store import Snapshot, Write, merge_and_emit, merge, rewrite
from rowferry.tables import OUTBOX, PUBLISH_MARKS, Table


def read_outbox(snapshot: Snapshot) -> DataFrame:
    """Read the outbox with publish marks applied.

    A filter on pending rows is pushed down to the files and eliminates the join for published rows.
    """
    outbox_df = snapshot.read(OUTBOX)
    marks_df = snapshot.read(PUBLISH_MARKS).select("id", "published_at")
    published_df = (
        outbox_df.drop("published_at")
        .withColumn("published", lit(True))
        .join(marks_df, "id")
    )
    return outbox_df.join(marks_df, "id", "left_anti").unionByName(published_df)


def current_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return a table's current rows, applying publish marks if it is the outbox."""
    return read_outbox(snapshot) if table is OUTBOX else snapshot.read(table)


def build_rewrites(
    table: Table, df: DataFrame, days: Collection[str] | None = None
) -> list[Write]:
    """Build the writes that rewrite a table with a subset of its ``current_rows``.

    Outbox rows already have their publish marks applied, so those marks are cleared.
    """
    mark_cleanup_writes = (
        [rewrite(PUBLISH_MARKS, df.limit(0), days)] if table is OUTBOX else []
    )
    return [rewrite(table, df, days), *mark_cleanup_writes]


def mark_published(df: DataFrame, now: datetime) -> Write:
    """Mark outbox rows as published without rewriting their payloads."""
    return merge(PUBLISH_MARKS, df.withColumn("published_at", lit(now)))


def queued_again(df: DataFrame) -> list[Write]:
    """Requeue outbox rows: upsert them, emit them to the publisher's stream and delete their publish marks."""
    return [merge_and_emit(OUTBOX, df), merge(PUBLISH_MARKS, df, deleted=True)]
