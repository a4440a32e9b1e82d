"""Maintenance jobs: retention, compaction and quarantine. Each commits atomically, so a crash loses no rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from rowferry.functions.images import struct_to_json, key_columns
from rowferry.jobs.capture import LAST_OUTBOX_ID, last_outbox_id
from rowferry.operators.foreign_keys import find_cascading_orphans
from rowferry.operators.frames import union_all
from rowferry.operators.mixed import MixedRows
from rowferry.operators.retention import (
    LEDGER_RETENTION_DAYS,
    OUTBOX_RETENTION_DAYS,
    TOPIC_RETENTION_DAYS,
    ledger_expired,
    older_than,
    outbox_expired,
    purge_summary,
)
from rowferry.session import checkpoint, run_in_parallel
from rowferry.sources.outbox import current_rows, build_rewrites
from rowferry.sources.store import (
    DAY,
    Snapshot,
    Store,
    Write,
    append,
    day_of,
    range_partition_by_key,
    merge,
)
from rowferry.sources.topics import END_OFFSET, FolderTopics, end_offset
from rowferry.tables import (
    LEDGER,
    MESSAGES,
    OUTBOX,
    PUBLISH_MARKS,
    QUARANTINE,
    Table,
    TableSpec,
)

log = logging.getLogger(__name__)

# Per table: the column that accounts for most of its size, and the counter that generates its ids or offsets.
_PAYLOAD_COLUMNS = {OUTBOX: "record_data", LEDGER: "event_id", MESSAGES: "msg_value"}
_COUNTERS = {
    OUTBOX: (LAST_OUTBOX_ID, last_outbox_id),
    MESSAGES: (END_OFFSET, end_offset),
}


class _PurgeRule(NamedTuple):
    table: Table
    expired: Column
    aged_by: str


def purge_expired(
    store: Store,
    now: datetime,
    outbox_days: float = OUTBOX_RETENTION_DAYS,
    ledger_days: float = LEDGER_RETENTION_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Delete published outbox rows and ledger entries past retention, and return counts per ``service_table``.

    A dry run returns the same counts and deletes nothing.
    """
    rules = _build_site_purge_rules(now, outbox_days, ledger_days)
    return _aggregate_purge_reports(rules, _purge(store, rules, dry_run))


def purge_published(
    store: Store,
    now: datetime,
    retention_days: float = OUTBOX_RETENTION_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Like ``purge_expired``, but purge only the outbox and measure row age from ``published_at``."""
    rules = [
        _PurgeRule(
            OUTBOX, outbox_expired(now, retention_days, "published_at"), "published_at"
        )
    ]
    return _aggregate_purge_reports(rules, _purge(store, rules, dry_run))


def expire_messages(
    topics: FolderTopics, now: datetime, retention_days: float = TOPIC_RETENTION_DAYS
) -> None:
    """Delete expired messages, consumed or not. The rest keep their offsets, and offsets are never reused."""
    _purge(topics.store, _build_topic_purge_rules(now, retention_days))


def reclaim_storage(
    store: Store,
    topics: FolderTopics | None,
    now: datetime,
    outbox_days: float = OUTBOX_RETENTION_DAYS,
    ledger_days: float = LEDGER_RETENTION_DAYS,
    topic_days: float = TOPIC_RETENTION_DAYS,
) -> DataFrame:
    """Combine ``purge_expired`` and ``expire_messages``, reporting deletions and the action per table and day.

    Afterwards, ``Store.obsolete_folders`` lists the folders that can be deleted from each store.
    """
    topic_jobs = (
        [(topics.store, _build_topic_purge_rules(now, topic_days))] if topics else []
    )
    jobs = [
        (store, _build_site_purge_rules(now, outbox_days, ledger_days)),
        *topic_jobs,
    ]
    summary = union_all(
        report.select(lit(rule.table.name).alias("store_name"), "*")
        for target_store, rules in jobs
        for rule, report in zip(rules, _purge(target_store, rules, weigh=True))
    )
    action = (
        when(summary.deleted_count == 0, "untouched")
        .when(summary.kept_count == 0, "dropped")
        .otherwise("trimmed")
    )
    expired_count = summary.deleted_count.alias("expired_count")
    return summary.select(
        "store_name",
        DAY,
        expired_count,
        "kept_count",
        "freed_bytes",
        action.alias("action"),
    )


def build_expiry_writes(
    snapshot: Snapshot, table: Table, is_expired: Column
) -> list[Write]:
    """Build the writes that delete a table's expired rows. Day partitions without any are not rewritten."""
    affected_days = (
        current_rows(snapshot, table)
        .filter(is_expired)
        .select(day_of(table))
        .distinct()
    )
    return _rewrite_day_partitions(
        snapshot, table, is_expired, {day for (day,) in affected_days.collect()}
    )


def _rewrite_day_partitions(
    snapshot: Snapshot, table: Table, is_expired: Column, affected_days: set[str]
) -> list[Write]:
    if not affected_days:
        return []
    days = affected_days if snapshot.is_by_day(table) else None
    return build_rewrites(
        table, current_rows(snapshot.only(days), table).filter(~is_expired), days
    )


def _build_site_purge_rules(
    now: datetime, outbox_days: float, ledger_days: float
) -> list[_PurgeRule]:
    return [
        _PurgeRule(OUTBOX, outbox_expired(now, outbox_days), "created_at"),
        _PurgeRule(LEDGER, ledger_expired(now, ledger_days), "processed_at"),
    ]


def _build_topic_purge_rules(now: datetime, retention_days: float) -> list[_PurgeRule]:
    return [
        _PurgeRule(MESSAGES, older_than("msg_time", retention_days, now), "msg_time")
    ]


def _purge(
    store: Store,
    rules: Sequence[_PurgeRule],
    dry_run: bool = False,
    weigh: bool = False,
) -> list[DataFrame]:
    """Delete expired rows in one commit and return each table's daily counts, with bytes freed if ``weigh`` is set."""
    snapshot = store.snapshot()

    def plan_purge(
        table: Table, is_expired: Column, timestamp_col: str
    ) -> tuple[DataFrame, list[Write]]:
        payload = col(_PAYLOAD_COLUMNS[table]) if weigh else lit("")
        report = purge_summary(
            current_rows(snapshot, table),
            day_of(table),
            is_expired,
            timestamp_col,
            payload,
        )
        if dry_run:
            return report, []
        report = checkpoint(report)
        affected_days = {
            day for (day,) in report.filter("deleted_count > 0").select(DAY).collect()
        }
        log.info("%s has expired rows on %d days", table.name, len(affected_days))
        return report, _rewrite_day_partitions(
            snapshot, table, is_expired, affected_days
        )

    reports, writes = zip(
        *run_in_parallel(store.spark, [partial(plan_purge, *rule) for rule in rules])
    )
    if any(writes):
        # Persist any missing high-water marks before deleting the rows they are derived from.
        counters = (_COUNTERS[rule.table] for rule in rules if rule.table in _COUNTERS)
        marks = {
            name: read_counter(snapshot)
            for name, read_counter in counters
            if name not in snapshot.marks
        }
        snapshot.commit(*chain(*writes), marks=marks)
    return list(reports)


def _aggregate_purge_reports(
    rules: Sequence[_PurgeRule], reports: Sequence[DataFrame]
) -> DataFrame:
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in ("deleted_count", "kept_count")
    ]
    return union_all(
        report.agg(
            lit(rule.table.name).alias("service_table"),
            *sums,
            F.min("oldest_kept").alias("oldest_kept"),
        )
        for rule, report in zip(rules, reports)
    )


def compact(store: Store, tables: Iterable[Table]) -> None:
    """Compact each day partition that spans several folders into one, merging its changes and sorting by key.

    Safe to run concurrently with other services. Commits never compact automatically, so run this regularly.
    """
    snapshot, writes = store.snapshot(), []
    for table in (table for table in tables if table is not PUBLISH_MARKS):
        days = snapshot.scattered_days(table) | (
            snapshot.scattered_days(PUBLISH_MARKS) if table is OUTBOX else set()
        )
        if days or not snapshot.is_by_day(table):
            days = days if snapshot.is_by_day(table) else None
            writes += build_rewrites(
                table,
                range_partition_by_key(table, current_rows(snapshot.only(days), table)),
                days,
            )
    if writes:
        snapshot.commit(*writes)


def quarantine_orphans(
    store: Store, specs: Sequence[TableSpec], now: datetime
) -> DataFrame:
    """Move rows with a missing parent or ancestor to the quarantine table and return their identifiers."""
    snapshot = store.snapshot()
    tables = {spec: snapshot.read(spec) for spec in specs}
    orphans = find_cascading_orphans(MixedRows.of(tables))
    deletes, entries = [], []
    for spec in (spec for spec in specs if spec.foreign_keys):
        table_orphans = orphans.filter(col("table_name") == spec.name)
        orphan_keys = table_orphans.select(
            *key_columns(spec), struct("*").alias("_entry")
        )
        orphan_rows = tables[spec].join(orphan_keys, list(spec.keys))
        deletes.append(merge(spec, orphan_rows, deleted=True))
        entries.append(
            orphan_rows.select(
                "_entry.*", struct_to_json(struct(*spec.columns)).alias("row_data")
            )
        )
    snapshot.commit(
        *deletes,
        append(QUARANTINE, union_all(entries).withColumn("quarantined_at", lit(now))),
    )
    return orphans
