"""CLI commands for a site's jobs. Each function's parameters define its command-line arguments."""

from __future__ import annotations

import json
import time
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowferry.jobs import failover, maintenance, migration, recovery
from rowferry.jobs.capture import capture_snapshots
from rowferry.jobs.database_outbox import publish_from_database
from rowferry.jobs.enrolment import enrol_tables
from rowferry.jobs.runbook import RUNBOOK_REPORTS, Runbook
from rowferry.operators.checksums import compare_checksums, compute_range_checksums
from rowferry.operators.retention import (
    LEDGER_RETENTION_DAYS,
    OUTBOX_RETENTION_DAYS,
    TOPIC_RETENTION_DAYS,
)
from rowferry.reports import REPORTS
from rowferry.settings import utc_now
from rowferry.sites import Site
from rowferry.sources.outbox import current_rows
from rowferry.sources.store import Store, replace
from rowferry.sources.topics import FolderTopics
from rowferry.streaming.dedup import FIRST_DELIVERIES, SEEN_EVENT_IDS, start_dedup
from rowferry.streaming.monitors import (
    CONFLICT_ALERTS,
    HOURLY_HEALTH,
    start_conflict_watch,
    start_health_windows,
)
from rowferry.streaming.row_state import row_feed_table, start_row_feed
from rowferry.streaming.runner import Source
from rowferry.streaming.services import (
    start_capture,
    start_consumer,
    start_database_consumer,
    start_publisher,
)
from rowferry.tables import (
    LEDGER,
    MESSAGES,
    PERIODIC,
    SERVICE_TABLES,
    WRITES,
    TableSpec,
)


def enrol(site: Site, source: str) -> None:
    """Load the declared tables that are missing from the site's store, populating versions and timestamps.

    SOURCE is the path to their Parquet data, with {table} as a placeholder for the table name.
    """
    snapshot = site.store.snapshot()
    keys_by_table = {
        spec.name: spec.keys for spec in site.specs if not snapshot.holds(spec)
    }

    def load_table(name: str) -> DataFrame:
        df = site.spark.read.parquet(source.replace("{table}", name))
        column_types = site.spec(name).columns
        return df.select(
            *(
                df[column].cast(column_types[column])
                for column in df.columns
                if column in column_types
            )
        )

    enrol_tables(site.store, keys_by_table, load_table, utc_now())


def serve(site: Site, writes: str) -> None:
    """Run capture from the WRITES folder, the publisher and the consumer in one application until any of them stops."""
    poll_interval = site.publisher.settings.poll_interval_seconds
    with ExitStack() as stack:
        site.spark.streams.resetTerminated()
        stack.callback(start_consumer(site.consumer, site.topics, poll_interval).stop)
        stack.callback(start_publisher(site.publisher, follow=True).stop)
        stack.callback(_start_capture(site, writes, poll_interval).stop)
        site.spark.streams.awaitAnyTermination()


def capture(site: Site, writes: str, every: float | None = None) -> None:
    """Apply writes arriving as Parquet files in the WRITES folder and record them in the outbox."""
    _start_capture(site, writes, every).awaitTermination()


def capture_diff(site: Site, table: str, old: str, new: str) -> None:
    """Diff a table's OLD and NEW Parquet snapshots and record the changes in the outbox."""
    reader = site.spark.read.schema(site.spec(table).schema)
    capture_snapshots(
        site.store,
        reader.parquet(old),
        reader.parquet(new),
        site.spec(table),
        utc_now(),
    )


def publish(site: Site, follow: bool = False) -> None:
    """Publish each table's changes in its configured mode. With --follow, publish the outbox continuously."""
    if follow:
        start_publisher(site.publisher, follow=True).awaitTermination()
    else:
        site.publisher.publish_by_mode()


def poll(site: Site, page_size: int | None = None, from_database: bool = False) -> None:
    """Publish rows changed since each periodic table's cursor, reading from the store or the relational database."""

    def read_table(spec: TableSpec) -> DataFrame:
        if not from_database:
            return site.store.read(spec)
        partition_column = next(
            (key for key in spec.keys if spec.columns[key] != "string"), "updated_at"
        )
        return site.database().read(
            spec, partition_column, site.database().max_connections
        )

    if periodic_dfs := {
        spec: read_table(spec)
        for spec in site.specs
        if spec.enabled and spec.mode == PERIODIC
    }:
        site.publisher.poll(periodic_dfs, page_size)


def consume(site: Site, every: float | None = None) -> None:
    """Apply events from other sites to the stored tables."""
    start_consumer(site.consumer, site.topics, every).awaitTermination()


def initial_sync(site: Site) -> None:
    """Bootstrap a new site's tables from the earliest retained messages."""
    recovery.initial_sync(site.consumer, site.topics)


def database_publish(site: Site, ranges: int = 8, every: float | None = None) -> None:
    """Publish pending outbox rows from the site's relational database and update their status there."""
    while True:
        publish_from_database(
            site.database(),
            site.topics,
            site.specs,
            site.publisher.settings,
            utc_now(),
            ranges,
        )
        if every is None:
            return
        time.sleep(every)


def database_consume(site: Site, every: float | None = None) -> None:
    """Apply events from other sites to the tables in the site's relational database."""
    start_database_consumer(
        site.consumer, site.topics, site.database(), every
    ).awaitTermination()


def redrive(site: Site) -> DataFrame:
    """Retry dead-letter messages that are due and show counts by outcome."""
    return site.consumer.redrive().groupBy("outcome").count()


def requeue(site: Site, first_id: int, last_id: int) -> None:
    """Reset the outbox rows from FIRST_ID to LAST_ID to pending."""
    recovery.requeue_range(site.store, first_id, last_id)


def requeue_undelivered(site: Site, since: datetime) -> DataFrame:
    """Requeue rows published from SINCE onward that are missing from the topics, and show counts by table."""
    return (
        recovery.requeue_undelivered(site.publisher, since)
        .groupBy("table_name")
        .count()
    )


def reread(site: Site, since: datetime) -> DataFrame:
    """Replay messages that arrived from SINCE onward, apply any missed events and show counts by outcome."""
    recovery.rewind_offsets(
        site.store, site.topics, site.consumer.settings.group, since, utc_now()
    )
    return site.consumer.catch_up(site.topics).groupBy("outcome").count()


def publish_whole(site: Site, table: str) -> None:
    """Publish a full table snapshot to backfill a new site beyond topic retention."""
    site.publisher.publish_whole({site.spec(table): site.store.read(site.spec(table))})


def checksums(
    site: Site, table: str, width: int = 65_536, compare_with: str | None = None
) -> DataFrame:
    """Compute a table's checksums by key range, or show the ranges that differ from another site's --output."""
    local_df = compute_range_checksums(
        site.store.read(site.spec(table)), site.spec(table), width
    )
    return (
        compare_checksums(local_df, site.spark.read.parquet(compare_with)).filter(
            "not in_sync"
        )
        if compare_with
        else local_df
    )


def back_up_outbox(site: Site, path: str) -> None:
    """Write the pending outbox rows as CSV to a new folder at PATH."""
    recovery.back_up_outbox(site.outbox(), path)


def restore_outbox(site: Site, path: str) -> None:
    """Restore missing outbox rows from the CSV backup at PATH."""
    recovery.restore_outbox(site.store, path)


def recover(
    site: Site, table: str, backup: str, start: datetime, end: datetime, target: str
) -> None:
    """Replay messages from START until END onto a table's Parquet BACKUP and write the result to TARGET."""
    spec = site.spec(table)
    recovery.recover_table(
        spec,
        site.spark.read.schema(spec.schema).parquet(backup),
        site.topics,
        start,
        end,
        target,
    )


def clean_up(
    site: Site,
    outbox_days: float = OUTBOX_RETENTION_DAYS,
    ledger_days: float = LEDGER_RETENTION_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Purge published outbox rows and ledger entries past retention, then list obsolete folders and show counts."""
    counts_df = maintenance.purge_expired(
        site.store, utc_now(), outbox_days, ledger_days, dry_run
    )
    obsolete_folders(site)
    return counts_df


def purge_published(
    site: Site, days: float = OUTBOX_RETENTION_DAYS, dry_run: bool = False
) -> DataFrame:
    """Purge published outbox rows past retention, then list obsolete folders and show counts."""
    counts_df = maintenance.purge_published(site.store, utc_now(), days, dry_run)
    obsolete_folders(site)
    return counts_df


def expire_messages(site: Site, days: float = TOPIC_RETENTION_DAYS) -> None:
    """Drop expired messages from folder-backed topics and list obsolete folders."""
    if not _get_folder_topics(site):
        raise ValueError("a broker expires its messages by itself")
    maintenance.expire_messages(site.topics, utc_now(), days)
    obsolete_folders(site)


def reclaim_storage(
    site: Site,
    outbox_days: float = OUTBOX_RETENTION_DAYS,
    ledger_days: float = LEDGER_RETENTION_DAYS,
    topic_days: float = TOPIC_RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to the outbox, ledger and topics, then list obsolete folders and show storage freed by day."""
    retention_days = (outbox_days, ledger_days, topic_days)
    reclaimed_df = maintenance.reclaim_storage(
        site.store, _get_folder_topics(site), utc_now(), *retention_days
    )
    obsolete_folders(site)
    return reclaimed_df


def compact(site: Site) -> None:
    """Compact small per-commit folders into sorted ones and list obsolete folders."""
    maintenance.compact(
        site.store,
        [*site.specs, *SERVICE_TABLES.values(), HOURLY_HEALTH, CONFLICT_ALERTS],
    )
    if topics := _get_folder_topics(site):
        maintenance.compact(topics.store, [MESSAGES])
    obsolete_folders(site)


def compact_feeds(site: Site, target: str) -> None:
    """Compact the feed store at TARGET and list its obsolete folders."""
    store = Store(site.spark, target)
    feed_tables = [*map(row_feed_table, site.specs), FIRST_DELIVERIES]
    maintenance.compact(store, [*feed_tables, *site.specs, LEDGER, SEEN_EVENT_IDS])
    print(*store.obsolete_folders(), sep="\n")


def obsolete_folders(site: Site) -> None:
    """List the site and topic folders that can be deleted once running services have advanced past them."""
    for store in (
        site.store,
        *([site.topics.store] if _get_folder_topics(site) else []),
    ):
        for folder in store.obsolete_folders():
            print(folder)


def add_columns(site: Site, columns: str) -> None:
    """Add columns to stored replicas, replay events rejected because of those columns, and catch up.

    COLUMNS is JSON such as {"users": {"tier": "string"}}. Later commands pick up the new schema automatically.
    """
    migration.add_columns(site.consumer, site.topics, json.loads(columns))


def take_over(site: Site, writes: str) -> None:
    """Fail over to this site, catching up with the other sites before capturing the Parquet files in WRITES."""
    pending_writes_df = site.spark.read.schema(WRITES.schema).parquet(writes)
    failover.fail_over(
        site.consumer, site.topics, pending_writes_df, site.replication_writer
    )


def quarantine(site: Site) -> DataFrame:
    """Quarantine orphaned rows (those missing a parent or ancestor) and show counts by table."""
    return (
        maintenance.quarantine_orphans(site.store, site.specs, utc_now())
        .groupBy("table_name")
        .count()
    )


def watch_health(site: Site, every: float | None = None) -> DataFrame:
    """Maintain hourly volume, error rate and latency metrics for each topic."""
    health_query = start_health_windows(
        _build_message_source(site),
        site.store,
        site.specs,
        site.contour,
        interval_seconds=every,
    )
    health_query.awaitTermination()
    return site.store.read(HOURLY_HEALTH)


def watch_conflicts(site: Site, peer: str, every: float | None = None) -> DataFrame:
    """Record an alert whenever this site and PEER publish the same version of a row at about the same time."""
    sites = (site.contour, peer)
    start_conflict_watch(
        _build_message_source(site),
        site.store,
        site.specs,
        sites,
        interval_seconds=every,
    ).awaitTermination()
    return site.store.read(CONFLICT_ALERTS)


def feed_events(site: Site, target: str, every: float | None = None) -> None:
    """Stream deduplicated events to the feed store at TARGET."""
    start_dedup(
        _build_message_source(site),
        Store(site.spark, target),
        site.specs,
        interval_seconds=every,
    ).awaitTermination()


def feed_rows(site: Site, table: str, target: str, every: float | None = None) -> None:
    """Stream a table's accepted changes, as full rows, to the feed store at TARGET."""
    spec = site.spec(table)
    store = Store(site.spark, target)
    if not store.snapshot().holds(spec):
        site_snapshot = site.store.snapshot()
        store.commit(
            replace(spec, site_snapshot.read(spec)),
            replace(LEDGER, site_snapshot.read(LEDGER)),
        )
    start_row_feed(
        _build_message_source(site),
        store,
        spec,
        site.specs,
        site.contour,
        interval_seconds=every,
    ).awaitTermination()


def report(site: Site, name: str, as_of: datetime | None = None) -> DataFrame:
    """Show a site report as of a given time (default: now). An unknown NAME lists the available reports."""
    if name not in REPORTS:
        raise ValueError(f"the reports are: {', '.join(REPORTS)}")
    return REPORTS[name](site, as_of or utc_now())


def runbook(
    site: Site,
    reports: str = ",".join(RUNBOOK_REPORTS),
    as_of: datetime | None = None,
    watch: str | None = None,
) -> DataFrame:
    """Show key metrics from the outbox and ledger reports. --watch TABLE.COLUMN selects which updates to show."""
    table, _, column = (watch or "").partition(".")
    watched_column = (site.spec(table), column) if watch else None
    return Runbook(
        site.store.snapshot(), site.specs, as_of or utc_now(), watched_column
    ).summary(reports.split(","))


def loop_check(site: Site, table: str, key: str) -> DataFrame:
    """Count the outbox rows for one record. A count that grows without new writes indicates a replication loop."""
    return Runbook(site.store.snapshot(), site.specs).loop_check(table, key)


def show(site: Site, table: str) -> DataFrame:
    """Show a replicated table or a service table."""
    return current_rows(
        site.store.snapshot(), SERVICE_TABLES.get(table) or site.spec(table)
    )


def _start_capture(site: Site, writes_dir: str, every: float | None) -> StreamingQuery:
    writes_df = site.spark.readStream.schema(WRITES.schema).parquet(writes_dir)
    return start_capture(
        lambda _progress: writes_df,
        site.store,
        site.specs,
        site.replication_writer,
        every,
    )


def _build_message_source(site: Site) -> Source:
    return partial(site.topics.stream, names=site.consumer.settings.topics)


def _get_folder_topics(site: Site) -> FolderTopics | None:
    return site.topics if isinstance(site.topics, FolderTopics) else None
