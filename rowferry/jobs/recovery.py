"""Recovery jobs: bootstrap a site, restore a table from backup, redeliver missed changes and restore the outbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit, struct

from rowferry.jobs.capture import LAST_OUTBOX_ID, last_outbox_id
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.publisher import Publisher
from rowferry.operators.apply import apply_changes, extract_changes
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.delivery_audits import count_publish_deliveries
from rowferry.operators.frames import empty, first_per_key, ensure_parallelism
from rowferry.operators.joins import matching
from rowferry.operators.offsets import with_commit_metadata, rewound
from rowferry.operators.outbox import pending, requeue_rows
from rowferry.session import checkpoint
from rowferry.settings import EARLIEST
from rowferry.sources.csv_backup import read_csv, write_csv
from rowferry.sources.outbox import queued_again, read_outbox
from rowferry.sources.store import Store, merge, replace
from rowferry.sources.topics import Topics
from rowferry.tables import OFFSETS, OUTBOX, TableSpec


def initial_sync(consumer: Consumer, topics: Topics) -> DataFrame:
    """Create a new site's tables, backfill them from the earliest retained messages and return the audit.

    Offsets are also committed, so the site's consumer service resumes where this sync ends.
    """
    if consumer.settings.start != EARLIEST:
        raise ValueError("a first sync must start at the earliest offsets")
    audit = consumer.catch_up(topics)
    snapshot = consumer.store.snapshot()
    if missing_specs := [spec for spec in consumer.specs if not snapshot.holds(spec)]:
        snapshot.commit(
            *(
                replace(spec, empty(consumer.store.spark, spec.schema))
                for spec in missing_specs
            )
        )
    return audit


def recover_table(
    spec: TableSpec,
    backup: DataFrame,
    topics: Topics,
    start: datetime,
    end: datetime,
    output_path: str,
) -> DataFrame:
    """Replay the messages in ``[start, end)`` onto a backup and write the result to the new directory ``output_path``.

    The replay includes the site's own events and ignores the ledger, because the backup is missing both local and
    already applied changes. Nothing else is modified. Returns the recovered table.
    """
    if start >= end:
        raise ValueError("the range to replay must start before it ends")
    messages = topics.read(since=start, until=end)
    events = decode_and_validate(
        ensure_parallelism(messages, "msg_offset"), [spec]
    ).filter(is_valid())
    apply_changes(backup, extract_changes([spec], events), spec).write.parquet(
        output_path
    )
    return backup.sparkSession.read.schema(spec.schema).parquet(output_path)


def requeue_range(store: Store, first_id: int, last_id: int) -> DataFrame:
    """Reset the outbox rows in an id range to pending and return those that were not already pending.

    The next publish resends them with their original event ids, so a peer applies only the ones it missed.
    """
    if first_id > last_id:
        raise ValueError("first_id must not be above last_id")
    snapshot = store.snapshot()
    requeued_rows = requeue_rows(read_outbox(snapshot), first_id, last_id)
    snapshot.commit(*queued_again(requeued_rows))
    return requeued_rows


def requeue_undelivered(publisher: Publisher, since: datetime) -> DataFrame:
    """Requeue and return the rows published from ``since`` onward whose changes are missing from the topics.

    ``since`` must be within the topics' retention period, or expired messages are treated as lost and resent.
    """
    snapshot = publisher.store.snapshot()
    specs = publisher.specs
    outbox = read_outbox(snapshot)
    events = decode_and_validate(
        ensure_parallelism(publisher.topics.read(), "msg_offset"), specs
    ).filter(is_valid())
    deliveries = count_publish_deliveries(
        outbox, events, specs, publisher.settings.contour, since
    )
    undelivered_ids = checkpoint(deliveries.filter("deliveries = 0").select("id"))
    requeued_rows = matching(outbox, undelivered_ids, OUTBOX.keys).withColumn(
        "published", lit(False)
    )
    snapshot.commit(*queued_again(requeued_rows))
    return requeued_rows


def rewind_offsets(
    store: Store, topics: Topics, group: str, since: datetime, now: datetime
) -> DataFrame:
    """Rewind a consumer group's offsets to the timestamp ``since`` and return the affected partitions.

    The next catch-up applies events that were skipped by mistake; the ledger deduplicates the rest.
    """
    snapshot = store.snapshot()
    rewound_offsets = checkpoint(
        rewound(topics.read(since=since), snapshot.read(OFFSETS), group, since)
    )
    snapshot.commit(merge(OFFSETS, with_commit_metadata(rewound_offsets, group, now)))
    return rewound_offsets


def back_up_outbox(outbox: DataFrame, path: str) -> None:
    """Write the pending outbox rows to a new CSV directory. Only these rows have no copy elsewhere."""
    write_csv(pending(outbox), OUTBOX, path)


def restore_outbox(store: Store, path: str) -> DataFrame:
    """Insert and return the rows of a CSV backup whose ids are missing from the outbox.

    Fails without inserting anything if any record is malformed or has a null id.
    """
    backup = read_csv(store.spark, OUTBOX, path)
    max_id, null_id_count = backup.agg(F.max("id"), count_if(isnull("id"))).first()
    if null_id_count:
        raise ValueError(f"{null_id_count} records in {path} have no id")
    snapshot = store.snapshot()
    missing_rows = backup.join(snapshot.read(OUTBOX).select("id"), "id", "left_anti")
    restored_rows = checkpoint(
        first_per_key(missing_rows, OUTBOX.keys, struct("published", "published_at"))
    )
    last_id = max(last_outbox_id(snapshot), max_id or 0)
    snapshot.commit(*queued_again(restored_rows), marks={LAST_OUTBOX_ID: last_id})
    return restored_rows
