"""Tests for storage growth: commits write incrementally, and expiry touches only the affected date partitions."""

from __future__ import annotations

import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name

from rowferry.jobs.maintenance import compact, expire_messages, reclaim_storage
from rowferry.jobs.recovery import requeue_range
from rowferry.sources.outbox import mark_published, read_outbox
from rowferry.sources.store import append
from rowferry.streaming.runner import start_service
from rowferry.tables import MESSAGES, OUTBOX, PUBLISH_MARKS
from tests.support.builders import NOW, messages, outbox, read_sorted
from tests.support.compare import assert_same_rows

DAY, HOUR = timedelta(days=1), timedelta(hours=1)


def send(spark, topics, offset, at=NOW):
    topics.store.commit(append(MESSAGES, messages(spark, ["text"], offset, at=at)))


def drain_stream(topics, store, reader_name=None):
    """Read all available messages and return their sorted offsets and source files. Uses a new reader by default."""
    rows = []

    def read_stream(progress):
        return topics.stream(progress).select(
            "msg_offset", input_file_name().alias("file")
        )

    service_name = reader_name or uuid.uuid4().hex
    start_service(
        read_stream,
        lambda batch_df, _: rows.extend(batch_df.collect()),
        store,
        service_name,
        None,
    ).awaitTermination()
    return sorted(row.msg_offset for row in rows), {row.file for row in rows}


def is_obsolete(file, store):
    return any(f"{folder}/" in str(file) for folder in store.obsolete_folders())


def test_new_stream_matches_batch_read_after_appends_expiry_and_compaction(
    spark, store, topics
):
    for offset in range(40):
        send(spark, topics, offset, at=NOW + offset * HOUR)
        if offset + 1 in (1, 17, 40):
            assert (
                drain_stream(topics, store)[0]
                == read_sorted(topics.store, MESSAGES, "msg_offset")
                == [*range(offset + 1)]
            )
    week_later = NOW + 7 * DAY + 20 * HOUR
    for run_maintenance in (
        lambda: expire_messages(topics, week_later),
        lambda: compact(topics.store, [MESSAGES]),
    ):
        run_maintenance()
        offsets, files = drain_stream(topics, store)
        assert (
            offsets
            == read_sorted(topics.store, MESSAGES, "msg_offset")
            == [*range(20, 40)]
        )
        assert topics.store.obsolete_folders() and not any(
            is_obsolete(file, topics.store) for file in files
        )


def test_restarted_stream_reads_each_message_once_across_compaction(
    spark, store, topics
):
    send(spark, topics, 0)
    assert drain_stream(topics, store, "reader")[0] == [0]
    send(spark, topics, 1)
    compact(topics.store, [MESSAGES])
    send(spark, topics, 2)
    assert drain_stream(topics, store, "reader")[0] == [1, 2]


def test_mark_published_omits_payload_and_keeps_commit_size_stable(spark, store):
    store.commit(append(OUTBOX, outbox(spark, range(40))))
    for key in range(39):
        store.commit(mark_published(outbox(spark, [key]), NOW))
    (first_mark_file,), (last_mark_file,) = (
        Path(store.root).glob(f"commits/{number:010}/**/*.parquet")
        for number in (2, 40)
    )
    assert "record_data" not in pq.read_schema(last_mark_file).names
    assert last_mark_file.stat().st_size < 1.1 * first_mark_file.stat().st_size

    expected = [(key, key < 39, NOW if key < 39 else None) for key in range(40)]
    assert read_sorted(store, OUTBOX, "id", "published", "published_at") == expected
    compact(store, [OUTBOX, PUBLISH_MARKS])
    assert (
        read_sorted(store, OUTBOX, "id", "published", "published_at") == expected
        and store.read(PUBLISH_MARKS).isEmpty()
    )


def test_reclaim_storage_preserves_unaffected_partitions_and_lists_obsolete_files(
    spark, store, topics
):
    ages = {1: 9 * DAY, 2: 8 * DAY, 3: 7 * DAY + HOUR, 4: 7 * DAY, 5: DAY}
    outbox_df = outbox(spark, [6], created_at=None)
    for key, age in ages.items():
        outbox_df = outbox_df.union(
            outbox(spark, [key], created_at=NOW - age, record_data="é")
        )
    store.commit(append(OUTBOX, outbox_df), mark_published(outbox_df, NOW))
    requeue_range(store, 2, 2)
    files_before = set(read_outbox(store.snapshot()).inputFiles())

    expected = [("2024-04-22", 1, 0, 2, "dropped"), ("2024-04-24", 1, 1, 2, "trimmed")]
    expected += [
        (day, 0, 1, 0, "untouched") for day in ("2024-04-23", "2024-04-30", "undated")
    ]
    assert_same_rows(reclaim_storage(store, topics, NOW).drop("store_name"), expected)
    assert read_sorted(store, OUTBOX, "id", "published") == [
        (2, False),
        (4, True),
        (5, True),
        (6, True),
    ]

    files_after = set(read_outbox(store.snapshot()).inputFiles())
    assert {Path(file).parent.name for file in files_before ^ files_after} == {
        "utc_day=2024-04-22",
        "utc_day=2024-04-24",
    }
    active_files = {Path(file.removeprefix("file://")) for file in files_after}
    assert all(
        is_obsolete(file, store) != (file in active_files)
        for file in Path(store.root).glob("commits/**/*.parquet")
    )

    commit_number = store.snapshot().number
    assert reclaim_storage(store, topics, NOW).filter("action <> 'untouched'").isEmpty()
    assert store.snapshot().number == commit_number
