"""Tests for backup, restore and retention. The corrupt files used here are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from rowferry.jobs.capture import last_outbox_id
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.maintenance import purge_expired, expire_messages
from rowferry.jobs.publisher import Publisher
from rowferry.jobs.recovery import (
    back_up_outbox,
    initial_sync,
    restore_outbox,
    rewind_offsets,
)
from rowferry.operators.checksums import compare_checksums, compute_range_checksums
from rowferry.plans.shop import PRODUCTS, PUBLISHER, SPECS, ParquetExport
from rowferry.session import new_scratch_path
from rowferry.settings import ConsumerSettings, PublisherSettings, fixed_clock
from rowferry.sources.csv_backup import read_csv
from rowferry.sources.store import append
from rowferry.tables import LEDGER, MESSAGES, OFFSETS, OUTBOX
from tests.support.builders import (
    NOW,
    PEOPLE,
    event,
    frame,
    messages,
    outbox,
    read_sorted,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.faults import stopping_at_commit

HEADER = ",".join(OUTBOX.columns)
EDGE_CASE_STRINGS = [None, "", '"', '""', ",", "\\", '\\"', "\n", "\r", "\r\n"]
EDGE_CASE_STRINGS += [" a ", "\t", "#", "\\N", "null", "\0", "\ufeff", "😀"]


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS[1:])).map("".join),
        min_size=40,
    )
)
@example([*EDGE_CASE_STRINGS, *map("".join, product(EDGE_CASE_STRINGS[1:], repeat=3))])
@example(["x" * 3_000_000 + '"\r\n'])
def test_csv_backup_round_trip_is_lossless(spark, texts):
    defaults = {"created_at": NOW.replace(microsecond=1), "published": False}
    outbox_df = frame(
        spark,
        OUTBOX,
        (
            {"id": key, "table_name": text, "record_data": text, **defaults}
            for key, text in enumerate(texts)
        ),
    )
    path = new_scratch_path(spark, "backup")
    back_up_outbox(outbox_df, path)
    assert_same_rows(read_csv(spark, OUTBOX, path), outbox_df)


def test_reads_postgresql_csv_backup(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(
        f'{HEADER}\n7,people,INSERT,"{{""id"": 7}}","",2024-01-02 03:04:05.6+03,f,\n'
    )
    created_at = datetime(2024, 1, 2, 0, 4, 5, 600_000, UTC)
    expected = (7, "people", "INSERT", '{"id": 7}', "", created_at, False, None)
    assert to_tuples(read_csv(spark, OUTBOX, str(tmp_path))) == [expected]


def test_restore_inserts_only_missing_rows_and_is_idempotent(spark, store, tmp_path):
    backup_path = str(tmp_path / "backup")
    back_up_outbox(outbox(spark, [1, 2, 9, 9]), backup_path)
    store.commit(append(OUTBOX, outbox(spark, [1], published=True)))
    assert [restore_outbox(store, backup_path).count() for _ in range(2)] == [2, 0]
    assert read_sorted(store, OUTBOX, "id", "published") == [
        (1, True),
        (2, False),
        (9, False),
    ]
    assert last_outbox_id(store.snapshot()) == 9


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n2,people,INSERT,{{}},,yesterday,false,\n",
        f"{HEADER}\n2,people,INSERT,{{}},,,perhaps,\n",
        f"{HEADER}\n2,people,INSERT\n",
        f'{HEADER}\n2,people,INSERT,"cut off',
        f"{HEADER}\n,people,INSERT,{{}},,,false,\n",
        "id,operation,table_name,a,b,c,d,e\n2,INSERT,people,{},,,false,\n",
    ],
    ids=["bad time", "bad flag", "too few fields", "cut off", "no id", "other header"],
)
def test_restore_from_corrupt_backup_fails_without_committing(
    spark, store, tmp_path, text
):
    back_up_outbox(outbox(spark, [1]), str(tmp_path / "backup"))
    (tmp_path / "backup" / "damaged.csv").write_text(text)
    with pytest.raises(Exception, match="damaged.csv|no id|no boolean"):
        restore_outbox(store, str(tmp_path / "backup"))
    assert store.snapshot().number == 0


def test_purge_deletes_only_expired_rows_and_nothing_on_dry_run_or_crash(spark, store):
    week = timedelta(days=7)
    month = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    cases = [(week + microsecond, True), (week, True), (month, False), (month, None)]
    rows = (
        {"id": key, "created_at": NOW - age, "published": published}
        for key, (age, published) in enumerate(cases)
    )
    ledger_entries = [
        {"event_id": "old", "processed_at": NOW - month - microsecond},
        {"event_id": "undated"},
    ]
    store.commit(
        append(OUTBOX, frame(spark, OUTBOX, rows)),
        append(LEDGER, frame(spark, LEDGER, ledger_entries)),
    )
    expected_counts = [("replication_queue", 1, 3), ("processed_events", 1, 1)]

    assert_same_rows(
        purge_expired(store, NOW, dry_run=True).drop("oldest_kept"), expected_counts
    )
    with stopping_at_commit(store):
        purge_expired(store, NOW)
    assert_same_rows(purge_expired(store, NOW).drop("oldest_kept"), expected_counts)
    assert (
        read_sorted(store, OUTBOX, "id"),
        read_sorted(store, LEDGER, "event_id"),
    ) == ([1, 2, 3], ["undated"])
    assert_same_rows(purge_expired(store, NOW).select("deleted_count"), [(0,), (0,)])


def test_message_expiry_does_not_renumber_or_reuse_offsets(spark, store, topics):
    def publish(key, day):
        store.commit(append(OUTBOX, outbox(spark, [key])))
        clock = fixed_clock(NOW + timedelta(days=day))
        Publisher(
            store, topics, [PEOPLE], PublisherSettings("here", "db"), clock
        ).publish_pending()

    publish(1, day=0)
    publish(2, day=5)
    expire_messages(topics, NOW + timedelta(days=8))
    assert read_sorted(topics.store, MESSAGES, "msg_offset") == [1]
    expire_messages(topics, NOW + timedelta(days=20))
    publish(3, day=20)
    assert read_sorted(topics.store, MESSAGES, "msg_offset") == [2]


def test_offset_rewind_applies_skipped_event_and_deduplicates_the_rest(
    spark, store, topics
):
    messages_df = messages(
        spark, [event("DELETE", 1), event("INSERT", 2), event("INSERT", 1)]
    )
    consumer = Consumer(store, [PEOPLE], ConsumerSettings("here", "here"))
    topics.store.commit(append(MESSAGES, messages_df))
    consumer.consume(messages_df.filter("msg_offset <> 1"))
    rewind_offsets(store, topics, "here", NOW, NOW)
    outcomes_df = consumer.catch_up(topics).select("msg_offset", "outcome")
    assert_same_rows(outcomes_df, enumerate(("duplicate", "inserted", "duplicate")))
    assert (
        read_sorted(store, PEOPLE, "id"),
        read_sorted(store, OFFSETS, "next_offset"),
    ) == ([1, 2], [3])


def test_initial_sync_replicates_full_tables_to_new_site(spark, store, topics, odd_dir):
    tables = {spec: ParquetExport(spark, odd_dir).read(spec) for spec in SPECS}
    Publisher(store, topics, SPECS, PUBLISHER).publish_whole(tables)
    initial_sync(Consumer(store, SPECS, ConsumerSettings("new", "new")), topics)
    for spec, source_df in (
        tables | {PRODUCTS: tables[PRODUCTS].filter("deleted_at is null")}
    ).items():
        assert_same_rows(store.read(spec), source_df.fillna({"version": 1}))


def test_checksums_detect_value_moved_between_columns(spark):
    replicas = (
        [{"id": -1, "name": "same"}, {"id": 1, column: "moved"}]
        for column in ("name", "email")
    )
    local_df, remote_df = (
        compute_range_checksums(frame(spark, PEOPLE, rows), PEOPLE, 10)
        for rows in replicas
    )
    assert_same_rows(
        compare_checksums(local_df, remote_df), [(-1, 1, 1, True), (0, 1, 1, False)]
    )
