"""Tests for change capture and enrolment: metadata columns, row images, loop prevention, outbox ids and idempotency."""

from __future__ import annotations

import dataclasses
import json
from datetime import timedelta
from functools import partial

import pytest

from rowferry.jobs.capture import capture_snapshots, capture_writes
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.enrolment import enrol_tables
from rowferry.jobs.maintenance import purge_expired
from rowferry.jobs.publisher import Publisher
from rowferry.operators.enrolment import prepare_table
from rowferry.plans.shop import USERS, USERS_BACKUP, ParquetExport
from rowferry.settings import REPLICATION_WRITER, ConsumerSettings, PublisherSettings
from rowferry.sources.store import Store, append
from rowferry.streaming.services import start_capture
from rowferry.tables import CONSUMER_METRICS, MESSAGES, OUTBOX, REJECTED_WRITES, WRITES
from tests.support import model
from tests.support.builders import CLOCK, NOW, PEOPLE, PETS, read_sorted, make_writes
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at_commit


def outbox_payloads(store):
    return [
        json.loads(record_data)
        for _, record_data in read_sorted(store, OUTBOX, "id", "record_data")
    ]


def test_insert_update_delete_produce_pending_outbox_rows_with_full_images(
    spark, store
):
    statements = (
        ("INSERT", {"id": 1, "name": "a"}),
        ("UPDATE", {"id": 1, "name": "b", "version": 10}),
        ("DELETE", {"id": 1}),
    )
    assert capture_writes(store, make_writes(spark, *statements), [PEOPLE]) == 3
    base_image = dict.fromkeys(PEOPLE.columns) | {
        "id": 1,
        "updated_at": "2024-05-01T12:00:00.000000Z",
    }
    inserted = base_image | {"name": "a", "version": 1}
    updated = base_image | {"name": "b", "version": 2}
    assert outbox_payloads(store) == [
        inserted,
        {"before": inserted, "after": updated},
        updated,
    ]
    assert read_sorted(store, OUTBOX, "id", "published") == [
        (1, False),
        (2, False),
        (3, False),
    ]


def test_replication_writer_changes_are_applied_but_not_captured(spark, store):
    statements = (
        ("INSERT", {"id": 1, "version": 7}, REPLICATION_WRITER),
        ("UPDATE", {"id": 1}),
    )
    capture_writes(store, make_writes(spark, *statements), [PEOPLE])
    (update,) = outbox_payloads(store)
    assert (update["before"]["version"], update["after"]["version"]) == (7, 8)


def test_invalid_writes_are_rejected_and_non_replicated_tables_are_not_captured(
    spark, store
):
    insert = ("INSERT", {"id": 1})
    batch_df = make_writes(
        spark, ("INSERT", {"id": None}), ("INSERT", {"id": 1, "name": 5})
    )
    for seq, table in enumerate(("processed_events", "sessions", "pets"), start=3):
        batch_df = batch_df.union(
            make_writes(spark, insert, first_seq=seq, table=table)
        )
    assert (
        capture_writes(
            store, batch_df, [PEOPLE, dataclasses.replace(PETS, enabled=False)]
        )
        == 0
    )
    assert read_sorted(store, REJECTED_WRITES, "seq", "reject_reason") == [
        (1, "missing_key"),
        (2, "bad_value"),
    ]
    assert read_sorted(store, PETS, "id") == [1]


def test_out_of_order_write_is_rejected_and_rerun_is_idempotent(spark, store):
    first_df = make_writes(spark, ("INSERT", {"id": 1}), first_seq=10)
    late_df = make_writes(spark, ("INSERT", {"id": 2}), first_seq=5)
    other_table_df = make_writes(
        spark, ("INSERT", {"id": 3}), first_seq=6, table="pets"
    )
    all_df = first_df.union(late_df).union(other_table_df)
    assert [
        capture_writes(store, batch_df, [PEOPLE, PETS])
        for batch_df in (first_df, all_df, all_df)
    ] == [1, 1, 0]
    assert read_sorted(store, REJECTED_WRITES, "seq", "reject_reason", "row_data") == [
        (5, "out_of_order", '{"id": 2}')
    ]
    assert (
        read_sorted(store, PEOPLE, "id"),
        read_sorted(store, PETS, "id"),
        store.snapshot().number,
    ) == ([1], [3], 2)


def test_outbox_ids_are_not_reused_after_retention_purge(spark, store, topics):
    first_df = make_writes(spark, ("INSERT", {"id": 1}), ("INSERT", {"id": 2}))
    capture_writes(store, first_df, [PEOPLE])
    Publisher(
        store, topics, [PEOPLE], PublisherSettings("here", "db"), CLOCK
    ).publish_pending()
    purge_expired(store, NOW + timedelta(days=8))
    capture_writes(
        store,
        first_df.union(make_writes(spark, ("UPDATE", {"id": 1}), first_seq=3)),
        [PEOPLE],
    )
    assert read_sorted(store, OUTBOX, "id", "operation") == [(3, "UPDATE")]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_service_restart_captures_each_write_exactly_once(spark, store, moment):
    store.commit(
        append(WRITES, make_writes(spark, ("INSERT", {"id": 1}), ("UPDATE", {"id": 1})))
    )
    with stopping_at_commit(store, moment):
        start_capture(partial(store.stream, WRITES), store, [PEOPLE]).awaitTermination()
    store.commit(append(WRITES, make_writes(spark, ("UPDATE", {"id": 1}), first_seq=3)))
    start_capture(partial(store.stream, WRITES), store, [PEOPLE]).awaitTermination()
    assert (
        read_sorted(store, OUTBOX, "id"),
        read_sorted(store, PEOPLE, "version"),
    ) == ([1, 2, 3], [3])


def test_bidirectional_replication_converges_without_loops(spark, topics, tmp_path):
    sites = {name: Store(spark, str(tmp_path / name)) for name in ("east", "west")}

    def sync_sites():
        for name, site in sites.items():
            Publisher(
                site, topics, [PEOPLE], PublisherSettings(name, "db"), CLOCK
            ).publish_pending()
        for name, site in sites.items():
            Consumer(site, [PEOPLE], ConsumerSettings(name, name), CLOCK).catch_up(
                topics
            )

    capture_writes(
        sites["east"], make_writes(spark, ("INSERT", {"id": 1, "name": "a"})), [PEOPLE]
    )
    sync_sites()
    assert sites["west"].read(OUTBOX).isEmpty()
    capture_writes(
        sites["west"], make_writes(spark, ("UPDATE", {"id": 1, "name": "b"})), [PEOPLE]
    )
    sync_sites()
    sync_sites()
    assert topics.store.read(MESSAGES).count() == 2
    for site in sites.values():
        assert read_sorted(site, PEOPLE, "name", "version") == [("b", 2)]
        assert read_sorted(site, CONSUMER_METRICS, "processed", "skipped") == [
            (0, 1),
            (1, 0),
        ]


def test_applying_captured_diff_to_old_snapshot_yields_new_snapshot(
    spark, store, odd_dir
):
    export = ParquetExport(spark, odd_dir)
    site = model.site_in(odd_dir)
    capture_snapshots(store, export.read(USERS_BACKUP), export.read(USERS), USERS, NOW)
    rows = site.backup()["users"]
    for operation, record_data in read_sorted(
        store, OUTBOX, "operation", "record_data"
    ):
        payload = model.parse_object(record_data)
        old, new = (
            model.cast_image("users", payload.get(field, payload))
            for field in ("before", "after")
        )
        assert rows.pop(str(old["id"]), None) == (
            None if operation == "INSERT" else old
        )
        if operation != "DELETE":
            rows[str(new["id"])] = new
    assert rows == site.tables()["users"]


def test_enrolment_skips_missing_and_internal_tables_and_is_idempotent(
    spark, store, odd_dir
):
    keys = {
        "users": ["id"],
        "customer": ["c_custkey"],
        "processed_events": ["event_id"],
        "absent": ["id"],
    }
    enrolments = enrol_tables(
        store, keys, ParquetExport(spark, odd_dir).read_undeclared, NOW
    )
    added_columns = {
        enrolment.table.name: enrolment.added_columns for enrolment in enrolments
    }
    assert added_columns == {
        "users": [],
        "customer": ["version", "updated_at", "updated_by"],
    }
    for enrolment in enrolments:
        prepared_df = store.read(enrolment.table)
        assert_same_rows(prepared_df, prepare_table(enrolment.source, NOW))
        assert_same_rows(
            prepare_table(prepared_df, NOW + timedelta(days=1)), prepared_df
        )
