"""Tests for publisher batching, publish status, polling cursors, redelivery and restarts."""

from __future__ import annotations

import dataclasses
import json
from datetime import timedelta

import pytest

from rowferry.jobs.consumer import Consumer
from rowferry.jobs.publisher import Publisher, PublisherCounts
from rowferry.jobs.recovery import requeue_range
from rowferry.session import run_in_parallel
from rowferry.settings import ConsumerSettings, PublisherSettings
from rowferry.sources.store import Store, append, replace
from rowferry.streaming.services import start_publisher
from rowferry.tables import (
    MESSAGES,
    METADATA_COLUMNS,
    OUTBOX,
    PERIODIC,
    SYNC_STATE,
    TableSpec,
)
from tests.support.builders import CLOCK, NOW, PEOPLE, PETS, frame, outbox, read_sorted
from tests.support.faults import stopping_at_commit

GOODS = TableSpec(
    "goods",
    {"id": "bigint", "deleted_at": "timestamp", **METADATA_COLUMNS},
    mode=PERIODIC,
    soft_delete_column="deleted_at",
)


def make_publisher(store, topics, specs=(PEOPLE, GOODS), **settings):
    return Publisher(
        store, topics, specs, PublisherSettings("here", "db", **settings), CLOCK
    )


def sent_events(topics):
    return [
        json.loads(payload)
        for _, payload in read_sorted(topics.store, MESSAGES, "msg_offset", "msg_value")
    ]


def sent_keys(topics):
    return [event["primary_key"]["id"] for event in sent_events(topics)]


def pending_ids(store):
    return [
        outbox_id
        for outbox_id, published in read_sorted(store, OUTBOX, "id", "published")
        if published is False
    ]


def make_goods(spark, *minutes_ago):
    timestamps = (NOW - timedelta(minutes=age) for age in minutes_ago)
    rows = (
        {"id": key, "version": 2, "updated_at": timestamp}
        for key, timestamp in enumerate(timestamps)
    )
    return frame(spark, GOODS, rows)


def test_publishes_each_row_once_in_batches_ordered_by_id(spark, store, topics):
    store.commit(append(OUTBOX, outbox(spark, range(3_000, 0, -3)).repartition(4)))
    publisher = make_publisher(store, topics)
    for _ in range(2):
        publisher.publish_pending()
    assert sent_keys(topics) == list(range(3, 3_001, 3))
    assert publisher.counts == PublisherCounts(rows_sent=1_000, batches_sent=10)
    assert set(read_sorted(store, OUTBOX, "published", "published_at")) == {(True, NOW)}


def test_failed_batch_and_subsequent_batches_stay_pending(spark, store, topics):
    store.commit(append(OUTBOX, outbox(spark, range(1, 6))))
    publisher = make_publisher(store, topics, batch_size=2, batches_per_commit=1)
    with stopping_at_commit(topics.store, spared=1):
        publisher.publish_pending()
    assert (sent_keys(topics), pending_ids(store)) == ([1, 2], [3, 4, 5])
    publisher.publish_pending()
    assert (sent_keys(topics), pending_ids(store)) == ([1, 2, 3, 4, 5], [])
    assert publisher.counts == PublisherCounts(
        rows_sent=5, batches_sent=3, batches_failed=1
    )


@pytest.mark.parametrize(
    ("moment", "keys"), [("before", [1, 2, 1, 2]), ("after", [1, 2])]
)
def test_service_resends_unmarked_batch_with_same_event_ids(
    spark, store, topics, moment, keys
):
    store.commit(append(OUTBOX, outbox(spark, [1, 2])))
    with stopping_at_commit(store, moment):
        start_publisher(make_publisher(store, topics)).awaitTermination()
    start_publisher(make_publisher(store, topics)).awaitTermination()
    assert (sent_keys(topics), pending_ids(store)) == (keys, [])
    assert len({event["event_id"] for event in sent_events(topics)}) == 2


def test_follow_mode_publishes_backlog_then_new_rows(spark, store, topics):
    store.commit(replace(OUTBOX, outbox(spark, [1])))
    service = start_publisher(
        make_publisher(store, topics, poll_interval_seconds=0.2), follow=True
    )
    try:
        store.commit(append(OUTBOX, outbox(spark, [2])))
        service.processAllAvailable()
    finally:
        service.stop()
    assert sent_keys(topics) == [1, 2]


def test_requeued_rows_are_republished_with_original_event_ids(spark, store, topics):
    store.commit(append(OUTBOX, outbox(spark, [1, 2, 3])))
    make_publisher(store, topics).publish_pending()
    assert (requeue_range(store, 2, 9).count(), requeue_range(store, 2, 9).count()) == (
        2,
        0,
    )
    make_publisher(store, topics).publish_pending()
    assert sent_events(topics)[3:] == sent_events(topics)[1:3]


def test_row_images_preserve_numeric_precision(spark, store, topics):
    image = '{"id": 1, "pi": 3.14159265358979323846264338327950288419716939937510, "big": 1e400, "none": null}'
    store.commit(
        append(
            OUTBOX,
            outbox(spark, [1], operation="UPDATE", record_data=f'{{"after": {image}}}'),
        )
    )
    make_publisher(store, topics).publish_pending()
    assert image in read_sorted(topics.store, MESSAGES, "msg_value")[0]


@pytest.mark.parametrize("page_size", [None, 2])
def test_polling_sends_timestamp_ties_once_and_advances_only_polled_table_cursor(
    spark, store, topics, page_size
):
    cursors = [
        {"table_name": name, "last_sync_timestamp": NOW - timedelta(minutes=9)}
        for name in ("goods", "other")
    ]
    store.commit(replace(SYNC_STATE, frame(spark, SYNC_STATE, cursors)))
    for _ in range(2):
        make_publisher(store, topics).poll(
            {GOODS: make_goods(spark, 9, 5, 5, 5, 3, 1)}, page_size
        )
    assert sorted(sent_keys(topics)) == [1, 2, 3, 4, 5]
    assert read_sorted(store, SYNC_STATE, "last_sync_timestamp") == [
        NOW - timedelta(minutes=9),
        NOW - timedelta(minutes=1),
    ]


def test_cursor_advances_only_after_events_are_committed(spark, store, topics):
    publisher = make_publisher(store, topics)
    tables = {GOODS: make_goods(spark, 1)}
    for failing_store in (topics.store, store):
        with stopping_at_commit(failing_store):
            publisher.poll(tables)
        assert store.read(SYNC_STATE).isEmpty()
    publisher.poll(tables)
    first, second = sent_events(topics)
    assert first == second


def test_both_modes_replicate_and_disabled_or_unknown_tables_stay_pending(
    spark, store, topics, tmp_path
):
    specs = (
        dataclasses.replace(PEOPLE, topic="folk"),
        dataclasses.replace(PETS, enabled=False),
        GOODS,
    )
    outbox_df = (
        outbox(spark, [1])
        .union(outbox(spark, [2], table_name="pets"))
        .union(outbox(spark, [3], table_name="x"))
    )
    soft_deleted_df = frame(
        spark, GOODS, [{"id": 1, "updated_at": NOW, "deleted_at": NOW}]
    )
    store.commit(
        append(OUTBOX, outbox_df),
        replace(GOODS, make_goods(spark, 1).union(soft_deleted_df)),
    )
    make_publisher(store, topics, specs).publish_by_mode()
    assert read_sorted(topics.store, MESSAGES, "topic") == [
        "folk",
        "goods_changes_periodic",
        "goods_changes_periodic",
    ]
    assert pending_ids(store) == [2, 3]

    peer = Store(spark, str(tmp_path / "peer"))
    peer.commit(replace(GOODS, frame(spark, GOODS, [{"id": 1}])))
    Consumer(peer, specs, ConsumerSettings("there", "there"), CLOCK).catch_up(topics)
    assert (read_sorted(peer, PEOPLE, "id"), read_sorted(peer, GOODS, "id")) == (
        [1],
        [0],
    )


def test_concurrent_publishers_get_unique_offsets(spark, topics, tmp_path):
    sites = [Store(spark, str(tmp_path / name)) for name in ("east", "west", "north")]
    for site in sites:
        site.commit(append(OUTBOX, outbox(spark, [1, 2])))
    run_in_parallel(
        spark, [make_publisher(site, topics).publish_pending for site in sites]
    )
    assert read_sorted(topics.store, MESSAGES, "msg_offset", "msg_key") == list(
        enumerate("121212")
    )


def test_service_resends_requeued_rows_without_new_input(spark, store, topics):
    store.commit(append(OUTBOX, outbox(spark, [1, 2, 3])))
    start_publisher(make_publisher(store, topics)).awaitTermination()
    requeue_range(store, 2, 2)
    start_publisher(make_publisher(store, topics)).awaitTermination()
    assert sent_keys(topics) == [1, 2, 3, 2]
