"""Tests for the consumer: loop prevention, ledger, offsets, dead letters and restarts."""

from __future__ import annotations

import dataclasses
import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from rowferry.jobs.consumer import Consumer
from rowferry.jobs.recovery import initial_sync
from rowferry.plans.shop import (
    CONSUMER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    ParquetExport,
)
from rowferry.settings import (
    ERROR,
    LAST_WRITE_WINS,
    LATEST,
    ConsumerSettings,
    fixed_clock,
)
from rowferry.sources.store import adopt, append
from rowferry.streaming.runner import split_into_ranges
from rowferry.streaming.services import start_consumer
from rowferry.tables import (
    CONSUMER_METRICS,
    DEAD_LETTERS,
    LEDGER,
    MESSAGES,
    OFFSETS,
    OUTBOX,
)
from tests.support.builders import (
    CLOCK,
    NOW,
    PEOPLE,
    PETS,
    event,
    messages,
    read_sorted,
)
from tests.support.compare import assert_same_rows, records
from tests.support.faults import stopping_at_commit
from tests.support.model import site_in


def make_consumer(store, specs=(PEOPLE,), later=0, announce_to=None, **settings):
    clock = fixed_clock(NOW + timedelta(seconds=later))
    return Consumer(
        store, specs, ConsumerSettings("here", "group", **settings), clock, announce_to
    )


def test_counts_all_messages_and_records_only_processed_events_in_ledger(spark, store):
    insert_event = event("INSERT", 1, 5, event_id="applied")
    payloads = [
        insert_event,
        insert_event,
        event("UPDATE", 1, 4, event_id="stale"),
        event("DELETE", 2, event_id="found nothing"),
        event("INSERT", 3, site="here"),
        event("MERGE", 4),
        "{cut off",
    ]
    make_consumer(store).consume(messages(spark, payloads))
    assert read_sorted(store, PEOPLE, "id", "version") == [(1, 5)]
    assert read_sorted(store, LEDGER, "event_id") == [
        "applied",
        "found nothing",
        "stale",
    ]
    assert read_sorted(store, DEAD_LETTERS, "reason", "msg_value") == [
        ("invalid", payloads[5]),
        ("malformed", payloads[6]),
    ]
    assert read_sorted(store, CONSUMER_METRICS, "processed", "skipped", "failed") == [
        (4, 1, 2)
    ]
    assert read_sorted(store, OFFSETS, "consumer_group", "next_offset") == [
        ("group", 7)
    ]
    assert read_sorted(store, OUTBOX, "id") == []


def test_reconsuming_a_batch_is_a_no_op(spark, store):
    batch_df = messages(spark, [event("INSERT", 1), "junk"])
    make_consumer(store).consume(batch_df)
    assert make_consumer(store).consume(batch_df).isEmpty()
    assert store.snapshot().number == 1


def test_only_subscribed_topics_are_read(spark, store):
    batch_df = messages(spark, [event("INSERT", 1)], topic="wanted").union(
        messages(spark, [event("INSERT", 2)])
    )
    make_consumer(store, topics=("wanted",)).consume(batch_df)
    assert (read_sorted(store, PEOPLE, "id"), read_sorted(store, OFFSETS, "topic")) == (
        [1],
        ["wanted"],
    )


@pytest.mark.parametrize("retained", [0, 1])
def test_starting_at_latest_offset_skips_only_preexisting_messages(
    spark, store, topics, retained
):
    consumer = make_consumer(store, start=LATEST)
    topics.store.commit(
        append(MESSAGES, messages(spark, [event("INSERT", 1)] * retained))
    )
    start_consumer(consumer, topics).awaitTermination()
    topics.store.commit(
        append(MESSAGES, messages(spark, [event("INSERT", 2)], first_offset=1))
    )
    start_consumer(consumer, topics).awaitTermination()
    assert read_sorted(store, PEOPLE, "id") == [2]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_service_processes_messages_exactly_once_across_restarts(
    spark, store, topics, moment
):
    consumer = make_consumer(store)
    topics.store.commit(
        append(
            MESSAGES, messages(spark, [event("INSERT", 1), event("DELETE", 2), "junk"])
        )
    )
    with stopping_at_commit(store, moment):
        start_consumer(consumer, topics).awaitTermination()
    topics.store.commit(
        append(MESSAGES, messages(spark, [event("INSERT", 2)], first_offset=3))
    )
    start_consumer(consumer, topics).awaitTermination()
    assert read_sorted(store, PEOPLE, "id") == [1, 2]
    assert (store.read(LEDGER).count(), store.read(DEAD_LETTERS).count()) == (3, 1)
    assert sum(read_sorted(store, CONSUMER_METRICS, "processed")) == 3


@pytest.mark.parametrize("policy", [LAST_WRITE_WINS, ERROR])
def test_batch_boundaries_do_not_change_the_result(spark, odd_dir, policy):
    specs = (
        dataclasses.replace(USERS, order_by=("version", "site")),
        dataclasses.replace(ORDERS, order_by=("version", "updated_at")),
        dataclasses.replace(ORDER_ITEMS, order_by=("updated_at",)),
        PRODUCTS,
    )
    export = ParquetExport(spark, odd_dir)
    settings = dataclasses.replace(CONSUMER, policy=policy)
    single_batch_store = export.new_store(*specs, LEDGER)
    multi_batch_store = export.new_store(*specs, LEDGER)
    Consumer(single_batch_store, specs, settings, CLOCK).consume(export.read(MESSAGES))
    for batch_df in split_into_ranges(export.read(MESSAGES), col("msg_offset"), 4):
        Consumer(multi_batch_store, specs, settings, CLOCK).consume(batch_df)
    for table in (*specs, LEDGER, DEAD_LETTERS, OFFSETS):
        assert_same_rows(multi_batch_store.read(table), single_batch_store.read(table))


def test_conflict_is_published_to_dlq_once_and_excluded_from_ledger(
    spark, store, topics
):
    consumer = make_consumer(store, announce_to=topics, policy=ERROR)
    conflict = event("INSERT", 1, 2, event_id="clash")
    consumer.consume(messages(spark, [event("INSERT", 1, event_id="fine"), conflict]))
    consumer.consume(messages(spark, [conflict], first_offset=2))
    assert read_sorted(store, LEDGER, "event_id") == ["fine"]
    (dlq_message,) = records(topics.read(["replication_dlq"]))
    assert json.loads(dlq_message["msg_value"]) == {
        **{
            "topic": "t",
            "partition_no": 0,
            "msg_offset": 1,
            "attempt": 1,
            "event_id": "clash",
        },
        **{
            "msg_value": conflict,
            "reason": "conflict",
            "failed_at": "2024-05-01T12:00:00.000000Z",
        },
    }


def test_redrive_respects_backoff_applies_valid_events_and_counts_failed_attempts(
    spark, store
):
    make_consumer(store).consume(
        messages(spark, [event("INSERT", 1, table="pets", event_id="pet"), "junk"])
    )
    assert make_consumer(store, (PEOPLE, PETS), later=0.5).redrive().isEmpty()

    make_consumer(store, (PEOPLE, PETS), later=1).redrive()
    assert (read_sorted(store, PETS, "id"), read_sorted(store, LEDGER, "event_id")) == (
        [1],
        ["pet"],
    )
    assert read_sorted(store, DEAD_LETTERS, "msg_value", "attempt") == [
        ("junk", 1),
        ("junk", 2),
    ]

    for elapsed_seconds in (3, 7, 15, 1_000):
        make_consumer(store, later=elapsed_seconds).redrive()
    assert read_sorted(store, DEAD_LETTERS, "attempt") == [1, 2, 3, 4, 5]


def test_initial_sync_creates_all_tables_and_service_resumes_from_it(
    spark, store, topics
):
    consumer = make_consumer(store, (PEOPLE, PETS))
    topics.store.commit(append(MESSAGES, messages(spark, [event("INSERT", 1), "junk"])))
    initial_sync(consumer, topics)
    assert store.snapshot().holds(PETS)
    topics.store.commit(
        append(MESSAGES, messages(spark, [event("INSERT", 2)], first_offset=2))
    )
    start_consumer(consumer, topics).awaitTermination()
    assert (
        read_sorted(store, PEOPLE, "id"),
        read_sorted(store, DEAD_LETTERS, "msg_offset"),
    ) == ([1, 2], [1])


def test_new_service_reads_preloaded_and_appended_messages(
    spark, store, topics, tmp_path
):
    messages(spark, [event("INSERT", 1)]).write.parquet(str(tmp_path / "dump"))
    topics.store.commit(adopt(MESSAGES, str(tmp_path / "dump")))
    topics.store.commit(
        append(MESSAGES, messages(spark, [event("INSERT", 2)], first_offset=1))
    )
    start_consumer(make_consumer(store), topics).awaitTermination()
    assert (
        read_sorted(store, PEOPLE, "id"),
        read_sorted(store, CONSUMER_METRICS, "processed"),
    ) == ([1, 2], [2])


@pytest.mark.parametrize("query", ["broker_topic_transport"])
def test_consumer_groups_use_independent_starting_offsets(result, data_dir):
    site = site_in(data_dir)
    message_counts = {"contour_b_earliest": 0, "contour_b_latest": 0}
    for row in records(result):
        message_counts[row["consumer_group"]] += (
            row["processed"] + row["skipped"] + row["failed"]
        )
    assert message_counts == {
        "contour_b_earliest": len(site.events) + len(site.pending),
        "contour_b_latest": len(site.pending),
    }
