"""Tests for state retention and crash recovery in the streaming feeds and monitors."""

from __future__ import annotations

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rowferry.session import checkpoint, run_in_parallel, stage_as_parquet
from rowferry.settings import fixed_clock
from rowferry.sources.store import append
from rowferry.streaming import monitors
from rowferry.streaming.dedup import FIRST_DELIVERIES, SEEN_EVENT_IDS, start_dedup
from rowferry.streaming.monitors import (
    CONFLICT_ALERTS,
    HOURLY_HEALTH,
    LATE_UPDATES,
    UPDATE_OBSERVATIONS,
    start_conflict_watch,
    start_health_windows,
)
from rowferry.streaming.row_state import row_feed_table, start_row_feed
from rowferry.streaming.runner import start_service
from rowferry.tables import MESSAGES
from tests.support.builders import NOW, PEOPLE, event, messages, read_sorted
from tests.support.faults import stopping_at_commit
from tests.support.session import configured


@pytest.fixture
def arrive(spark, topics):
    """Return a function that appends messages to the topics, timestamped ``delay_seconds`` after ``NOW``."""
    offsets = iter(range(0, 10_000, 100))

    def send(*payloads, delay_seconds=0, topic="t"):
        batch_df = messages(
            spark,
            payloads,
            next(offsets),
            topic,
            at=NOW + timedelta(seconds=delay_seconds),
        )
        topics.store.commit(append(MESSAGES, batch_df))

    return send


def test_dedup_state_expires_event_ids_after_30_days(store, topics, arrive):
    for day, event_ids in ((0, "ab"), (30, "ac"), (32, "ac")):
        arrive(*(event("INSERT", 1, event_id=event_id) for event_id in event_ids))
        start_dedup(
            topics.stream, store, [PEOPLE], clock=fixed_clock(NOW + timedelta(days=day))
        ).awaitTermination()
    assert read_sorted(store, FIRST_DELIVERIES, "msg_offset", "event_id") == [
        (0, "a"),
        (1, "b"),
        (101, "c"),
        (200, "a"),
    ]
    assert read_sorted(store, SEEN_EVENT_IDS, "event_id") == ["a", "c"]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_row_feed_emits_each_change_exactly_once_across_restart(
    store, topics, arrive, moment
):
    def run():
        start_row_feed(
            topics.stream, store, PEOPLE, [PEOPLE], "here"
        ).awaitTermination()

    arrive(event("INSERT", 1, name="a"))
    with stopping_at_commit(store, moment):
        run()
    arrive(
        event("UPDATE", 1, 2), event("UPDATE", 1, 2, name="stale"), event("DELETE", 1)
    )
    run()
    feed = read_sorted(
        store, row_feed_table(PEOPLE), "msg_offset", "outcome", "row.name"
    )
    assert feed == [(0, "inserted", "a"), (100, "updated", "a"), (102, "deleted", None)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_late_message_updates_hourly_window_and_restart_does_not_double_count(
    store, topics, arrive, moment
):
    def run():
        start_health_windows(topics.stream, store, [PEOPLE], "here").awaitTermination()

    arrive(event("INSERT", 1))
    arrive(event("INSERT", 2), delay_seconds=40 * 86_400)
    with stopping_at_commit(store, moment):
        run()
    arrive("junk")
    run()
    hourly_metrics = read_sorted(
        store, HOURLY_HEALTH, "message_count", "failed_count", "severity"
    )
    assert hourly_metrics == [(1, 0, "critical"), (2, 1, "warning")]


def test_conflict_watch_alerts_once_across_restarts_and_evicts_old_observations(
    store, topics, arrive
):
    def make_update(site, key):
        return event("UPDATE", key, 2, site=site, event_id=f"{site}{key}")

    for delay_seconds, payloads in (
        (0, [make_update("a", 1), make_update("a", 2)]),
        (30, [make_update("b", 1)] * 50),
        (30.000001, [make_update("a", 1), make_update("b", 2)]),
        (3_600, [make_update("a", 3)]),
    ):
        arrive(*payloads, delay_seconds=delay_seconds)
        start_conflict_watch(
            topics.stream, store, [PEOPLE], ("a", "b")
        ).awaitTermination()
    assert read_sorted(store, CONFLICT_ALERTS, "event_id_a", "event_id_b") == [
        ("a1", "b1")
    ]
    assert read_sorted(store, UPDATE_OBSERVATIONS, "event_id") == ["a3"]


def test_conflict_watch_alerts_on_lagging_partition_and_records_late_updates(
    store, topics, arrive
):
    updates = (
        ("a", 1, 0, "slow"),
        ("a", 2, 700, "fast"),
        ("b", 1, 5, "slow"),
        ("b", 3, -999, "new"),
    )
    for site, key, delay_seconds, topic in updates:
        arrive(
            event("UPDATE", key, 2, site=site, event_id=f"{site}{key}"),
            delay_seconds=delay_seconds,
            topic=topic,
        )
        start_conflict_watch(
            topics.stream, store, [PEOPLE], ("a", "b")
        ).awaitTermination()
    assert read_sorted(store, CONFLICT_ALERTS, "event_id_a", "event_id_b") == [
        ("a1", "b1")
    ]
    assert read_sorted(store, LATE_UPDATES, "event_id") == ["b3"]


def test_conflict_join_distributes_hot_row_version_across_tasks(spark, as_if_large):
    updates_df = spark.range(60).selectExpr(
        *(
            "'people' table_name",
            "'1' row_key",
            "2L version",
            "if(id < 40, 'a', 'b') contour",
            "string(id) event_id",
        )
    )
    observations_df = checkpoint(
        monitors._aggregate_observations(
            updates_df.withColumn("msg_time", lit(NOW)), 30_000_000
        )
    )
    partition_id_patch = mock.patch.object(
        type(updates_df),
        "distinct",
        lambda df: df.withColumn("task", spark_partition_id()),
    )
    with partition_id_patch, configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs = monitors._find_conflict_pairs(
            observations_df, observations_df, ("a", "b"), 30_000_000
        ).collect()
    assert len({(pair.event_id_a, pair.event_id_b) for pair in pairs}) == 40 * 20
    assert len({pair.task for pair in pairs}) > 1


def test_batch_is_retried_after_concurrent_commit(store, topics, arrive):
    def increment_counter(_batch_df, _batch_id):
        snapshot = store.snapshot()
        if not snapshot.marks:
            snapshot.commit(marks={"count": 10})
        snapshot.commit(marks={"count": snapshot.marks.get("count", 0) + 1})

    arrive("anything")
    start_service(
        topics.stream, increment_counter, store, "counter", None
    ).awaitTermination()
    assert store.snapshot().marks == {"count": 11}


def test_service_cleans_up_only_files_staged_for_batch(spark, store, topics, arrive):
    unrelated_df = stage_as_parquet(spark.range(3))
    staged_files = []

    def stage_in_two_threads(batch_df, _batch_id):
        for staged_df in run_in_parallel(
            spark, [lambda: stage_as_parquet(batch_df)] * 2
        ):
            staged_files.extend(staged_df.inputFiles())

    arrive("anything")
    start_service(
        topics.stream, stage_in_two_threads, store, "stager", None
    ).awaitTermination()
    assert staged_files and not any(map(store.files.exists, staged_files))
    assert (unrelated_df.count(), topics.read().count()) == (3, 1)
