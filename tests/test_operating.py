"""Tests for crash recovery during bounded backlog processing, schema evolution and failover."""

from __future__ import annotations

import pytest

from rowferry.jobs.consumer import Consumer
from rowferry.jobs.failover import fail_over
from rowferry.jobs.migration import add_columns, get_current_specs
from rowferry.settings import ConsumerSettings
from rowferry.sources.store import append
from rowferry.streaming.services import start_consumer
from rowferry.tables import BATCH_LOG, DEAD_LETTERS, MESSAGES, OUTBOX, TAKEOVER_CHANGES
from tests.support.builders import (
    CLOCK,
    NOW,
    PEOPLE,
    event,
    messages,
    read_sorted,
    make_writes,
)
from tests.support.faults import stopping_at_commit


def make_consumer(store, **settings):
    return Consumer(
        store, [PEOPLE], ConsumerSettings("here", "here", **settings), CLOCK
    )


def test_backlog_drains_in_bounded_batches_and_restart_replays_only_failed_batch(
    spark, store, topics
):
    topics.store.commit(
        append(MESSAGES, messages(spark, [event("INSERT", key) for key in range(5)]))
    )
    consumer = make_consumer(store, max_batch_messages=2)
    with stopping_at_commit(store, spared=1):
        start_consumer(consumer, topics).awaitTermination()
    assert read_sorted(store, PEOPLE, "id") == [0, 1]
    start_consumer(consumer, topics).awaitTermination()
    assert read_sorted(store, PEOPLE, "id") == [0, 1, 2, 3, 4]
    expected_batches = [
        (1, 2, 0, 1, 3, NOW),
        (2, 2, 2, 3, 1, NOW),
        (3, 1, 4, 4, 0, None),
    ]
    assert read_sorted(store, BATCH_LOG, *BATCH_LOG.columns) == [
        ("consumer", *batch) for batch in expected_batches
    ]


def test_add_columns_persists_schema_and_recovers_only_newly_valid_events(
    spark, store, topics
):
    rejected = [
        event("UPDATE", 1, 2, tier="gold"),
        event("UPDATE", 2, 2, tier="gold", other=1),
    ]
    topics.store.commit(
        append(
            MESSAGES,
            messages(spark, [event("INSERT", 1), event("INSERT", 2), *rejected]),
        )
    )
    make_consumer(store).catch_up(topics)
    topics.store.commit(
        append(
            MESSAGES, messages(spark, [event("INSERT", 3, tier="tin")], first_offset=4)
        )
    )

    columns = {"people": {"tier": "string"}}
    with stopping_at_commit(store, "after"):
        add_columns(make_consumer(store), topics, columns)
    add_columns(make_consumer(store), topics, columns)
    commit_number, (people_spec,) = store.snapshot().number, get_current_specs(
        store.snapshot(), [PEOPLE]
    )
    assert read_sorted(store, people_spec, "id", "version", "tier") == [
        (1, 2, "gold"),
        (2, 1, None),
        (3, 1, "tin"),
    ]
    assert read_sorted(store, DEAD_LETTERS, "msg_offset", "attempt") == [(3, 1)]
    assert (
        add_columns(make_consumer(store), topics, columns).store.snapshot().number
        == commit_number
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"strangers": {"tier": "string"}},
        {"people": {"name": "bigint"}},
        {"people": {"Name": "string"}},
        {"people": {"tier": "no such type"}},
        {"people": {"tier": "binary"}},
        {"people": {"two words": "string"}},
    ],
)
def test_invalid_column_is_rejected_before_any_commit(store, topics, columns):
    with pytest.raises(ValueError):
        add_columns(make_consumer(store), topics, columns)
    assert store.snapshot().number == 0


def test_failover_catches_up_before_capturing_writes_exactly_once(spark, store, topics):
    topics.store.commit(
        append(
            MESSAGES, messages(spark, [event("INSERT", 1, 7), event("UPDATE", 1, 3)])
        )
    )
    local_writes_df = make_writes(spark, ("UPDATE", {"id": 1}))
    for crash_point in ("before", "after"):
        with stopping_at_commit(store, crash_point):
            fail_over(make_consumer(store), topics, local_writes_df)
        assert read_sorted(store, OUTBOX, "id") == []
    assert [
        fail_over(make_consumer(store), topics, local_writes_df) for _ in range(2)
    ] == [1, 0]
    assert (
        read_sorted(store, PEOPLE, "version"),
        read_sorted(store, OUTBOX, "operation"),
    ) == ([8], ["UPDATE"])
    assert read_sorted(store, TAKEOVER_CHANGES, "outcome") == ["inserted"]
