"""Boundary tests for reports, using hand-calculated expected values."""

from __future__ import annotations

from datetime import timedelta

from rowferry.operators.capacity import publisher_sizing
from rowferry.operators.enrolment import check_readiness
from rowferry.operators.offsets import consumer_lag
from rowferry.operators.outbox_reports import (
    backlog_timeline,
    change_rate,
    publisher_metrics,
)
from rowferry.tables import MESSAGES, OFFSETS, OUTBOX
from tests.support.builders import NOW, frame
from tests.support.compare import assert_same_rows, to_tuples

ONE_MICROSECOND = 1e-6


def timestamp_at(seconds):
    return None if seconds is None else NOW + timedelta(seconds=seconds)


def make_outbox(spark, *rows):
    """Build a single-table outbox from (created_at, published, published_at) tuples, with times in seconds from NOW."""
    columns = ("id", "table_name", "created_at", "published", "published_at")
    values = (
        (key, "t", timestamp_at(created_at), published, timestamp_at(published_at))
        for key, (created_at, published, published_at) in enumerate(rows, 1)
    )
    return frame(spark, OUTBOX, (dict(zip(columns, row)) for row in values))


def test_backlog_interval_includes_creation_time_and_excludes_publish_time(spark):
    never_pending = (None, False, None), (0, None, None)
    outbox_df = make_outbox(
        spark,
        (0, True, 10),
        (ONE_MICROSECOND, True, 20 + ONE_MICROSECOND),
        (25, False, 26),
        *never_pending,
    )
    timeline_df = backlog_timeline(
        outbox_df, timestamp_at(-10), timestamp_at(30), timedelta(seconds=10)
    ).drop("table_name")
    expected = {
        -10: (0, None),
        0: (1, 0.0),
        10: (1, 10 - ONE_MICROSECOND),
        20: (1, 20 - ONE_MICROSECOND),
        30: (1, 5.0),
    }
    assert_same_rows(
        timeline_df,
        ((timestamp_at(second), *metrics) for second, metrics in expected.items()),
    )


def test_load_class_changes_at_100_and_above_500_events_per_second(spark):
    bursts = {
        1 - ONE_MICROSECOND: 99,
        1: 99,
        3_600: 100,
        7_200: 500,
        14_400 - ONE_MICROSECOND: 501,
    }
    outbox_df = make_outbox(
        spark,
        *(
            (second, True, None)
            for second, event_count in bursts.items()
            for _ in range(event_count)
        ),
    )
    expected = [
        (timestamp_at(0), 198, 99, timestamp_at(0), "low", 1),
        (timestamp_at(3_600), 100, 100, timestamp_at(3_600), "medium", 2),
        (timestamp_at(7_200), 500, 500, timestamp_at(7_200), "medium", 2),
        (timestamp_at(10_800), 501, 501, timestamp_at(14_399), "high", 5),
    ]
    assert_same_rows(publisher_sizing(outbox_df), expected)


def test_publisher_metrics_separate_batches_by_microsecond_and_include_requeued_rows(
    spark,
):
    outbox_df = make_outbox(
        spark,
        (2, True, 5 + ONE_MICROSECOND),
        (1, True, 5),
        (0, False, 5),
        (None, True, 9),
        (0, True, None),
    )
    expected = [
        (timestamp_at(5), 1, 2, 2, 3, 5.0, 2),
        (timestamp_at(5 + ONE_MICROSECOND), 2, 1, 1, 1, 3 + ONE_MICROSECOND, 3),
        (timestamp_at(9), 3, 1, 4, 4, None, 4),
    ]
    assert_same_rows(publisher_metrics(outbox_df), expected)


def test_change_rate_excludes_row_exactly_one_day_old_and_divides_by_row_count(spark):
    outbox_df = make_outbox(
        spark,
        *(
            (second, True, None)
            for second in (
                -86_400,
                -86_400 + ONE_MICROSECOND,
                -3,
                ONE_MICROSECOND,
                None,
            )
        ),
    )
    assert_same_rows(
        change_rate(outbox_df, NOW),
        [
            (
                "t",
                3,
                timestamp_at(-86_400 + ONE_MICROSECOND),
                timestamp_at(ONE_MICROSECOND),
                28_800.0,
            )
        ],
    )


def test_consumer_lag_counts_messages_from_committed_offset_ignoring_gaps(spark):
    message_rows = [
        ("t", 0, 3, timestamp_at(1)),
        ("t", 0, 10, timestamp_at(9)),
        ("t", 0, 50, timestamp_at(7)),
        ("t", 1, 0, timestamp_at(2)),
    ]
    commits = [
        ("exact", "t", 0, 10),
        ("ahead", "t", 0, 99),
        ("ahead", "t", 1, 1),
        ("ahead", "gone", 0, 5),
    ]
    messages_df = frame(
        spark,
        MESSAGES,
        (dict(zip((*MESSAGES.keys, "msg_time"), row)) for row in message_rows),
    )
    offsets_df = frame(
        spark, OFFSETS, (dict(zip(OFFSETS.columns, commit)) for commit in commits)
    )
    expected = [
        ("exact", "t", 0, 10, 51, 2, timestamp_at(7)),
        ("exact", "t", 1, None, 1, 1, timestamp_at(2)),
    ]
    expected += [("ahead", "t", 0, 99, 51, 0, None), ("ahead", "t", 1, 1, 1, 0, None)]
    assert_same_rows(consumer_lag(messages_df, offsets_df), expected)


def test_readiness_counts_each_duplicate_key_once_and_null_keys_separately(spark):
    def get_readiness_metrics(values, columns="a, b, version, updated_at, updated_by"):
        df = spark.sql(
            f"SELECT *, now() updated_at, '' updated_by FROM VALUES {values} AS t (a, b, version)"
        )
        return to_tuples(
            check_readiness(df.select(columns.split(", ")), "t", ["a", "b"], True)
        )[0][2:]

    invalid_values = (
        "(1, 1, 1), (1, 1, 2), (1, 1, null), (1, null, 1), (1, null, 1), (1, 2, 1)"
    )
    assert get_readiness_metrics(invalid_values) == (
        True,
        True,
        True,
        6,
        2,
        1,
        1,
        False,
    )
    assert get_readiness_metrics("(1, 1, 1), (1, 2, 1)") == (
        True,
        True,
        True,
        2,
        0,
        0,
        0,
        True,
    )
    assert get_readiness_metrics("(1, 1, 1)", "a, b, updated_at") == (
        False,
        True,
        False,
        1,
        0,
        0,
        None,
        False,
    )
