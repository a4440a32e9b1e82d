"""Tests that approximate aggregations and forecasts stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, lit, timestamp_seconds

from rowferry.operators import capacity
from rowferry.plans import monitoring
from rowferry.plans.monitoring import FORECAST_DAY
from rowferry.plans.shop import ParquetExport
from rowferry.tables import MESSAGES
from tests.support.brute_force import group_by, truncate_to_hour, seconds
from tests.support.compare import assert_same_rows, records, to_tuples
from tests.support.model import first_deliveries, site_in


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    site = site_in(data_dir)
    latencies = defaultdict(list)
    for row in site.outbox:
        if row.published and row.created_at and row.published_at:
            latencies["publish", row.table_name].append(
                seconds(row.created_at, row.published_at)
            )
    for event in first_deliveries(site.foreign):
        if (
            event.time
            and event.id in site.ledger
            and site.ledger[event.id].processed_at
        ):
            latencies["apply", event.table].append(
                seconds(event.time, site.ledger[event.id].processed_at)
            )

    result = to_tuples(monitoring.latency_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(latencies)
    for stage, table, count, *percentiles, max_latency in result:
        values = sorted(latencies[stage, table])
        assert (count, max_latency) == (len(values), values[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            tolerance = 0.002 * count + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(values, value) + tolerance
            )


def test_changed_rows_estimate_is_within_five_percent(spark, data_dir):
    by_topic_day = group_by(
        site_in(data_dir).rows("topic_messages"), lambda m: (m.topic, m.msg_time.date())
    )
    result = to_tuples(monitoring.changed_rows_estimate(spark, data_dir))
    assert_same_rows(
        (row[:3] for row in result),
        ((*key, len(messages)) for key, messages in by_topic_day.items()),
    )
    for topic, date, _, *estimates in result:
        for window_days, estimate in zip((1, 7), estimates):
            keys = {
                m.msg_key
                for lag in range(window_days)
                for m in by_topic_day[topic, date - timedelta(days=lag)]
            } - {None}
            assert estimate == pytest.approx(len(keys), rel=0.05, abs=2)


def test_changed_rows_estimate_is_accurate_when_cardinality_far_exceeds_sketch_size(
    spark,
):
    messages_df = spark.range(2_000_000).select(
        lit("t").alias("topic"),
        (col("id") % 1_500_001).cast("string").alias("msg_key"),
        timestamp_seconds(col("id") % 2 * 86_400).alias("msg_time"),
    )
    last_day = (
        capacity.estimate_changed_rows(messages_df).orderBy(desc("msg_date")).first()
    )
    assert last_day.keys_day == pytest.approx(1_000_000, rel=0.05)
    assert last_day.keys_week == pytest.approx(1_500_001, rel=0.05)


def test_forecast_reports_actual_load_and_mean_baseline(spark, data_dir):
    messages = site_in(data_dir).rows("topic_messages")
    train_messages = [
        message for message in messages if message.msg_time < FORECAST_DAY
    ]
    num_days = len({message.msg_time.date() for message in train_messages})
    train_counts = Counter(
        (message.topic, message.msg_time.hour) for message in train_messages
    )
    actual_counts = Counter(
        (message.topic, truncate_to_hour(message.msg_time)) for message in messages
    )
    hours = [FORECAST_DAY + timedelta(hours=hour) for hour in range(24)]
    topics = {message.topic for message in train_messages}

    forecast_df = monitoring.topic_load_forecast(spark, data_dir)
    expected = (
        (
            topic,
            hour,
            actual_counts[topic, hour],
            train_counts[topic, hour.hour] / num_days,
        )
        for topic in topics
        for hour in hours
    )
    assert_same_rows(forecast_df.drop("predicted"), expected)
    assert all(0 <= row["predicted"] < float("inf") for row in records(forecast_df))


def test_forecast_beats_mean_baseline_on_holdout_day(spark, sample_dir):
    rows = records(monitoring.topic_load_forecast(spark, sample_dir))
    model_error, baseline_error = (
        sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("predicted", "baseline")
    )
    assert model_error < baseline_error


def test_forecast_has_no_data_leakage_from_holdout_day(spark, sample_dir):
    messages_df = ParquetExport(spark, sample_dir).read(MESSAGES)
    with_holdout, without_holdout = (
        sorted(
            to_tuples(
                capacity.forecast_load(df, FORECAST_DAY).select(
                    "topic", "hour_start", "predicted"
                )
            )
        )
        for df in (
            messages_df,
            messages_df.filter(col("msg_time") < FORECAST_DAY).repartition(5),
        )
    )
    assert with_holdout == without_holdout
