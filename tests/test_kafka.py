"""Tests for Kafka connector options and record schemas. No broker is used."""

from __future__ import annotations

import json
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from rowferry.sources.kafka import KafkaTopics, from_records, to_records
from rowferry.tables import MESSAGES
from tests.support.brute_force import group_by
from tests.support.builders import NOW


def test_producer_requires_all_acks_and_forwards_custom_options(spark):
    options = KafkaTopics(
        spark, ["a:1", "b:2"], {"kafka.compression.type": "zstd"}
    ).producer_options()
    assert (options["kafka.bootstrap.servers"], options["kafka.acks"]) == (
        "a:1,b:2",
        "all",
    )
    assert options["kafka.compression.type"] == "zstd"
    with pytest.raises(ValueError):
        KafkaTopics(spark, [])


def test_default_subscription_includes_change_topics_and_excludes_dlq(spark):
    kafka = KafkaTopics(spark, ["a:1"])
    assert kafka.consumer_options(["x", "y"])["subscribe"] == "x,y"
    topic_names = ("users_changes", "products_changes_periodic", "replication_dlq")
    pattern = kafka.consumer_options(None)["subscribePattern"]
    assert [bool(re.fullmatch(pattern, name)) for name in topic_names] == [
        True,
        True,
        False,
    ]


def test_starting_offsets_use_committed_offsets_and_earliest_for_new_partitions(
    spark, monkeypatch
):
    kafka = KafkaTopics(spark, ["a:1"])
    end_offsets_df = spark.sql(
        "VALUES ('x', 0, 90), ('x', 1, 5), ('y', 0, 7) AS ends (topic, partition_no, next_offset)"
    )
    monkeypatch.setattr(kafka, "end_offsets", lambda _names: end_offsets_df)
    options = kafka.consumer_options(
        ["x", "y"], start={"x": {0: 42}, "unsubscribed": {0: 1}}
    )
    assert json.loads(options["startingOffsets"]) == {
        "x": {"0": 42, "1": -2},
        "y": {"0": -2},
    }
    assert kafka.consumer_options(["x"], start={})["startingOffsets"] == "earliest"


def test_time_range_options_are_widened_to_millisecond_boundaries(spark):
    since, until = (NOW + timedelta(microseconds=micros) for micros in (1_500, 2_500))
    options = KafkaTopics(spark, ["a:1"]).consumer_options(
        None, since=since, until=until
    )
    assert (options["startingTimestamp"], options["endingTimestamp"]) == (
        "1714564800001",
        "1714564800003",
    )
    assert "startingOffsets" not in options


def test_records_with_same_key_are_ordered_within_one_partition(spark):
    messages_df = (
        spark.range(1_000)
        .repartition(7)
        .selectExpr("id seq", "'t' topic", "id % 9 msg_key", "id msg_value")
    )
    records = to_records(messages_df).withColumn("task", spark_partition_id()).collect()
    for key_records in group_by(records, lambda record: record.key).values():
        assert len({record.task for record in key_records}) == 1
        assert key_records == sorted(key_records, key=lambda record: record.value)


def test_converts_kafka_records_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT binary('7') key, binary('{\"é\":1}') value, 't' topic, 3 partition, 9L offset, now() timestamp"
    )
    assert dict(from_records(records_df).dtypes) == MESSAGES.columns
    assert from_records(records_df).first()[:5] == ("t", 3, 9, "7", '{"é":1}')
