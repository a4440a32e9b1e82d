"""Kafka-backed topics. Requires Spark's ``spark-sql-kafka`` connector on the classpath."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowferry.functions.times import EPOCH
from rowferry.operators.frames import create_literal_df
from rowferry.operators.numbering import NumberedRows
from rowferry.operators.offsets import (
    Positions,
    filter_by_arrival_time,
    collect_positions,
)
from rowferry.tables import TOPIC_SUFFIXES

# Require acks from all in-sync replicas. Idempotence preserves per-key ordering across producer retries.
_PRODUCER_DEFAULTS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
}
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
_CLIENT_DEFAULTS = {
    "kafka.key.deserializer": _BYTE_ARRAY_DESERIALIZER,
    "kafka.value.deserializer": _BYTE_ARRAY_DESERIALIZER,
}
# The connector's sentinel value for a partition's earliest retained offset.
_EARLIEST_OFFSET = -2
_MILLISECOND = timedelta(milliseconds=1)
_CHANGE_TOPIC_PATTERN = f".+({'|'.join(TOPIC_SUFFIXES.values())})"


class KafkaTopics:
    """``Topics`` implementation backed by a Kafka cluster.

    A consumer group's offsets are committed with its tables rather than to the brokers, which keeps the two
    consistent. ``options`` are passed through to the connector, for example ``kafka.security.protocol``
    or ``maxOffsetsPerTrigger``. Reading up to a timestamp requires monotonic timestamps (``LogAppendTime``).
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: Sequence[str],
        options: Mapping[str, str] | None = None,
    ) -> None:
        if not brokers or isinstance(brokers, str):
            raise ValueError("brokers must be a list of one or more addresses")
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": ",".join(brokers), **(options or {})}

    def send(self, messages: NumberedRows, now: datetime) -> None:
        """Send the messages and block until the brokers have acknowledged them all."""
        to_records(messages.rows).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def read(
        self,
        names: Sequence[str] | None = None,
        start: Positions | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read retained messages from the named topics, or all change topics. Bounds are pushed down to the brokers."""
        options = self.consumer_options(names, start, since, until)
        return filter_by_arrival_time(
            from_records(self.spark.read.format("kafka").options(**options).load()),
            since,
            until,
        )

    def stream(
        self,
        checkpoint_dir: str | None = None,
        names: Sequence[str] | None = None,
        start: Positions | None = None,
    ) -> DataFrame:
        """Read the topics as a stream. Spark restores the reader's offsets automatically on restart."""
        return from_records(
            self.spark.readStream.format("kafka")
            .options(**self.consumer_options(names, start))
            .load()
        )

    def end_offsets(self, names: Sequence[str] | None = None) -> DataFrame:
        """Fetch each partition's end offset from the brokers, using the Kafka client bundled with the connector."""
        kafka = self.spark._jvm.org.apache.kafka
        properties = self.spark._jvm.java.util.Properties()
        for name, value in {**_CLIENT_DEFAULTS, **self.options}.items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), str(value))
        with closing(kafka.clients.consumer.KafkaConsumer(properties)) as client:
            topics = names or [
                topic
                for topic in client.listTopics()
                if re.fullmatch(_CHANGE_TOPIC_PATTERN, topic)
            ]
            partition_infos = (
                info for topic in topics for info in client.partitionsFor(topic)
            )
            offsets = client.endOffsets(
                [
                    kafka.common.TopicPartition(info.topic(), info.partition())
                    for info in partition_infos
                ]
            )
            rows = [
                (partition.topic(), partition.partition(), offsets[partition])
                for partition in offsets
            ]
        return create_literal_df(
            self.spark, "topic string, partition_no int, next_offset bigint", rows
        )

    def producer_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return {**_PRODUCER_DEFAULTS, **self.options}

    def consumer_options(
        self,
        names: Sequence[str] | None,
        start: Positions | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> dict[str, str]:
        """Return the connector's read options. By default, the job fails if messages expire before being read."""
        options = (
            {"subscribe": ",".join(names)}
            if names
            else {"subscribePattern": _CHANGE_TOPIC_PATTERN}
        )
        if start:
            # The connector requires an offset for every partition, including those the reader has never seen.
            starting_offsets = {
                topic: {
                    partition: start.get(topic, {}).get(partition, _EARLIEST_OFFSET)
                    for partition in partitions
                }
                for topic, partitions in collect_positions(
                    self.end_offsets(names)
                ).items()
            }
            options["startingOffsets"] = json.dumps(starting_offsets)
        elif since:
            options["startingTimestamp"] = str((since - EPOCH) // _MILLISECOND)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = "earliest"
        if until:
            options["endingTimestamp"] = str(-((EPOCH - until) // _MILLISECOND))
        return {"failOnDataLoss": "true", **options, **self.options}


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the connector's schema. Kafka orders by arrival, so each key is sent by a single task."""
    sorted_df = messages.repartition("topic", "msg_key").sortWithinPartitions("seq")
    return sorted_df.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``MESSAGES`` schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("msg_time"),
    )
