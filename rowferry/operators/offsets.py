"""Consumer group offset tracking and lag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from rowferry.operators.frames import first_per_key
from rowferry.operators.joins import adaptive_left_join
from rowferry.tables import OFFSETS, POSITION

PARTITION_KEYS = ["topic", "partition_no"]

# The next offset to read, by topic and partition.
Positions = Mapping[str, Mapping[int, int]]


def filter_by_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Return the messages in ``topics``, or all messages if it is None."""
    return messages if topics is None else messages.filter(col("topic").isin(*topics))


def with_unread_flag(
    messages: DataFrame, offsets: DataFrame, group: str, flag_column: str = "unread"
) -> DataFrame:
    """Flag messages at or above the group's committed offset, or in a partition with no committed offset."""
    committed = offsets.filter(col("consumer_group") == group).select(
        *PARTITION_KEYS, "next_offset"
    )
    is_unread = coalesce(col("msg_offset") >= col("next_offset"), lit(True))
    return (
        adaptive_left_join(messages, committed, PARTITION_KEYS, POSITION)
        .withColumn(flag_column, is_unread)
        .drop("next_offset")
    )


def filter_unread(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Return the messages the consumer group has not read yet."""
    return with_unread_flag(messages, offsets, group).filter("unread").drop("unread")


def filter_committed(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Return the messages below the consumer group's committed offsets."""
    return (
        with_unread_flag(messages, offsets, group).filter("not unread").drop("unread")
    )


def collect_positions(offsets: DataFrame) -> Positions:
    """Collect each partition's ``next_offset`` to the driver."""
    positions: dict[str, dict[int, int]] = {}
    for topic, partition_no, next_offset in offsets.select(
        *PARTITION_KEYS, "next_offset"
    ).collect():
        positions.setdefault(topic, {})[partition_no] = next_offset
    return positions


def get_committed_positions(offsets: DataFrame, group: str) -> Positions:
    """Return the consumer group's committed offsets by topic and partition."""
    return collect_positions(offsets.filter(col("consumer_group") == group))


def prune_by_min_offset(messages: DataFrame, start: Positions | None) -> DataFrame:
    """Skip messages below each topic's minimum start offset, in the partitions listed in ``start``.

    Unlike the join in ``filter_unread``, this predicate is pushed down to the file scan.
    """
    for topic, partition_offsets in (start or {}).items():
        in_partitions = (col("topic") == topic) & col("partition_no").isin(
            list(partition_offsets)
        )
        messages = messages.filter(
            ~(in_partitions & (col("msg_offset") < min(partition_offsets.values())))
        )
    return messages


def filter_by_arrival_time(
    messages: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Return the messages with ``msg_time`` in ``[since, until)``. Either bound may be None."""
    messages = messages if since is None else messages.filter(col("msg_time") >= since)
    return messages if until is None else messages.filter(col("msg_time") < until)


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (its highest offset plus one) as ``next_offset``."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def with_commit_metadata(offsets: DataFrame, group: str, now: datetime) -> DataFrame:
    """Add the consumer group and commit timestamp to per-partition ``next_offset`` rows."""
    return offsets.withColumns({"consumer_group": lit(group), "committed_at": lit(now)})


def advance_offsets(offsets: DataFrame, committed: DataFrame) -> DataFrame:
    """Merge newly ``committed`` offsets into ``offsets``. An offset never decreases."""
    combined = offsets.unionByName(committed.select(*OFFSETS.columns))
    return first_per_key(combined, OFFSETS.keys, bitwise_not("next_offset"))


def rewound(
    messages: DataFrame, offsets: DataFrame, group: str, since: datetime
) -> DataFrame:
    """Compute the offsets that rewind a consumer group to the timestamp ``since``.

    Only partitions that need rewinding are returned. ``former_offset`` is the group's committed offset,
    and ``next_offset`` is the offset of the first message that arrived at or after ``since``.
    """
    recent = messages.filter(col("msg_time") >= since)
    target_offsets = recent.groupBy(*PARTITION_KEYS).agg(
        F.min("msg_offset").alias("next_offset")
    )
    committed = offsets.filter(col("consumer_group") == group).selectExpr(
        *PARTITION_KEYS, "next_offset as former_offset"
    )
    return target_offsets.join(committed, PARTITION_KEYS).filter(
        "next_offset < former_offset"
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition. Counts unread messages because offsets can have gaps."""
    groups = offsets.agg(collect_set("consumer_group")).scalar()
    partition_stats = messages.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("end_offset"),
        _lag_aggregates(lit(True)).alias("retained"),
    )
    group_lag = (
        adaptive_left_join(
            messages,
            offsets.select(*OFFSETS.keys, "next_offset"),
            PARTITION_KEYS,
            POSITION,
        )
        .groupBy(*OFFSETS.keys, "next_offset")
        .agg(_lag_aggregates(col("msg_offset") >= col("next_offset")).alias("unread"))
    )
    return (
        partition_stats.withColumn("groups", groups)
        .withColumn("consumer_group", explode("groups"))
        .join(group_lag, list(OFFSETS.keys), "left")
        .withColumn("lag", coalesce("unread", "retained"))
        .select(*OFFSETS.keys, "next_offset", "end_offset", "lag.*")
    )


def _lag_aggregates(is_unread: Column) -> Column:
    oldest = F.min(when(is_unread, col("msg_time")))
    return struct(
        count_if(is_unread).alias("lag_messages"), oldest.alias("oldest_unread")
    )
