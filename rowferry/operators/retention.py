"""Retention predicates and reports. Rows exactly at the cutoff, or with a null timestamp or flag, are retained."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnotnull,
    octet_length,
    when,
    zeroifnull,
)

from rowferry.functions.times import add_duration
from rowferry.operators.offsets import PARTITION_KEYS, with_unread_flag

# Default retention periods, which jobs can override.
OUTBOX_RETENTION_DAYS = 7
LEDGER_RETENTION_DAYS = 30
TOPIC_RETENTION_DAYS = 7


def older_than(column: str, days: float, now: datetime) -> Column:
    """Return a predicate matching timestamps more than ``days`` before ``now``. It never evaluates to null."""
    if days < 0:
        raise ValueError("a retention period cannot be negative")
    return isnotnull(column) & (col(column) < now - timedelta(days=days))


def outbox_expired(
    now: datetime,
    days: float = OUTBOX_RETENTION_DAYS,
    timestamp_column: str = "created_at",
) -> Column:
    """Return a predicate matching published outbox rows past retention, by ``created_at`` or ``published_at``."""
    return col("published").eqNullSafe(True) & older_than(timestamp_column, days, now)


def ledger_expired(now: datetime, days: float = LEDGER_RETENTION_DAYS) -> Column:
    """Return a predicate matching ledger entries old enough that their events can no longer be redelivered."""
    return older_than("processed_at", days, now)


def purge_summary(
    df: DataFrame,
    day: Column,
    is_expired: Column,
    timestamp_column: str,
    payload: Column,
) -> DataFrame:
    """Summarize a purge by day: deleted and retained row counts, oldest retained timestamp and bytes freed."""
    return df.groupBy(day).agg(
        count_if(is_expired).alias("deleted_count"),
        count_if(~is_expired).alias("kept_count"),
        F.min(when(~is_expired, col(timestamp_column))).alias("oldest_kept"),
        zeroifnull(F.sum(when(is_expired, octet_length(payload)))).alias("freed_bytes"),
    )


def topic_expiry_summary(
    messages: DataFrame,
    offsets: DataFrame,
    groups: Mapping[str, str],
    now: datetime,
    days: float = TOPIC_RETENTION_DAYS,
) -> DataFrame:
    """Report expired messages, unread messages lost by each group and the time of the next loss, per partition.

    ``groups`` maps each output column name to the consumer group whose expired unread messages it counts.
    """
    for column, group in groups.items():
        messages = with_unread_flag(messages, offsets, group, column)
    is_expired = older_than("msg_time", days, now)
    is_at_risk = ~is_expired & array_contains(array(*groups), True)
    return messages.groupBy(*PARTITION_KEYS).agg(
        count_if(is_expired).alias("expired_count"),
        count_if(~is_expired).alias("kept_count"),
        F.min(when(~is_expired, col("msg_offset"))).alias("first_kept_offset"),
        *(count_if(is_expired & col(column)).alias(column) for column in groups),
        add_duration(
            F.min(when(is_at_risk, col("msg_time"))), timedelta(days=days)
        ).alias("next_loss_at"),
    )
