"""Dead-letter handling and retry scheduling for failed messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    try_element_at,
    when,
)

from rowferry.functions.images import struct_to_json
from rowferry.functions.times import to_epoch_micros
from rowferry.operators import outcomes
from rowferry.operators.decode import is_valid
from rowferry.operators.dedup import skip_own_events
from rowferry.operators.frames import first_per_key
from rowferry.operators.numbering import NumberedRows, assign_row_numbers
from rowferry.operators.skew import salted_join
from rowferry.session import checkpoint
from rowferry.settings import RetryPolicy
from rowferry.tables import DEAD_LETTERS, POSITION


def dead_letters(audit_df: DataFrame, now: datetime) -> DataFrame:
    """Return an audit's failed messages with their raw payload, their ``attempt`` and the outcome as ``reason``."""
    failed_df = audit_df.filter(col("outcome").isin(*outcomes.FAILED))
    return failed_df.withColumns(
        {"reason": col("outcome"), "failed_at": lit(now)}
    ).select(*DEAD_LETTERS.columns)


def extract_dead_letters(events: DataFrame, contour: str, now: datetime) -> DataFrame:
    """Return the dead letters found by validation alone: malformed messages and invalid events from other sites."""
    reason = when(col("malformed"), outcomes.MALFORMED).otherwise(outcomes.INVALID)
    rejected_df = skip_own_events(events, contour).filter(~is_valid())
    return dead_letters(
        rejected_df.withColumns({"outcome": reason, "attempt": lit(1)}), now
    )


def build_dead_letter_messages(dead_letters_df: DataFrame, topic: str) -> NumberedRows:
    """Serialize dead letters as JSON messages for ``topic``, keyed by the position of the failed message."""
    messages = dead_letters_df.select(
        lit(topic).alias("topic"),
        concat_ws("/", *POSITION).alias("msg_key"),
        struct_to_json(struct(*DEAD_LETTERS.columns)).alias("msg_value"),
    )
    return assign_row_numbers(messages, "seq")


def get_latest_attempts(dead_letters_df: DataFrame) -> DataFrame:
    """Return the row with the highest attempt for each failed message, breaking ties by latest failure."""
    return first_per_key(
        dead_letters_df,
        POSITION,
        struct(bitwise_not("attempt"), -to_epoch_micros("failed_at")),
    )


def _backoff_micros(attempt: Column, policy: RetryPolicy) -> Column:
    """Return the backoff delay after an attempt in microseconds, or null once retries are exhausted."""
    delays = lit([round(seconds * 1e6) for seconds in policy.waits]).cast(
        "array<bigint>"
    )
    return try_element_at(delays, greatest(attempt, lit(1)))


def _next_attempt_at(policy: RetryPolicy) -> Column:
    return timestamp_micros(
        to_epoch_micros("failed_at") + _backoff_micros(col("attempt"), policy)
    )


def get_pending_retries(
    dead_letters_df: DataFrame, now: datetime, policy: RetryPolicy
) -> DataFrame:
    """Return messages that have retries left, with the next ``attempt``, the last ``reason`` and a ``due`` flag."""
    is_due = (_next_attempt_at(policy) <= now).alias("due")
    retryable_df = get_latest_attempts(dead_letters_df).filter(isnotnull(is_due))
    return retryable_df.select(
        *POSITION, "msg_value", "reason", (col("attempt") + 1).alias("attempt"), is_due
    )


def build_retry_schedule(
    dead_letters_df: DataFrame, ledger: DataFrame, now: datetime, policy: RetryPolicy
) -> DataFrame:
    """Return each failed message's ``status`` (resolved, exhausted, due or waiting) and ``next_attempt_at``."""
    latest_attempts = checkpoint(get_latest_attempts(dead_letters_df.drop("msg_value")))
    processed_ids = ledger.select("event_id", lit(True).alias("resolved"))
    next_attempt_at = when(isnull("resolved"), _next_attempt_at(policy))
    status = (
        when(col("resolved"), "resolved")
        .when(isnull(next_attempt_at), "exhausted")
        .when(next_attempt_at <= now, "due")
        .otherwise("waiting")
    )
    return salted_join(
        latest_attempts, processed_ids, ["event_id"], "left", salt_by=POSITION
    ).select(
        *POSITION,
        "event_id",
        "reason",
        "attempt",
        "failed_at",
        status.alias("status"),
        next_attempt_at.alias("next_attempt_at"),
    )
