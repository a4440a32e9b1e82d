"""Plans that replay the retained messages through the streaming feeds and monitors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.images import key_columns
from rowferry.functions.times import to_epoch_micros
from rowferry.plans.shop import CLOCK, PEER, SITE, SPECS, USERS, ParquetExport
from rowferry.streaming.dedup import FIRST_DELIVERIES, start_dedup
from rowferry.streaming.monitors import (
    CONFLICT_ALERTS,
    HOURLY_HEALTH,
    start_conflict_watch,
    start_health_windows,
)
from rowferry.streaming.row_state import row_feed_table, start_row_feed
from rowferry.streaming.runner import Source, replay
from rowferry.tables import LEDGER, MESSAGES, POSITION


def _replay_messages(
    export: ParquetExport, order_by: Column, start: Callable[[Source], StreamingQuery]
) -> None:
    replay(
        export.read_to_parse(MESSAGES), MESSAGES, order_by, export.new_store(), start
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication and return the first delivery of each event."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store()
    _replay_messages(
        export,
        col("msg_offset"),
        lambda messages: start_dedup(messages, store, SPECS, clock=CLOCK),
    )
    return store.read(FIRST_DELIVERIES).select(
        "event_id", *POSITION, "table_name", "operation", "msg_time"
    )


def stream_row_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of accepted changes to the users table, each with the resulting row state."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(USERS, LEDGER)
    _replay_messages(
        export,
        col("msg_offset"),
        lambda messages: start_row_feed(messages, store, USERS, SPECS, SITE, CLOCK),
    )
    row_columns = (
        f"row.{name}" for name in ("name", "email", "balance", "version", "updated_at")
    )
    return store.read(row_feed_table(USERS)).select(
        "event_id", *key_columns(USERS), "outcome", *row_columns
    )


def stream_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health monitor and return the volume, error rate, delay and severity per topic and hour."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store()
    _replay_messages(
        export,
        col("msg_offset"),
        lambda messages: start_health_windows(messages, store, SPECS, SITE),
    )
    return store.read(HOURLY_HEALTH)


def stream_conflict_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflict alerts raised when both sites published the same version of a row within 30 seconds."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store()
    _replay_messages(
        export,
        to_epoch_micros("msg_time"),
        lambda messages: start_conflict_watch(messages, store, SPECS, (SITE, PEER)),
    )
    return store.read(CONFLICT_ALERTS)
