"""Queries for event ingestion: decoding, deduplication, consumption and dead-letter handling."""

from __future__ import annotations

import dataclasses
from datetime import timedelta
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from rowferry.jobs import recovery
from rowferry.jobs.consumer import Consumer
from rowferry.operators import dead_letters, decode, outcomes
from rowferry.operators.dedup import delivery, build_ledger_entries
from rowferry.operators.frames import first_per_key, union_all
from rowferry.operators.mixed import ROW_ID_COLUMNS
from rowferry.operators.offsets import PARTITION_KEYS
from rowferry.plans.shop import (
    AS_OF,
    CLOCK,
    CONSUMER,
    ORDERS,
    SPECS,
    ParquetExport,
    flatten_order_details,
    summarize_replicas,
)
from rowferry.session import checkpoint
from rowferry.settings import ERROR, ConsumerSettings, fixed_clock
from rowferry.sources.store import append
from rowferry.streaming.runner import replay, split_into_ranges
from rowferry.streaming.services import start_consumer
from rowferry.tables import (
    CONSUMER_METRICS,
    DEAD_LETTERS,
    LEDGER,
    MESSAGES,
    OFFSETS,
    POSITION,
)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a change event with its key and version, or flag it as malformed."""
    return decode.decode_events(
        ParquetExport(spark, data_dir).read_to_parse(MESSAGES), SPECS
    ).select(
        *POSITION,
        "malformed",
        "event_id",
        "event_time",
        "contour",
        "source_database",
        "table_name",
        "operation",
        "row_key",
        "version",
        "has_before",
        when(~col("malformed"), isnotnull("after")).alias("has_after"),
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed events that fail validation against the table specs, each with its first reject reason."""
    rejected = (
        ParquetExport(spark, data_dir)
        .events()
        .filter(~decode.is_valid() & ~col("malformed"))
    )
    return rejected.select(
        *POSITION, "event_id", "table_name", "operation", "reject_reason"
    )


def dedup_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending events, excluding this site's own events, processed events and redeliveries."""
    return ParquetExport(spark, data_dir).fresh_events(
        "table_name", "operation", "row_key", "version"
    )


def dispatch_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a typed change set for each table, and return the flattened change set for orders."""
    export = ParquetExport(spark, data_dir)
    events = checkpoint(
        export.valid_events().select(
            *POSITION, *ROW_ID_COLUMNS, "operation", "version", "after"
        )
    )
    change_sets = decode.dispatch_tables(events, SPECS)
    writes = (
        append(decode.change_set_table(spec), changes)
        for spec, changes in change_sets.items()
    )
    orders = export.new_store().commit(*writes).read(decode.change_set_table(ORDERS))
    return orders.select("*", "row.*").select(
        *POSITION,
        "operation",
        "key.id",
        "version",
        *flatten_order_details(),
        "updated_at",
        array_join("present_columns", ",").alias("present_columns"),
    )


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pending events to the ledger, and return the ledger with new entries flagged as ``added``."""
    export = ParquetExport(spark, data_dir)
    entries = checkpoint(build_ledger_entries(export.fresh_events("table_name"), AS_OF))
    snapshot = export.new_store(LEDGER).snapshot()
    snapshot.commit(append(LEDGER, entries))
    return union_all(
        [
            snapshot.read(LEDGER).withColumn("added", lit(False)),
            entries.withColumn("added", lit(True)),
        ]
    )


def consumer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all retained messages through the consumer service, and summarize the resulting replica tables."""
    export = ParquetExport(spark, data_dir)
    consumer = Consumer(export.new_store(*SPECS, LEDGER), SPECS, CONSUMER, CLOCK)
    topics = export.new_topics()
    messages = export.read(MESSAGES)
    replay(
        messages,
        MESSAGES,
        col("msg_offset"),
        topics.store,
        lambda _: start_consumer(consumer, topics),
    )
    return summarize_replicas(consumer.store)


def consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the committed offsets, and return each partition's counts and new offset."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*SPECS, LEDGER, OFFSETS)
    topics = export.new_topics(retained=True)
    Consumer(store, SPECS, CONSUMER, CLOCK).catch_up(topics)

    offsets = store.read(OFFSETS).filter(col("consumer_group") == CONSUMER.group)
    progress = offsets.join(
        store.read(CONSUMER_METRICS), list(CONSUMER_METRICS.keys), "left"
    )
    counts = (
        zeroifnull(name).alias(name) for name in ("processed", "skipped", "failed")
    )
    partitions = topics.read().select(*PARTITION_KEYS).distinct()
    return partitions.join(progress, PARTITION_KEYS).select(
        *PARTITION_KEYS, *counts, "error_rate", "next_offset"
    )


def initial_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a third site from the topics alone, and return its rows with the last event applied to each."""
    export = ParquetExport(spark, data_dir)
    consumer = Consumer(
        export.new_store(),
        SPECS,
        ConsumerSettings(contour="contour_c", group="contour_c"),
        CLOCK,
    )
    audit = recovery.initial_sync(consumer, export.new_topics(retained=True))
    applied = audit.filter(col("outcome").isin(*outcomes.APPLIED))
    last_events = applied.groupBy(*ROW_ID_COLUMNS).agg(
        max_by("event_id", delivery()).alias("last_event_id")
    )
    return summarize_replicas(consumer.store).join(last_events, list(ROW_ID_COLUMNS))


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume under the ``error`` policy, route all failures to the dead-letter topic, and return them."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*SPECS, LEDGER)
    settings = dataclasses.replace(CONSUMER, policy=ERROR)
    Consumer(store, SPECS, settings, CLOCK, export.new_topics()).consume(
        export.read_to_parse(MESSAGES)
    )
    return store.read(DEAD_LETTERS).select(*POSITION, "reason", "event_id", "msg_value")


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dead letter's next retry time under exponential backoff, unless it is resolved or abandoned."""
    export = ParquetExport(spark, data_dir)
    return dead_letters.build_retry_schedule(
        export.read(DEAD_LETTERS), export.read(LEDGER), AS_OF, CONSUMER.retry
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the due dead letters against the replicas, and return the outcome of each attempt."""
    store = ParquetExport(spark, data_dir).new_store(*SPECS, LEDGER, DEAD_LETTERS)
    return (
        Consumer(store, SPECS, CONSUMER, CLOCK)
        .redrive()
        .select(*POSITION, "attempt", "outcome")
    )


def apply_enforcing_foreign_keys(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Consume the topics with foreign keys enforced per batch, and return each event's final outcome.

    A deferred event is retried after each retry interval, even after the last batch, until it is applied
    or exhausts its ``attempts`` and is flagged as ``given_up``.
    """
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*SPECS, LEDGER)
    settings = dataclasses.replace(CONSUMER, enforce_foreign_keys=True)
    retry_interval = timedelta(seconds=settings.retry.max_wait_seconds)
    consumers = (
        Consumer(
            store, SPECS, settings, fixed_clock(AS_OF + run_index * retry_interval)
        )
        for run_index in count()
    )
    message_batches = split_into_ranges(
        export.read_to_parse(MESSAGES), col("msg_offset"), batches
    )
    audits = [
        consumer.consume(batch) for batch, consumer in zip(message_batches, consumers)
    ]
    audits += takewhile(
        lambda audit: not audit.isEmpty(),
        (consumer.retry_held_changes() for consumer in consumers),
    )

    all_attempts = union_all(
        audit.withColumn("turn", lit(run_index))
        for run_index, audit in enumerate(audits)
    )
    apply_attempts = all_attempts.filter(
        col("outcome").isin(*outcomes.HANDLED, outcomes.FOREIGN_KEY)
    )
    return first_per_key(apply_attempts, ["event_id"], -col("turn")).select(
        "event_id",
        *ROW_ID_COLUMNS,
        "operation",
        "version",
        "outcome",
        col("attempt").alias("attempts"),
        (col("outcome") == outcomes.FOREIGN_KEY).alias("given_up"),
    )
