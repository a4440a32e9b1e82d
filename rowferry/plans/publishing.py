"""Plans that publish changes to the topics from the outbox, by polling, or both."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    isnotnull,
    lit,
    variant_get,
)

from rowferry.functions import json_values as J
from rowferry.jobs import recovery
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.publisher import Publisher
from rowferry.operators import polling
from rowferry.operators.frames import union_all, with_parsed_json
from rowferry.operators.outbox import payload_version, pending, get_pending_batch
from rowferry.operators.publish import outbox_events
from rowferry.plans.shop import CLOCK, PEER, PRODUCTS, PUBLISHER, SPECS, ParquetExport
from rowferry.session import run_in_parallel
from rowferry.settings import START_POSITIONS, ConsumerSettings
from rowferry.sources.outbox import read_outbox
from rowferry.streaming.runner import replay
from rowferry.streaming.services import start_publisher
from rowferry.tables import CONSUMER_METRICS, OUTBOX, SYNC_STATE

PAGE_SIZE = 1_000


def outbox_pending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of pending outbox rows to publish."""
    return get_pending_batch(
        ParquetExport(spark, data_dir).read(OUTBOX), PUBLISHER.batch_size
    )


def publish_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog in id order and return the updated outbox with each row's batch number."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(OUTBOX)
    published = Publisher(
        store, export.new_topics(), SPECS, PUBLISHER, CLOCK
    ).publish_pending()
    outbox = read_outbox(store.snapshot()).join(
        published.select("id", "batch_no"), "id", "left"
    )
    return outbox.select("id", "table_name", "batch_no", "published", "published_at")


def publisher_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the outbox through the publisher service and return each pending row joined to its published message."""
    export = ParquetExport(spark, data_dir)
    publisher = Publisher(
        export.new_store(), export.new_topics(), SPECS, PUBLISHER, CLOCK
    )
    replay(
        export.read(OUTBOX),
        OUTBOX,
        col("id"),
        publisher.store,
        lambda _: start_publisher(publisher),
    )

    messages = publisher.topics.read().withColumn(
        "event_id", get_json_object("msg_value", "$.event_id")
    )
    events = outbox_events(
        pending(export.read_to_parse(OUTBOX)), SPECS, PUBLISHER
    ).select(
        col("id").alias("outbox_id"),
        "topic",
        "operation",
        "natural_key",
        payload_version(col("old_image"), "before").alias("before_version"),
        payload_version(col("new_image")).alias("after_version"),
        "event_id",
    )
    return events.join(messages, ["topic", "event_id"]).select(
        *events.columns, "partition_no", "msg_offset", "msg_value"
    )


def requeue_range(
    spark: SparkSession, data_dir: str, first_id: int = 1_000, last_id: int = 2_000
) -> DataFrame:
    """Reset an id range to pending and return the updated outbox with a ``requeued`` flag."""
    store = ParquetExport(spark, data_dir).new_store(OUTBOX)
    requeued = recovery.requeue_range(store, first_id, last_id).select(
        "id", lit(True).alias("requeued")
    )
    outbox = read_outbox(store.snapshot()).join(requeued, "id", "left")
    return outbox.select(
        "id",
        "table_name",
        "published",
        "published_at",
        isnotnull("requeued").alias("requeued"),
    )


def poll_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of products after the polling cursor, including all ties at the page boundary."""
    export = ParquetExport(spark, data_dir)
    cursor = polling.get_cursor(export.read(SYNC_STATE), PRODUCTS)
    page = polling.poll_changes(export.read(PRODUCTS), cursor, PAGE_SIZE)
    ranked = polling.with_polling_rank(
        page.select("id", "updated_at", "version", "deleted_at"), PRODUCTS
    )
    return ranked.select(
        "id",
        "rank_no",
        "updated_at",
        "version",
        isnotnull("deleted_at").alias("soft_deleted"),
    )


def polling_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products changed since the polling cursor and return the events with the updated cursor."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(SYNC_STATE)
    topics = export.new_topics()
    Publisher(store, topics, SPECS, PUBLISHER, CLOCK).poll(
        {PRODUCTS: export.read(PRODUCTS)}
    )

    event = col("event")
    image = coalesce(J.get_field(event, "after"), J.get_field(event, "before"))
    return (
        with_parsed_json(topics.read(), "event", "msg_value")
        .withColumn("row", image.cast(PRODUCTS.schema))
        .select(
            "row.id",
            "topic",
            "msg_key",
            variant_get(event, "$.source.contour", "string").alias("contour"),
            variant_get(event, "$.operation", "string").alias("operation"),
            "row.version",
            "row.updated_at",
            "row.price",
            lit(polling.get_cursor(store.read(SYNC_STATE), PRODUCTS)).alias(
                "next_cursor"
            ),
        )
    )


def hybrid_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each table using its capture mode (outbox or polling) and return all events as one change feed."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(OUTBOX, SYNC_STATE, PRODUCTS)
    published = Publisher(
        store, export.new_topics(), SPECS, PUBLISHER, CLOCK
    ).publish_by_mode()
    return published.select(
        "capture_mode",
        coalesce("outbox_id", col("row_key").try_cast("bigint")).alias("source_id"),
        "topic",
        "table_name",
        "operation",
        "row_key",
        "version",
        "changed_at",
    )


def broker_topic_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the backlog with two new consumer groups subscribed, and return their metrics and committed offsets.

    The topics are seeded with the retained messages. The group starting at ``earliest`` reads both retained and
    new messages; the group starting at ``latest`` reads only new ones. This plan uses ``FolderTopics``, but the
    publisher and consumers also accept ``KafkaTopics``.
    """
    export = ParquetExport(spark, data_dir)
    topics = export.new_topics(retained=True)
    consumers = [
        Consumer(
            export.new_store(),
            SPECS,
            ConsumerSettings(PEER, group=f"{PEER}_{start}", start=start),
            CLOCK,
        )
        for start in START_POSITIONS
    ]
    for consumer in consumers:
        consumer.join(topics)
    Publisher(
        export.new_store(OUTBOX), topics, SPECS, PUBLISHER, CLOCK
    ).publish_pending()
    run_in_parallel(
        spark, [partial(consumer.catch_up, topics) for consumer in consumers]
    )
    return union_all(
        consumer.store.read(CONSUMER_METRICS) for consumer in consumers
    ).select(
        "consumer_group",
        "topic",
        "partition_no",
        "processed",
        "skipped",
        "failed",
        "next_offset",
    )
