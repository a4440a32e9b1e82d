"""Queries for table enrolment, change data capture and end-to-end replication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, isnull, struct

from rowferry.functions.images import (
    extract_image_amount,
    extract_image_column,
    key_columns,
    row_name,
    rows_equal,
    extract_supplied_version,
)
from rowferry.jobs.capture import capture_snapshots, capture_writes, read_captured_rows
from rowferry.jobs.consumer import Consumer
from rowferry.jobs.enrolment import enrol_tables
from rowferry.jobs.publisher import Publisher
from rowferry.operators.capture import (
    validate_writes,
    compute_net_row_changes,
    join_snapshots,
    replay_writes,
)
from rowferry.operators.decode import is_valid
from rowferry.operators.enrolment import check_readiness, with_metadata
from rowferry.operators.frames import union_all
from rowferry.operators.mixed import ROW_ID_COLUMNS
from rowferry.plans.shop import (
    AS_OF,
    CLOCK,
    CONSUMER,
    PEER,
    PUBLISHER,
    SPECS,
    TRIGGER_SPECS,
    USERS,
    USERS_BACKUP,
    ParquetExport,
)
from rowferry.session import checkpoint, run_in_parallel
from rowferry.settings import ConsumerSettings
from rowferry.sources.store import merge_changes
from rowferry.streaming.runner import replay
from rowferry.streaming.services import start_capture
from rowferry.tables import METADATA_COLUMNS, OUTBOX, WRITES

_ENROLLED_KEYS = {spec.name: spec.keys for spec in SPECS}
# Key columns of the exported tables that are not replicated yet.
_CUSTOMER_KEYS = {"customer": ("c_custkey",)}
_LINEITEM_KEYS = {"lineitem": ("l_orderkey", "l_linenumber")}
_SIDES = ("old", "new")


def enroll_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol the replicated tables and ``customer``, and return each row's metadata with a ``backfilled`` flag."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store()
    enrolled = enrol_tables(
        store, _ENROLLED_KEYS | _CUSTOMER_KEYS, export.read_undeclared, AS_OF
    )
    snapshot = store.snapshot()
    needs_backfill = isnull("version") | isnull("updated_at")
    stored = union_all(
        snapshot.read(entry.table).select(*row_name(entry.table), *METADATA_COLUMNS)
        for entry in enrolled
    )
    backfilled_keys = union_all(
        with_metadata(entry.source)
        .filter(needs_backfill)
        .select(struct(*row_name(entry.table)).alias("filled"))
        for entry in enrolled
    )
    joined = stored.join(
        backfilled_keys.distinct(), struct(*ROW_ID_COLUMNS) == col("filled"), "left"
    )
    return joined.select(*stored.columns, isnotnull("filled").alias("backfilled"))


def readiness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's replication readiness: required columns, no missing versions and a valid key."""
    export = ParquetExport(spark, data_dir)
    return union_all(
        check_readiness(
            export.read_undeclared(name), name, keys, enrolled=name in _ENROLLED_KEYS
        )
        for name, keys in (_ENROLLED_KEYS | _CUSTOMER_KEYS | _LINEITEM_KEYS).items()
    )


def stamp_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the day's writes to the stored users, assigning versions and timestamps, and return the table."""
    export = ParquetExport(spark, data_dir)
    snapshot = export.new_store(USERS).snapshot()
    writes = checkpoint(
        validate_writes(export.read_to_parse(WRITES), [USERS])
        .filter(is_valid())
        .drop("row_data")
    )
    replayed = replay_writes(writes, snapshot.read_named([USERS], writes))
    return snapshot.commit(
        merge_changes(USERS, compute_net_row_changes(replayed, USERS))
    ).read(USERS)


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the day's writes to the trigger-mode tables, and return the new outbox rows."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(*TRIGGER_SPECS, OUTBOX)
    capture_writes(store, export.read_to_parse(WRITES), TRIGGER_SPECS)
    return read_captured_rows(store, SPECS).select(
        "seq",
        "id",
        "table_name",
        "operation",
        "row_key",
        "created_at",
        *(
            extract_supplied_version(col(f"{side}_image")).alias(f"{side}_version")
            for side in _SIDES
        ),
        *(
            extract_image_amount(col(f"{side}_image"), TRIGGER_SPECS).alias(
                f"{side}_amount"
            )
            for side in _SIDES
        ),
        "record_data",
    )


def stream_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the day's writes through the capture service, and return the captured user changes."""
    export = ParquetExport(spark, data_dir)
    store = export.new_store(USERS)
    replay(
        export.read(WRITES),
        WRITES,
        col("seq"),
        store,
        lambda writes: start_capture(writes, store, [USERS]),
    )

    (user_id,) = key_columns(USERS)
    image_columns = (
        extract_image_column(col(f"{side}_image"), USERS, name).alias(f"{side}_{name}")
        for side in _SIDES
        for name in ("version", "name", "balance")
    )
    return read_captured_rows(store, SPECS).select(
        "seq", user_id.alias("user_id"), "operation", *image_columns
    )


def capture_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the users table against its backup, write the changes to an outbox, and return them."""
    export = ParquetExport(spark, data_dir)
    changes = capture_snapshots(
        export.new_store(), export.read(USERS_BACKUP), export.read(USERS), USERS, AS_OF
    )
    return changes.select(
        *key_columns(USERS),
        "operation",
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("version", "balance")
            for side in _SIDES
        ),
        array_join("changed_columns", ",").alias("changed_columns"),
    )


def replicate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the day's writes to the peer through the outbox and topics, and compare the sites row by row.

    Both sites consume the topics, as in production. The source skips its own events, and changes applied
    by the peer are not written to its outbox, so there is no replication loop.
    """
    export = ParquetExport(spark, data_dir)
    source = export.new_store(*TRIGGER_SPECS)
    peer = export.new_store(*TRIGGER_SPECS)
    topics = export.new_topics()
    capture_writes(source, export.read_to_parse(WRITES), TRIGGER_SPECS)
    Publisher(source, topics, TRIGGER_SPECS, PUBLISHER, CLOCK).publish_pending()
    consumers = (
        Consumer(source, TRIGGER_SPECS, CONSUMER, CLOCK),
        Consumer(
            peer, TRIGGER_SPECS, ConsumerSettings(contour=PEER, group=PEER), CLOCK
        ),
    )
    run_in_parallel(
        spark, [partial(consumer.catch_up, topics) for consumer in consumers]
    )
    return union_all(
        join_snapshots(source.read(spec), peer.read(spec), spec).select(
            *ROW_ID_COLUMNS,
            col("old.version").alias("source_version"),
            col(f"old.{spec.amount_column}").alias("source_amount"),
            col("new.version").alias("replica_version"),
            col(f"new.{spec.amount_column}").alias("replica_amount"),
            rows_equal(col("old"), col("new"), spec).alias("in_sync"),
        )
        for spec in TRIGGER_SPECS
    )
