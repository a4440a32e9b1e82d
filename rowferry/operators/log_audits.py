"""Audits of the shared change log: conflicts, out-of-order events, duplicates, schema drift and failovers.

Unless documented otherwise, ``events`` contains valid events, including redeliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowferry.functions import json_values as J
from rowferry.functions.images import (
    extract_image_amount,
    extract_image_column,
    extract_image_timestamp,
    key_columns,
    case_by_table,
)
from rowferry.functions.times import HOUR, floor_timestamp, seconds_between
from rowferry.operators.apply import extract_changes, merge_rows
from rowferry.operators.capture import diff_snapshots
from rowferry.operators.conflicts import resolve_conflicts
from rowferry.operators.dedup import delivery, get_first_deliveries, is_from
from rowferry.operators.mixed import ROW_JOIN_KEYS, ROW_ID_COLUMNS, MixedRows
from rowferry.operators.scans import Fold, scan_last_non_null, prefix_scan
from rowferry.operators.skew import salted_join
from rowferry.session import checkpoint
from rowferry.settings import RetryPolicy
from rowferry.tables import DELETE, DELIVERY_ORDER, INSERT, POSITION, UPDATE, TableSpec


def _deduplicate_events(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the first delivery of each event, without its row image."""
    columns = (
        "event_id",
        "contour",
        *ROW_ID_COLUMNS,
        "operation",
        "version",
        "msg_time",
    )
    return get_first_deliveries(events.select(*POSITION, *columns, *extra_columns))


def is_versioned_update() -> Column:
    """Return a predicate matching UPDATE events with a positive version."""
    return (col("operation") == UPDATE) & (col("version") > 0)


def find_concurrent_writes(
    events: DataFrame, specs: Sequence[TableSpec], site_a: str, site_b: str
) -> DataFrame:
    """Find row versions that both sites wrote with different timestamps, so each site keeps its own write."""
    after = col("after")
    updates = _deduplicate_events(
        events,
        extract_image_timestamp(after).alias("written_at"),
        extract_image_amount(after, specs).alias("amount"),
    )
    write = struct("event_id", "written_at", "amount", "msg_time")
    write_a, write_b = col("a"), col("b")
    return (
        updates.filter(is_versioned_update())
        .groupBy(*ROW_JOIN_KEYS, "version")
        .agg(
            min_by(write, when(is_from(site_a), delivery())).alias("a"),
            min_by(write, when(is_from(site_b), delivery())).alias("b"),
        )
        .filter(
            isnotnull(write_a)
            & isnotnull(write_b)
            & ~write_a["written_at"].eqNullSafe(write_b["written_at"])
        )
        .select(
            *ROW_ID_COLUMNS,
            "version",
            write_a["event_id"].alias("event_id_a"),
            write_b["event_id"].alias("event_id_b"),
            write_a["amount"].alias("amount_a"),
            write_b["amount"].alias("amount_b"),
            seconds_between(write_a["msg_time"], write_b["msg_time"]).alias(
                "gap_seconds"
            ),
        )
    )


def find_divergent_rows(
    base: DataFrame, events: DataFrame, spec: TableSpec, site_a: str, site_b: str
) -> DataFrame:
    """Find rows that differ between two sites after each applies all events to ``base``.

    The result contains each site's row in the structs ``a`` and ``b``.
    """
    changes = checkpoint(extract_changes([spec], events))
    # Rows without events are identical at both sites, so they can be skipped.
    affected_rows = MixedRows.of({spec: base}).named_in(changes)
    snapshot_a, snapshot_b = (
        merge_rows(
            affected_rows, resolve_conflicts(changes, affected_rows, authority=site)
        )
        .new_rows()
        .table(spec)
        for site in (site_a, site_b)
    )
    return diff_snapshots(snapshot_a, snapshot_b, spec).select(
        col("old").alias("a"), col("new").alias("b")
    )


def find_out_of_order_changes(events: DataFrame) -> DataFrame:
    """Find updates that arrived after a higher version of the same row from the same site.

    An INSERT or DELETE resets the highest version seen.
    """
    is_update = col("operation") == UPDATE
    step = struct(
        (~is_update).cast("int").alias("restarts"),
        when(is_update, col("version")).alias("highest"),
    )
    aggregates = {
        "restarts": F.max("step.restarts"),
        "highest": max_by("step.highest", struct("so_far.restarts", "step.highest")),
    }
    fold = Fold(aggregates, counters=["restarts"])
    scanned = prefix_scan(
        checkpoint(_deduplicate_events(events)),
        [*ROW_JOIN_KEYS, "contour"],
        DELIVERY_ORDER,
        step,
        fold,
    )
    max_prior_version = col("earlier.highest")
    late_updates = scanned.filter(
        is_versioned_update() & (max_prior_version > col("version"))
    )
    return late_updates.select(
        "event_id",
        "contour",
        *ROW_ID_COLUMNS,
        "version",
        max_prior_version.alias("highest_before"),
        "msg_time",
    )


def find_resurrected_rows(changes: DataFrame) -> DataFrame:
    """Find updates that directly follow a delete and so recreate the row. Expects deduplicated events."""
    changes = checkpoint(
        changes.select(*POSITION, "event_id", *ROW_ID_COLUMNS, "operation", "version")
    )
    scanned = scan_last_non_null(
        changes,
        ROW_JOIN_KEYS,
        DELIVERY_ORDER,
        {"event": struct("operation", "event_id", "version")},
    )
    previous = col("earlier.event")
    resurrected = checkpoint(
        scanned.filter((col("operation") == UPDATE) & (previous["operation"] == DELETE))
    )
    deletes = (
        changes.filter(col("operation") == DELETE)
        .groupBy(*ROW_ID_COLUMNS)
        .agg(F.max(delivery()).alias("last_delete"))
    )
    return salted_join(
        resurrected, deletes, ROW_ID_COLUMNS, "inner", salt_by=POSITION
    ).select(
        "event_id",
        *ROW_ID_COLUMNS,
        "version",
        previous["event_id"].alias("delete_event_id"),
        previous["version"].alias("delete_version"),
        (col("version") <= previous["version"]).alias("stale"),
        (col("last_delete") < delivery()).alias("survives"),
    )


def find_duplicate_changes(events: DataFrame) -> DataFrame:
    """Find events that duplicate an earlier change under a new event ID.

    A duplicate is labeled ``resent`` if it comes from the same site as the original, and ``echo`` otherwise.
    """
    change_keys = [*ROW_JOIN_KEYS, "operation", "version", "written_at"]
    writes = _deduplicate_events(
        events, extract_image_timestamp(col("after")).alias("written_at")
    )
    writes = checkpoint(
        writes.filter((col("operation") != DELETE) & isnotnull("written_at"))
    )
    first_event = min_by(struct("event_id", "contour", "msg_time"), delivery())
    originals = writes.groupBy(*change_keys).agg(
        first_event.alias("original"), count("*").alias("copies")
    )
    original = col("original")
    repeat_kind = when(
        col("contour").eqNullSafe(original["contour"]), "resent"
    ).otherwise("echo")
    return (
        salted_join(
            writes,
            originals.filter(col("copies") > 1),
            change_keys,
            "inner",
            salt_by=POSITION,
        )
        .filter(col("event_id") != original["event_id"])
        .select(
            "event_id",
            original["event_id"].alias("original_event_id"),
            *ROW_ID_COLUMNS,
            "version",
            repeat_kind.alias("repeat_kind"),
            seconds_between(original["msg_time"], "msg_time").alias("delay_seconds"),
        )
    )


def find_early_child_inserts(
    events: DataFrame, fk_columns: Mapping[TableSpec, str], retry_policy: RetryPolicy
) -> DataFrame:
    """Find child INSERT messages that arrived before the INSERT of their parent row.

    ``fk_columns`` maps each child table to the foreign key column to check.
    """

    def build_parent_reference(spec: TableSpec) -> Column:
        column = fk_columns[spec]
        if column in spec.keys:
            key = key_columns(spec)[spec.keys.index(column)]
        else:
            key = extract_image_column(col("after"), spec, column)
        return struct(
            lit(spec.foreign_keys[column]).alias("parent_table"),
            key.cast("string").alias("parent_key"),
        )

    inserts = events.filter(col("operation") == INSERT).withColumn(
        "parent", case_by_table(fk_columns, build_parent_reference)
    )
    inserts = checkpoint(
        inserts.select(*POSITION, *ROW_ID_COLUMNS, "version", "msg_time", "parent.*")
    )
    parent_arrivals = (
        inserts.filter(col("version") == 1)
        .groupBy(
            col("table_name").alias("parent_table"), col("row_key").alias("parent_key")
        )
        .agg(F.min("msg_time").alias("arrival"))
    )
    child_inserts = inserts.filter(isnotnull("parent_key"))
    wait_seconds = seconds_between("msg_time", "arrival")
    return (
        salted_join(
            child_inserts,
            parent_arrivals,
            ["parent_table", "parent_key"],
            "inner",
            salt_by=POSITION,
        )
        .filter(wait_seconds > 0)
        .select(
            *POSITION,
            *ROW_ID_COLUMNS,
            "parent_table",
            "parent_key",
            wait_seconds.alias("wait_seconds"),
            (wait_seconds > sum(retry_policy.waits)).alias("outlasts_retries"),
        )
    )


def find_active_site_periods(events: DataFrame, site_a: str, site_b: str) -> DataFrame:
    """Group successive hours into periods by active site: the one that sent more events, or ``both`` on a tie."""
    count_a = col("events_a")
    count_b = col("events_b")
    hourly_counts = (
        get_first_deliveries(
            events.select(*POSITION, "event_id", "contour", "event_time")
        )
        .filter(col("contour").isin(site_a, site_b) & isnotnull("event_time"))
        .groupBy(floor_timestamp("event_time", HOUR).alias("hour"))
        .agg(
            count_if(is_from(site_a)).alias("events_a"),
            count_if(is_from(site_b)).alias("events_b"),
        )
        .withColumn(
            "active_site",
            when(count_a > count_b, site_a)
            .when(count_b > count_a, site_b)
            .otherwise("both"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per hour, regardless of event volume.
    hour_window = Window.orderBy("hour")
    site_changed = ~col("active_site").eqNullSafe(lag("active_site").over(hour_window))
    return (
        hourly_counts.withColumn("switches", site_changed)
        .withColumn("period", count_if("switches").over(hour_window))
        .groupBy("period")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.min("active_site").alias("active_site"),
            count("*").alias("hour_count"),
            F.sum(count_a).alias("events_a"),
            F.sum(count_b).alias("events_b"),
        )
        .drop("period")
    )


def detect_schema_drift(
    decoded: DataFrame, specs: Sequence[TableSpec], contour: str
) -> DataFrame:
    """Summarize the fields and JSON types found in each table's after images. Also accepts invalid events."""
    known_table_events = decoded.filter(
        col("table_name").isin([spec.name for spec in specs])
    )
    image_fields = known_table_events.select(
        "*", explode(J.get_fields(col("after"))).alias("member_name", "value")
    )
    is_known_field = case_by_table(
        specs, lambda spec: col("member_name").isin(*spec.columns)
    )
    return image_fields.groupBy(
        "table_name", "member_name", J.kind(col("value")).alias("json_kind")
    ).agg(
        is_known_field.alias("known"),
        count_if(is_from(contour)).alias("own_messages"),
        count_if(~is_from(contour)).alias("foreign_messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
