"""Queries that apply the change log to the replica tables under each conflict resolution policy."""

from __future__ import annotations

import dataclasses
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from rowferry.functions.images import key_columns, case_by_table
from rowferry.jobs.recovery import recover_table
from rowferry.operators import outcomes
from rowferry.operators.apply import (
    apply_changes,
    audit_events,
    merge_rows,
    compute_net_changes,
)
from rowferry.operators.conflicts import resolve_conflicts
from rowferry.operators.dead_letters import dead_letters
from rowferry.operators.mixed import ROW_ID_COLUMNS, MixedRows
from rowferry.plans.shop import (
    AS_OF,
    BACKED_UP_AT,
    ORDER_ITEMS,
    ORDERS,
    SITE,
    SPECS,
    USERS,
    USERS_BACKUP,
    ParquetExport,
    flatten_order_details,
)
from rowferry.session import checkpoint, new_scratch_path
from rowferry.settings import ERROR, SKIP
from rowferry.sources.store import append, merge_changes, replace
from rowferry.tables import DEAD_LETTERS, INSERT, LEDGER, POSITION

RECOVERY_POINT = datetime(2024, 1, 30, tzinfo=UTC)


def apply_last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user changes in delivery order, overwriting a row only with a strictly higher version."""
    export = ParquetExport(spark, data_dir)
    return apply_changes(export.read(USERS), export.fresh_changes(USERS), USERS)


def apply_policy_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user changes under the ``skip`` policy: an INSERT never overwrites, and a stale UPDATE is dropped."""
    export = ParquetExport(spark, data_dir)
    return apply_changes(export.read(USERS), export.fresh_changes(USERS), USERS, SKIP)


def apply_policy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit user changes under the ``error`` policy, dead-letter the conflicts and return them with both versions."""
    export = ParquetExport(spark, data_dir)
    users = MixedRows.of({USERS: export.read(USERS)})
    resolved = checkpoint(
        resolve_conflicts(
            checkpoint(export.fresh_changes(USERS, "msg_value")), users, ERROR
        )
    )
    export.new_store().commit(
        replace(USERS, merge_rows(users, resolved).new_rows().table(USERS)),
        append(
            DEAD_LETTERS, dead_letters(resolved.withColumn("attempt", lit(1)), AS_OF)
        ),
    )
    return resolved.filter(col("outcome") == outcomes.CONFLICT).select(
        "event_id",
        *key_columns(USERS),
        when(col("operation") == INSERT, "row_exists")
        .otherwise("stale_version")
        .alias("conflict_kind"),
        "stored_version",
        col("version").alias("incoming_version"),
    )


def apply_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply partial updates to orders: omitted columns keep their values and explicit nulls overwrite."""
    export = ParquetExport(spark, data_dir)
    orders = apply_changes(export.read(ORDERS), export.fresh_changes(ORDERS), ORDERS)
    return orders.select(
        "id", *flatten_order_details(), "version", "updated_at", "updated_by"
    )


def apply_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order item changes by composite key, overwriting a row only with a strictly higher version."""
    export = ParquetExport(spark, data_dir)
    return apply_changes(
        export.read(ORDER_ITEMS), export.fresh_changes(ORDER_ITEMS), ORDER_ITEMS
    )


def apply_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order item changes, resolving conflicts by latest ``updated_at`` instead of highest version."""
    export = ParquetExport(spark, data_dir)
    spec = dataclasses.replace(ORDER_ITEMS, order_by=("updated_at",))
    return apply_changes(export.read(ORDER_ITEMS), export.fresh_changes(spec), spec)


def apply_custom_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user changes, breaking version ties by the greater site name, and include each row's ``winning_site``."""
    export = ParquetExport(spark, data_dir)
    spec = dataclasses.replace(USERS, order_by=("version", "site"))
    return apply_changes(export.read(USERS), export.fresh_changes(spec), spec)


def apply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's dry-run outcome at this site, with both versions if it reaches conflict resolution."""
    export = ParquetExport(spark, data_dir)
    is_handled = col("outcome").isin(*outcomes.HANDLED)
    return audit_events(
        export.events(), export.read(LEDGER), export.replicas(), SITE
    ).select(
        *POSITION,
        "outcome",
        *(when(is_handled, col(name)).alias(name) for name in ROW_ID_COLUMNS),
        "stored_version",
        when(is_handled, col("version")).alias("incoming_version"),
    )


def replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the events to one net change per row, merge these into the replicas in one commit, and return them."""
    export = ParquetExport(spark, data_dir)
    snapshot = export.new_store(*SPECS).snapshot()
    events = checkpoint(export.fresh_events())
    affected_rows = snapshot.read_named(SPECS, events)
    changes = compute_net_changes(
        affected_rows, resolve_conflicts(events, affected_rows)
    )
    snapshot.commit(*(merge_changes(spec, changes.table(spec)) for spec in SPECS))

    old, new = col("old"), col("new")
    return changes.frame.select(
        *ROW_ID_COLUMNS,
        when(isnull(old), "insert")
        .when(isnull(new), "delete")
        .otherwise("update")
        .alias("net_change"),
        case_by_table(SPECS, lambda spec: old[spec.name]["version"]).alias(
            "old_version"
        ),
        case_by_table(SPECS, lambda spec: new[spec.name]["version"]).alias(
            "new_version"
        ),
        case_by_table(SPECS, lambda spec: new[spec.name][spec.amount_column]).alias(
            "new_amount"
        ),
    )


def replay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore users as of ``RECOVERY_POINT`` from the backup and change log into a separate directory."""
    export = ParquetExport(spark, data_dir)
    backup = export.read(USERS_BACKUP)
    topics = export.new_topics(retained=True)
    return recover_table(
        USERS,
        backup,
        topics,
        BACKED_UP_AT,
        RECOVERY_POINT,
        new_scratch_path(spark, "recovered"),
    )
