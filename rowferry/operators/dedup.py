"""Filter and deduplicate an at-least-once feed down to the events that still need to be applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from rowferry.functions.json_patterns import build_source_pattern
from rowferry.functions.reuse import built_once
from rowferry.operators import outcomes
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.frames import first_per_key
from rowferry.operators.joins import build_pushdown_filters, matching
from rowferry.operators.scans import Fold, prefix_scan
from rowferry.tables import DELIVERY_ORDER, TableSpec


@built_once
def delivery() -> Column:
    """Return the sort key that puts messages in delivery order."""
    return struct(*DELIVERY_ORDER)


@built_once
def is_from(contour: str) -> Column:
    """Return a predicate matching events sent by the site ``contour``. Events without a source never match."""
    return col("contour").eqNullSafe(contour)


def skip_own_events(events: DataFrame, contour: str) -> DataFrame:
    """Drop events that originated at this site, to prevent replication loops."""
    return events.filter(~is_from(contour))


def received_events(
    messages: DataFrame, specs: Sequence[TableSpec], contour: str
) -> DataFrame:
    """Return valid events from other sites, including duplicates. Most local events are dropped before parsing."""
    prefiltered_df = messages.filter(
        ~col("msg_value").rlike(build_source_pattern(contour))
    )
    return skip_own_events(decode_and_validate(prefiltered_df, specs), contour).filter(
        is_valid()
    )


def get_first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the first delivery and adding a ``deliveries`` count."""
    return first_per_key(
        events, ["event_id"], delivery(), count("*").alias("deliveries")
    )


def dedup_processed(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first delivery of each event id that is not already in ``ledger``."""
    return get_first_deliveries(events).join(
        ledger.select("event_id"), "event_id", "left_anti"
    )


def find_processed_ids(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``ledger`` ids found in ``events``. A small batch's ids are pushed down, avoiding a ledger shuffle."""
    (pushdown_filter,) = build_pushdown_filters(events.select("event_id"), ["event_id"])
    return matching(
        ledger.select("event_id").filter(pushdown_filter), events, ["event_id"]
    )


def classify_events(events: DataFrame, ledger: DataFrame, contour: str) -> DataFrame:
    """Add ``outcome`` to validated events: malformed, own, duplicate, invalid, or null if still to be applied.

    An event is a duplicate if its id is in ``ledger`` or on an earlier valid event from another site.
    ``events`` is read more than once, so it should be checkpointed.
    """
    stateless_outcome, step, fold, dedup_outcome = _classification_columns(contour)
    initial_steps = ledger.selectExpr(
        "event_id", "named_struct('takes_id', true) as step"
    )
    preclassified_df = events.withColumn("outcome", stateless_outcome)
    scanned_df = prefix_scan(
        preclassified_df.filter("outcome is null"),
        ["event_id"],
        DELIVERY_ORDER,
        step,
        fold,
        initial_steps,
    )
    return (
        scanned_df.withColumn("outcome", dedup_outcome)
        .drop("earlier", "turn")
        .union(preclassified_df.filter("outcome is not null"))
    )


@built_once
def _classification_columns(contour: str) -> tuple[Column, Column, Fold, Column]:
    """Build the stateless outcome (malformed or own), and the scan step, fold and outcome for all other events."""
    stateless_outcome = when(col("malformed"), outcomes.MALFORMED).when(
        is_from(contour), outcomes.OWN
    )
    dedup_outcome = when(col("earlier.takes_id"), outcomes.DUPLICATE).when(
        ~is_valid(), outcomes.INVALID
    )
    return (
        stateless_outcome,
        struct(is_valid().alias("takes_id")),
        Fold({"takes_id": bool_or("step.takes_id")}),
        dedup_outcome,
    )


def build_ledger_entries(
    events: DataFrame, now: datetime, *extra_columns: Column
) -> DataFrame:
    """Build the ledger rows that mark ``events`` as processed, with any ``extra_columns``."""
    return events.select(
        "event_id", "table_name", lit(now).alias("processed_at"), *extra_columns
    )
