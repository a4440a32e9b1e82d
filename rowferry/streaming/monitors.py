"""Streaming topic monitors: hourly health metrics and split-brain alerts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.times import (
    floor_div,
    to_epoch_micros,
    add_duration,
    duration_micros,
)
from rowferry.jobs.maintenance import build_expiry_writes
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.frames import ensure_parallelism, union_all
from rowferry.operators.health import AlertThresholds, hourly_health
from rowferry.operators.joins import matching
from rowferry.operators.log_audits import is_versioned_update
from rowferry.operators.offsets import PARTITION_KEYS
from rowferry.operators.skew import salted_join
from rowferry.session import checkpoint
from rowferry.sources.store import Snapshot, Store, Write, append, merge, replace
from rowferry.streaming.runner import Source, commit_once, start_service
from rowferry.tables import POSITION, POSITION_COLUMNS, Table, TableSpec

log = logging.getLogger(__name__)

HOURLY_HEALTH = Table(
    "hourly_health",
    {
        "topic": "string",
        "hour_start": "timestamp",
        "message_count": "bigint",
        "failed_count": "bigint",
        "error_rate": "double",
        "max_delay_seconds": "double",
        "severity": "string",
    },
    ("topic", "hour_start"),
)

_ROW_VERSION_COLUMNS = {
    "table_name": "string",
    "row_key": "string",
    "version": "bigint",
}
_CONFLICT_PAIR_COLUMNS = {
    **_ROW_VERSION_COLUMNS,
    "event_id_a": "string",
    "event_id_b": "string",
}
_OBSERVATION_COLUMNS = {
    **_ROW_VERSION_COLUMNS,
    "contour": "string",
    "event_id": "string",
    "period": "bigint",
}

CONFLICT_ALERTS = Table(
    "conflict_alerts", _CONFLICT_PAIR_COLUMNS, tuple(_CONFLICT_PAIR_COLUMNS)
)
# The first and last arrival time of each update, per time bucket (``period``) and micro-batch.
UPDATE_OBSERVATIONS = Table(
    "update_sightings",
    {**_OBSERVATION_COLUMNS, "first": "timestamp", "last": "timestamp"},
    tuple(_OBSERVATION_COLUMNS),
    aged_by="last",
)
# Each partition's latest arrival time, and the global watermark (``horizon``) before which observations expire.
CONFLICT_WATCH_PROGRESS = Table(
    "conflict_watch_progress",
    {
        "topic": "string",
        "partition_no": "int",
        "latest": "timestamp",
        "horizon": "timestamp",
    },
    tuple(PARTITION_KEYS),
)
# Updates that arrived so late that a matching observation may already have expired.
LATE_UPDATES = Table(
    "late_updates",
    {
        **POSITION_COLUMNS,
        **_ROW_VERSION_COLUMNS,
        "contour": "string",
        "event_id": "string",
        "msg_time": "timestamp",
    },
    POSITION,
)


def start_health_windows(
    source: Source,
    store: Store,
    specs: Sequence[TableSpec],
    contour: str,
    thresholds: AlertThresholds = AlertThresholds(),
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain ``HOURLY_HEALTH`` by upserting the hourly aggregates that each micro-batch changes.

    There is no watermark, so late messages still update their hour. The state is one row per topic and hour.
    """

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        store.commit(merge(HOURLY_HEALTH, batch_df))

    def build_health_stream(checkpoint_dir: str) -> DataFrame:
        return hourly_health(
            decode_and_validate(source(checkpoint_dir), specs), contour, thresholds
        )

    return start_service(
        build_health_stream,
        upsert,
        store,
        HOURLY_HEALTH.name,
        interval_seconds,
        output_mode="update",
    )


def start_conflict_watch(
    source: Source,
    store: Store,
    specs: Sequence[TableSpec],
    sites: tuple[str, str],
    conflict_window: timedelta = timedelta(seconds=30),
    allowed_lateness: timedelta = timedelta(minutes=10),
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Append to ``CONFLICT_ALERTS`` when both sites send the same version of a row within ``conflict_window``.

    Deliveries of an event are aggregated into observations before the join, so a burst of redeliveries
    costs no more than a single delivery. A stream-stream join would match every pair of duplicates.

    Observations expire once they could only match a message more than ``allowed_lateness`` behind the slowest
    partition, so a lagging partition causes no missed alerts. Updates that arrive even later are matched against
    the remaining observations, written to ``LATE_UPDATES`` and counted in a logged warning.
    """
    name = CONFLICT_ALERTS.name
    window_micros = duration_micros(conflict_window)

    def build_writes(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        events = decode_and_validate(ensure_parallelism(batch_df, "msg_offset"), specs)
        is_watched = is_valid() & is_versioned_update() & col("contour").isin(*sites)
        arrivals = checkpoint(
            events.select(*LATE_UPDATES.columns, is_watched.alias("is_watched"))
        )
        updates = arrivals.filter("is_watched")
        previous_progress = snapshot.read(CONFLICT_WATCH_PROGRESS)

        new_observations = checkpoint(_aggregate_observations(updates, window_micros))
        known_observations = checkpoint(
            matching(
                snapshot.read(UPDATE_OBSERVATIONS),
                new_observations,
                list(_ROW_VERSION_COLUMNS),
                ["event_id"],
            ).unionByName(new_observations)
        )
        existing_alerts = matching(
            snapshot.read(CONFLICT_ALERTS),
            new_observations,
            list(_ROW_VERSION_COLUMNS),
            ["event_id_a", "event_id_b"],
        )
        new_alerts = _find_conflict_pairs(
            known_observations, new_observations, sites, window_micros
        ).join(existing_alerts, list(_CONFLICT_PAIR_COLUMNS), "left_anti")

        late_updates = updates.filter(
            add_duration("msg_time", -conflict_window)
            < previous_progress.agg(F.max("horizon")).scalar()
        )
        if late_count := late_updates.count():
            log.warning(
                "%d updates came too late to be sure of their conflicts; see %s",
                late_count,
                LATE_UPDATES.name,
            )
        progress = checkpoint(
            _advance_progress(
                previous_progress, arrivals, conflict_window + allowed_lateness
            )
        )
        watermark = timestamp_micros(
            lit(progress.agg(F.max(to_epoch_micros("horizon"))).first()[0]).cast(
                "bigint"
            )
        )
        return [
            *build_expiry_writes(
                snapshot, UPDATE_OBSERVATIONS, col("last") < watermark
            ),
            append(
                UPDATE_OBSERVATIONS, new_observations.filter(col("last") >= watermark)
            ),
            append(CONFLICT_ALERTS, new_alerts),
            append(LATE_UPDATES, late_updates),
            replace(CONFLICT_WATCH_PROGRESS, progress),
        ]

    return start_service(
        source, commit_once(store, name, build_writes), store, name, interval_seconds
    )


def _advance_progress(
    progress: DataFrame, arrivals: DataFrame, retention: timedelta
) -> DataFrame:
    """Update partition progress with new arrivals. The watermark trails the slowest partition and never decreases."""
    combined_df = union_all(
        [progress, arrivals.select(*PARTITION_KEYS, col("msg_time").alias("latest"))]
    )
    partition_progress = combined_df.groupBy(*PARTITION_KEYS).agg(
        F.max("latest").alias("latest"), F.max("horizon").alias("horizon")
    )
    watermark_df = partition_progress.agg(
        greatest(add_duration(F.min("latest"), -retention), F.max("horizon"))
    )
    return partition_progress.withColumn("horizon", watermark_df.scalar())


def _aggregate_observations(updates: DataFrame, window_micros: int) -> DataFrame:
    by_period = updates.withColumn(
        "period", floor_div(to_epoch_micros("msg_time"), window_micros)
    ).groupBy(*_OBSERVATION_COLUMNS)
    return by_period.agg(
        F.min("msg_time").alias("first"), F.max("msg_time").alias("last")
    )


def _find_conflict_pairs(
    known_observations: DataFrame,
    new_observations: DataFrame,
    sites: tuple[str, str],
    window_micros: int,
) -> DataFrame:
    """Find conflicts between new and known observations. The join is salted to spread hot row versions across tasks.

    Each period is one conflict window long, so observations in the same period are always within the window.
    Those in adjacent periods are compared by their first and last arrival times.
    """
    candidate_periods = explode(sequence(col("period") - 1, col("period") + 1)).alias(
        "period"
    )
    exploded_df = new_observations.select(
        *_ROW_VERSION_COLUMNS,
        candidate_periods,
        struct("contour", "event_id", "first", "last").alias("other"),
    )
    joined_df = salted_join(
        known_observations,
        exploded_df,
        [*_ROW_VERSION_COLUMNS, "period"],
        "inner",
        salt_by=["event_id"],
    )
    is_within_window = (
        to_epoch_micros("first") - to_epoch_micros("other.last") <= window_micros
    ) & (to_epoch_micros("other.first") - to_epoch_micros("last") <= window_micros)
    event_id_a, event_id_b = (
        when(col("contour") == site, col("event_id")).otherwise(col("other.event_id"))
        for site in sites
    )
    conflicts = joined_df.filter(
        is_within_window & (col("contour") != col("other.contour"))
    )
    return conflicts.select(
        *_ROW_VERSION_COLUMNS,
        event_id_a.alias("event_id_a"),
        event_id_b.alias("event_id_b"),
    ).distinct()
