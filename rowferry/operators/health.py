"""Replication health metrics: counts, lag, latency and alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from rowferry.functions.times import HOUR, floor_timestamp, seconds_between
from rowferry.operators import outcomes
from rowferry.operators.decode import is_valid
from rowferry.operators.dedup import get_first_deliveries, is_from
from rowferry.operators.frames import union_all
from rowferry.operators.offsets import PARTITION_KEYS, with_unread_flag
from rowferry.operators.outbox_reports import backlog_count
from rowferry.tables import POSITION

_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of a reported percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_500


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which an alert is raised."""

    lag_warning_seconds: float = 10
    lag_critical_seconds: float = 30
    unread_messages: int = 1_000
    error_rate: float = 0.01
    backlog_rows: int = 10_000


def _is_unusable(contour: str) -> Column:
    """Return whether a message is malformed or is an invalid event from another site."""
    return ~is_valid() & ~is_from(contour)


def _severity(is_warning: Column, is_critical: Column | bool = False) -> Column:
    return (
        when(lit(is_critical), "critical")
        .when(is_warning, "warning")
        .otherwise("ok")
        .alias("severity")
    )


def consumer_metrics(audit: DataFrame) -> DataFrame:
    """Return processed, skipped and failed message counts, the error rate and the next offset per partition.

    Locally produced messages count as skipped. Duplicates and stale versions are no-ops and count as processed.
    """
    is_skipped = col("outcome") == outcomes.OWN
    is_failed = col("outcome").isin(*outcomes.FAILED)
    return audit.groupBy(*PARTITION_KEYS).agg(
        (count("*") - count_if(is_skipped | is_failed)).alias("processed"),
        count_if(is_skipped).alias("skipped"),
        count_if(is_failed).alias("failed"),
        (count_if(is_failed) / count("*")).alias("error_rate"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )


def replication_lag(pending_events: DataFrame, now: datetime) -> DataFrame:
    """Return the number of events not yet applied per table, with the ages of the newest and oldest."""
    return pending_events.groupBy("table_name").agg(
        count("*").alias("waiting_events"),
        seconds_between(F.max("event_time"), now).alias("min_lag_seconds"),
        seconds_between(F.min("event_time"), now).alias("max_lag_seconds"),
    )


def health_alerts(
    events: DataFrame,
    offsets: DataFrame,
    outbox: DataFrame,
    contour: str,
    consumer_group: str,
    now: datetime,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return a site's replication lag, consumer lag, error rate and backlog, with ``observed`` and ``severity``."""
    is_pending = col("unread") & is_valid() & ~is_from(contour)
    metrics = with_unread_flag(events, offsets, consumer_group).agg(
        seconds_between(F.min(when(is_pending, col("event_time"))), now).alias(
            "replication_lag"
        ),
        count_if("unread").alias("consumer_lag"),
        try_divide(count_if(_is_unusable(contour)), count("*")).alias("error_rate"),
    )

    def build_alert(
        metric: str, warning_threshold: float, critical_threshold: float | None = None
    ) -> Column:
        observed = col(metric).cast("double")
        severity = _severity(
            observed > warning_threshold,
            critical_threshold is not None and observed > critical_threshold,
        )
        return struct(lit(metric).alias("metric"), observed.alias("observed"), severity)

    alerts = array(
        build_alert(
            "replication_lag",
            thresholds.lag_warning_seconds,
            thresholds.lag_critical_seconds,
        ),
        build_alert("consumer_lag", thresholds.unread_messages),
        build_alert("error_rate", thresholds.error_rate),
        build_alert("backlog", thresholds.backlog_rows),
    )
    return metrics.withColumn("backlog", backlog_count(outbox).scalar()).select(
        inline(alerts)
    )


def hourly_health(
    events: DataFrame, contour: str, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return volume, error rate and maximum transport delay per topic and hour. Also supports streaming input."""
    max_delay = col("max_delay_seconds")
    error_rate = col("error_rate")
    failed_count = count_if(_is_unusable(contour))
    hourly_metrics = events.groupBy(
        "topic", floor_timestamp("msg_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        failed_count.alias("failed_count"),
        (failed_count / count("*")).alias("error_rate"),
        F.max(when(is_valid(), seconds_between("event_time", "msg_time"))).alias(
            "max_delay_seconds"
        ),
    )
    is_warning = (max_delay > thresholds.lag_warning_seconds) | (
        error_rate > thresholds.error_rate
    )
    return hourly_metrics.select(
        "*", _severity(is_warning, max_delay > thresholds.lag_critical_seconds)
    )


def latency_percentiles(
    outbox: DataFrame, received: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return latency percentiles in seconds per table: capture to ``publish``, and remote send to ``apply``."""
    publish_latencies = outbox.filter("published").select(
        lit("publish").alias("stage"),
        "table_name",
        seconds_between("created_at", "published_at").alias("seconds"),
    )
    first_deliveries = get_first_deliveries(
        received.select(*POSITION, "event_id", "table_name", "event_time")
    )
    apply_latencies = first_deliveries.join(
        ledger.select("event_id", "processed_at"), "event_id"
    ).select(
        lit("apply").alias("stage"),
        "table_name",
        seconds_between("event_time", "processed_at").alias("seconds"),
    )
    percentiles = percentile_approx(
        "seconds", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        union_all([publish_latencies, apply_latencies])
        .filter(isnotnull("seconds"))
        .groupBy("stage", "table_name")
        .agg(
            count("*").alias("samples"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )
