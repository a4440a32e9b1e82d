"""Read-only operational reports on the outbox, the ledger and the topics."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import capacity, health, inspection, offsets, outbox_reports
from rowferry.operators.dedup import classify_events
from rowferry.plans.shop import AS_OF, CONSUMER, SITE, SPECS, USERS, ParquetExport
from rowferry.session import checkpoint
from rowferry.tables import LEDGER, MESSAGES, OFFSETS, OUTBOX, POSITION

TIMELINE_SPAN = timedelta(days=10)
TIMELINE_STEP = timedelta(minutes=10)
FORECAST_DAY = datetime(2024, 1, 29, tzinfo=UTC)


def _read_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetExport(spark, data_dir).read(OUTBOX)


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unpublished outbox rows."""
    return outbox_reports.backlog_count(_read_outbox(spark, data_dir))


def backlog_by_table_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog per table and operation with its oldest and newest row, largest first."""
    return outbox_reports.backlog_by_table_operation(_read_outbox(spark, data_dir))


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's backlog size and age at ten-minute intervals over ten days to reveal publisher outages."""
    start_time = AS_OF - TIMELINE_SPAN + TIMELINE_STEP
    return outbox_reports.backlog_timeline(
        _read_outbox(spark, data_dir), start_time, AS_OF, TIMELINE_STEP
    )


def outbox_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, published and pending outbox row counts, and the payload size."""
    return outbox_reports.outbox_totals(_read_outbox(spark, data_dir))


def publish_status_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, published and pending outbox row counts per table."""
    return outbox_reports.publish_status_by_table(_read_outbox(spark, data_dir))


def stale_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with rows that have been pending for over an hour."""
    return outbox_reports.stale_backlog(_read_outbox(spark, data_dir), AS_OF)


def stuck_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty oldest rows that have been pending for over an hour."""
    return outbox_reports.stuck_events(_read_outbox(spark, data_dir), AS_OF)


def operation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbox rows per table and operation, highest count first."""
    return outbox_reports.operation_distribution(_read_outbox(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's captured changes in the last hour, highest count first."""
    return outbox_reports.recent_activity(_read_outbox(spark, data_dir), AS_OF)


def change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's change rate over the last day."""
    return outbox_reports.change_rate(_read_outbox(spark, data_dir), AS_OF)


def service_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and payload bytes of the outbox and the ledger."""
    export = ParquetExport(spark, data_dir)
    return outbox_reports.service_table_sizes(export.read(OUTBOX), export.read(LEDGER))


def outbox_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher lag, measured from the newest and oldest pending rows."""
    return outbox_reports.outbox_lag(_read_outbox(spark, data_dir), AS_OF)


def publisher_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and maximum wait time of each published batch, with a running total."""
    return outbox_reports.publisher_metrics(_read_outbox(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest outbox rows."""
    return inspection.latest_events(_read_outbox(spark, data_dir), SPECS)


def latest_event_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest outbox row for each table."""
    latest = inspection.latest_events_by_table(_read_outbox(spark, data_dir))
    return latest.select("table_name", "id", "operation", "record_data", "created_at")


def update_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old name, new name and new version for the ten latest user updates."""
    return inspection.update_diffs(_read_outbox(spark, data_dir), USERS, "name")


def deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and last values of each table's most recently deleted row."""
    return inspection.deleted_rows(_read_outbox(spark, data_dir), SPECS, "name")


def recent_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest ledger entries."""
    return inspection.recent_processed(ParquetExport(spark, data_dir).read(LEDGER))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's replication lag, measured as the age of the events not yet applied at this site."""
    return health.replication_lag(
        ParquetExport(spark, data_dir).fresh_events("table_name", "event_time"), AS_OF
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unconsumed messages per consumer group, topic and partition."""
    export = ParquetExport(spark, data_dir)
    return offsets.consumer_lag(export.read(MESSAGES), export.read(OFFSETS))


def consumer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed, skipped and failed counts per partition from a dry run over all messages.

    Under last-write-wins, no event fails conflict resolution, so the replica tables need not be read.
    """
    export = ParquetExport(spark, data_dir)
    events = checkpoint(
        export.events().select(
            *POSITION, "event_id", "contour", "malformed", "reject_reason"
        )
    )
    return health.consumer_metrics(classify_events(events, export.read(LEDGER), SITE))


def health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check replication lag, consumer lag, error rate and backlog against their alert thresholds."""
    export = ParquetExport(spark, data_dir)
    return health.health_alerts(
        export.events(),
        export.read(OFFSETS),
        export.read(OUTBOX),
        SITE,
        CONSUMER.group,
        AS_OF,
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail latency of the publish and apply stages per table."""
    export = ParquetExport(spark, data_dir)
    return health.latency_percentiles(
        export.read(OUTBOX), export.received_events(), export.read(LEDGER)
    )


def publisher_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's peak capture rate and the number of publishers it requires."""
    return capacity.publisher_sizing(_read_outbox(spark, data_dir))


def changed_rows_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed rows per topic for each day and its trailing week."""
    return capacity.estimate_changed_rows(ParquetExport(spark, data_dir).read(MESSAGES))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in the topics."""
    return capacity.find_heavy_hitters(ParquetExport(spark, data_dir).read(MESSAGES))


def topic_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly load on ``FORECAST_DAY`` from the preceding days, alongside the actual load."""
    return capacity.forecast_load(
        ParquetExport(spark, data_dir).read(MESSAGES), FORECAST_DAY
    )
