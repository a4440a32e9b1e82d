"""Outbox count, age and rate metrics. None of these reports parse payloads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from rowferry.functions.times import (
    DAY,
    HOUR,
    floor_div,
    to_epoch_micros,
    seconds_between,
    duration_micros,
)
from rowferry.operators.frames import with_rank, top_n, union_all
from rowferry.operators.numbering import with_running_totals
from rowferry.operators.outbox import is_pending, pending
from rowferry.tables import LEDGER, OUTBOX


def _status_counts() -> list[Column]:
    return [
        count("*").alias("total_events"),
        count_if("published").alias("published_events"),
        count_if(is_pending()).alias("unpublished_events"),
    ]


def _payload_bytes(column: str) -> Column:
    return zeroifnull(F.sum(octet_length(column))).alias("payload_bytes")


def _filter_stale_pending(
    outbox: DataFrame, now: datetime, stale_after: timedelta
) -> DataFrame:
    return pending(outbox).filter(col("created_at") < now - stale_after)


def backlog_count(outbox: DataFrame) -> DataFrame:
    """Return a single row with the number of pending rows."""
    return pending(outbox).agg(count("*").alias("pending_count"))


def backlog_by_table_operation(outbox: DataFrame) -> DataFrame:
    """Summarize pending rows per table and operation, ranked by descending count."""
    backlog = (
        pending(outbox)
        .groupBy("table_name", "operation")
        .agg(
            count("*").alias("pending_count"),
            F.min("created_at").alias("oldest_event"),
            F.max("created_at").alias("newest_event"),
        )
    )
    return with_rank(backlog, desc("pending_count"), "table_name", "operation")


def outbox_totals(outbox: DataFrame) -> DataFrame:
    """Return a single row with total, published and pending counts and the total payload size in bytes."""
    return outbox.agg(*_status_counts(), _payload_bytes("record_data"))


def publish_status_by_table(outbox: DataFrame) -> DataFrame:
    """Count total, published and pending rows per table."""
    return outbox.groupBy("table_name").agg(*_status_counts())


def stale_backlog(
    outbox: DataFrame, now: datetime, stale_after: timedelta = HOUR
) -> DataFrame:
    """Summarize rows pending for longer than ``stale_after``, per table."""
    stale_by_table = _filter_stale_pending(outbox, now, stale_after).groupBy(
        "table_name"
    )
    return stale_by_table.agg(
        count("*").alias("stale_count"), F.min("created_at").alias("oldest_event")
    )


def stuck_events(
    outbox: DataFrame, now: datetime, limit: int = 20, stale_after: timedelta = HOUR
) -> DataFrame:
    """Return the oldest ``limit`` rows pending for longer than ``stale_after``, with their age."""
    oldest = top_n(
        _filter_stale_pending(outbox, now, stale_after), limit, "created_at", "id"
    )
    age = seconds_between("created_at", now).alias("age_seconds")
    return oldest.select("id", "rank_no", "table_name", "operation", "created_at", age)


def operation_distribution(outbox: DataFrame) -> DataFrame:
    """Count all rows per table and operation, ranked by descending count."""
    counts = outbox.groupBy("table_name", "operation").agg(
        count("*").alias("event_count")
    )
    return with_rank(counts, desc("event_count"), "table_name", "operation")


def recent_activity(
    outbox: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Count rows captured per table in the ``lookback`` period, ranked by descending count."""
    recent = outbox.filter(col("created_at") > now - lookback)
    counts = recent.groupBy("table_name").agg(count("*").alias("event_count"))
    return with_rank(counts, desc("event_count"), "table_name")


def change_rate(
    outbox: DataFrame, now: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Compute each table's event count and seconds per event (time span / count) in the ``lookback`` period."""
    return (
        outbox.filter(col("created_at") > now - lookback)
        .groupBy("table_name")
        .agg(
            count("*").alias("event_count"),
            F.min("created_at").alias("first_event"),
            F.max("created_at").alias("last_event"),
        )
        .withColumn(
            "avg_seconds_per_event",
            seconds_between("first_event", "last_event") / col("event_count"),
        )
    )


def service_table_sizes(outbox: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return row counts and payload sizes in bytes for the outbox and the ledger."""
    return union_all(
        df.agg(
            lit(table.name).alias("service_table"),
            count("*").alias("row_count"),
            _payload_bytes(payload_column),
        )
        for table, df, payload_column in (
            (OUTBOX, outbox, "record_data"),
            (LEDGER, ledger, "event_id"),
        )
    )


def outbox_lag(outbox: DataFrame, now: datetime) -> DataFrame:
    """Return a single row with the ages of the newest and oldest pending rows. The oldest reveals a stuck queue."""
    return pending(outbox).agg(
        count("*").alias("pending_count"),
        seconds_between(F.max("created_at"), now).alias("newest_lag_seconds"),
        seconds_between(F.min("created_at"), now).alias("oldest_lag_seconds"),
    )


def publisher_metrics(outbox: DataFrame) -> DataFrame:
    """Summarize published batches, identified by ``published_at``, with a running total of rows."""
    batches = (
        outbox.filter(isnotnull("published_at"))
        .groupBy("published_at")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            seconds_between(F.min("created_at"), "published_at").alias(
                "longest_wait_seconds"
            ),
        )
    )
    measures = {"batch_no": lit(1), "total_processed": col("row_count")}
    batches_with_totals = with_running_totals(batches, ["published_at"], measures)
    return batches_with_totals.select(
        "published_at", "batch_no", *batches.columns[1:], "total_processed"
    )


def backlog_timeline(
    outbox: DataFrame, start: datetime, end: datetime, interval: timedelta
) -> DataFrame:
    """Compute each table's backlog size and oldest pending age at regular ticks from ``start`` to ``end``.

    Each row is pending for a range of ticks, so deltas are emitted only at the range boundaries. The
    oldest pending row at a tick is the oldest row whose range ends at or after that tick.
    """
    interval_micros = duration_micros(interval)
    max_tick = (end - start) // interval

    def get_last_tick_before(timestamp_column: str) -> Column:
        return floor_div(
            to_epoch_micros(timestamp_column) - to_epoch_micros(start) - 1,
            interval_micros,
        )

    first_tick = greatest(get_last_tick_before("created_at") + 1, lit(0))
    last_tick = when(is_pending(), max_tick).otherwise(
        least(get_last_tick_before("published_at"), lit(max_tick))
    )
    in_backlog = (
        isnotnull("created_at")
        & (is_pending() | isnotnull("published_at"))
        & (first_tick <= last_tick)
    )
    boundaries = array(
        struct(
            first_tick.alias("tick_no"),
            lit(-1).alias("change"),
            lit(None).alias("since"),
        ),
        struct(
            (last_tick + 1).alias("tick_no"),
            lit(1).alias("change"),
            col("created_at").alias("since"),
        ),
    )
    deltas = outbox.filter(in_backlog).select("table_name", inline(boundaries))
    all_ticks = explode(sequence(lit(0), lit(max_tick)))
    deltas_by_tick = (
        union_all(
            [
                deltas,
                outbox.select("table_name").distinct().withColumn("tick_no", all_ticks),
            ]
        )
        .groupBy("table_name", "tick_no")
        .agg(F.sum("change").alias("change"), F.min("since").alias("since"))
    )

    descending_window = Window.partitionBy("table_name").orderBy(desc("tick_no"))
    later_ticks = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    tick_time = timestamp_micros(
        to_epoch_micros(start) + col("tick_no") * interval_micros
    )
    return (
        deltas_by_tick.withColumns(
            {
                "backlog": F.sum("change").over(later_ticks),
                "since": F.min("since").over(later_ticks),
            }
        )
        .filter(col("tick_no") <= max_tick)
        .select(
            tick_time.alias("tick"),
            "table_name",
            zeroifnull("backlog").alias("backlog"),
            when(col("backlog") > 0, seconds_between("since", tick_time)).alias(
                "oldest_age_seconds"
            ),
        )
    )
