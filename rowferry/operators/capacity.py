"""Capacity planning for publishers, consumers and state, based on historical traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from rowferry.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    floor_timestamp,
    to_epoch_micros,
    duration_micros,
    utc_date,
)
from rowferry.operators.skew import hash_slot
from rowferry.session import checkpoint

# Load classes as (name, minimum peak in events per second, required publishers).
LOAD_CLASSES = (("low", 0, 1), ("medium", 100, 2), ("high", 501, 5))

# A HyperLogLog sketch with 2^15 registers has a relative error of about 0.6 percent.
_SKETCH_BITS = 15
_HOURS_PER_DAY = DAY // HOUR


def publisher_sizing(outbox: DataFrame) -> DataFrame:
    """Return each hour's peak rate of captured changes per second and the number of publishers it requires."""
    counts_per_second = (
        outbox.filter(isnotnull("created_at"))
        .groupBy(floor_timestamp("created_at", SECOND).alias("second"))
        .count()
    )
    hourly_stats = counts_per_second.groupBy(
        floor_timestamp("second", HOUR).alias("hour_start")
    ).agg(
        F.sum("count").alias("event_count"),
        F.max("count").alias("peak_per_second"),
        min_by("second", struct(-col("count"), "second")).alias("peak_second"),
    )
    load_class_cases = (
        when(
            col("peak_per_second") >= min_peak,
            struct(
                lit(name).alias("load_class"), lit(publishers).alias("min_publishers")
            ),
        )
        for name, min_peak, publishers in reversed(LOAD_CLASSES)
    )
    return hourly_stats.withColumn("load", coalesce(*load_class_cases)).select(
        *hourly_stats.columns, "load.*"
    )


def estimate_changed_rows(messages: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct keys per topic, for each date and for the trailing ``window_days`` ending on that date.

    One sketch is built per date and merged over the window, so the keys themselves are never shuffled.
    """
    # Hash the keys first because the sketch ignores empty strings.
    key_hash = when(isnotnull("msg_key"), xxhash64("msg_key"))
    daily_sketches = messages.groupBy(
        "topic", utc_date("msg_time").alias("msg_date")
    ).agg(
        count("*").alias("message_count"),
        hll_sketch_agg(key_hash, _SKETCH_BITS).alias("keys"),
    )
    trailing_window = (
        Window.partitionBy("topic")
        .orderBy(unix_date("msg_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "topic",
        "msg_date",
        "message_count",
        hll_sketch_estimate("keys").alias("keys_day"),
        hll_sketch_estimate(hll_union_agg("keys").over(trailing_window)).alias(
            "keys_week"
        ),
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of all keyed messages, with exact counts.

    The first pass counts messages per hash slot. At most ``1 / min_share`` slots can reach the threshold,
    and only the keys in those slots are counted individually.
    """
    group_keys = ["topic", "msg_key"]
    keyed_messages = messages.filter(isnotnull("msg_key")).withColumn(
        "slot", hash_slot(group_keys)
    )
    slot_counts = keyed_messages.groupBy("slot").count()
    is_heavy = col("count") / col("total_messages") >= min_share
    heavy_slots = slot_counts.withColumn(
        "total_messages", slot_counts.agg(F.sum("count")).scalar()
    ).filter(is_heavy)
    key_counts = (
        keyed_messages.join(broadcast(heavy_slots.drop("count")), "slot")
        .groupBy(*group_keys, "total_messages")
        .count()
    )
    return key_counts.filter(is_heavy).select(
        *group_keys, col("count").alias("estimated_messages"), "total_messages"
    )


def forecast_load(messages: DataFrame, forecast_start: datetime) -> DataFrame:
    """Forecast each topic's hourly message count for the 24 hours from ``forecast_start``, using earlier days.

    ``predicted`` is the forecast, ``actual`` the observed count, and ``baseline`` that hour's historical mean.
    """
    hour_offset = floor_div(
        to_epoch_micros("msg_time") - to_epoch_micros(forecast_start),
        duration_micros(HOUR),
    )
    hourly_loads = checkpoint(
        messages.filter(col("msg_time") < forecast_start + DAY)
        .groupBy(
            "topic",
            floor_div(hour_offset, _HOURS_PER_DAY).alias("day"),
            pmod(hour_offset, lit(_HOURS_PER_DAY)).alias("hour"),
        )
        .agg(count("*").alias("load"))
    )
    model = fit_daily_pattern(hourly_loads.filter(col("day") < 0))
    return model.join(
        hourly_loads.filter(col("day") == 0), ["topic", "hour"], "left"
    ).select(
        "topic",
        timestamp_micros(
            to_epoch_micros(forecast_start) + col("hour") * duration_micros(HOUR)
        ).alias("hour_start"),
        "predicted",
        zeroifnull("load").alias("actual"),
        "baseline",
    )


def fit_daily_pattern(hourly_loads: DataFrame) -> DataFrame:
    """Compute the ``predicted`` and mean (``baseline``) load per topic and hour from each ``day``'s ``load``.

    Each hour starts from a trimmed mean that drops its busiest and quietest day, which excludes an outage
    and the burst after it. This is then shrunk toward the daily profile pooled across topics, to the extent
    that Poisson noise explains the topic's deviation from that profile (James-Stein shrinkage).
    """
    num_days = max(hourly_loads.select("day").distinct().count(), 1)
    total_load = F.sum("load")
    min_load = when(count("load") == num_days, F.min("load")).otherwise(0)
    trimmed_mean = (
        (total_load - F.max("load") - min_load) / (num_days - 2)
        if num_days > 3
        else total_load / num_days
    )
    hours = explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    estimates = (
        hourly_loads.select("topic")
        .distinct()
        .withColumn("hour", hours)
        .join(hourly_loads, ["topic", "hour"], "left")
        .groupBy("topic", "hour")
        .agg(
            zeroifnull(total_load / num_days).alias("baseline"),
            zeroifnull(trimmed_mean).alias("own"),
        )
    )

    def sum_over(partition_column: str, value: Column) -> Column:
        """Sum over the partition in a fixed order, so that floating-point results are reproducible."""
        window = Window.partitionBy(partition_column).orderBy("topic", "hour")
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    topic_mean, prior_mean, pooled_load, shrinkage = map(
        col, ("own", "shared", "pooled", "pull")
    )
    noise_variance = sum_over("topic", col("baseline") / num_days)
    squared_deviation = sum_over("topic", (topic_mean - prior_mean) ** 2)
    return (
        estimates.withColumn("pooled", sum_over("hour", topic_mean))
        .withColumn(
            "shared",
            zeroifnull(
                try_divide(
                    pooled_load * sum_over("topic", topic_mean),
                    sum_over("topic", pooled_load),
                )
            ),
        )
        .withColumn(
            "pull", least(try_divide(noise_variance, squared_deviation), lit(1.0))
        )
        .select(
            "topic",
            "hour",
            ((1 - shrinkage) * topic_mean + shrinkage * prior_mean).alias("predicted"),
            "baseline",
        )
    )
