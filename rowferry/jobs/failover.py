"""Failover: promote this site to active."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowferry.jobs.capture import capture_writes
from rowferry.jobs.consumer import Consumer
from rowferry.operators import outcomes
from rowferry.settings import REPLICATION_WRITER
from rowferry.sources.store import Write, append
from rowferry.sources.topics import Topics
from rowferry.tables import TAKEOVER_CHANGES, TRIGGER


def fail_over(
    consumer: Consumer,
    topics: Topics,
    writes: DataFrame,
    writer: str = REPLICATION_WRITER,
) -> int:
    """Catch up with the other sites, then apply local writes to the tables in trigger mode.

    Catching up first means each write increments the peer's latest version, so the peer will accept it. Events
    applied during catch-up are recorded in ``TAKEOVER_CHANGES``. If either phase is interrupted, a rerun resumes
    from the last commit. Returns the number of writes captured.
    """
    with consumer.store.turn:
        dataclasses.replace(consumer, journal=_append_applied_events).drain(
            consumer.backlog(topics)
        )
        return capture_writes(
            consumer.store,
            writes,
            [spec for spec in consumer.specs if spec.mode == TRIGGER],
            writer,
        )


def _append_applied_events(audit: DataFrame) -> Write:
    return append(
        TAKEOVER_CHANGES, audit.filter(col("outcome").isin(*outcomes.APPLIED))
    )
