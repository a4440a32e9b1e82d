"""Keyed, partitioned message logs, the only transport between sites."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from rowferry.operators.numbering import NumberedRows
from rowferry.operators.offsets import (
    Positions,
    filter_by_arrival_time,
    end_offsets,
    prune_by_min_offset,
    filter_by_topics,
)
from rowferry.sources.store import Snapshot, Store, append, retry_on_conflict
from rowferry.tables import MESSAGES

END_OFFSET = "end_offset"


class Topics(Protocol):
    """Transport interface for publishers and consumers. Messages are read with the ``MESSAGES`` schema."""

    def send(self, messages: NumberedRows, now: datetime) -> None:
        """Write ``topic``, ``msg_key`` and ``msg_value``, blocking until they are durable.

        Messages with the same key are delivered in ``seq`` order.
        """

    def read(
        self,
        names: Sequence[str] | None = None,
        start: Positions | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read retained messages that arrived in ``[since, until)`` from the named topics, or all topics.

        Messages below their partition's ``start`` offset may be omitted.
        """

    def stream(
        self,
        checkpoint_dir: str | None = None,
        names: Sequence[str] | None = None,
        start: Positions | None = None,
    ) -> DataFrame:
        """Read the topics as a stream in which each partition's offsets increase across micro-batches.

        Restartable readers should pass their ``checkpoint_dir``.
        """

    def end_offsets(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return each partition's end offset: the ``next_offset`` of a fully caught-up reader."""


class FolderTopics:
    """Topics backed by a Parquet log in a dedicated store that all sites can access.

    Offsets come from a single global counter. They therefore have gaps within a partition, but delivery
    order matches send order exactly, and sending needs no shuffle regardless of key skew.
    """

    def __init__(self, store: Store, num_partitions: int = 12) -> None:
        if num_partitions < 1:
            raise ValueError("partitions must be at least 1")
        self.store = store
        self.partitions = num_partitions

    def send(self, messages: NumberedRows, now: datetime) -> None:
        """Append the messages in a single commit, retrying with later offsets if another site commits first."""
        if messages.total:
            retry_on_conflict(lambda: self._append(messages, now))

    def read(
        self,
        names: Sequence[str] | None = None,
        start: Positions | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read retained messages from the named topics, or all topics. All bounds are pushed down to the files."""
        return filter_by_arrival_time(
            prune_by_min_offset(
                filter_by_topics(self.store.read(MESSAGES), names), start
            ),
            since,
            until,
        )

    def stream(
        self,
        checkpoint_dir: str | None = None,
        names: Sequence[str] | None = None,
        start: Positions | None = None,
    ) -> DataFrame:
        """Stream the retained messages and all later ones. A send is never split across micro-batches."""
        return prune_by_min_offset(
            filter_by_topics(self.store.stream(MESSAGES, checkpoint_dir), names), start
        )

    def end_offsets(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return each partition's highest retained offset plus one."""
        return end_offsets(self.read(names))

    def _append(self, messages: NumberedRows, now: datetime) -> None:
        snapshot = self.store.snapshot()
        base_offset = end_offset(snapshot)
        records = messages.rows.withColumns(
            {
                "partition_no": pmod(xxhash64("msg_key"), lit(self.partitions)),
                "msg_offset": col("seq") - 1 + base_offset,
                "msg_time": lit(now),
            }
        )
        snapshot.commit(
            append(MESSAGES, records), marks={END_OFFSET: base_offset + messages.total}
        )


def end_offset(log: Snapshot) -> int:
    """Return the next available offset. It is persisted as a mark so that offsets are not reused after messages expire."""
    if END_OFFSET in log.marks or not log.holds(MESSAGES):
        return log.marks.get(END_OFFSET, 0)
    return log.read(MESSAGES).agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]
