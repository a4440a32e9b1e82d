"""Consume other sites' events from the topics and apply them to this site's tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from rowferry.jobs.batches import split_into_batches
from rowferry.operators import outcomes
from rowferry.operators.apply import CHANGE_COLUMNS, compute_net_changes
from rowferry.operators.conflicts import resolve_conflicts, requires_after_image
from rowferry.operators.dead_letters import (
    build_dead_letter_messages,
    dead_letters,
    get_pending_retries,
)
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.dedup import (
    is_from,
    find_processed_ids,
    build_ledger_entries,
    classify_events,
    skip_own_events,
)
from rowferry.operators.enforcement import (
    enforce_foreign_keys,
    links_to,
    sets_foreign_key,
)
from rowferry.operators.foreign_keys import links_only
from rowferry.operators.frames import empty, ensure_parallelism, union_all
from rowferry.operators.health import consumer_metrics
from rowferry.operators.joins import matching, never_broadcast
from rowferry.operators.mixed import ROW_JOIN_KEYS, MixedRows, find_tables_in_feed
from rowferry.operators.numbering import assign_row_numbers
from rowferry.operators.offsets import (
    Positions,
    advance_offsets,
    with_commit_metadata,
    get_committed_positions,
    filter_by_topics,
    filter_unread,
)
from rowferry.session import (
    checkpoint,
    disposable_staging,
    run_in_parallel,
    stage_as_parquet,
)
from rowferry.settings import ERROR, LATEST, Clock, ConsumerSettings, utc_now
from rowferry.sources.store import (
    Snapshot,
    Store,
    Write,
    append,
    merge,
    merge_changes,
    replace,
)
from rowferry.sources.topics import Topics
from rowferry.tables import (
    CONSUMER_METRICS,
    DEAD_LETTERS,
    DELETE,
    DELIVERY_ORDER,
    LEDGER,
    MESSAGES,
    OFFSETS,
    POSITION,
    TableSpec,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """Applies batches of messages to the replica tables in a store.

    A batch's row changes, ledger entries, dead letters, metrics and offsets are committed atomically. A crash
    therefore never loses a change or applies one twice, and the result does not depend on batch boundaries.

    Methods that process a single batch return an *audit* DataFrame: one row per message with its position,
    ``attempt``, ``outcome``, the event's columns and the ``stored_version`` it was compared against.

    Attributes:
        announce_to: topics that dead letters are also published to, at least once.
        journal: callback that builds an extra write from each batch's audit, committed with that batch.
    """

    store: Store
    specs: Sequence[TableSpec]
    settings: ConsumerSettings
    clock: Clock = utc_now
    announce_to: Topics | None = None
    journal: Callable[[DataFrame], Write] | None = None

    def join(self, topics: Topics) -> Positions:
        """Return the offsets the group resumes from. A new group starting at ``latest`` skips existing messages."""
        snapshot = self.store.snapshot()
        group = self.settings.group
        offsets = snapshot.read(OFFSETS)
        joined_mark = f"joined:{group}"
        positions = get_committed_positions(offsets, group)
        if self.settings.start != LATEST or positions or joined_mark in snapshot.marks:
            return positions
        end_offsets = with_commit_metadata(
            topics.end_offsets(self.settings.topics), group, self.clock()
        )
        snapshot = snapshot.commit(
            replace(OFFSETS, advance_offsets(offsets, end_offsets)),
            marks={joined_mark: 1},
        )
        return get_committed_positions(snapshot.read(OFFSETS), group)

    def backlog(self, topics: Topics) -> DataFrame:
        """Return the retained messages, pruning most of those the group has already consumed."""
        return topics.read(self.settings.topics, start=self.join(topics))

    def catch_up(self, topics: Topics) -> DataFrame:
        """Consume all messages from the group's committed offsets onward as a single batch."""
        return self.consume(ensure_parallelism(self.backlog(topics), "msg_offset"))

    def drain(self, messages: DataFrame) -> None:
        """Consume messages in delivery order, committing and logging each batch of ``max_batch_messages``."""
        batch_size = self.settings.max_batch_messages
        if batch_size is None:
            self.consume(ensure_parallelism(messages, "msg_offset"))
            return
        backlog = assign_row_numbers(
            self._unread(messages, self.store.read(OFFSETS)), "seq", DELIVERY_ORDER
        )
        for batch in split_into_batches(
            self.store, "consumer", backlog, batch_size, "msg_offset", "msg_time"
        ):
            with disposable_staging(self.store.spark):
                self.consume(
                    batch.rows.repartition(
                        self.store.spark.sparkContext.defaultParallelism
                    ),
                    *batch.report,
                )

    def consume(self, messages: DataFrame, *extra_writes: Write) -> DataFrame:
        """Process the ``messages`` the group has not read yet, plus any held changes that are due for retry."""
        snapshot = self.store.snapshot()
        now = self.clock()
        group = self.settings.group
        offsets = snapshot.read(OFFSETS)
        dead_letters_df = snapshot.read(DEAD_LETTERS)
        unread = self._unread(messages, offsets)
        batch = unread.selectExpr(
            *POSITION, "msg_value", "1 as attempt", "false as retry", "true as due"
        )
        if self.settings.enforce_foreign_keys:
            held = get_pending_retries(
                dead_letters_df, now, self.settings.retry
            ).filter(col("reason") == outcomes.FOREIGN_KEY)
            batch = batch.unionByName(
                held.drop("reason").withColumn("retry", lit(True))
            )

        # Conflicts are not in the ledger, so deduplicate against them too; a redelivery must not fail a second time.
        conflicts = dead_letters_df.filter(col("reason") == outcomes.CONFLICT)
        audit, writes = self._handle(
            snapshot, batch, union_all([snapshot.read(LEDGER), conflicts]), now
        )
        if not writes:
            return audit
        if self.settings.enforce_foreign_keys:
            writes.append(_delete_resolved_dead_letters(audit))
        metrics = with_commit_metadata(
            consumer_metrics(audit.filter("not retry")), group, now
        )
        writes += [
            append(CONSUMER_METRICS, metrics),
            replace(OFFSETS, advance_offsets(offsets, metrics)),
        ]
        snapshot.commit(*writes, *extra_writes)
        _log_counts(group, metrics)
        return audit

    def retry_held_changes(self) -> DataFrame:
        """Retry due changes held by a foreign key violation, without waiting for new messages."""
        return self.consume(empty(self.store.spark, MESSAGES.schema))

    def redrive(self) -> DataFrame:
        """Retry the dead letters that are due. Failures record another attempt; the rest are removed."""
        snapshot = self.store.snapshot()
        retries = get_pending_retries(
            snapshot.read(DEAD_LETTERS), self.clock(), self.settings.retry
        )
        is_held = (
            col("reason") == outcomes.FOREIGN_KEY
        ) & self.settings.enforce_foreign_keys
        return self.retry(snapshot, retries.filter(col("due") | is_held))

    def retry(self, snapshot: Snapshot, retries: DataFrame) -> DataFrame:
        """Retry the given dead letters of a snapshot, in the schema returned by ``get_pending_retries``."""
        batch = retries.withColumn("retry", lit(True))
        audit, writes = self._handle(
            snapshot, batch, snapshot.read(LEDGER), self.clock()
        )
        if writes:
            snapshot.commit(*writes, _delete_resolved_dead_letters(audit))
        return audit

    def announce(self, dead_letters_df: DataFrame, now: datetime) -> None:
        """Publish dead letters to the dead-letter topic if ``announce_to`` is set."""
        if self.announce_to:
            self.announce_to.send(
                build_dead_letter_messages(
                    dead_letters_df, self.settings.dead_letter_topic
                ),
                now,
            )

    def _unread(self, messages: DataFrame, offsets: DataFrame) -> DataFrame:
        return filter_unread(
            filter_by_topics(messages, self.settings.topics),
            offsets,
            self.settings.group,
        )

    def _handle(
        self,
        snapshot: Snapshot,
        batch: DataFrame,
        seen_events: DataFrame,
        now: datetime,
    ) -> tuple[DataFrame, list[Write]]:
        """Deduplicate a batch against ``seen_events`` and return its audit and the writes to commit (none if empty).

        The batch is decoded and staged once. Classification and conflict resolution run without row images and raw
        payloads, which are joined back on ``line`` only for events that are applied or fail.
        """
        events = self._decoded(batch)
        affected_specs = find_tables_in_feed(
            events.filter(self._may_apply()), self.specs
        )
        if not affected_specs and events.isEmpty():
            return (
                _build_settled_audit(events.selectExpr("*", "string(null) as outcome")),
                [],
            )

        if affected_specs:
            audit, writes = self._apply(snapshot, events, seen_events, affected_specs)
        else:
            audit = _build_settled_audit(self._screened(events, seen_events))
            writes = []
        handled = audit.filter(col("outcome").isin(*outcomes.HANDLED))
        failed = audit.filter(col("due") & col("outcome").isin(*outcomes.FAILED))
        payloads = never_broadcast(matching(events, failed, ["line"]))
        dead_letters_df = dead_letters(
            _join_wide_column(failed, payloads, "msg_value"), now
        )
        self.announce(dead_letters_df, now)
        journal_writes = [self.journal(audit)] if self.journal else []
        return audit, [
            *writes,
            *journal_writes,
            append(LEDGER, build_ledger_entries(handled, now)),
            append(DEAD_LETTERS, dead_letters_df),
        ]

    def _may_apply(self) -> Column:
        return is_valid() & ~is_from(self.settings.contour)

    def _decoded(self, batch: DataFrame) -> DataFrame:
        """Decode a batch, keeping raw payloads only for events that may fail and images for those that may apply.

        A held change that is not yet due is included only if the same row has a due event, to preserve per-row
        ordering. If it fails again, the failure does not count as an attempt.
        """
        may_conflict = (
            self.settings.policy == ERROR or self.settings.enforce_foreign_keys
        )
        may_fail = ~is_from(self.settings.contour) & (~is_valid() | may_conflict)
        validated = decode_and_validate(batch, self.specs).withColumns(
            {
                "msg_value": when(may_fail, col("msg_value")),
                "after": when(self._may_apply(), col("after")),
            }
        )
        columns = (
            *CHANGE_COLUMNS,
            "malformed",
            "reject_reason",
            "msg_value",
            "attempt",
            "retry",
            "due",
        )
        events = stage_as_parquet(
            validated.select(*columns, monotonically_increasing_id().alias("line"))
        )
        if not self.settings.enforce_foreign_keys:
            return events
        early_retries = matching(
            events.filter(~col("due") & self._may_apply()),
            events.filter("due"),
            ROW_JOIN_KEYS,
        )
        return events.filter("due").unionByName(checkpoint(early_retries))

    def _screened(self, events: DataFrame, seen_events: DataFrame) -> DataFrame:
        narrow_df = (
            events.drop("msg_value")
            if requires_after_image(self.specs)
            else events.drop("msg_value", "after")
        )
        processed_ids = find_processed_ids(
            seen_events, skip_own_events(events, self.settings.contour)
        )
        return checkpoint(
            classify_events(narrow_df, processed_ids, self.settings.contour)
        )

    def _apply(
        self,
        snapshot: Snapshot,
        events: DataFrame,
        seen_events: DataFrame,
        affected_specs: Sequence[TableSpec],
    ) -> tuple[DataFrame, list[Write]]:
        """Return the events with their outcomes, and writes that merge the net changes into the affected tables."""
        classify = partial(self._screened, events, seen_events)
        read_stored = partial(
            snapshot.read_named, affected_specs, events.filter(self._may_apply())
        )
        if self.settings.enforce_foreign_keys:
            find_references = partial(self._links_to_deleted, snapshot, events)
            classified, stored, references = run_in_parallel(
                self.store.spark, [classify, read_stored, find_references]
            )
            resolved, with_images = self._enforced(
                snapshot,
                classified.filter("outcome is null"),
                stored,
                references,
                events,
            )
        else:
            classified, stored = run_in_parallel(
                self.store.spark, [classify, read_stored]
            )
            resolved = checkpoint(
                self._decided(classified.filter("outcome is null"), stored)
            )
            with_images = _join_wide_column(resolved, events, "after")
        net_changes = compute_net_changes(stored, with_images)
        audit = _build_settled_audit(
            classified.filter("outcome is not null")
        ).unionByName(resolved.drop("turn"))
        return audit, [
            merge_changes(spec, net_changes.table(spec)) for spec in affected_specs
        ]

    def _decided(self, changes: DataFrame, stored: MixedRows) -> DataFrame:
        return resolve_conflicts(changes, stored, self.settings.policy).drop("after")

    def _links_to_deleted(self, snapshot: Snapshot, events: DataFrame) -> DataFrame:
        """Return the stored foreign key references to rows that the batch may delete."""
        deletes = events.filter(self._may_apply() & (col("operation") == DELETE))
        return snapshot.search(
            list(map(links_only, self.specs)), partial(links_to, deletes)
        )

    def _enforced(
        self,
        snapshot: Snapshot,
        changes: DataFrame,
        stored: MixedRows,
        references: DataFrame,
        events: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Resolve conflicts and enforce foreign keys, holding back changes that would orphan a row.

        A write that references a parent and fails its last attempt is abandoned immediately. Events that were only
        blocked behind it are then resolved again, so that they are not abandoned because of it.

        Returns all resolved changes, and the changes from the final pass with their row images.
        """
        lookup_rows = partial(snapshot.named_rows, list(map(links_only, self.specs)))
        exhausted = []
        is_last_attempt = col("due") & (
            col("attempt") >= self.settings.retry.max_attempts
        )
        while True:
            with_images = stage_as_parquet(
                _join_wide_column(self._decided(changes, stored), events, "after")
            )
            enforced = enforce_foreign_keys(
                with_images, stored, lookup_rows, references
            )
            resolved = stage_as_parquet(
                enforced.withColumn(
                    "spent", is_last_attempt & sets_foreign_key(self.specs)
                ).drop("after")
            )
            held = resolved.filter(col("outcome") == outcomes.FOREIGN_KEY)
            retry_status = held.groupBy(*ROW_JOIN_KEYS).agg(
                expr("bool_or(spent) and not bool_and(spent) as mixed")
            )
            if retry_status.filter("mixed").isEmpty():
                return union_all([resolved, *exhausted]).drop("spent"), enforced
            exhausted.append(held.filter("spent"))
            changes = checkpoint(changes.join(exhausted[-1], "line", "left_anti"))


def _join_wide_column(
    narrow_df: DataFrame, events: DataFrame, column: str
) -> DataFrame:
    """Left-join a wide column of the decoded batch back to ``narrow_df`` on ``line``."""
    return narrow_df.join(
        events.select("line", column).filter(isnotnull(column)), "line", "left"
    )


def _build_settled_audit(classified: DataFrame) -> DataFrame:
    """Build audit rows for messages that were never compared against a stored row."""
    return classified.drop("after", "msg_value").selectExpr(
        "*", "bigint(null) as stored_version"
    )


def _delete_resolved_dead_letters(audit: DataFrame) -> Write:
    """Build the write that deletes dead letters whose retry did not fail."""
    resolved = audit.filter(col("retry") & ~col("outcome").isin(*outcomes.FAILED))
    null_columns = ("null as msg_value", "null as reason", "null as failed_at")
    return merge(DEAD_LETTERS, resolved.selectExpr("*", *null_columns), deleted=True)


def _log_counts(group: str, metrics: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        totals = (
            metrics.groupBy().sum("processed", "skipped", "failed").fillna(0).first()
        )
        log.info("%s processed %d messages, skipped %d and failed %d", group, *totals)
