"""Change data capture: record local changes in the outbox in the same commit that applies them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from rowferry.functions.images import struct_to_json, case_by_table
from rowferry.operators.capture import (
    to_outbox_records,
    validate_writes,
    compute_net_row_changes,
    replay_writes,
    replayed_writes_to_records,
    skip_replicated,
    diff_snapshots,
)
from rowferry.operators.decode import is_valid
from rowferry.operators.numbering import assign_row_numbers
from rowferry.operators.outbox import to_outbox_rows, with_images
from rowferry.session import stage_as_parquet
from rowferry.settings import REPLICATION_WRITER
from rowferry.sources.store import Snapshot, Store, append, merge_changes
from rowferry.tables import (
    CAPTURE_LOG,
    HANDLED_WRITES,
    OUTBOX,
    REJECTED_WRITES,
    TRIGGER,
    TableSpec,
)

LAST_OUTBOX_ID = "last_outbox_id"
OUT_OF_ORDER = "out_of_order"


def last_outbox_id(snapshot: Snapshot) -> int:
    """Return the highest outbox id ever issued.

    Event ids derive from outbox ids, so an id must never be reused. The high-water mark survives retention
    purges; the outbox is scanned only if no mark has been stored yet.
    """
    if LAST_OUTBOX_ID in snapshot.marks or not snapshot.holds(OUTBOX):
        return snapshot.marks.get(LAST_OUTBOX_ID, 0)
    return snapshot.read(OUTBOX).agg(zeroifnull(F.max("id"))).first()[0]


def capture_writes(
    store: Store,
    writes: DataFrame,
    specs: Sequence[TableSpec],
    writer: str = REPLICATION_WRITER,
) -> int:
    """Apply writes to the stored tables, append their changes to the outbox and return the number captured.

    Writes to tables outside ``specs`` are ignored, and invalid writes go to ``REJECTED_WRITES``. Writes by the
    session ``writer``, or to a polled or disabled table, are applied but not captured.

    Previously processed writes are skipped, so reruns are idempotent. A new write that arrives after a later write
    to the same table can no longer be applied in sequence and is rejected as ``out_of_order``.
    """
    snapshot = store.snapshot()
    high_water_marks = {
        spec: snapshot.marks[_high_water_mark_key(spec)]
        for spec in specs
        if _high_water_mark_key(spec) in snapshot.marks
    }
    is_late = case_by_table(
        high_water_marks, lambda spec: col("seq") <= high_water_marks[spec]
    ).cast("boolean")
    reason = when(is_late, OUT_OF_ORDER).otherwise(col("reject_reason"))
    validated = validate_writes(writes, specs).withColumn("reject_reason", reason)
    staged = stage_as_parquet(
        validated.withColumn("row_data", when(~is_valid(), col("row_data")))
    )
    if high_water_marks:
        staged = _drop_replayed_writes(snapshot, staged)
    # Collects only one row per table in specs that has writes.
    last_seqs = dict(staged.groupBy("table_name").max("seq").collect())
    if not last_seqs:
        return 0

    affected_specs = [spec for spec in specs if spec.name in last_seqs]
    valid_writes = staged.filter(is_valid())
    replayed = stage_as_parquet(
        replay_writes(valid_writes, snapshot.read_named(affected_specs, valid_writes))
    )
    trigger_tables = [
        spec.name for spec in affected_specs if spec.enabled and spec.mode == TRIGGER
    ]
    local_writes = skip_replicated(replayed, writer).filter(
        col("table_name").isin(trigger_tables)
    )
    captured, count = assign_row_numbers(local_writes, "id", ["seq"])
    last_id = last_outbox_id(snapshot)
    new_marks = {
        _high_water_mark_key(spec): max(
            last_seqs[spec.name], high_water_marks.get(spec, -math.inf)
        )
        for spec in affected_specs
    }
    snapshot.commit(
        *(
            merge_changes(spec, compute_net_row_changes(replayed, spec))
            for spec in affected_specs
        ),
        append(
            OUTBOX,
            to_outbox_rows(
                replayed_writes_to_records(captured, affected_specs), last_id
            ),
        ),
        append(CAPTURE_LOG, captured.withColumn("id", col("id") + last_id)),
        append(REJECTED_WRITES, staged.filter(~is_valid())),
        append(HANDLED_WRITES, staged),
        marks={**new_marks, LAST_OUTBOX_ID: last_id + count},
    )
    return count


def _high_water_mark_key(spec: TableSpec) -> str:
    return f"last_write_seq:{spec.name}"


def _drop_replayed_writes(snapshot: Snapshot, writes: DataFrame) -> DataFrame:
    min_seq, max_seq = (
        writes.filter(col("reject_reason") == OUT_OF_ORDER)
        .agg(F.min("seq"), F.max("seq"))
        .first()
    )
    if min_seq is None:
        return writes
    handled = snapshot.read(HANDLED_WRITES).filter(col("seq").between(min_seq, max_seq))
    return stage_as_parquet(
        writes.join(handled, list(HANDLED_WRITES.keys), "left_anti")
    )


def read_captured_rows(store: Store, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the outbox rows appended by ``capture_writes``, with each write's ``seq`` and row images."""
    snapshot = store.snapshot()
    capture_log = snapshot.read(CAPTURE_LOG)
    appended = snapshot.read(OUTBOX).filter(
        col("id") >= lit(capture_log.agg(F.min("id")).first()[0])
    )
    return with_images(
        appended.drop("published", "published_at").join(capture_log, "id"), specs
    )


def capture_snapshots(
    store: Store, old_df: DataFrame, new_df: DataFrame, spec: TableSpec, now: datetime
) -> DataFrame:
    """Append the diff between two snapshots of a table to the outbox and return the row changes."""
    snapshot = store.snapshot()
    changes, count = assign_row_numbers(diff_snapshots(old_df, new_df, spec), "id")
    records = to_outbox_records(
        changes, struct_to_json(col("old")), struct_to_json(col("new")), lit(now)
    )
    last_id = last_outbox_id(snapshot)
    outbox_rows = to_outbox_rows(records, last_id)
    snapshot.commit(
        append(OUTBOX, outbox_rows), marks={LAST_OUTBOX_ID: last_id + count}
    )
    return changes.drop("id")
