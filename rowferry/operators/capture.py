"""Convert writes, or a pair of snapshots, into row changes with full before and after images.

A *row change* has an ``operation`` and the structs ``old`` and ``new``, which are null if the row does not exist.

Writes are replayed with ``scans.prefix_scan``. A row's state before a write depends on the writes since its
last DELETE: the first INSERT (the ``opening`` field), the number of UPDATEs that followed it, and the latest
of those UPDATEs. A stored row is treated as the first INSERT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_variant_object,
    try_add,
    when,
)

from rowferry.functions import json_values as J
from rowferry.functions.images import (
    extract_image_column,
    extract_image_key,
    extract_image_timestamp,
    struct_to_json,
    get_schema_violation,
    case_by_table,
    row_name,
    rows_equal,
    null_safe_equal,
    parse_version,
)
from rowferry.functions.json_patterns import whole_text
from rowferry.functions.reuse import built_once
from rowferry.operators.decode import change_reject_reason
from rowferry.operators.frames import with_pushdown_barrier, with_parsed_json
from rowferry.operators.mixed import ROW_JOIN_KEYS, ROW_ID_COLUMNS, MixedRows, concerns
from rowferry.operators.scans import Fold, prefix_scan
from rowferry.settings import REPLICATION_WRITER
from rowferry.tables import DELETE, INSERT, UPDATE, WINNING_SITE, TableSpec


def validate_writes(writes: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Select the writes to ``specs`` and add the ``after`` image, ``row_key``, ``version`` and ``reject_reason``."""
    tracked_writes = writes.filter(
        col("table_name").isin([spec.name for spec in specs])
    )
    parsed_columns, reject_reason = _validation_columns(tuple(specs))
    return with_pushdown_barrier(
        with_parsed_json(tracked_writes, "after", "row_data").withColumns(
            parsed_columns
        ),
        "reject_reason",
        reject_reason,
    )


@built_once
def _validation_columns(
    specs: tuple[TableSpec, ...],
) -> tuple[dict[str, Column], Column]:
    image = col("after")
    reject_reason = change_reject_reason(
        specs, get_schema_violation(image, specs, "row_data", whole_text)
    )
    version = parse_version(J.get_field(image, "version"), "row_data", lit("$"))
    return {
        "after": J.as_object(image),
        "row_key": extract_image_key(image, specs),
        "version": version,
    }, reject_reason


def replay_writes(writes: DataFrame, stored: MixedRows) -> DataFrame:
    """Replay writes that passed validation in ``seq`` order, dropping no-ops.

    An INSERT of an existing row is a no-op, as is an UPDATE or DELETE of a missing row. An INSERT keeps a
    supplied version and timestamp, defaulting to 1 and the write time. An UPDATE always increments the old
    version and uses the write time. ``writes`` is read more than once, so it should be
    checkpointed. Pass the result to ``replayed_writes_to_records`` or ``compute_net_row_changes``.
    """
    step, has_effect, state_columns = _replay_columns()
    initial_steps = stored.frame.select(*ROW_ID_COLUMNS, _initial_step(stored.specs))
    applied_writes = prefix_scan(
        writes, ROW_JOIN_KEYS, ["seq"], step, _build_write_fold(), initial_steps
    ).filter(has_effect)
    return applied_writes.select(
        "seq",
        *ROW_ID_COLUMNS,
        "operation",
        "application_name",
        "written_at",
        *state_columns,
    )


@built_once
def _replay_columns() -> tuple[Column, Column, list[Column]]:
    """Build a write's scan step and, from the ``earlier`` state, its has-effect predicate and old and new rows."""
    is_insert, is_update, is_delete = (
        col("operation") == name for name in (INSERT, UPDATE, DELETE)
    )
    image = col("after")
    written_at = col("written_at")
    old_state = col("earlier.opening")
    insert_state = _build_row_state(
        image,
        coalesce("version", lit(1)),
        coalesce(extract_image_timestamp(image), written_at),
    )
    update_state = _build_row_state(image, lit(None).cast("bigint"), written_at)
    new_state = when(is_insert, insert_state).when(
        is_update,
        _build_row_state(
            image, _increment_version(old_state["version"], lit(1)), written_at
        ),
    )
    step = _build_step(
        is_delete,
        is_update,
        when(is_insert, insert_state),
        when(is_update, update_state),
    )
    return (
        step,
        is_insert == isnull(old_state),
        [old_state.alias("old"), new_state.alias("new")],
    )


def _build_row_state(image: Column, version: Column, updated_at: Column) -> Column:
    """Build a table-agnostic row: an image, plus a ``version`` and ``updated_at`` that override the image's."""
    return struct(
        image.alias("image"), version.alias("version"), updated_at.alias("updated_at")
    )


def _increment_version(version: Column, update_count: Column) -> Column:
    """Add ``update_count`` to a version. On 64-bit overflow the version resets instead of failing the job."""
    return try_add(coalesce(version, lit(1)), update_count)


def _build_step(
    delete_count: Column,
    update_count: Column,
    insert_state: Column,
    update_state: Column,
) -> Column:
    """Build a scan step: optionally delete the row, then insert it if missing or update it if it exists."""
    return struct(
        delete_count.cast("int").alias("clears"),
        update_count.cast("bigint").alias("updates"),
        insert_state.alias("opening"),
        update_state.alias("update"),
    )


@built_once
def _build_write_fold() -> Fold:
    """Build the fold that derives a row from the first INSERT since its last DELETE and the UPDATEs after it."""
    insert_priority = struct("so_far.clears", isnotnull("step.opening"), -col("place"))
    aggregates = {
        "clears": F.max("step.clears"),
        "updates": F.sum("step.updates"),
        "opening": max_by("step.opening", insert_priority),
        "updates_before": max_by("so_far.updates", insert_priority),
        "update": max_by("step.update", when(isnotnull("step.update"), col("place"))),
    }

    def finalize(acc: Column) -> Column:
        first_insert = acc["opening"]
        last_update = acc["update"]
        updates_since_insert = acc["updates"] - acc["updates_before"]
        updated_state = _build_row_state(
            last_update["image"],
            _increment_version(first_insert["version"], updates_since_insert),
            last_update["updated_at"],
        )
        state = when(
            isnotnull(first_insert) & (updates_since_insert > 0), updated_state
        ).otherwise(first_insert)
        return _build_step(acc["clears"], acc["updates"], state, last_update)

    return Fold(aggregates, counters=["clears", "updates"], finish=finalize)


@built_once
def _initial_step(specs: tuple[TableSpec, ...]) -> Column:
    """Build the step that seeds the scan with a stored row."""

    def build_state(spec: TableSpec) -> Column:
        row = col("row")[spec.name]
        return _build_row_state(
            to_variant_object(row), row["version"], row["updated_at"]
        )

    stored_state = case_by_table(specs, build_state)
    false_lit = lit(False)
    return _build_step(
        false_lit, false_lit, stored_state, when(false_lit, stored_state)
    ).alias("step")


@built_once
def _typed_row(state: str, spec: TableSpec, columns: tuple[str, ...]) -> Column:
    def extract_column(name: str) -> Column:
        if name in ("version", "updated_at"):
            return col(f"{state}.{name}")
        return extract_image_column(
            col(f"{state}.image"), spec, "updated_by" if name == WINNING_SITE else name
        )

    return when(
        isnotnull(state),
        struct(*(extract_column(name).alias(name) for name in columns)),
    )


def compute_net_row_changes(replayed_writes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the first ``old`` and last ``new`` state of each written row in a table, unless both are null."""
    table_writes = replayed_writes.filter(concerns(spec))
    net_changes = table_writes.groupBy("row_key").agg(
        min_by("old", "seq").alias("old"), max_by("new", "seq").alias("new")
    )
    typed_columns = {
        state: _typed_row(state, spec, tuple(spec.stored_columns))
        for state in ("old", "new")
    }
    return net_changes.filter("old is not null or new is not null").withColumns(
        typed_columns
    )


def skip_replicated(
    replayed_writes: DataFrame, writer: str = REPLICATION_WRITER
) -> DataFrame:
    """Drop the replication writer's writes to prevent loops. Call after replay, as they still affect row state."""
    return replayed_writes.filter(~col("application_name").eqNullSafe(writer))


def to_outbox_records(
    changes: DataFrame, old_json: Column, new_json: Column, created_at: Column
) -> DataFrame:
    """Add the outbox columns ``created_at`` and ``record_data`` to changes, given their rows as JSON strings.

    The payload is the new row for an INSERT, the old row for a DELETE, or both under ``before`` and ``after``.
    """
    update_payload = concat(
        lit('{"before":'), "_old", lit(',"after":'), "_new", lit("}")
    )
    serialized_df = changes.withColumns(
        {"_old": old_json, "_new": new_json, "created_at": created_at}
    )
    return serialized_df.withColumn(
        "record_data", coalesce(update_payload, "_new", "_old")
    ).drop("_old", "_new")


def replayed_writes_to_records(
    replayed_writes: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Convert replayed writes to outbox records using ``to_outbox_records``."""
    return to_outbox_records(
        replayed_writes,
        _row_to_json("old", tuple(specs)),
        _row_to_json("new", tuple(specs)),
        col("written_at"),
    )


@built_once
def _row_to_json(state: str, specs: tuple[TableSpec, ...]) -> Column:
    return case_by_table(
        specs, lambda spec: struct_to_json(_typed_row(state, spec, tuple(spec.columns)))
    )


def join_snapshots(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Full outer join two snapshots of a table on its primary key, returning ``row_key``, ``old`` and ``new``."""
    left_df, right_df = (
        df.select(*spec.keys, struct(*spec.columns).alias(f"_{side}"))
        for side, df in (("old", old_df), ("new", new_df))
    )
    return left_df.join(right_df, list(spec.keys), "full").select(
        *row_name(spec), col("_old").alias("old"), col("_new").alias("new")
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the row changes between two snapshots, with the ``changed_columns`` of each UPDATE."""
    operation = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    )
    column_diffs = (
        when(~null_safe_equal(col(f"old.{name}"), col(f"new.{name}"), sql_type), name)
        for name, sql_type in sorted(spec.columns.items())
    )
    changed_columns = when(operation == UPDATE, array_compact(array(*column_diffs)))
    changed_df = join_snapshots(old_df, new_df, spec).filter(
        ~rows_equal(col("old"), col("new"), spec)
    )
    return changed_df.withColumns(
        {"operation": operation, "changed_columns": changed_columns}
    )
