"""Apply change events to replica tables, with the same result as applying them sequentially.

Deduplicating by highest version or by latest event does not give that result: a DELETE removes a row regardless
of its version and leaves no tombstone, and an image may be partial. Changes are therefore applied in two
stages. ``conflicts.resolve_conflicts`` determines the outcome of every event in one ordered scan. ``merge_rows``
then takes each column from the last applied event that set it, which is a plain aggregation.

*Changes* are valid events deduplicated by event id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, parse_json, struct, when

from rowferry.functions import json_values as J
from rowferry.functions.images import key_columns, case_by_table, rows_equal
from rowferry.functions.reuse import built_once
from rowferry.operators import outcomes
from rowferry.operators.conflicts import resolve_conflicts, requires_after_image
from rowferry.operators.dedup import (
    dedup_processed,
    get_first_deliveries,
    find_processed_ids,
    classify_events,
)
from rowferry.operators.frames import with_pushdown_barrier, union_all
from rowferry.operators.joins import matching, split_by_keys
from rowferry.operators.mixed import (
    ROW_JOIN_KEYS,
    ROW_ID_COLUMNS,
    MixedChanges,
    MixedRows,
    concerns,
    mixed_row,
)
from rowferry.operators.scans import last_non_null, scan_last_non_null
from rowferry.session import checkpoint, stage_as_parquet
from rowferry.settings import LAST_WRITE_WINS
from rowferry.tables import POSITION, WINNING_SITE, TableSpec

# The columns required to apply an event.
CHANGE_COLUMNS = (
    *POSITION,
    "event_id",
    "contour",
    *ROW_ID_COLUMNS,
    "operation",
    "version",
    "after",
)


def extract_changes(
    specs: Sequence[TableSpec],
    events: DataFrame,
    ledger: DataFrame | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Extract the changes to ``specs`` and any ``extra_columns`` from valid events, excluding ids in ``ledger``.

    An id may first have been delivered for another table, so deduplication covers all events, but only
    those for ``specs`` carry their payload through the shuffle.
    """
    is_target_table = col("table_name").isin([spec.name for spec in specs])
    payload_columns = [
        name
        for name in (*CHANGE_COLUMNS, *extra_columns)
        if name not in (*POSITION, "event_id")
    ]
    projected_df = events.select(
        *POSITION,
        "event_id",
        when(is_target_table, struct(*payload_columns)).alias("change"),
    )
    deduped_df = (
        get_first_deliveries(projected_df)
        if ledger is None
        else dedup_processed(projected_df, ledger)
    )
    return deduped_df.filter("change is not null").select(
        *POSITION, "event_id", "change.*"
    )


def apply_changes(
    base_df: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    policy: str = LAST_WRITE_WINS,
) -> DataFrame:
    """Apply the changes for table ``spec`` to ``base_df`` in delivery order.

    Only rows with a matching change take part in the merge; the others pass through.
    """
    table_changes = checkpoint(changes.filter(concerns(spec)).select(*CHANGE_COLUMNS))
    splits = split_by_keys(
        MixedRows.of({spec: base_df}).frame, table_changes, ["row_key"]
    )
    affected, unaffected = (MixedRows((spec,), df) for df in splits)
    return (
        merge_rows(affected, resolve_conflicts(table_changes, affected, policy))
        .new_rows()
        .table(spec)
        .union(unaffected.table(spec))
    )


def audit_events(
    events: DataFrame,
    ledger: DataFrame,
    stored: MixedRows,
    contour: str,
    policy: str = LAST_WRITE_WINS,
) -> DataFrame:
    """Dry-run the consumer, returning every validated event with its ``outcome`` and ``stored_version``."""
    projected_df = events.select(*CHANGE_COLUMNS, "malformed", "reject_reason")
    if not requires_after_image(stored.specs):
        projected_df = projected_df.drop("after")
    projected_df = checkpoint(projected_df)
    classified_df = checkpoint(
        classify_events(projected_df, find_processed_ids(ledger, projected_df), contour)
    )
    is_pending = isnull("outcome")
    affected = MixedRows(
        stored.specs,
        matching(stored.frame, classified_df.filter(is_pending), ROW_JOIN_KEYS),
    )
    resolved_df = resolve_conflicts(classified_df.filter(is_pending), affected, policy)
    return union_all([classified_df.filter(~is_pending), resolved_df]).drop(
        "after", "turn"
    )


def merge_rows(stored: MixedRows, resolved_df: DataFrame) -> MixedChanges:
    """Return the state of every stored or changed row before and after the resolved changes."""
    patch, patch_aggregates, new_row = _merge_columns(stored.specs)
    patches = (
        resolved_df.filter(_is_applied())
        .withColumns(patch)
        .groupBy(*ROW_JOIN_KEYS)
        .agg(*patch_aggregates)
    )
    merged_df = with_pushdown_barrier(
        stored.frame.join(patches, ROW_JOIN_KEYS, "full"), "new", new_row
    )
    return MixedChanges(
        stored.specs, merged_df.selectExpr(*ROW_ID_COLUMNS, "row as old", "new")
    )


def compute_net_changes(stored: MixedRows, resolved_df: DataFrame) -> MixedChanges:
    """Materialize the rows with a net change. ``stored`` only needs to contain the affected rows."""
    return MixedChanges(
        stored.specs,
        stage_as_parquet(
            merge_rows(stored, resolved_df).frame.filter(~_is_unchanged(stored.specs))
        ),
    )


def compute_row_states(stored: MixedRows, resolved_df: DataFrame) -> DataFrame:
    """Return the applied changes, each with the resulting mixed ``row`` (null after a delete).

    ``resolved_df`` is read more than once, so it should be checkpointed.
    """
    fill_columns, row = _row_state_columns(stored.specs)
    initial_steps = stored.frame.selectExpr(*ROW_ID_COLUMNS, "struct(row) as step")
    scanned_df = scan_last_non_null(
        resolved_df.filter(_is_applied()),
        ROW_JOIN_KEYS,
        ["turn"],
        fill_columns,
        initial_steps,
    )
    return scanned_df.withColumn("row", row).drop("earlier")


@built_once
def _is_applied() -> Column:
    return col("outcome").isin(*outcomes.APPLIED)


@built_once
def _is_unchanged(specs: tuple[TableSpec, ...]) -> Column:
    return case_by_table(
        specs,
        lambda spec: rows_equal(col("old")[spec.name], col("new")[spec.name], spec),
    )


def _value_columns(spec: TableSpec) -> list[str]:
    """Return the columns read from a change's image. The key and version come from the event itself."""
    return [name for name in spec.columns if name not in (*spec.keys, "version")]


def _build_patch(specs: Sequence[TableSpec]) -> dict[str, Column]:
    """Build an applied change's patch: ``stamp`` metadata, and ``cell_n`` for its table's n-th value column.

    A cell is a JSON value, or null to leave the column unchanged. A change that inserts its row sets every cell.
    The ``order_by`` columns are always set, so that later batches compare against the winning change's rank.
    """
    outcome = col("outcome")
    json_null = parse_json(lit("null"))
    insert_default = when(outcome == outcomes.INSERTED, json_null)
    row_exists = (outcome != outcomes.DELETED).alias("kept")
    patch = {"stamp": struct(row_exists, "version", col("contour").alias(WINNING_SITE))}

    def extract_value(spec: TableSpec, name: str) -> Column:
        field = J.get_field(col("after"), name)
        return coalesce(field, json_null) if name in spec.order_by else field

    for index, names in enumerate(zip_longest(*map(_value_columns, specs))):
        values_by_table = {
            spec: extract_value(spec, name) for spec, name in zip(specs, names) if name
        }
        patch[f"cell_{index}"] = coalesce(
            case_by_table(values_by_table, values_by_table.get), insert_default
        )
    return patch


def _apply_patch(
    specs: Sequence[TableSpec],
    old_row: Column,
    get_patch_field: Callable[[str], Column],
) -> Column:
    """Patch the mixed row ``old_row`` with the fields from ``get_patch_field``. The result is null if deleted."""

    def patch_column(spec: TableSpec, name: str) -> Column:
        if name in spec.keys:
            return key_columns(spec)[spec.keys.index(name)]
        if name not in _value_columns(spec):
            return get_patch_field("stamp")[name]
        value = get_patch_field(f"cell_{_value_columns(spec).index(name)}")
        return when(isnull(value), old_row[spec.name][name]).otherwise(
            J.cast_variant(value, spec.columns[name])
        )

    row = mixed_row(
        specs,
        lambda spec: struct(
            *(patch_column(spec, name).alias(name) for name in spec.stored_columns)
        ),
    )
    return when(get_patch_field("stamp")["kept"], row)


@built_once
def _merge_columns(
    specs: tuple[TableSpec, ...],
) -> tuple[dict[str, Column], list[Column], Column]:
    """Build expressions for a change's patch, the last non-null patch fields per row, and the patched row."""
    patch, old_row = _build_patch(specs), col("row")
    new_row = when(isnull("stamp"), old_row).otherwise(
        _apply_patch(specs, old_row, col)
    )
    return patch, [last_non_null(name, "turn").alias(name) for name in patch], new_row


@built_once
def _row_state_columns(
    specs: tuple[TableSpec, ...],
) -> tuple[dict[str, Column], Column]:
    """Build the columns to forward-fill, and the row produced by applying a change to the ``earlier`` state."""
    patch = _build_patch(specs)
    null_row = when(
        lit(False), mixed_row(specs, lambda spec: lit(None).cast(spec.schema))
    )
    row = _apply_patch(
        specs, col("earlier.row"), lambda name: coalesce(patch[name], f"earlier.{name}")
    )
    return {"row": null_row, **patch}, row
