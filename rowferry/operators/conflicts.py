"""Conflict resolution: determine which changes take effect when applied in delivery order.

Between two deletes a row's rank never decreases, so its state before a change depends on two writes since the last
delete: ``first``, which created the row regardless of rank, and ``best``, the top-ranked write allowed to overwrite.
These two and a delete flag summarize any sequence of changes, as ``scans.prefix_scan`` requires.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from rowferry.functions.images import extract_image_column, case_by_table
from rowferry.functions.reuse import built_once
from rowferry.operators import outcomes
from rowferry.operators.dedup import is_from
from rowferry.operators.mixed import ROW_JOIN_KEYS, ROW_ID_COLUMNS, MixedRows, concerns
from rowferry.operators.scans import Fold, prefix_scan
from rowferry.settings import CONFLICT_POLICIES, ERROR, LAST_WRITE_WINS
from rowferry.tables import (
    DELETE,
    DELIVERY_ORDER,
    SITE_TERM,
    UPDATE,
    WINNING_SITE,
    TableSpec,
)


def resolve_conflicts(
    changes: DataFrame,
    stored: MixedRows,
    policy: str = LAST_WRITE_WINS,
    authority: str | None = None,
) -> DataFrame:
    """Add each change's ``outcome``, prior ``stored_version`` (null if no row) and scan position ``turn``.

    A DELETE always takes effect, as does any write to a missing row. A write to an existing row takes
    effect if it is strictly newer by the table's ``order_by``; under the ``skip`` and ``error`` policies
    it must also be an UPDATE. Writes from the ``authority`` site always take effect, like a site's local
    writes. ``changes`` is read more than once, so it should be checkpointed.
    """
    if policy not in CONFLICT_POLICIES:
        raise ValueError(f"policy must be one of {CONFLICT_POLICIES}")
    initial_steps = stored.frame.select(*ROW_ID_COLUMNS, _initial_step(stored.specs))
    step, outcome_columns = _resolution_columns(stored.specs, policy, authority)
    return (
        prefix_scan(
            changes,
            ROW_JOIN_KEYS,
            DELIVERY_ORDER,
            step,
            _build_conflict_fold(),
            initial_steps,
        )
        .withColumns(outcome_columns)
        .drop("earlier")
    )


def _write_precedence(
    specs: Sequence[TableSpec],
    version: Column,
    get_sort_key: Callable[[TableSpec, str], Column],
) -> Column:
    """Build a struct of a write's version and its ``rank`` among writes to the same row. Null sort keys rank lowest.

    Tables ordered only by version share one field of the rank; every other table has its own fields.
    """
    version_only_tables = [spec.name for spec in specs if spec.order_by == ("version",)]
    sort_keys = [when(col("table_name").isin(version_only_tables), version)]
    for spec in (spec for spec in specs if spec.name not in version_only_tables):
        sort_keys += (
            when(
                concerns(spec),
                version if name == "version" else get_sort_key(spec, name),
            )
            for name in spec.order_by
        )
    fields = (value.alias(f"term_{index}") for index, value in enumerate(sort_keys))
    return struct(struct(*fields).alias("rank"), version.alias("version"))


def _build_step(resets_row: Column, first_write: Column, best_write: Column) -> Column:
    """Build a scan step: optionally reset the row, insert ``first_write`` if missing, then apply ``best_write`` if newer."""
    return struct(
        resets_row.cast("int").alias("clears"),
        first_write.alias("first"),
        best_write.alias("best"),
    )


@built_once
def _build_conflict_fold() -> Fold:
    """Build the fold that keeps the first write and the earliest top-ranked write since the last reset."""
    generation = col("so_far.clears")
    earliest_first = -col("place")
    aggregates = {
        "clears": F.max("step.clears"),
        "first": max_by(
            "step.first", struct(generation, isnotnull("step.first"), earliest_first)
        ),
        "best": max_by(
            "step.best", struct(generation, "step.best.rank", earliest_first)
        ),
    }
    return Fold(aggregates, counters=["clears"])


@built_once
def _initial_step(specs: tuple[TableSpec, ...]) -> Column:
    """Build the step that seeds the scan with a stored row."""
    row = col("row")
    version = coalesce(
        case_by_table(specs, lambda spec: row[spec.name]["version"]), lit(1)
    )
    stored_write = _write_precedence(
        specs,
        version,
        lambda spec, name: row[spec.name][WINNING_SITE if name == SITE_TERM else name],
    )
    return _build_step(lit(False), stored_write, stored_write).alias("step")


def _incoming_term(spec: TableSpec, name: str) -> Column:
    return (
        col("contour")
        if name == SITE_TERM
        else extract_image_column(col("after"), spec, name)
    )


def requires_after_image(specs: Sequence[TableSpec]) -> bool:
    """Return whether ``resolve_conflicts`` needs the ``after`` column for these tables."""
    return any(set(spec.order_by) - {"version", SITE_TERM} for spec in specs)


@built_once
def _resolution_columns(
    specs: tuple[TableSpec, ...], policy: str, authority: str | None
) -> tuple[Column, dict[str, Column]]:
    """Build a change's scan step, and its outcome columns given the ``earlier`` state."""
    is_delete = col("operation") == DELETE
    is_authoritative = is_from(authority) if authority else lit(False)
    can_overwrite = (
        ~is_delete if policy == LAST_WRITE_WINS else col("operation") == UPDATE
    )
    incoming_write = _write_precedence(specs, col("version"), _incoming_term)

    first_write = col("earlier.first")
    best_write = col("earlier.best")
    stored_write = when(best_write["rank"] > first_write["rank"], best_write).otherwise(
        first_write
    )
    outcome = (
        when(
            is_delete,
            when(isnull(first_write), outcomes.DELETE_NOOP).otherwise(outcomes.DELETED),
        )
        .when(isnull(first_write), outcomes.INSERTED)
        .when(
            is_authoritative
            | (can_overwrite & (incoming_write["rank"] > stored_write["rank"])),
            outcomes.UPDATED,
        )
        .otherwise(outcomes.CONFLICT if policy == ERROR else outcomes.CONFLICT_SKIPPED)
    )
    step = _build_step(
        is_delete | is_authoritative,
        when(~is_delete, incoming_write),
        when(can_overwrite, incoming_write),
    )
    return step, {"outcome": outcome, "stored_version": stored_write["version"]}
