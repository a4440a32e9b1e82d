"""Commit-time foreign key enforcement: defer the events in a batch that would orphan a row.

As with deferred constraints in a database, only the state after the whole batch is checked, so a child may
precede its parent. Writes are validated first, against the rows as they would be without any deletes. Deletes
that would leave a row deleted at the end of the batch are validated next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, max_by, when

from rowferry.functions import json_values as J
from rowferry.functions.images import case_by_table
from rowferry.operators import outcomes
from rowferry.operators.apply import merge_rows
from rowferry.operators.foreign_keys import (
    PARENT_JOIN_KEYS,
    get_links,
    get_row_ids,
    to_parent_keys,
    select_link_columns,
    get_new_links,
    join_to_parents,
)
from rowferry.operators.frames import union_all
from rowferry.operators.joins import adaptive_left_join, matching, never_broadcast
from rowferry.operators.mixed import (
    ROW_JOIN_KEYS,
    ROW_ID_COLUMNS,
    MixedChanges,
    MixedRows,
)
from rowferry.operators.skew import salted_join
from rowferry.session import checkpoint, stage_as_parquet
from rowferry.tables import POSITION, TableSpec


def enforce_foreign_keys(
    changes: DataFrame,
    affected_rows: MixedRows,
    lookup_rows: Callable[[DataFrame], DataFrame],
    stored_links: DataFrame,
) -> DataFrame:
    """Return ``changes`` with the outcome set to ``foreign_key`` for those that cannot be committed yet.

    If a row's events set a foreign key to a parent that is neither stored nor written by an accepted change, all
    of that row's events are deferred so that they are retried in order. A delete is deferred while any remaining
    row references the deleted row. Existing orphans do not block any change.

    ``affected_rows`` holds the stored rows targeted by the changes. ``lookup_rows`` fetches other stored rows by ID.
    ``stored_links`` must include all stored links to the rows being deleted (see ``links_to``). ``changes`` is read
    more than once, so it should be checkpointed.
    """
    is_delete = col("outcome") == outcomes.DELETED
    projected = select_link_columns(affected_rows)
    upserts = MixedChanges(
        projected.specs,
        checkpoint(merge_rows(projected, changes.filter(~is_delete)).frame),
    )
    blocked_writes = _find_blocked_writes(upserts, lookup_rows).withColumn(
        "held_from", lit(0)
    )
    final_states = checkpoint(
        changes.filter(col("outcome").isin(*outcomes.APPLIED))
        .groupBy(*ROW_JOIN_KEYS)
        .agg(
            max_by(is_delete, "turn").alias("deleted"), F.max("turn").alias("held_from")
        )
        .join(blocked_writes, ROW_JOIN_KEYS, "left_anti")
    )
    still_referenced = _find_blocked_deletes(
        upserts.new_rows(), stored_links, final_states
    )
    blocked_deletes = (
        final_states.filter("deleted")
        .join(still_referenced, ROW_JOIN_KEYS, "left_semi")
        .drop("deleted")
    )

    flagged = adaptive_left_join(
        changes,
        checkpoint(blocked_deletes.unionByName(blocked_writes)),
        ROW_JOIN_KEYS,
        salt_by=POSITION,
    )
    outcome = when(col("turn") >= col("held_from"), outcomes.FOREIGN_KEY).otherwise(
        col("outcome")
    )
    return flagged.withColumn("outcome", outcome).drop("held_from")


def links_to(parents: DataFrame, tables: MixedRows, *extra: str) -> DataFrame:
    """Return the links from ``tables`` that reference a row in ``parents``, with any ``extra`` columns."""
    return matching(
        get_links(tables, *extra),
        to_parent_keys(parents),
        PARENT_JOIN_KEYS,
        salt_by=ROW_ID_COLUMNS,
    )


def sets_foreign_key(specs: Sequence[TableSpec]) -> Column:
    """Return whether a change's after-image sets any foreign key, and so may be the reason its row is blocked."""

    def sets_any_foreign_key(spec: TableSpec) -> Column:
        return reduce(
            or_,
            (
                ~J.is_absent(J.get_field(col("after"), name))
                for name in spec.foreign_keys
            ),
            lit(False),
        )

    return case_by_table(specs, sets_any_foreign_key)


def _find_blocked_writes(
    changes: MixedChanges, lookup_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return written rows whose new links reference a missing row, directly or through other new rows."""
    links = checkpoint(get_new_links(changes))
    stored_parents = lookup_rows(
        links.select(*PARENT_JOIN_KEYS).toDF(*ROW_JOIN_KEYS)
    ).select(*ROW_ID_COLUMNS)
    parents = (
        union_all(
            [
                stored_parents.withColumn("stored", lit(True)),
                get_row_ids(changes.new_rows()),
            ]
        )
        .groupBy(*ROW_JOIN_KEYS)
        .agg(expr("count(stored) > 0 as stored"))
    )
    unresolved_links = join_to_parents(links, parents, "left").filter(
        "stored is not true"
    )
    parent_id_if_exists = when(isnotnull("stored"), _node_id(*PARENT_JOIN_KEYS))
    return _parse_node_ids(
        _find_chain_endpoints(
            unresolved_links,
            _node_id(*ROW_JOIN_KEYS),
            parent_id_if_exists,
            changes.specs,
        ),
        "child",
    )


def _find_blocked_deletes(
    written: MixedRows, stored_links: DataFrame, final_states: DataFrame
) -> DataFrame:
    """Return deleted rows that a remaining row still references, directly or through other deleted rows.

    ``final_states`` lists the rows whose writes are accepted and flags those that end up ``deleted``.
    """
    links = union_all(
        [stored_links, get_links(written).withColumn("is_written", lit(True))]
    )
    links_to_deleted = matching(
        links,
        to_parent_keys(final_states.filter("deleted")),
        PARENT_JOIN_KEYS,
        salt_by=ROW_ID_COLUMNS,
    )
    links_with_state = links_to_deleted.join(
        never_broadcast(final_states), ROW_JOIN_KEYS, "left"
    )
    effective_links = links_with_state.filter(
        "(is_written is not null) = (deleted is not null)"
    )
    child_id_if_deleted = when(col("deleted"), _node_id(*ROW_JOIN_KEYS))
    return _parse_node_ids(
        _find_chain_endpoints(
            effective_links,
            child_id_if_deleted,
            _node_id(*PARENT_JOIN_KEYS),
            written.specs,
        ),
        "parent",
    )


def _node_id(key_column: str, table_column: str) -> Column:
    return concat(table_column, lit("/"), key_column)


def _parse_node_ids(chains: DataFrame, column: str) -> DataFrame:
    return chains.selectExpr(
        f"split({column}, '/', 2)[0] as table_name",
        f"split({column}, '/', 2)[1] as row_key",
    )


def _find_chain_endpoints(
    links: DataFrame, child: Column, parent: Column, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the first ``child`` and last ``parent`` of every chain of links that starts or ends with a null.

    Each self-join doubles the chain length, until no new node is connected to a null. If a table has multiple
    self-references, doubling would multiply the chains, so only those with a null endpoint grow, one link per join.
    """
    has_branching = any(
        list(spec.foreign_keys.values()).count(spec.name) > 1 for spec in specs
    )
    has_null_end = "child is null or parent is null"
    chains = links.select(child.alias("child"), parent.alias("parent"))
    prev_null_end_count = 0
    while True:
        chains = stage_as_parquet(chains.distinct())
        null_end_count, total = chains.selectExpr(
            f"count_if({has_null_end})", "count(*)"
        ).first()
        if null_end_count in (prev_null_end_count, total):
            return chains.filter(has_null_end)
        next_hops = chains.selectExpr("child as parent", "parent as next_parent")
        joined = salted_join(
            chains.filter("parent is not null"),
            next_hops,
            ["parent"],
            "inner",
            ["child"],
            at_most=total,
        )
        extended = joined.selectExpr("child", "next_parent as parent")
        prev_null_end_count = null_end_count
        chains = (
            chains.union(extended.filter(has_null_end))
            if has_branching
            else chains.filter(has_null_end).union(extended)
        )
