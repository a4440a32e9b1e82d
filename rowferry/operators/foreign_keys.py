"""Foreign key analysis across replicas: orphans, their dependent rows, and row load order.

All tables are treated as one graph. A row is a node identified by ``table_name`` and ``row_key``; a *link* is an
edge from a row, through its ``fk_column``, to the parent identified by ``parent_table`` and ``parent_key``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import lru_cache
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from rowferry.functions.images import case_by_table
from rowferry.functions.reuse import built_once
from rowferry.operators.frames import union_all
from rowferry.operators.mixed import (
    ROW_JOIN_KEYS,
    ROW_ID_COLUMNS,
    MixedChanges,
    MixedRows,
    mixed_row,
)
from rowferry.operators.skew import salted_join
from rowferry.session import checkpoint, stage_as_parquet
from rowferry.tables import METADATA_COLUMNS, TableSpec

PARENT_JOIN_KEYS = ["parent_key", "parent_table"]


@lru_cache(maxsize=1024)
def links_only(spec: TableSpec) -> TableSpec:
    """Prune a table spec to the columns its links require, so that applying changes shuffles no other columns."""
    required_columns = {
        *spec.keys,
        *spec.foreign_keys,
        *spec.order_by,
        *METADATA_COLUMNS,
    }
    columns = {
        name: sql_type
        for name, sql_type in spec.columns.items()
        if name in required_columns
    }
    return replace(spec, columns=columns, amount_column=None, soft_delete_column=None)


def select_link_columns(tables: MixedRows) -> MixedRows:
    """Project the rows to the columns retained by ``links_only``."""
    specs = tuple(map(links_only, tables.specs))
    return MixedRows(specs, tables.frame.select(*ROW_ID_COLUMNS, _project_row(specs)))


@built_once
def _project_row(specs: tuple[TableSpec, ...]) -> Column:
    def build_table_struct(spec: TableSpec) -> Column:
        return struct(
            *(col("row")[spec.name][name].alias(name) for name in spec.stored_columns)
        )

    return mixed_row(specs, build_table_struct).alias("row")


def get_row_ids(tables: MixedRows) -> DataFrame:
    """Return the table name and row key of every row."""
    return tables.frame.select(*ROW_ID_COLUMNS)


def get_links(tables: MixedRows, *extra_columns: str) -> DataFrame:
    """Return a link for each non-null foreign key that references another row, with any ``extra_columns``."""
    return _explode_links(
        _with_foreign_key_values(tables, *extra_columns), *extra_columns
    )


def get_new_links(changes: MixedChanges) -> DataFrame:
    """Return the links present in the new version of each changed row but not in the old version."""
    added_targets = array_except(
        _foreign_key_values("new", changes.specs),
        _foreign_key_values("old", changes.specs),
    )
    return _explode_links(changes.frame.withColumn("targets", added_targets))


def _with_foreign_key_values(tables: MixedRows, *extra_columns: str) -> DataFrame:
    return tables.frame.select(
        *ROW_ID_COLUMNS,
        *extra_columns,
        _foreign_key_values("row", tables.specs).alias("targets"),
    )


@built_once
def _foreign_key_values(row: str, specs: tuple[TableSpec, ...]) -> Column:
    """Return a mixed row's foreign keys as an array of ``(fk_column, parent_table, parent_key)`` structs."""

    def build_targets(spec: TableSpec) -> Column:
        values = (
            struct(lit(column), lit(parent), col(row)[spec.name][column].cast("string"))
            for column, parent in spec.foreign_keys.items()
        )
        return array(*values).cast(
            "array<struct<fk_column:string,parent_table:string,parent_key:string>>"
        )

    return case_by_table(specs, build_targets)


def _explode_links(df: DataFrame, *extra_columns: str) -> DataFrame:
    links = df.select(*ROW_ID_COLUMNS, *extra_columns, inline("targets"))
    return links.filter(
        "parent_key is not null and (parent_table <> table_name or parent_key <> row_key)"
    )


def to_parent_keys(df: DataFrame) -> DataFrame:
    """Rename the row ID columns to the parent join keys used by links."""
    return df.withColumnsRenamed(dict(zip(ROW_JOIN_KEYS, PARENT_JOIN_KEYS)))


def join_to_parents(links: DataFrame, parents: DataFrame, how: str) -> DataFrame:
    """Join links to their parent rows. The join is salted because a parent may have any number of children."""
    return salted_join(
        links, to_parent_keys(parents), PARENT_JOIN_KEYS, how, salt_by=ROW_ID_COLUMNS
    )


def find_orphans(tables: MixedRows) -> DataFrame:
    """Return the links whose parent does not exist."""
    graph = checkpoint(_with_foreign_key_values(tables))
    return join_to_parents(
        _explode_links(graph), graph.select(*ROW_ID_COLUMNS), "left_anti"
    )


@dataclass(frozen=True)
class _LevelRule:
    """Level propagation rule: ``pick`` chooses a row's level from ``start`` and each parent's level plus 1."""

    start: float
    missing_parent: float
    pick: Callable[..., Column]
    aggregate: Callable[[str], Column]


_LOAD_WAVE_RULE = _LevelRule(
    start=1.0, missing_parent=math.inf, pick=greatest, aggregate=F.max
)
_CASCADE_DELETE_RULE = _LevelRule(
    start=math.inf, missing_parent=0.0, pick=least, aggregate=F.min
)


def assign_load_waves(tables: MixedRows) -> DataFrame:
    """Assign each row a load ``wave``: its parents' highest plus 1, or null if blocked by a cycle or missing row."""
    return _compute_levels(tables, _LOAD_WAVE_RULE).select(
        *ROW_ID_COLUMNS, col("level").try_cast("int").alias("wave")
    )


def find_cascading_orphans(tables: MixedRows) -> DataFrame:
    """Return the rows to delete to restore referential integrity, each with its ``distance`` from a missing row."""
    orphans = _compute_levels(tables, _CASCADE_DELETE_RULE).filter(
        col("level") < math.inf
    )
    return orphans.select(
        *ROW_ID_COLUMNS, col("level").try_cast("int").alias("distance")
    )


def _sort_topologically(specs: Iterable[TableSpec]) -> list[TableSpec]:
    specs_by_name = {spec.name: spec for spec in specs}
    for spec in specs_by_name.values():
        parents = list(spec.foreign_keys.values())
        if parents.count(spec.name) > 1 or not set(parents) <= set(specs_by_name):
            raise ValueError(
                f"{spec.name} must refer to given tables only, and to itself at most once"
            )
    graph = {
        name: set(spec.foreign_keys.values()) - {name}
        for name, spec in specs_by_name.items()
    }
    return [specs_by_name[name] for name in TopologicalSorter(graph).static_order()]


def _compute_levels(tables: MixedRows, rule: _LevelRule) -> DataFrame:
    """Compute each row's ``level`` under ``rule``, in topological table order and following self-references."""
    row_ids = get_row_ids(tables)
    links = get_links(tables)
    levels_by_table: dict[str, DataFrame] = {}
    for spec in _sort_topologically(tables.specs):
        parents = set(spec.foreign_keys.values())
        in_table = col("table_name") == spec.name
        is_self_ref = col("parent_table") == spec.name
        candidates = [
            row_ids.filter(in_table).select("row_key", lit(rule.start).alias("level"))
        ]
        if other_parents := sorted(parents - {spec.name}):
            joined = join_to_parents(
                links.filter(in_table & ~is_self_ref),
                union_all(map(levels_by_table.get, other_parents)),
                "left",
            )
            inherited_level = coalesce("level", lit(rule.missing_parent)) + 1
            candidates.append(joined.select("row_key", inherited_level.alias("level")))

        level_agg = rule.aggregate("level").alias("level")
        if spec.name in parents:
            candidates.append(
                links.filter(in_table & is_self_ref).select(
                    "row_key", col("parent_key").alias("up")
                )
            )
            levels = _propagate_levels(
                union_all(candidates)
                .groupBy("row_key")
                .agg(level_agg, F.max("up").alias("up")),
                rule,
            )
        else:
            levels = (
                checkpoint(union_all(candidates).groupBy("row_key").agg(level_agg))
                if other_parents
                else candidates[0]
            )
        levels_by_table[spec.name] = levels.select(
            lit(spec.name).alias("table_name"), "row_key", "level"
        )
    return union_all(levels_by_table.values())


def _propagate_levels(df: DataFrame, rule: _LevelRule) -> DataFrame:
    """Propagate levels down chains of any length by pointer doubling, in about log2(length) joins.

    A row's level covers its ancestors below ``up``. Each join adds the ancestors covered by ``up``, doubling the
    stride. Once an iteration completes no chain and lowers no level, the unresolved rows lead into cycles.
    """
    is_unresolved = isnotnull("up")
    state = stage_as_parquet(df.withColumn("moved", is_unresolved))
    stride = 1
    while True:
        changed_count, unresolved_count = state.agg(
            count_if("moved"), count("up")
        ).first()
        if not (changed_count and unresolved_count):
            return state.withColumn(
                "level", rule.pick("level", when(is_unresolved, math.inf))
            )
        ancestors = state.select(
            col("row_key").alias("up"),
            col("up").alias("next_up"),
            col("level").alias("up_level"),
        )
        level = rule.pick(
            "level", coalesce("up_level", lit(rule.missing_parent)) + stride
        )
        updated = salted_join(
            state.filter(is_unresolved),
            ancestors,
            ["up"],
            "left",
            ["row_key"],
            at_most=unresolved_count,
        ).select(
            "row_key",
            level.alias("level"),
            col("next_up").alias("up"),
            (isnull("next_up") | (level < col("level"))).alias("moved"),
        )
        state = stage_as_parquet(
            updated.unionByName(
                state.filter(~is_unresolved).withColumn("moved", lit(False))
            )
        )
        stride *= 2
