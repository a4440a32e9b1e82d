"""Multi-table DataFrames that keep the number of shuffles per batch independent of the number of tables.

Each row is identified by ``table_name`` and ``row_key``. Its values are stored as a *mixed row*: a struct
with one field per table, where only the field for the row's own table is populated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from rowferry.functions.images import row_name
from rowferry.functions.reuse import built_once
from rowferry.operators.frames import union_all
from rowferry.operators.joins import matching
from rowferry.session import checkpoint
from rowferry.tables import WINNING_SITE, TableSpec

# Maps each table spec to its DataFrame.
Replicas = Mapping[TableSpec, DataFrame]

ROW_ID_COLUMNS = ("table_name", "row_key")
# The same columns, ordered for grouping and joins. Sorting is faster with the high-cardinality column first.
ROW_JOIN_KEYS = ["row_key", "table_name"]


@built_once
def concerns(spec: TableSpec) -> Column:
    """Return a predicate matching this table's rows in a multi-table feed."""
    return col("table_name") == spec.name


def find_tables_in_feed(feed: DataFrame, specs: Sequence[TableSpec]) -> list[TableSpec]:
    """Return the specs of the tables that have rows in ``feed``."""
    known_table_rows = feed.filter(
        col("table_name").isin([spec.name for spec in specs])
    )
    table_names = {
        name for (name,) in known_table_rows.select("table_name").distinct().collect()
    }
    return [spec for spec in specs if spec.name in table_names]


def mixed_row(
    specs: Sequence[TableSpec], build_row: Callable[[TableSpec], Column]
) -> Column:
    """Build a mixed row with ``build_row(spec)`` in the field matching ``table_name``."""
    return struct(
        *(when(concerns(spec), build_row(spec)).alias(spec.name) for spec in specs)
    )


@dataclass(frozen=True)
class MixedRows:
    """Rows from the tables in ``specs``, stored as row ID columns and a mixed ``row`` struct."""

    specs: tuple[TableSpec, ...]
    frame: DataFrame

    @classmethod
    def of(cls, replicas: Replicas, *extra_columns: str) -> MixedRows:
        """Union the given tables as mixed rows, keeping ``extra_columns``, which every table must have."""
        specs = tuple(replicas)
        return cls(
            specs,
            union_all(
                df.select(
                    *row_name(spec),
                    _to_mixed_row(spec, specs, WINNING_SITE in df.columns),
                    *extra_columns,
                )
                for spec, df in replicas.items()
            ),
        )

    def named_in(self, feed: DataFrame) -> MixedRows:
        """Return the rows whose keys appear in ``feed``, checkpointed.

        For a small feed, the tables are scanned but not shuffled.
        """
        return MixedRows(
            self.specs, checkpoint(matching(self.frame, feed, ROW_JOIN_KEYS))
        )

    def table(self, spec: TableSpec) -> DataFrame:
        """Return one table's rows, flattened to that table's columns."""
        return self.frame.filter(concerns(spec)).select(f"row.{spec.name}.*")


@built_once
def _to_mixed_row(
    spec: TableSpec, specs: tuple[TableSpec, ...], has_site: bool
) -> Column:
    """Pack a table's columns into a mixed row. The winning site defaults to ``updated_by`` until an event sets it."""
    source_columns = {} if has_site else {WINNING_SITE: "updated_by"}
    row_struct = struct(
        *(
            col(source_columns.get(name, name)).alias(name)
            for name in spec.stored_columns
        )
    )
    fields = (
        (row_struct if table is spec else lit(None).cast(table.schema)).alias(
            table.name
        )
        for table in specs
    )
    return struct(*fields).alias("row")


@dataclass(frozen=True)
class MixedChanges:
    """Changes to the tables in ``specs``, stored as row ID columns and the mixed rows ``old`` and ``new``.

    ``old`` is null if the row did not exist before the change, and ``new`` is null if it does not exist after.
    """

    specs: tuple[TableSpec, ...]
    frame: DataFrame

    def table(self, spec: TableSpec) -> DataFrame:
        """Return one table's changes, with ``old`` and ``new`` as structs of that table's columns."""
        image_exprs = (f"{side}.`{spec.name}` as {side}" for side in ("old", "new"))
        return self.frame.filter(concerns(spec)).selectExpr(
            *ROW_ID_COLUMNS, *image_exprs
        )

    def new_rows(self) -> MixedRows:
        """Return the rows that exist after the changes are applied."""
        return MixedRows(
            self.specs,
            self.frame.filter("new is not null").selectExpr(
                *ROW_ID_COLUMNS, "new as row"
            ),
        )
