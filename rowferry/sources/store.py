"""Parquet tables with atomic multi-table commits.

A replica and its ledger must stay consistent, but Parquet has neither MERGE nor transactions. A job therefore
writes all its output to a hidden staging directory and then renames it to ``commits/<number>``::

    commits/0000000007/_state.json                                     each table's directories, and the marks
    commits/0000000007/users/merged/utc_day=undated/                   upserted rows and delete tombstones
    commits/0000000007/processed_events/appended/utc_day=2024-01-31/   new rows

Readers never see a partial commit, and a job that fails midway leaves no visible data. Files are never
modified or deleted. Like a streaming checkpoint, this requires a file system with atomic renames.

Rows subject to retention are partitioned by day, so expiry only touches the affected partitions. Every file is
sorted by key, so lookups can skip most pages using Parquet statistics.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rowferry.functions.images import key_columns, row_name
from rowferry.functions.reuse import built_once
from rowferry.functions.times import utc_date
from rowferry.operators.frames import empty, first_per_key, union_all
from rowferry.operators.joins import build_pushdown_filters, matching, never_broadcast
from rowferry.operators.mixed import ROW_JOIN_KEYS, MixedRows, concerns
from rowferry.session import checkpoint, run_in_parallel
from rowferry.sources.filesystem import FileSystem
from rowferry.tables import Table, TableSpec

log = logging.getLogger(__name__)

DAY, UNDATED = "utc_day", "undated"
# The kinds of directory that make up a table. Merged rows override rows of the other kinds by key.
_ADOPTED = "adopted"
_BASE = "base"
_APPENDED = "appended"
_MERGED = "merged"
_REWRITTEN = "rewritten"
# Maximum attempts for a job that keeps conflicting with concurrent commits to the same tables.
_MAX_COMMIT_ATTEMPTS = 10
# Keep pages small, since a lookup reads one page per key and column.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": "32768",
}


class ConcurrentCommitError(RuntimeError):
    """A concurrent job modified data that this job had read. Nothing was committed, so it is safe to retry."""


def retry_on_conflict(job: Callable[[], object]) -> None:
    """Run a job that reads a snapshot and commits, retrying on commit conflicts."""
    for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
        try:
            job()
            return
        except ConcurrentCommitError as exc:
            if not attempts_left:
                raise
            log.warning("redoing a job: %s", exc)


class _Part(NamedTuple):
    kind: str
    path: str

    def lies_in(self, days: Collection[str] | None) -> bool:
        return days is None or self.path.rpartition("=")[2] in days


@dataclass(frozen=True)
class Write:
    """A single-table write within a commit. Create it with ``append``, ``merge``, ``replace``, ``rewrite`` or ``adopt``."""

    table: Table
    kind: str
    folder: str
    rows: DataFrame | None = None
    days: Collection[str] | None = None


@built_once
def day_of(table: Table) -> Column:
    """Return the day partition column: the UTC date of the retention timestamp as a string, or ``UNDATED``."""
    date_cols = [utc_date(table.aged_by).cast("string")] if table.aged_by else []
    return coalesce(*date_cols, lit(UNDATED)).alias(DAY)


def _cast_to_schema(table: Table, df: DataFrame, *extra_cols: str) -> DataFrame:
    casts = (
        f"cast(`{name}` as {sql_type}) as `{name}`"
        for name, sql_type in table.stored_columns.items()
    )
    return df.selectExpr(*casts, *extra_cols)


def append(table: Table, df: DataFrame) -> Write:
    """Append rows. Their keys must not appear in any earlier ``merge``."""
    return Write(table, _APPENDED, _APPENDED, _cast_to_schema(table, df))


def merge(table: Table, df: DataFrame, deleted: Column | bool = False) -> Write:
    """Upsert rows by key, deleting those where ``deleted`` is true.

    Requires one row per key, and a row's day partition must not change.
    """
    return Write(
        table,
        _MERGED,
        _MERGED,
        _cast_to_schema(table, df.withColumn("_deleted", lit(deleted)), "_deleted"),
    )


def merge_and_emit(table: Table, df: DataFrame) -> Write:
    """``merge`` rows and emit them to the table's streams as if they were appended."""
    return Write(table, _MERGED, f"{_APPENDED}_again", merge(table, df).rows)


def merge_changes(table: Table, changes: DataFrame) -> Write:
    """``merge`` changes given as ``old`` and ``new`` structs, where a null ``new`` is a delete."""
    df = changes.selectExpr("coalesce(new, old) as row", "new is null as _deleted")
    return merge(table, df.select("row.*", "_deleted"), col("_deleted"))


def replace(table: Table, df: DataFrame) -> Write:
    """Overwrite all of the table's rows in the snapshot with ``df``."""
    return Write(table, _BASE, _BASE, _cast_to_schema(table, df))


def rewrite(table: Table, df: DataFrame, days: Collection[str] | None = None) -> Write:
    """Overwrite the given day partitions, or all, with a subset of their rows. Concurrent commits still apply on top."""
    return Write(table, _BASE, _REWRITTEN, _cast_to_schema(table, df), days)


def adopt(table: Table, path: str) -> Write:
    """Initialize a table from existing Parquet data, which is read in place and never copied or modified."""
    return Write(table, _ADOPTED, path)


def range_partition_by_key(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition rows so that each day's files cover disjoint key ranges, with each key in only one file."""
    return df.repartitionByRange(day_of(table), *table.keys)


class Store:
    """A set of tables under one root directory.

    Attributes:
        turn: lock that serializes services writing to the same tables within one process, so that
            a fast service cannot repeatedly force a slow one to retry its batch.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.turn = threading.Lock()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit. Later commits do not affect it."""
        commit_numbers = [
            int(name)
            for name in self.files.names(f"{self.root}/commits")
            if name.isdigit()
        ]
        if not commit_numbers:
            return Snapshot(self, 0, {}, {})
        state = json.loads(
            self.files.read_text(
                f"{self.root}/{_commit_folder(max(commit_numbers))}/_state.json"
            )
        )
        parts = {
            name: [_Part(*part) for part in table_parts]
            for name, table_parts in state["tables"].items()
        }
        return Snapshot(self, max(commit_numbers), parts, state["marks"])

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def commit(self, *writes: Write) -> Snapshot:
        """Commit writes that do not depend on the store's current contents."""
        return self.snapshot().commit(*writes)

    def stream(self, table: Table, checkpoint_dir: str | None = None) -> DataFrame:
        """Read an append-only table as a stream whose micro-batches consist of whole commits.

        The stream covers the table's current directories and all later appends. Restartable readers should pass
        ``checkpoint_dir``, where the path patterns are persisted so that rewritten rows are not read twice.
        """
        snapshot = self.snapshot()
        active_paths = [
            path
            for kind, path in snapshot.parts.get(table.name, ())
            if kind != _ADOPTED
        ]
        future_appends_glob = (
            f"commits/{_later_commits_glob(snapshot.number)}/{table.name}/{_APPENDED}*"
        )
        # Adopted data may be a single file, which the streaming file source only accepts as a glob.
        adopted_paths = (
            path.rsplit("/", 1) for path in snapshot._paths(table, _ADOPTED)
        )
        patterns = "\n".join(
            f"{folder}/{_glob_alternation(names)}"
            for folder, *names in [
                (self.root, *active_paths, future_appends_glob),
                *adopted_paths,
            ]
        )
        if checkpoint_dir:
            patterns = FileSystem(self.spark, checkpoint_dir).keep_text(
                f"{checkpoint_dir}/_folders", patterns
            )
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return union_all(map(reader.parquet, patterns.splitlines()))

    def obsolete_folders(self) -> list[str]:
        """List directories that no table references. Delete them only once running streams and readers are done with them."""
        latest = self.snapshot()
        active_paths = {part.path for parts in latest.parts.values() for part in parts}
        referenced_commits = {path.rsplit("/", 3)[0] for path in active_paths}
        names = sorted(self.files.names(f"{self.root}/commits"))
        older_commits = {
            _commit_folder(int(name))
            for name in names
            if name.isdigit() and int(name) < latest.number
        }
        partition_paths = (
            "/".join(path.split("/")[-5:])
            for path in self.files.matching(f"{self.root}/commits/*/*/*/{DAY}=*")
        )
        unused_partitions = {
            path
            for path in partition_paths
            if path not in active_paths
            and path.rsplit("/", 3)[0] in older_commits & referenced_commits
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(
                (older_commits - referenced_commits) | unused_partitions
            )
        ]


def _commit_folder(commit_number: int) -> str:
    return f"commits/{commit_number:010d}"


def _later_commits_glob(commit_number: int) -> str:
    """Build a glob matching later commit numbers: a shared prefix followed by a greater digit."""
    digits = f"{commit_number:010d}"
    return _glob_alternation(
        f"{digits[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(digits)
        if digit < "9"
    )


def _glob_alternation(patterns: Iterable[str]) -> str:
    return "{" + ",".join(patterns) + "}"


@dataclass(frozen=True)
class Snapshot:
    """The store as of one commit: its tables and its *marks*, which are counters such as the last id."""

    store: Store
    number: int
    parts: Mapping[str, Sequence[_Part]]
    marks: Mapping[str, int]

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.parts

    def is_by_day(self, table: Table) -> bool:
        """Return whether individual days can be read and rewritten. Adopted data is not partitioned by day."""
        return not self._paths(table, _ADOPTED)

    def scattered_days(self, table: Table) -> set[str]:
        """Return the day partitions that have had appends or merges since they were last rewritten."""
        return {
            path.rpartition("=")[2] for path in self._paths(table, _APPENDED, _MERGED)
        }

    def only(self, days: Collection[str] | None) -> Snapshot:
        """Return a view restricted to the given day partitions. Use it for reads only."""
        selected_parts = {
            name: [part for part in parts if part.lies_in(days)]
            for name, parts in self.parts.items()
        }
        return dataclasses.replace(self, parts=selected_parts)

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        base_df = self._scan(table, _ADOPTED, _BASE, _APPENDED)
        if not self._paths(table, _MERGED):
            return base_df
        unchanged_df = base_df.join(
            self._merges(table).select(*table.keys), list(table.keys), "left_anti"
        )
        upserted_df = self._latest_merges(table).filter("not _deleted")
        return _cast_to_schema(table, upserted_df).union(
            _cast_to_schema(table, unchanged_df)
        )

    def read_named(self, specs: Sequence[TableSpec], names: DataFrame) -> MixedRows:
        """Look up rows by the ``table_name`` and ``row_key`` pairs in ``names`` and checkpoint the result."""
        return MixedRows(tuple(specs), checkpoint(self.named_rows(specs, names)))

    def named_rows(self, specs: Sequence[TableSpec], names: DataFrame) -> DataFrame:
        """Build the query plan for ``read_named``. Typed key filters are pushed down before merges are resolved."""
        leading_keys = names.select(
            *(
                when(concerns(spec), key_columns(spec)[0]).alias(spec.name)
                for spec in specs
            )
        )
        filters = build_pushdown_filters(leading_keys, [spec.keys[0] for spec in specs])
        layers = {
            spec: self._layers(spec).filter(key_filter)
            for spec, key_filter in zip(specs, filters)
        }
        matched_df = matching(
            MixedRows.of(layers, "_layer", "_deleted").frame, names, ROW_JOIN_KEYS
        )
        if any(self._paths(spec, _MERGED) for spec in specs):
            matched_df = first_per_key(
                matched_df, ROW_JOIN_KEYS, -col("_layer")
            ).filter("not _deleted")
        return matched_df.drop("_layer", "_deleted")

    def search(
        self,
        specs: Sequence[TableSpec],
        filter_fn: Callable[[MixedRows, str], DataFrame],
    ) -> DataFrame:
        """Apply ``filter_fn`` to the given tables and checkpoint the result. Merges are resolved only for matches.

        ``filter_fn`` also receives superseded rows, so it must evaluate each row independently. It must preserve
        ``table_name``, ``row_key`` and the column named by its second argument.
        """
        layers = MixedRows.of(
            {spec: self._layers(spec).filter("not _deleted") for spec in specs},
            "_layer",
        )
        matched_df = checkpoint(filter_fn(layers, "_layer"))
        merges = [
            self._merges(spec).select(*row_name(spec), "_layer")
            for spec in specs
            if self._paths(spec, _MERGED)
        ]
        if not merges:
            return matched_df.drop("_layer")
        latest_layers = (
            matching(union_all(merges), matched_df, ROW_JOIN_KEYS)
            .groupBy(*ROW_JOIN_KEYS)
            .agg(F.max("_layer").alias("_top"))
        )
        current_df = matched_df.join(
            never_broadcast(latest_layers), ROW_JOIN_KEYS, "left"
        ).filter("_layer >= zeroifnull(_top)")
        return checkpoint(current_df.drop("_layer", "_top"))

    def commit(
        self, *writes: Write, marks: Mapping[str, int] | None = None
    ) -> Snapshot:
        """Commit all ``writes`` and ``marks`` atomically.

        Commits made by other jobs since this snapshot are preserved. Raises ``ConcurrentCommitError`` if they
        updated one of these marks, or if both they and this commit modified existing rows of the same table.
        """
        marks = marks or {}
        staging_dir = f"{self.store.root}/_staging/{uuid.uuid4().hex}"
        staged_paths = run_in_parallel(
            self.store.spark,
            [partial(self._save, write, staging_dir) for write in writes],
        )

        latest, fs = self, self.store.files
        while True:
            new_snapshot = self._on_top_of(
                latest, list(zip(writes, staged_paths)), marks
            )
            state = json.dumps(
                {"tables": new_snapshot.parts, "marks": new_snapshot.marks}
            )
            fs.write_text(f"{staging_dir}/_state.json", state)
            if fs.rename_if_free(
                staging_dir, f"{self.store.root}/{_commit_folder(new_snapshot.number)}"
            ):
                return new_snapshot
            latest = self.store.snapshot()
            self._check_undisturbed(latest, writes, marks)

    def _paths(self, table: Table, *kinds: str) -> list[str]:
        return [
            path if kind == _ADOPTED else f"{self.store.root}/{path}"
            for kind, path in self.parts.get(table.name, ())
            if kind in kinds
        ]

    def _scan(self, table: Table, *kinds: str) -> DataFrame:
        spark = self.store.spark
        paths = self._paths(table, *kinds)
        return (
            spark.read.schema(table.schema).parquet(*paths)
            if paths
            else empty(spark, table.schema)
        )

    def _merges(self, table: Table) -> DataFrame:
        """Read all versions of the merged rows. For each key, the row with the highest ``_layer`` is current."""
        reader = self.store.spark.read.schema(
            f"{table.schema.toDDL()}, _deleted boolean, _layer bigint"
        )
        return reader.parquet(*self._paths(table, _MERGED))

    def _latest_merges(self, table: Table) -> DataFrame:
        merges = self._merges(table)
        return (
            first_per_key(merges, table.keys, -col("_layer"))
            if self._paths(table, _MERGED)[1:]
            else merges
        )

    def _layers(self, table: Table) -> DataFrame:
        base_df = self._scan(table, _ADOPTED, _BASE, _APPENDED).selectExpr(
            "*", "false as _deleted", "0L as _layer"
        )
        return (
            base_df.unionByName(self._merges(table))
            if self._paths(table, _MERGED)
            else base_df
        )

    def _save(self, write: Write, staging_dir: str) -> list[str]:
        """Stage the rows and return their partition paths relative to the commit. The list is empty if there are no rows."""
        if write.rows is None:
            return []
        table = write.table
        folder = f"{write.table.name}/{write.folder}"
        layer_cols = (
            [lit(self.number + 1).cast("bigint").alias("_layer")]
            if write.kind == _MERGED
            else []
        )
        sorted_df = write.rows.select(
            "*", *layer_cols, day_of(table)
        ).sortWithinPartitions(DAY, *table.keys)
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).partitionBy(DAY).parquet(
            f"{staging_dir}/{folder}"
        )
        return [
            f"{folder}/{name}"
            for name in self.store.files.names(f"{staging_dir}/{folder}")
            if name.startswith(DAY)
        ]

    def _superseded(self, write: Write) -> set[_Part]:
        existing_parts = (
            self.parts.get(write.table.name, ()) if write.kind == _BASE else ()
        )
        return {part for part in existing_parts if part.lies_in(write.days)}

    def _on_top_of(
        self,
        latest: Snapshot,
        staged_writes: list[tuple[Write, list[str]]],
        marks: Mapping[str, int],
    ) -> Snapshot:
        commit_number = latest.number + 1
        parts = dict(latest.parts)
        for write, folders in staged_writes:
            name, superseded_parts = write.table.name, self._superseded(write)
            paths = (
                [write.folder]
                if write.kind == _ADOPTED
                else [f"{_commit_folder(commit_number)}/{folder}" for folder in folders]
            )
            retained_parts = (
                part for part in parts.get(name, ()) if part not in superseded_parts
            )
            parts[name] = [
                *retained_parts,
                *(_Part(write.kind, path) for path in paths),
            ]
        return Snapshot(self.store, commit_number, parts, {**latest.marks, **marks})

    def _check_undisturbed(
        self, latest: Snapshot, writes: Sequence[Write], marks: Mapping[str, int]
    ) -> None:
        for name in marks:
            if latest.marks.get(name) != self.marks.get(name):
                raise ConcurrentCommitError(f"another job moved {name}")
        for write in (write for write in writes if write.kind != _APPENDED):
            table = write.table
            if write.folder == _REWRITTEN:
                has_conflict = not self._superseded(write) <= set(
                    latest.parts.get(table.name, ())
                )
            else:
                has_conflict = latest._paths(table, _BASE, _MERGED) != self._paths(
                    table, _BASE, _MERGED
                )
            if has_conflict:
                raise ConcurrentCommitError(f"another job changed {table.name}")
