"""Schema evolution: apply another site's schema change, which replication does not propagate."""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.errors import ParseException
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from rowferry.functions import json_values as J
from rowferry.jobs.consumer import Consumer
from rowferry.operators.dead_letters import get_latest_attempts
from rowferry.operators.decode import decode_and_validate, is_valid
from rowferry.operators.frames import create_literal_df
from rowferry.sources.store import Snapshot, replace
from rowferry.sources.topics import Topics
from rowferry.tables import ADDED_COLUMNS, DEAD_LETTERS, POSITION, TableSpec

# Maps each table name to its new columns and their Spark SQL types.
NewColumns = Mapping[str, Mapping[str, str]]


def get_current_specs(
    snapshot: Snapshot, specs: Sequence[TableSpec]
) -> tuple[TableSpec, ...]:
    """Return the declared table specs, extended with the columns that ``add_columns`` added in this store."""
    return _add_spec_columns(specs, _get_added_columns(snapshot))


def add_columns(
    consumer: Consumer, topics: Topics, new_columns: NewColumns
) -> Consumer:
    """Add columns to the replicas, retry dead letters rejected only for these columns, and catch up with the topics.

    No replica is rewritten: a column missing from a file reads as null. Each step is a separate, idempotent
    commit. Returns a consumer that uses the new schemas; running services must be restarted.
    """
    snapshot = consumer.store.snapshot()
    if unknown := set(new_columns) - {spec.name for spec in consumer.specs}:
        raise ValueError(f"the tables {sorted(unknown)} are not declared")
    new_specs = _add_spec_columns(
        get_current_specs(snapshot, consumer.specs), new_columns
    )
    added_columns = _get_added_columns(snapshot)
    if any(
        columns.keys() - added_columns[table].keys()
        for table, columns in new_columns.items()
    ):
        added_columns |= {
            table: {**added_columns[table], **columns}
            for table, columns in new_columns.items()
        }
        column_defs = (
            (table, *column)
            for table, columns in added_columns.items()
            for column in columns.items()
        )
        entries = create_literal_df(
            consumer.store.spark,
            ADDED_COLUMNS.schema,
            [(*entry, i) for i, entry in enumerate(column_defs)],
        )
        snapshot = snapshot.commit(replace(ADDED_COLUMNS, entries))

    retries = get_latest_attempts(snapshot.read(DEAD_LETTERS)).selectExpr(
        *POSITION, "msg_value", "attempt + 1 as attempt", "true as due"
    )
    old_specs = [
        _drop_spec_columns(spec, new_columns.get(spec.name, {})) for spec in new_specs
    ]
    rejected = (
        decode_and_validate(retries, old_specs)
        .filter("reject_reason = 'unknown_column'")
        .select(*retries.columns)
    )
    new_consumer = dataclasses.replace(consumer, specs=new_specs)
    new_consumer.retry(
        snapshot,
        decode_and_validate(rejected, new_specs)
        .filter(is_valid())
        .select(*retries.columns),
    )
    new_consumer.drain(new_consumer.backlog(topics))
    return new_consumer


def _get_added_columns(snapshot: Snapshot) -> dict[str, dict[str, str]]:
    added_columns = defaultdict(dict)
    if snapshot.holds(ADDED_COLUMNS):
        for table, column, sql_type, _ in sorted(
            snapshot.read(ADDED_COLUMNS).collect(), key=lambda row: row.place
        ):
            added_columns[table][column] = sql_type
    return added_columns


def _add_spec_columns(
    specs: Sequence[TableSpec], new_columns: NewColumns
) -> tuple[TableSpec, ...]:
    def extend_spec(spec: TableSpec, columns: Mapping[str, str]) -> TableSpec:
        for name, sql_type in columns.items():
            existing_types = {
                column: spec.schema[column].dataType
                for column in spec.columns
                if column.lower() == name.lower()
            }
            if existing_types not in ({}, {name: _parse_replicable_type(sql_type)}):
                raise ValueError(
                    f"{spec.name} has a column {name} of another type or spelling"
                )
        return (
            dataclasses.replace(spec, columns={**spec.columns, **columns})
            if columns
            else spec
        )

    return tuple(extend_spec(spec, new_columns.get(spec.name, {})) for spec in specs)


def _parse_replicable_type(sql_type: str) -> DataType:
    try:
        data_type = DataType.fromDDL(sql_type)
        J.conforms_to_type(lit(None), data_type)
    except (ParseException, TypeError) as error:
        raise ValueError(f"columns of type {sql_type} cannot be replicated") from error
    return data_type


def _drop_spec_columns(spec: TableSpec, names: Mapping[str, str]) -> TableSpec:
    return dataclasses.replace(
        spec,
        columns={
            name: sql_type
            for name, sql_type in spec.columns.items()
            if name not in names
        },
    )
