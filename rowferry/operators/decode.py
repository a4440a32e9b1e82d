"""Decode raw topic messages into change events and validate them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_keys,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rowferry.functions import json_values as J
from rowferry.functions.images import (
    extract_image_column,
    key_columns,
    build_key_from_json,
    get_key_field_names,
    get_schema_violation,
    parse_version,
)
from rowferry.functions.json_patterns import after_member
from rowferry.functions.reuse import built_once
from rowferry.operators.frames import with_pushdown_barrier, with_parsed_json
from rowferry.tables import (
    DELETE,
    OPERATIONS,
    POSITION,
    POSITION_COLUMNS,
    Table,
    TableSpec,
    struct_type,
)

# Maps each string column of a decoded event to its JSON field path.
_STRING_FIELD_PATHS = {
    "event_id": "event_id",
    "contour": "source.contour",
    "source_database": "source.database",
    "table_name": "table",
    "operation": "operation",
}


def event_schema(specs: Sequence[TableSpec]) -> dict[str, str]:
    """Return the schema for parsing events. Fields that may hold a number are variants, to avoid type coercion."""
    return {
        "event_id": "string",
        "timestamp": "string",
        "source": "struct<contour:string,database:string>",
        "table": "string",
        "operation": "string",
        "primary_key": struct_type(
            dict.fromkeys(get_key_field_names(specs), "variant")
        ),
        "before": "struct<version:variant>",
        "after": "variant",
    }


def decode_events(messages: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse each message's ``msg_value`` and append the event columns. Also supports streaming DataFrames.

    The new columns are ``malformed``, ``event_id``, ``contour``, ``source_database``, ``table_name``,
    ``operation``, ``event_time``, the ``after`` image, ``row_key``, ``version`` and ``has_before``. A
    message is malformed if it is not a single JSON object or a field has the wrong type; all the other new
    columns are then null.
    """
    typed_columns, event = _event_columns(tuple(specs))
    parsed_df = with_parsed_json(
        messages, "_raw", "msg_value", event_schema(specs)
    ).withColumns(typed_columns)
    return with_pushdown_barrier(parsed_df, "_event", event).select(
        *messages.columns, isnull("_event").alias("malformed"), "_event.*"
    )


@built_once
def _event_columns(specs: tuple[TableSpec, ...]) -> tuple[dict[str, Column], Column]:
    """Build the timestamp and image columns from ``_raw``, and the event struct (null if a type check fails)."""
    raw_timestamp = col("_raw.timestamp")
    raw_after = col("_raw.after")
    type_checks = [
        isnotnull("_raw"),
        isnotnull("event_time") | isnull(raw_timestamp),
        isnotnull("after") | J.is_absent(raw_after),
        *(
            J.is_source_string(col(f"_raw.{path}"), col("msg_value"), path)
            for path in _STRING_FIELD_PATHS.values()
        ),
    ]
    has_after = isnotnull("after")
    raw_version = when(has_after, J.get_field(col("after"), "version")).otherwise(
        col("_raw.before.version")
    )
    version = zeroifnull(
        parse_version(
            raw_version, "msg_value", when(has_after, "$.after").otherwise("$.before")
        )
    )
    event = struct(
        *(
            col(f"_raw.{path}").alias(name)
            for name, path in _STRING_FIELD_PATHS.items()
        ),
        "event_time",
        "after",
        build_key_from_json(
            lambda name: col(f"_raw.primary_key.{name}"), specs, col("_raw.table")
        ).alias("row_key"),
        version.alias("version"),
        isnotnull("_raw.before").alias("has_before"),
    )
    return {
        "event_time": J.parse_timestamp(raw_timestamp),
        "after": J.as_object(raw_after),
    }, when(reduce(and_, type_checks), event)


def change_reject_reason(
    specs: Sequence[TableSpec], schema_violation: Column
) -> Column:
    """Validate ``table_name``, ``operation``, ``row_key`` and ``after``, returning the reject reason or null."""
    return (
        when(~_is_one_of("table_name", [spec.name for spec in specs]), "unknown_table")
        .when(~_is_one_of("operation", OPERATIONS), "unknown_operation")
        .when(isnull("row_key"), "missing_key")
        .when(col("operation") == DELETE, None)
        .when(isnull("after"), "missing_after")
        .otherwise(schema_violation)
    )


def _is_one_of(column: str, values: Sequence[str]) -> Column:
    return isnotnull(column) & col(column).isin(*values)


def validate_events(events: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Add ``reject_reason``: the first validation error of each decoded message, or null if it is valid."""
    return with_pushdown_barrier(
        events, "reject_reason", _event_reject_reason(tuple(specs))
    )


@built_once
def _event_reject_reason(specs: tuple[TableSpec, ...]) -> Column:
    return (
        when(col("malformed"), "malformed")
        .when(coalesce("event_id", lit("")) == "", "missing_event_id")
        .otherwise(
            change_reject_reason(
                specs,
                get_schema_violation(col("after"), specs, "msg_value", after_member),
            )
        )
    )


def decode_and_validate(messages: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Decode and validate every message."""
    return validate_events(decode_events(messages, specs), specs)


@built_once
def is_valid() -> Column:
    """Return a predicate matching events that passed validation."""
    return isnull("reject_reason")


def _image_columns(spec: TableSpec) -> list[str]:
    """Return all columns except ``version``, which is derived from the event separately."""
    return [name for name in spec.columns if name != "version"]


def change_set_table(spec: TableSpec) -> Table:
    """Return the table definition of the typed change set for ``spec``."""
    columns = {
        **POSITION_COLUMNS,
        "operation": "string",
        "key": struct_type({name: spec.columns[name] for name in spec.keys}),
        "version": "bigint",
        "row": struct_type({name: spec.columns[name] for name in _image_columns(spec)}),
        "present_columns": "array<string>",
    }
    return Table(f"{spec.name}_change_set", columns, POSITION)


def dispatch_tables(
    events: DataFrame, specs: Sequence[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Split valid events into one typed change set per table, with the schema defined by ``change_set_table``.

    Missing fields and explicit nulls are both null in ``row``; ``present_columns`` distinguishes them.
    """
    after_image = when(col("operation") != DELETE, col("after"))
    return {
        spec: events.filter(col("table_name") == spec.name).select(
            *POSITION,
            "operation",
            struct(*key_columns(spec)).alias("key"),
            "version",
            struct(
                *(
                    extract_image_column(after_image, spec, name).alias(name)
                    for name in _image_columns(spec)
                )
            ).alias("row"),
            sort_array(map_keys(J.get_fields(after_image))).alias("present_columns"),
        )
        for spec in specs
    }
