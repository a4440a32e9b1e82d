"""Column expressions for row images (rows as JSON objects) and row keys (keys serialized as strings).

Feeds contain rows from many tables, so rows are represented as variant images and keys as strings. Functions
that take ``specs`` look up each row's table spec by its ``table_name`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    create_map,
    isnotnull,
    isnull,
    lit,
    map_values,
    parse_json,
    split_part,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_element_at,
    try_url_decode,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rowferry.functions import json_patterns
from rowferry.functions import json_values as J
from rowferry.functions.reuse import built_once
from rowferry.functions.times import TIMESTAMP_FORMAT_OPTIONS
from rowferry.tables import METADATA_COLUMNS, Table, TableSpec, struct_type

# Defines the key schema for undeclared tables.
_FALLBACK_SPEC = TableSpec("undeclared", {"id": "bigint", **METADATA_COLUMNS})
_KEY_SEPARATOR = ":"


def case_by_table(
    specs: Iterable[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    """Build a CASE on ``table_name`` that returns ``build_expr(spec)``, or null for tables not in ``specs``."""
    table_name = col("table_name")
    case_expr = when(lit(False), None)
    for spec in specs:
        case_expr = case_expr.when(table_name == spec.name, build_expr(spec))
    return case_expr


def _case_by_key_schema(
    specs: Iterable[TableSpec],
    table_name: Column,
    build_expr: Callable[[TableSpec], Column],
) -> Column:
    """Like ``case_by_table``, but undeclared tables and tables keyed by a bigint ``id`` share one branch."""
    case_expr = build_expr(_FALLBACK_SPEC)
    for spec in specs:
        if [(key, spec.columns[key]) for key in spec.keys] != [("id", "bigint")]:
            case_expr = when(table_name == spec.name, build_expr(spec)).otherwise(
                case_expr
            )
    return case_expr


def _needs_escaping(table: Table, key: str) -> bool:
    """Check whether ``key`` is a string column in a composite key, where it could contain the separator."""
    return len(table.keys) > 1 and table.columns[key] == "string"


def row_key(table: Table, values: Sequence[Column] | None = None) -> Column:
    """Serialize a row's key columns, or the given ``values``, to a string; null if any part is null."""
    parts = [
        url_encode(value) if _needs_escaping(table, key) else value.cast("string")
        for key, value in zip(table.keys, values or map(col, table.keys))
    ]
    return concat(
        parts[0],
        *chain.from_iterable((lit(_KEY_SEPARATOR), part) for part in parts[1:]),
    )


@built_once
def row_name(table: Table) -> tuple[Column, Column]:
    """Build the ``table_name`` and ``row_key`` columns that identify a table's rows."""
    return lit(table.name).alias("table_name"), row_key(table).alias("row_key")


@built_once
def key_columns(table: Table) -> tuple[Column, ...]:
    """Parse the ``row_key`` column into the table's typed key columns."""
    columns = []
    for position, key in enumerate(table.keys, start=1):
        key_text = col("row_key")
        if len(table.keys) > 1:
            key_text = split_part(key_text, lit(_KEY_SEPARATOR), lit(position))
        value = (
            try_url_decode(key_text)
            if _needs_escaping(table, key)
            else key_text.try_cast(table.columns[key])
        )
        columns.append(value.alias(key))
    return tuple(columns)


@built_once
def key_object(specs: tuple[TableSpec, ...]) -> Column:
    """Convert the ``row_key`` column to a JSON object of key fields, or an empty object if the key is null."""
    key_variant = _case_by_key_schema(
        specs,
        col("table_name"),
        lambda spec: to_variant_object(struct(*key_columns(spec))),
    )
    return when(isnotnull("row_key"), key_variant).otherwise(parse_json(lit("{}")))


def get_key_field_names(specs: Iterable[TableSpec]) -> list[str]:
    """Return the distinct key field names across ``specs`` and the fallback spec."""
    return list(
        dict.fromkeys(key for spec in (_FALLBACK_SPEC, *specs) for key in spec.keys)
    )


def build_key_from_json(
    get_field: Callable[[str], Column], specs: Iterable[TableSpec], table_name: Column
) -> Column:
    """Build the row key from the JSON values returned by ``get_field``; null unless all match their column types."""

    def get_key_part(spec: TableSpec, key: str) -> Column:
        sql_type = spec.columns[key]
        return (
            J.as_string(get_field(key))
            if sql_type == "string"
            else J.as_integer(get_field(key), sql_type)
        )

    return _case_by_key_schema(
        specs,
        table_name,
        lambda spec: row_key(spec, [get_key_part(spec, key) for key in spec.keys]),
    )


def extract_image_key(image: Column, specs: Iterable[TableSpec]) -> Column:
    """Extract the row key from an image."""
    return build_key_from_json(
        lambda name: J.get_field(image, name), specs, col("table_name")
    )


def parse_version(value: Column, json_col: str, image_path: Column) -> Column:
    """Truncate a ``version`` field toward zero without precision loss; null if non-numeric or beyond 64 bits.

    ``json_col`` names the raw JSON column that ``value`` was parsed from, and ``image_path`` locates its image.
    """
    path = concat(image_path, lit(".version"))
    return J.truncate_to_long(
        value, J.extract_number_literal(col(json_col), "version", path)
    )


def extract_supplied_version(image: Column) -> Column:
    """Extract ``version`` from an image written by this library, where it is always an integer or null."""
    return J.as_integer(J.get_field(image, "version"))


def extract_image_version(image: Column, json_col: str, image_path: Column) -> Column:
    """Extract an image's version with ``parse_version``, defaulting to 0; null if the image is null."""
    return when(
        isnotnull(image),
        zeroifnull(parse_version(J.get_field(image, "version"), json_col, image_path)),
    )


def extract_image_column(image: Column, spec: TableSpec, name: str) -> Column:
    """Extract a typed column from a schema-valid image; null if the field is missing."""
    return J.cast_variant(image, spec.columns[name], name)


def extract_image_timestamp(image: Column) -> Column:
    """Extract ``updated_at`` from a schema-valid image."""
    return J.cast_variant(image, "timestamp", "updated_at")


def extract_image_amount(image: Column, specs: Iterable[TableSpec]) -> Column:
    """Extract the monetary amount column from a schema-valid image."""

    def extract_amount(spec: TableSpec) -> Column:
        if spec.amount_column is None:
            return lit(None).cast("decimal(1,0)")
        return extract_image_column(image, spec, spec.amount_column)

    return case_by_table(specs, extract_amount)


def get_schema_violation(
    image: Column,
    specs: Sequence[TableSpec],
    json_col: str,
    anchor_pattern: Callable[[str], str],
) -> Column:
    """Return an image's schema violation: ``unknown_column`` (takes precedence), ``bad_value``, or null if valid.

    ``version`` may hold any value. Nearly all images pass with a single regex match on the raw JSON in
    ``json_col``; ``anchor_pattern`` is the ``json_patterns`` function that anchors the regex to the image's position.
    """

    def matches_schema_pattern(spec: TableSpec) -> Column:
        row_type = StructType([spec.schema[name] for name in spec.columns])
        return col(json_col).rlike(
            anchor_pattern(json_patterns.build_type_pattern(row_type))
        )

    return when(case_by_table(specs, matches_schema_pattern), None).otherwise(
        _max_field_violation(image, specs)
    )


def _max_field_violation(image: Column, specs: Sequence[TableSpec]) -> Column:
    data_types = {
        spec.columns[name]: spec.schema[name].dataType
        for spec in specs
        for name in spec.columns
    }
    column_types = case_by_table(
        specs, lambda spec: create_map(*map(lit, chain(*spec.columns.items())))
    )

    def get_violation(name: Column, value: Column) -> Column:
        sql_type = try_element_at(column_types, name)
        is_valid = when(name == "version", True)
        for type_name, data_type in data_types.items():
            is_valid = is_valid.when(
                sql_type == type_name, J.conforms_to_type(value, data_type)
            )
        return when(isnull(sql_type), "unknown_column").when(~is_valid, "bad_value")

    # The more severe violation also sorts last alphabetically, so array_max selects it.
    return array_max(map_values(transform_values(J.get_fields(image), get_violation)))


def struct_to_json(row: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields and microsecond precision."""
    return to_json(row, {"ignoreNullFields": "false", **TIMESTAMP_FORMAT_OPTIONS})


def null_safe_equal(left: Column, right: Column, sql_type: str) -> Column:
    """Check null-safe equality. Spark cannot compare maps, so types containing them are compared as JSON."""
    if "map<" in sql_type.lower():
        left, right = (to_json(to_variant_object(value)) for value in (left, right))
    return left.eqNullSafe(right)


def rows_equal(left: Column, right: Column, table: Table) -> Column:
    """Check whether two row structs of a table are both null or equal in every column."""
    return null_safe_equal(left, right, struct_type(table.stored_columns))
