"""Strictly typed access to JSON values stored as variants.

Spark's built-in casts are lenient: they coerce ``"5"`` and ``true`` to numbers and any value to a string. These
functions return null instead. A missing field is SQL null; an explicit JSON null is a variant.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    forall,
    instr,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    schema_of_variant,
    substr,
    substring,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

# String formats for a date and for a timestamp with a UTC offset.
_DATE = r"\A\d{4}-\d\d-\d\d\z"
_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"

# Groups: sign, leading zeros, remaining digits, exponent. The decimal point can be in either digit group.
_NUMBER = r"\A(-?)([0.]*+)([\d.]*+)(?:[eE](.*))?"

# Matches the start, or the whole, of a serialized non-string JSON value.
_SERIALIZED_VALUE = r'\A([\[{"]|(-?\d[-+.0-9eE]*|true|false)\z)'
# Matches one token of Spark-serialized JSON: a string, a number or any other single character.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-0-9.E]*+|[^"]'
# Spark only uses these formats for numbers stored as doubles.
_SERIALIZED_DOUBLE = r"\A-?\d+\.(0|\d+E-?\d+)\z"


def _path(name: str) -> str:
    return f"$['{name}']"


def get_field(value: Column, name: str) -> Column:
    """Return a field of a JSON object; null if the field is missing or ``value`` is not an object."""
    return try_variant_get(value, _path(name), "variant")


def get_fields(value: Column) -> Column:
    """Return all fields of a JSON object as a map; null if ``value`` is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def get_shallow_fields(value: Column) -> Column:
    """Like ``get_fields``, but without copying values: objects become empty structs and other values become null."""
    return try_variant_get(value, "$", "map<string,struct<>>")


def is_absent(value: Column) -> Column:
    """Check whether ``value`` is missing or a JSON null."""
    return isnull(value) | is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether ``value`` is a JSON object."""
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def is_number(value: Column) -> Column:
    """Check whether ``value`` is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def kind(value: Column) -> Column:
    """Return the JSON type of ``value``: null, boolean, number, string, array or object."""
    spark_type = schema_of_variant(value)
    return (
        when(is_variant_null(value), "null")
        .when(is_number(value), "number")
        .otherwise(lower(substring_index(spark_type, "<", 1)))
    )


def as_object(value: Column) -> Column:
    """Return ``value`` if it is a JSON object, otherwise null."""
    return when(is_object(value), value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def is_source_string(text: Column, raw_json: Column, path: str) -> Column:
    """Check whether a field that ``from_json`` read as a string is null or was a string in ``raw_json``.

    ``from_json`` also serializes other types to strings. The document is only parsed again when ``text``
    looks like one of those serialized values.
    """
    original = try_variant_get(try_parse_json(raw_json), f"$.{path}", "variant")
    return when(
        text.rlike(_SERIALIZED_VALUE), schema_of_variant(original) == "STRING"
    ).otherwise(True)


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Cast a JSON integer (no fraction or exponent) to ``sql_type``; null for other values or on overflow."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", sql_type)
    )


def as_number(value: Column, sql_type: str) -> Column:
    """Cast any in-range JSON number to ``sql_type``. Integer types truncate the fraction and decimals round it."""
    return when(is_number(value), try_variant_get(value, "$", sql_type))


def truncate_to_long(value: Column, literal: Column) -> Column:
    """Truncate a JSON number toward zero; null if the result overflows 64 bits.

    Variants store numbers with an exponent or very many digits as doubles. These are parsed from ``literal``,
    the number's original text in the document, which is not evaluated for other values.
    """
    sign, zeros, digits, exponent = (
        regexp_extract(literal, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    num_integer_digits = length(regexp_extract(literal, r"\d+", 0))
    num_leading_zeros = length(translate(zeros, ".", ""))
    significant_digits = translate(digits, ".", "")
    decimal_position = (
        zeroifnull(exponent.try_cast("double")) + num_integer_digits - num_leading_zeros
    )
    truncated = concat(
        sign, rpad(significant_digits, decimal_position.cast("int"), "0")
    ).try_cast("bigint")
    exact_value = when((significant_digits == "") | (decimal_position <= 0), 0).when(
        decimal_position <= 19, truncated
    )
    is_inexact = (schema_of_variant(value) == "DOUBLE") & isnotnull(literal)
    return when(is_inexact, exact_value).otherwise(as_number(value, "bigint"))


def extract_number_literal(raw_json: Column, name: str, path: Column) -> Column:
    """Extract the original text of the numeric field ``name``, located at ``path`` in ``raw_json``."""
    quoted_json = regexp_replace(
        raw_json, rf'("{name}"\s*:\s*)(-?\d[-+.\deE]*)', '$1"$2"'
    )
    return call_function("get_json_object", quoted_json, path)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ss[.f](Z|+hh:mm)`` string into a timestamp, truncated to microseconds."""
    return when(
        text.rlike(_TIME),
        coalesce(text.try_cast("timestamp"), _parse_large_offset_timestamp(text)),
    )


def _parse_large_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp by subtracting its UTC offset manually, as Spark's cast rejects offsets beyond 18 hours."""
    local_timestamp = regexp_replace(text, r".{6}\z", "Z").try_cast("timestamp")
    return local_timestamp - substring(text, -6, 6).try_cast("interval hour to minute")


def _cast_to_string(value: Column) -> Column:
    return try_variant_get(value, "$", "string")


def cast_variant(value: Column, sql_type: str, name: str | None = None) -> Column:
    """Cast ``value``, or its field ``name``, to ``sql_type``. Assumes it already conforms to that type."""
    path = "$" if name is None else _path(name)
    typed_value = try_variant_get(value, path, sql_type)
    if sql_type != "timestamp":
        return typed_value
    return coalesce(
        typed_value,
        _parse_large_offset_timestamp(try_variant_get(value, path, "string")),
    )


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check whether ``value`` is absent or a valid JSON encoding of ``data_type``, as ``cast_variant`` requires."""
    is_castable = _is_fully_castable(value, data_type)
    return (
        is_castable | isnotnull(parse_timestamp(_cast_to_string(value)))
        if isinstance(data_type, TimestampType)
        else is_castable
    )


def _is_fully_castable(value: Column, data_type: DataType) -> Column:
    return _matches_json_type(value, data_type) | is_absent(value)


def _matches_json_type(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return schema_of_variant(value) == "STRING"
        case BooleanType():
            return schema_of_variant(value) == "BOOLEAN"
        case LongType():
            return schema_of_variant(value) == "BIGINT"
        case IntegralType():
            return isnotnull(as_integer(value, data_type.simpleString()))
        case FractionalType():
            return isnotnull(as_number(value, data_type.simpleString()))
        case TimestampType():
            return isnotnull(
                regexp_extract(_cast_to_string(value), _TIME, 0).try_cast("timestamp")
            )
        case DateType():
            return isnotnull(
                regexp_extract(_cast_to_string(value), _DATE, 0).try_cast("date")
            )
        case ArrayType():
            return _all_castable(
                try_variant_get(value, "$", "array<variant>"), data_type.elementType
            )
        case MapType(keyType=StringType()):
            return _all_castable(map_values(get_fields(value)), data_type.valueType)
        case StructType():
            checks = (
                _is_fully_castable(get_field(value, field.name), field.dataType)
                for field in data_type
            )
            return reduce(and_, checks, is_object(value))
    raise TypeError(
        f"columns of type {data_type.simpleString()} cannot be replicated as JSON"
    )


def _all_castable(values: Column, data_type: DataType) -> Column:
    return coalesce(
        forall(values, lambda value: _is_fully_castable(value, data_type)), lit(False)
    )


def to_canonical_json(value: Column) -> Column:
    """Serialize to JSON with sorted keys and normalized whitespace and escapes; null if ``value`` is absent."""
    return when(~is_absent(value), to_json(value))


def json_equal(left: Column, right: Column) -> Column:
    """Compare two ``to_canonical_json`` strings by value, so that ``1e2`` equals ``100`` at any depth."""

    def tokens_equal(left_token: Column, right_token: Column) -> Column:
        has_double = left_token.rlike(_SERIALIZED_DOUBLE) | right_token.rlike(
            _SERIALIZED_DOUBLE
        )
        return (left_token == right_token) | (
            has_double
            & (left_token.try_cast("double") == right_token.try_cast("double"))
        )

    tokens = [regexp_extract_all(text, lit(_TOKEN), 0) for text in (left, right)]
    all_tokens_equal = forall(
        zip_with(*tokens, tokens_equal), lambda is_equal: is_equal
    )
    return left.eqNullSafe(right) | coalesce(
        ~left.startswith('"') & all_tokens_equal, lit(False)
    )


def concat_objects(first: Column, second: Column) -> Column:
    """Concatenate two non-empty JSON object strings, keeping their fields verbatim. ``second`` may be null."""
    suffix = concat(lit(","), substr(second, instr(second, "{") + 1))
    return concat(regexp_replace(first, r"\}\s*\z", ""), coalesce(suffix, lit("}")))
