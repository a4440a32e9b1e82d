"""Regex patterns for fast-path checks on the structure of raw JSON.

A regex match is much cheaper than parsing a document or iterating over its fields. For valid JSON, a match
guarantees the expected structure. A non-match is inconclusive, so the patterns need not cover rare formats.
"""

from __future__ import annotations

import json
import re

from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

# Match any valid date except 29 February, and any time of day with a common UTC offset.
_DATE = r"[1-9]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIME_OF_DAY = (
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"
)

_SCALAR_PATTERNS = {
    "string": r'"(?:[^"\\]++|\\.)*+"',
    "boolean": "true|false",
    "bigint": r"-?\d{1,18}+",
    "int": r"-?\d{1,9}+",
    "double": r"-?\d{1,18}+(?:\.\d++)?",
    "date": f'"{_DATE}"',
    "timestamp": f'"{_DATE}T{_TIME_OF_DAY}"',
}


def build_type_pattern(data_type: DataType) -> str:
    """Build a regex matching null or a value of ``data_type``. Objects may only contain declared fields."""
    match data_type:
        case StructType():
            field_patterns = (
                rf'"{re.escape(field.name)}":\s*+{build_type_pattern(field.dataType)}'
                for field in data_type
            )
            pattern = _build_list_pattern("|".join(field_patterns), r"\{", r"\}")
        case ArrayType():
            pattern = _build_list_pattern(
                build_type_pattern(data_type.elementType), r"\[", r"\]"
            )
        case DecimalType(precision=precision, scale=scale) if precision - scale > 1:
            # Allow one digit fewer than the limit so that rounding up cannot overflow.
            pattern = rf"-?\d{{1,{precision - scale - 1}}}+(?:\.\d++)?"
        case _:
            pattern = _SCALAR_PATTERNS.get(data_type.simpleString(), "null")
    return f"(?:{pattern}|null)"


def _build_list_pattern(item_pattern: str, opening: str, closing: str) -> str:
    return rf"{opening}(?:\s*+(?:{item_pattern})(?:,|(?={closing})))*+{closing}"


def whole_text(image: str) -> str:
    """Anchor the ``image`` pattern to match the entire string."""
    return rf"\A{image}\z"


def after_member(image: str) -> str:
    """Build a regex for an object ending in ``after`` and an optional ``before`` field, both matching ``image``."""
    return (
        rf'"after":(?<=[\s,{{]"after":)\s*+{image}(?:,\s*+"before":\s*+{image})?\}}\z'
    )


def build_source_pattern(contour: str) -> str:
    """Build a regex for an event whose ``source`` starts with ``contour`` and follows only simple string fields."""
    escaped_contour = re.escape(json.dumps(contour, ensure_ascii=False))
    return rf'\A\{{(?:"\w++":"[^"\\]*+",)*+"source":\{{"contour":{escaped_contour}'
