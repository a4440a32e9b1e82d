"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def records(result: Result) -> list[dict]:
    """Collect the result's rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(result: Result) -> list[tuple]:
    """Collect the result's rows as tuples."""
    return [tuple(record.values()) for record in records(result)]


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return _normalize_value(list(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(
    actual: Result | Iterable[Sequence], expected: Result | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            map(_normalize_value, to_tuples(rows) if isinstance(rows, Result) else rows)
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
