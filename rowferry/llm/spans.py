"""Span utilities for text scanners. A span has a kind and a half-open range of code point offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield ``(row, text)`` for texts containing an RE2 pattern. Only those are converted to Python strings."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ).tolist():
        yield row, texts[row].as_py()


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Spans must be sorted; overlapping spans share the first tag."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
