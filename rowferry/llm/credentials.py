"""Secret scanning using fixed patterns and the guess cost of each value found in a credential context.

Patterns alone miss short passwords and those with punctuation, while a broader pattern would flag every
``password: required``. A value following a credential keyword is therefore only a candidate, and is flagged if it is
hard to guess. Placeholders, dates and words from the corpus have a low guess cost and are not flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rowferry.llm.corpus import rechunk_batches, chunked_text_udf, sanitize_text
from rowferry.llm.guess_cost import (
    find_min_cost_segmentation,
    guess_cost,
    build_word_automaton,
)
from rowferry.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    Span,
    sort_spans,
    iter_matching_texts,
)
from rowferry.llm.words import split_words

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "credential")

# Common passwords and placeholders, ranked ahead of all corpus words.
COMMON_PASSWORDS = """
    password 123456 secret admin test changeme example token qwerty letmein welcome default root user guest login pass
    key api your here none null true false empty required optional string value dummy sample placeholder redacted
    hidden unknown invalid expired missing incorrect undefined enter insert replace todo master dragon monkey
    iloveyou football sunshine princess
""".split()

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_KEY_FORMATS = {"access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}

_CREDENTIAL_KEYWORDS = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|auth|secret)[_-]?key"
_CONTEXT_HINT = f"(?i){_CREDENTIAL_KEYWORDS}|bearer|basic|://"
_CONTEXT_PATTERN = re.compile(rf"""(?aix)
    (?: (?:{_CREDENTIAL_KEYWORDS}) (?: ["']? [ \t]*+ (?:=>|:=|[:=]) | [ ]is:?[ ] ) | --(?:{_CREDENTIAL_KEYWORDS})[ ] | \bbearer[ ] | :[ ]basic[ ] )
    [ \t]*+ (?: "([^"\n]+)" | '([^'\n]+)' | ["']? ([^\s"'<>(){{}}\[\],;]* [^\s"'<>(){{}}\[\],;.:]) )
    | :// [^\s/:@]*+ : ([^\s/@]++) @
    """)

_LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
_WORD_BYTE_LIMITS = (3, 32)
_WORD_COUNT_BATCH_SIZE = 1 << 19
_CANDIDATES_TYPE = "array<struct<start: long, end: long, log10_guesses: double, segments: array<string>>>"
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "log10_guesses": pa.float64(),
            "segments": pa.list_(pa.utf8()),
        }
    )
)


class Candidate(NamedTuple):
    """A value in a credential context, with its guess cost and the segment kinds of its minimum-cost segmentation."""

    start: int
    end: int
    log10_guesses: float
    segments: list[str]


def get_most_frequent_words(docs: DataFrame, size: int = 50_000) -> list[str]:
    """Return the ``size`` most frequent lowercased words as an attack dictionary, breaking ties lexicographically."""
    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, uses long"
    )
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "word")
        .limit(size)
    )
    return top_words.toArrow()["word"].to_pylist()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return pa.table(
            {"word": totals["values"].cast(pa.string()), "uses": totals["counts_sum"]}
        ).to_batches()

    buffer: list[pa.RecordBatch] = []
    for chunk in rechunk_batches(batches):
        counts = (
            split_words(chunk["text"], _LETTERS, lower=True).strings().value_counts()
        )
        lengths = pc.binary_length(counts.field("values")).to_numpy()
        buffer.append(
            pa.RecordBatch.from_struct_array(
                counts.filter(lengths.clip(*_WORD_BYTE_LIMITS) == lengths)
            )
        )
        if sum(map(len, buffer)) > _WORD_COUNT_BATCH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def find_secrets(
    docs: DataFrame, dictionary: Sequence[str] = (), min_log10_guesses: float = 10
) -> DataFrame:
    """Add ``spans`` (detected secrets, sorted by start and kind) and ``candidates`` (all scored values).

    Fixed pattern matches are always flagged: ``assign`` (a credential keyword with a value of 12 or more characters),
    ``access`` (a cloud access key id) and ``hex`` (16 or more hex digits). A candidate is flagged as ``credential`` if
    it takes at least ``10 ** min_log10_guesses`` guesses and is not fully covered by those matches. ``dictionary``
    words rank after ``COMMON_PASSWORDS``. Null and empty texts produce empty lists. Rows are scanned independently.
    """
    automaton_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_word_automaton([*COMMON_PASSWORDS, *dictionary])
    )
    result_schema = f"struct<spans: {SPANS_SCHEMA}, candidates: {_CANDIDATES_TYPE}>"
    scan_udf = chunked_text_udf(
        lambda texts: _scan(texts, automaton_broadcast.value, min_log10_guesses),
        result_schema,
    )
    scanned = docs.withColumn("spans", scan_udf(sanitize_text()))
    return scanned.withColumns(
        {name: col("spans")[name] for name in ("spans", "candidates")}
    )


def _scan(
    texts: pa.Array, automaton: ahocorasick.Automaton, min_log10_guesses: float
) -> pa.StructArray:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    candidates: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for kind, pattern in _KEY_FORMATS.items():
        for row, text in iter_matching_texts(texts, pattern):
            spans[row] += [
                Span(kind, *match.span()) for match in re.finditer(pattern, text)
            ]
    for row, text in iter_matching_texts(texts, _CONTEXT_HINT):
        spans[row] += [
            Span("assign", *m.span())
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[1]) >= _MIN_ASSIGNED_LENGTH
        ]
        unflagged_mask = bytearray(b"\1") * len(text)
        for _, start, end in spans[row]:
            unflagged_mask[start:end] = bytes(end - start)
        candidates[row] = [
            _score_candidate(match, automaton)
            for match in _CONTEXT_PATTERN.finditer(text)
        ]
        spans[row] += [
            Span("credential", start, end)
            for start, end, cost, _ in candidates[row]
            if cost >= min_log10_guesses and any(unflagged_mask[start:end])
        ]
    sorted_spans = pa.array(
        [sort_spans(row_spans, KINDS) for row_spans in spans], SPANS_ARROW_TYPE
    )
    return pa.StructArray.from_arrays(
        [sorted_spans, pa.array(candidates, _CANDIDATES_ARROW_TYPE)],
        ["spans", "candidates"],
    )


def _score_candidate(match: re.Match, automaton: ahocorasick.Automaton) -> Candidate:
    segments = find_min_cost_segmentation(match[match.lastindex], automaton)
    return Candidate(
        *match.span(match.lastindex),
        guess_cost(segments),
        [segment.kind for segment in segments],
    )
