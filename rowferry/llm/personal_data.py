"""Detect and redact personal data (PII) using fixed patterns and a skip-chain conditional random field (CRF).

The CRF labels each token as part of a name, a personal number, a street address or none of these. Its skip edges keep
labels consistent across a text: a surname identified from "Dr. Okafor" or from an email address is also detected when
it later appears on its own. Each text is processed independently, in a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.llm import skip_chain
from rowferry.llm.arrays import counts_to_offsets, find_runs
from rowferry.llm.corpus import chunked_text_udf, use_small_buffers, sanitize_text
from rowferry.llm.personal_examples import generate_synthetic_examples
from rowferry.llm.personal_features import (
    N_FEATURES,
    N_SKIP_TYPES,
    get_character_offsets,
    build_feature_graph,
    label_tokens,
    tokenize,
)
from rowferry.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from rowferry.llm.skip_chain import Weights
from rowferry.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    Span,
    sort_spans,
    redacted,
)

TAGGED_KINDS = ("name", "number", "address")
KINDS = (*PATTERN_KINDS, *TAGGED_KINDS)

# Small enough that a chunk's belief propagation messages fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Weights:
    """Train the CRF on texts annotated with spans of ``TAGGED_KINDS``. The examples must fit in memory."""
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = tokenize(texts)
    labels = label_tokens(tokens, [spans for _, spans in examples], TAGGED_KINDS)
    shape = (len(TAGGED_KINDS) + 1, N_FEATURES, N_SKIP_TYPES)
    return skip_chain.fit(
        build_feature_graph(tokens, find_pattern_spans(texts)), labels, shape
    )


@cache
def default_tagger() -> Weights:
    """Return CRF weights trained on synthetic examples."""
    return fit_tagger(generate_synthetic_examples())


def find_personal_data(docs: DataFrame, tagger: Weights | None = None) -> DataFrame:
    """Add a ``spans`` column with each text's personal data, sorted by start offset and then in ``KINDS`` order.

    Fixed pattern matches are always included, and the tagger adds spans outside them. Null and empty texts yield an
    empty list, and identical texts yield identical spans.
    """
    use_small_buffers(docs.sparkSession)
    weights = tagger or default_tagger()
    spans_udf = chunked_text_udf(
        lambda texts: pa.array(find_personal_spans(texts, weights), SPANS_ARROW_TYPE),
        SPANS_SCHEMA,
        _CHUNK_BYTES,
    )
    return docs.withColumn("spans", spans_udf(sanitize_text()))


def redact_personal_data(docs: DataFrame, tagger: Weights | None = None) -> DataFrame:
    """Replace the spans ``find_personal_data`` detects in ``text`` with tags like ``[EMAIL]``. Nulls become empty."""
    use_small_buffers(docs.sparkSession)
    weights = tagger or default_tagger()

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redacted, texts.to_pylist(), find_personal_spans(texts, weights)),
            pa.string(),
        )

    return docs.withColumn(
        "text", chunked_text_udf(redact, "string", _CHUNK_BYTES)(sanitize_text())
    )


def find_personal_spans(texts: pa.Array, weights: Weights) -> list[list[Span]]:
    """Return the sorted personal data spans of each text."""
    spans = find_pattern_spans(texts)
    tokens = tokenize(texts)
    graph = build_feature_graph(tokens, spans)
    marginals = skip_chain.compute_marginals(graph, weights)
    tagged_tokens = np.flatnonzero(
        (marginals[0] < 0.5) & (label_tokens(tokens, spans, PATTERN_KINDS) == 0)
    )
    labels = marginals[1:, tagged_tokens].argmax(axis=0)
    run_starts, run_lengths = find_runs(
        tagged_tokens - np.arange(len(tagged_tokens)),
        counts_to_offsets(~graph.chained)[tagged_tokens],
        labels,
    )
    first_tokens, labels = tagged_tokens[run_starts], labels[run_starts]
    byte_ranges = np.stack(
        [tokens.starts[first_tokens], tokens.ends[first_tokens + run_lengths - 1]],
        axis=1,
    )
    text_indices = np.searchsorted(tokens.bounds, first_tokens, "right") - 1
    for start, count in zip(*find_runs(text_indices)):
        char_ranges = np.searchsorted(
            get_character_offsets(tokens, text_indices[start]),
            byte_ranges[start : start + count],
        ).tolist()
        spans[text_indices[start]] += [
            Span(TAGGED_KINDS[label], *char_range)
            for label, char_range in zip(labels[start:], char_ranges)
        ]
    return [sort_spans(text_spans, KINDS) for text_spans in spans]
