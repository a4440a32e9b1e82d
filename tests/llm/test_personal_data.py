"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.personal_data import (
    TAGGED_KINDS,
    default_tagger,
    find_personal_data,
    find_personal_spans,
    redact_personal_data,
)
from rowferry.llm.personal_examples import generate_synthetic_examples
from rowferry.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from rowferry.llm.skip_chain import Graph, Weights, compute_marginals
from rowferry.llm.spans import sort_spans
from tests.llm.corpora import documents, edge_case_documents
from tests.llm.patterns import PII_PATTERNS, reference_spans
from tests.support.compare import assert_same_rows

LONG_FILLER = " and so on" * 500 + ". "


def get_tagged_entities(text, weights=None):
    (spans,) = find_personal_spans(pa.array([text]), weights or default_tagger())
    return [
        (kind, text[start:end]) for kind, start, end in spans if kind in TAGGED_KINDS
    ]


@pytest.mark.parametrize(
    ("chained", "tolerance"),
    [([1, 1, 0, 1, 1], 1e-5), ([1] * 5, 0.02)],
    ids=["tree", "loop"],
)
def test_marginals_match_exact_enumeration(chained, tolerance):
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            rng.normal(size=shape).astype(np.float32)
            for shape in ((3, 6), (3, 3), (3, 3, 2))
        )
    )
    graph = Graph(
        [np.arange(6)],
        np.array(chained, bool),
        np.array([0]),
        np.array([4]),
        np.array([1]),
    )
    exact = np.zeros((3, 6))
    for labels in product(range(3), repeat=6):
        transition_score = sum(
            weights.chain[labels[i], labels[i + 1]] for i in np.flatnonzero(chained)
        )
        unary_score = weights.features[labels, range(6)].sum()
        exact[labels, range(6)] += np.exp(
            unary_score + transition_score + weights.skips[labels[0], labels[4], 1]
        )
    assert compute_marginals(graph, weights) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    text = f"Then Hendrickson left{LONG_FILLER}We met Dr. Hendrickson there{LONG_FILLER}so HENDRICKSON and the Hendricksons came"
    mentions = ["Hendrickson", "Hendrickson", "HENDRICKSON", "Hendricksons"]
    assert get_tagged_entities(text) == [("name", mention) for mention in mentions]
    chain_only_weights = default_tagger()._replace(
        skips=np.zeros_like(default_tagger().skips)
    )
    assert get_tagged_entities(text, chain_only_weights) == [("name", "Hendrickson")]
    assert get_tagged_entities(text.replace("Dr. ", "")) == []


def test_label_propagates_to_all_mentions_but_not_across_documents():
    first = "We saw Mrs. Okafor. " + "Then Okafor spoke. " * 60
    second = "Then Okafor spoke."
    assert list(
        map(len, find_personal_spans(pa.array([first, second]), default_tagger()))
    ) == [61, 0]


def test_detects_names_numbers_and_addresses_from_context():
    text = f"😀 My name is Émile Zolä, at 12 Baker Street, phone 555-013-4567{LONG_FILLER}ring 555-013-4567 soon"
    assert get_tagged_entities(text) == [
        ("name", "Émile Zolä"),
        ("address", "12 Baker Street"),
        *[("number", "555-013-4567")] * 2,
    ]
    assert get_tagged_entities(
        f"write to nina.petrov@mail.example{LONG_FILLER}as Petrov said"
    ) == [("name", "Petrov")]


def test_text_without_pii_is_not_tagged():
    text = "Apache License, Version 2.0. New York has 1234567 shops on 2023-05-01. That is.\nA | Menu | Menu"
    assert (
        get_tagged_entities(
            f"{text} Please contact us. {'BUY NOW!! ' * 50} {'Spam ' * 200}"
        )
        == []
    )


def test_tagger_has_high_precision_and_recall_on_unseen_examples():
    examples = [
        (text, spans)
        for text, spans in generate_synthetic_examples(400, seed=1)
        if "@" not in text
    ]
    predicted = find_personal_spans(
        pa.array([text for text, _ in examples]), default_tagger()
    )
    actual = {
        (i, span)
        for i, spans in enumerate(predicted)
        for span in spans
        if span.kind in TAGGED_KINDS
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_pattern_spans_match_reference():
    rng = random.Random(13)
    fragments = [*"a é _ @ b.c . . - + ( ) 1.2 255 256 007 ٣".split(), " ", "4111 1111"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(4_000)]
    actual = [
        sort_spans(spans, PATTERN_KINDS)
        for spans in find_pattern_spans(pa.array(texts))
    ]
    assert actual == [reference_spans(text, PII_PATTERNS) for text in texts]
    assert {span.kind for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_pattern_matching_avoids_quadratic_time_on_long_runs():
    text = f"{'a' * 10**6}@ {'0' * 10**6}1.2.3.4 x {'7' * 10**6} +1{' ' * 10**6}"
    assert [span.kind for span in find_pattern_spans(pa.array([text]))[0]] == ["ip"]


def test_redaction_replaces_only_detected_spans(spark):
    pii_text = (
        "Mr. Okafor: 4111 1111 1111 1111, o@10.0.0.1, +1 (202) 555-0143. Ask Okafor."
    )
    docs_df = documents(spark, [(1, pii_text), *edge_case_documents()])
    expected = [
        (1, "Mr. [NAME]: [CARD], [EMAIL], [PHONE]. Ask [NAME]."),
        *((k, t or "") for k, t in edge_case_documents()),
    ]
    assert redact_personal_data(docs_df).columns == docs_df.columns
    assert_same_rows(redact_personal_data(docs_df).select("doc_id", "text"), expected)
    assert_same_rows(
        find_personal_data(docs_df).selectExpr("size(spans)"),
        zip([6] + [0] * len(edge_case_documents())),
    )
