"""Tests that positional index search matches a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pytest

from rowferry.llm.decontamination import (
    build_index,
    measure_contamination,
    find_matches,
)
from tests.llm.corpora import documents, ascii_lower, edge_case_documents, random_text
from tests.support.compare import assert_same_rows


def split_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text, items, window_size, slop):
    doc_terms = split_terms(text)
    for item_id, item_text in items:
        item_terms = split_terms(item_text)
        for window in {
            tuple(item_terms[i : i + window_size])
            for i in range(max(len(item_terms) - window_size + 1, 1))
            if item_terms
        }:
            for start in (i for i, term in enumerate(doc_terms) if term == window[0]):
                candidates = iter(
                    enumerate(doc_terms[start : start + len(window) + slop], start + 1)
                )
                ends = [
                    next((end for end, term in candidates if term == target), None)
                    for target in window
                ]
                if ends[-1]:
                    yield None if item_id is None else str(item_id), start, ends[-1]


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_phrase_and_proximity_matches_in_multiple_blocks(spark, tmp_path, slop):
    rng = random.Random(5)
    rows = [(doc_id, random_text(rng, rng.randint(0, 40), 9)) for doc_id in range(150)]
    items = [
        (item_id, random_text(rng, rng.randint(1, 8), 11)) for item_id in range(25)
    ]
    index = build_index(documents(spark, rows), str(tmp_path / "index"))
    matches_df = find_matches(
        index, make_benchmark(spark, items), 4, slop, block_bytes=1_000
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in reference_matches(text, items, 4, slop)
    ]
    assert len(expected) > 500
    assert_same_rows(matches_df.select("doc_id", "item_id", "start", "end"), expected)


def test_measures_contamination_for_edge_case_documents_and_items(spark, tmp_path):
    rows = [*edge_case_documents(), (1, "The END"), (2, "of it; the end,\nOF_IT!")]
    items = [
        (10, "again " * 12),
        (9, "AGAIN"),
        (9, "AGAIN"),
        (3, None),
        (4, "?!"),
        (None, "lost"),
        (5, "end of it"),
    ]
    items += [(6, rows[7][1][20:120]), (7, "Ünï çödé spaces "), (8, "ünï")]
    index = build_index(
        documents(spark, rows, 1).sortWithinPartitions("doc_id"),
        str(tmp_path / "index"),
    )

    def build_expected_row(doc_id, text):
        matches = list(reference_matches(text, items, 10, 0))
        matched_positions = {i for _, start, end in matches for i in range(start, end)}
        return (
            doc_id,
            len(split_terms(text)),
            len(matched_positions),
            sorted({item_id for item_id, _, _ in matches if item_id}),
        )

    assert_same_rows(
        measure_contamination(index, make_benchmark(spark, items)).drop("doc_key"),
        (build_expected_row(*row) for row in rows),
    )
    assert measure_contamination(index, make_benchmark(spark, [])).filter(
        "n_hit = 0"
    ).count() == len(rows)
