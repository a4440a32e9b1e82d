"""Tests that passage deduplication matches a brute-force check of each window against all earlier windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import substrings
from rowferry.llm.substrings import remove_repeated_passages
from rowferry.llm.suffix_automaton import build_automaton, matching_statistics
from rowferry.operators.skew import HOT_KEY_ROWS_CONF
from tests.llm.corpora import (
    RESERVED_COLUMN_NAMES,
    documents,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support.compare import assert_same_rows, records
from tests.support.session import configured


def brute_force(rows, window_size):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = words_of(row[1]), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results[row] = (
            row[0],
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return [results[row] for row in rows]


def summary(deduped_df):
    return [
        (row["doc_id"], row["n_words"], row["n_removed"], words_of(row["text"]))
        for row in records(deduped_df)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=30), st.integers(1, 6))
def test_matching_statistics_returns_longest_match_and_first_end_position(
    reference, text, max_len
):
    for end, (length, first_end) in enumerate(
        zip(*matching_statistics(build_automaton(reference), text, max_len)), 1
    ):
        assert length == max(
            size
            for size in range(min(end, max_len) + 1)
            if text[end - size : end] in reference
        )
        assert first_end == reference.find(text[end - length : end]) + length - 1


@pytest.mark.parametrize(
    ("size", "broadcast_words"), [(20, 400_000), (6, 0)], ids=["broadcast", "routed"]
)
def test_overlapping_periodic_and_frequent_passages_match_brute_force(
    spark, size, broadcast_words
):
    rng = random.Random(1)
    sources = [random_text(rng, 80).split() for _ in range(3)]

    def sample_excerpt():
        start = rng.randrange(60)
        return "\n".join(rng.choice(sources)[start : start + rng.randint(5, 45)])

    ids = rng.sample(range(5_000), 600)
    rows = [
        (
            doc_id,
            f"{random_text(rng, 30, 4)} {sample_excerpt()}  {random_text(rng, 3)} {sample_excerpt()}",
        )
        for doc_id in ids[:300]
    ]
    rows += [
        (doc_id, " ".join(sources[0][:30])) for doc_id in ids[300:]
    ] + edge_case_documents()
    # Use more partitions than a reference's direct fan-out so that later duplicates are routed through relays.
    deduped_df = remove_repeated_passages(
        documents(spark, rows, 80), size, 2_000, broadcast_words
    )
    assert_same_rows(summary(deduped_df), brute_force(rows, size))
    assert set(RESERVED_COLUMN_NAMES) <= set(deduped_df.columns)


def test_hot_passage_is_ranked_in_bounded_groups(spark, monkeypatch):
    rng = random.Random(2)
    max_group_sizes = []
    original_relayed = substrings._relayed

    def spy_relayed(leaders_df, *keys, **kwargs):
        max_group_sizes.append(
            leaders_df.groupBy(*keys)
            .count()
            .selectExpr("zeroifnull(max(count))")
            .first()[0]
        )
        return original_relayed(leaders_df, *keys, **kwargs)

    monkeypatch.setattr(substrings, "_relayed", spy_relayed)
    boilerplate = random_text(rng, 40).split()
    rows = [
        (doc_id, " ".join([random_text(rng, 5), *boilerplate[: rng.randint(22, 40)]]))
        for doc_id in rng.sample(range(900), 200)
    ]
    with configured(spark, {HOT_KEY_ROWS_CONF: "20"}):
        deduped_df = remove_repeated_passages(documents(spark, rows, 40))
    assert_same_rows(summary(deduped_df), brute_force(rows, 20))
    assert max(max_group_sizes) <= 20


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\n\ta b  c\nd  y\tb c a b c "),
        (3, "p q r"),
        (3, "p q r s"),
    ]
    deduped_rows = records(
        remove_repeated_passages(documents(spark, rows), min_words=3)
    )
    (second,) = (row for row in deduped_rows if row["doc_id"] == 2)
    assert (second["text"], second["removed"]) == (
        "x\n\ty\tb c ",
        [{"start": 1, "end": 5}, {"start": 8, "end": 11}],
    )
    assert sorted(row["n_removed"] for row in deduped_rows if row["doc_id"] == 3) == [
        0,
        3,
    ]


def test_route_join_does_not_fan_out_on_near_duplicates(spark, monkeypatch):
    rng = random.Random(3)
    joined_row_counts = []
    dataframe_cls = type(spark.range(0))
    base_words = random_text(rng, 400).split()
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        if "routes" in df.columns:
            joined_row_counts.append(df.count())
        return original_map_in_arrow(df, *args)

    def make_near_duplicate():
        # Inject synthetic typos.
        return " ".join(
            word + rng.choice("abcd") if i % 40 == 20 else word
            for i, word in enumerate(base_words)
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    rows = [(doc_id, make_near_duplicate()) for doc_id in range(100)]
    assert_same_rows(
        summary(remove_repeated_passages(documents(spark, rows))), brute_force(rows, 20)
    )
    assert len(joined_row_counts) == 2
    assert max(joined_row_counts) <= len(rows)


@pytest.mark.parametrize("broadcast_words", [400_000, 0], ids=["broadcast", "routed"])
def test_shuffle_row_counts_are_bounded_for_near_duplicates(
    spark, monkeypatch, broadcast_words
):
    rng = random.Random(4)
    row_counts = []
    original_matched = substrings._matched
    base_words = random_text(rng, 1_000).split()

    def spy_matched(routed_df, *args):
        matches_df = original_matched(routed_df, *args)
        row_counts.extend([routed_df.count(), matches_df.count()])
        return matches_df

    def make_near_duplicate(doc_id):
        # Inject synthetic typos.
        return " ".join(
            f"{word}x{doc_id}" if rng.random() < 0.02 else word for word in base_words
        )

    monkeypatch.setattr(substrings, "_matched", spy_matched)
    rows = [(doc_id, make_near_duplicate(doc_id)) for doc_id in range(100)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows, 2), broadcast_words=broadcast_words
    )
    assert_same_rows(summary(deduped_df), brute_force(rows, 20))
    assert len(row_counts) == 4
    assert max(row_counts) <= 3 * len(rows)


def test_document_anchors_mostly_share_a_relay_and_fan_out_is_bounded(spark):
    rng = random.Random(5)
    schema = (
        "anchor long, doc_id long, doc_key long, start long, first long, copies long"
    )
    rows = [
        (anchor, key, key, 0, anchor, 1, None)
        for anchor in range(30)
        for key in range(600)
        if rng.random() < 0.9
    ]
    relayed = records(
        substrings._relayed(
            spark.createDataFrame(rows, f"{schema}, home long"), "anchor"
        )
    )
    references = {
        (row["anchor"], row["doc_key"]) for row in relayed if row["is_reference"]
    }
    fan_out = Counter((row["anchor"], row["holder"]) for row in relayed if row["rank"])
    assert set(fan_out) == references and max(fan_out.values()) <= 256
    assert len({(row["doc_key"], row["holder"]) for row in relayed}) <= 4 * 600
