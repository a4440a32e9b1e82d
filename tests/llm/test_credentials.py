"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

from __future__ import annotations

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.credentials import (
    COMMON_PASSWORDS,
    find_secrets,
    get_most_frequent_words,
)
from rowferry.llm.guess_cost import (
    SEGMENT_COST,
    character_cost,
    find_min_cost_segmentation,
    guess_cost,
    find_patterns,
    build_word_automaton,
)
from tests.llm.corpora import documents, edge_case_documents
from tests.llm.patterns import SECRET_PATTERNS, reference_spans
from tests.support.compare import records

WORD_FINDER = build_word_automaton(COMMON_PASSWORDS)


def flagged_text_by_doc(scanned_df):
    return {
        row["doc_id"]: [row["text"][s["start"] : s["end"]] for s in row["spans"]]
        for row in records(scanned_df)
    }


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon1987-05-23", ["word", "date"]),
        ("xK9xK9xK9xK9", ["repeat"]),
        ("zaq12wsxcde3", ["keyboard"]),
        ("klmnopqrs", ["sequence"]),
        ("monkeyQ7#vZ2sunshine", ["word", "brute_force", "word"]),
        ("", []),
    ],
)
def test_segmentation_identifies_pattern_kinds(value, kinds):
    assert [
        segment.kind for segment in find_min_cost_segmentation(value, WORD_FINDER)
    ] == kinds


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from("pass word Admin 1999 0102 asdf aaa ab 7 Q İ".split()),
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    patterns = list(find_patterns(value, WORD_FINDER))

    @cache
    def min_cost_from(start):
        candidates = [
            (end, (end - start) * character_cost(value))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (segment.end, segment.cost)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (cost + SEGMENT_COST + min_cost_from(end) for end, cost in candidates),
            default=0,
        )

    segments = find_min_cost_segmentation(value, WORD_FINDER)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert guess_cost(segments) == pytest.approx(min_cost_from(0))


def test_flags_only_hard_to_guess_values_in_credential_contexts(spark):
    secrets = {
        "é pwd = 'k#9 Tz!q2'": "k#9 Tz!q2",
        "the password is Vq7$zLp2.": "Vq7$zLp2",
        "db://app:x8!Kq~2Lw@host.example/db": "x8!Kq~2Lw",
        "Authorization: Bearer Zk3QmX9pLr7T": "Zk3QmX9pLr7T",
        "run --passphrase Hj4&uY7*b now": "Hj4&uY7*b",
    }
    non_secrets = [
        "password: required",
        "pwd=xxxxxxxxxxxxxxxx",
        "api-key: YourKeyHere",
        "token=${TOKEN}",
        "Vq7$zLp2",
    ]
    flagged = flagged_text_by_doc(
        find_secrets(documents(spark, enumerate([*secrets, *non_secrets])))
    )
    assert flagged == dict(
        enumerate([[value] for value in secrets.values()] + [[]] * len(non_secrets))
    )


def test_corpus_dictionary_words_are_not_flagged(spark):
    docs_df = documents(
        spark,
        enumerate(
            [
                "secret: unbreakable",
                "Unbreakable unbreakable ab",
                "zebra yak zebra",
                None,
            ]
        ),
    )
    dictionary = get_most_frequent_words(docs_df, size=3)
    assert dictionary == ["unbreakable", "zebra", "secret"]
    assert (
        flagged_text_by_doc(find_secrets(docs_df))[0],
        flagged_text_by_doc(find_secrets(docs_df, dictionary))[0],
    ) == (["unbreakable"], [])


def test_fixed_patterns_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(12)
    parts = [
        *"TOKEN api_key apikey passwd ſecret AKIA AB12CD34 deadbeef 😀 = :".split(),
        " ",
        '"',
        "'",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(1_500)
    ] + edge_case_documents()
    rows.append((-1, "secret=" + "".join(rng.choices("abcXYZ019+/", k=100_000))))
    scanned_rows = records(find_secrets(documents(spark, rows)))
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        pattern_spans = [
            tuple(span.values())
            for span in row["spans"]
            if span["kind"] in SECRET_PATTERNS
        ]
        assert pattern_spans == reference_spans(row["text"], SECRET_PATTERNS)
