"""Tests that the batch text and array helpers match their pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.arrays import pack_arrays, split_by_weight, unpack_arrays
from rowferry.llm.corpus import sanitize_text
from rowferry.llm.words import split_words
from tests.llm.corpora import ascii_lower, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB \n\x00é ", max_size=60) | st.text()))
def test_words_are_split_per_text_and_hashed_on_all_bytes(texts):
    words = split_words(pa.array(texts, pa.string()), lower=True)
    expected = [words_of(ascii_lower(t)) for t in texts]
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert (words.strings().to_pylist(), words.counts.tolist()) == (
        flat_words,
        list(map(len, expected)),
    )
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 70_000)) | st.lists(st.integers(-(2**63), 2**63 - 1))
    )
)
def test_pack_arrays_round_trips(columns):
    assert [
        column.tolist()
        for column in unpack_arrays(
            pack_arrays(*(np.array(values, np.int64) for values in columns))
        )
    ] == columns


def test_split_by_weight_respects_limit_and_keeps_oversized_items():
    assert split_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text").select(sanitize_text()).first()[0]
        == "a�b"
    )
