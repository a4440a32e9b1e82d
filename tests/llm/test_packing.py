"""Tests that sequence packing follows the sum-of-squares rule, needs little padding, and preserves token IDs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowferry.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_windows,
    pack_documents,
    explode_pieces,
)
from rowferry.llm.queries import default_tokenizer_file
from rowferry.llm.token_ids import TextEncoder, read_tokenizer
from tests.llm.corpora import documents, edge_case_documents, random_text
from tests.support.compare import assert_same_rows, records

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "é",
    "12",
    "😀",
    "the",
    "!",
    "<",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(default_tokenizer_file()))


def make_document(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_encoder_matches_tokenizer_on_unicode_ranges_and_long_runs(tokenizer, encoder):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    # A letter or digit ends a token before "'s", while punctuation is grouped with the apostrophe.
    texts = [
        "'s1".join(characters[start : start + 16])
        for start in range(0, len(characters), 16)
    ]
    texts += [" " * 1_100_000 + "a", "ab" * 600_000]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert all(
        ids.tolist() == expected_ids
        for ids, expected_ids in zip(encoder.encode(pa.array(texts)), expected)
    )


def test_read_tokenizer_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_best_level_minimizes_sum_of_squares():
    rng, packer, counts = random.Random(2), SumOfSquaresPacker(24), Counter()

    def get_updated_counts(level, length):
        return (
            counts
            - Counter([level])
            + Counter([level + length] * (level + length < 24))
        )

    for doc_id in range(2_000):
        length = rng.randint(1, 24)
        candidates = sorted(
            (level for level in (0, *counts) if level + length <= 24), reverse=True
        )
        best = min(
            candidates,
            key=lambda level: sum(
                count**2 for count in get_updated_counts(level, length).values()
            ),
        )
        assert packer.best_level(length) == best
        assert len(list(packer.place(make_document(doc_id, length)))) == (
            best + length == 24
        )
        counts = get_updated_counts(best, length)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)))
def test_packs_each_token_once_with_at_most_one_partial_window(lengths):
    windows = list(
        pack_windows((make_document(*args) for args in enumerate(lengths)), 16, 1_000)
    )
    assert sorted(sum(piece.length for piece in window) for window in windows)[1:] == [
        16
    ] * (len(windows) - 1)
    actual = [
        (p.doc_id, token, p.start + i)
        for w in windows
        for p in w
        for i, token in enumerate(np.frombuffer(p.ids, "<u4"))
    ]
    assert sorted(actual) == [
        (doc_id, pos, pos)
        for doc_id, length in enumerate(lengths)
        for pos in range(length)
    ]


def test_pack_windows_rarely_splits_documents_and_respects_max_open():
    rng = random.Random(4)
    windows = list(
        pack_windows(
            (make_document(doc_id, rng.randint(10, 150)) for doc_id in range(20_000)),
            256,
            4_096,
        )
    )
    assert sum(map(len, windows)) < 20_200
    worst_case_docs = iter([make_document(0, 129)] * 1_000)
    next(pack_windows(worst_case_docs, 256, max_open=10))
    assert len(list(worst_case_docs)) == 990


def test_packed_sequences_round_trip_all_documents(spark, tokenizer):
    rng = random.Random(6)
    rows = [
        *((doc_id, random_text(rng, rng.randint(1, 300))) for doc_id in range(200)),
        *edge_case_documents(),
    ]
    sequences_df = pack_documents(
        documents(spark, rows), default_tokenizer_file(), size=256
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in records(explode_pieces(sequences_df)):
        actual[piece["doc_id"], piece["doc_tokens"]] += enumerate(
            np.frombuffer(piece["ids"], "<u4"), piece["start"]
        )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id, len(ids)] += enumerate(ids)
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }

    sequences = records(sequences_df)
    assert (
        len({row["sequence_id"] for row in sequences})
        == len(sequences)
        >= 3
        >= sum(r["n_tokens"] < 256 for r in sequences)
    )
    for row in sequences:
        ends = np.cumsum([piece["length"] for piece in row["pieces"]]).tolist()
        assert [*(piece["offset"] for piece in row["pieces"]), row["n_tokens"]] == [
            0,
            *ends,
        ]


@pytest.mark.parametrize(
    ("text", "tokens", "stored"), [("a b c", 4, 4), ("a b", 3, 16)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, text, tokens, stored
):
    sequences_df = pack_documents(
        documents(spark, [(1, text)]), default_tokenizer_file(), size=16
    )
    assert_same_rows(
        sequences_df.selectExpr("n_tokens", "length(ids) div 4"), [(tokens, stored)]
    )
