"""Tests that Elias-Fano trie scores match a dictionary-based reference n-gram model."""

from __future__ import annotations

import math
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rowferry.llm.elias_fano import EliasFano, PackedIntegers
from rowferry.llm.language_model import load_model, score_documents, train_and_score
from rowferry.llm.ngram_trie import Trie, prune_and_count_paths, build_paths, write_trie
from tests.llm.corpora import (
    documents,
    ascii_lower,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support.compare import to_tuples


class ReferenceNgramModel:
    """Reference model backed by a dictionary of all n-gram counts. None is the end-of-sequence token."""

    def __init__(self, texts, smoothing=(1000, 100)):
        self.smoothing = smoothing
        self.counts = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
            self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.tokens, self.vocabulary = self.contexts[()], sum(
            len(ngram) == 1 for ngram in self.counts
        )

    def grams(self, text):
        tokens = [None] * len(self.smoothing) + words_of(ascii_lower(text)) + [None]
        return list(zip(*(tokens[shift:] for shift in range(len(self.smoothing) + 1))))

    def probability(self, ngram):
        orders = list(enumerate(self.smoothing, 2))
        mass = max(self.counts[ngram[-1:]], 1) / (self.tokens + 1) + sum(
            self.counts[ngram[-n:]] / a for n, a in orders
        )
        return mass / (1 + sum(self.contexts[ngram[-n:-1]] / a for n, a in orders))

    def scores(self, text):
        ngrams = self.grams(text)
        counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        total = self.tokens + 0.1 * (self.vocabulary + 1)
        base_score = math.fsum(math.log10((count + 0.1) / total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            math.fsum(math.log10(self.probability(g)) for g in ngrams),
        )


def assert_scores_match(scored_df, rows, reference_model):
    def sort_rows(results):
        return sorted(results, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))

    actual = sort_rows(
        to_tuples(
            scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score")
        )
    )
    expected = sort_rows(
        (doc_id, *reference_model.scores(text)) for doc_id, text in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (_, n_tokens, _, base_score, score), (
        *_,
        expected_base_score,
        expected_score,
    ) in zip(actual, expected):
        assert base_score == pytest.approx(expected_base_score, rel=1e-9, abs=1e-9)
        assert score == pytest.approx(expected_score, abs=n_tokens / 128)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), max_size=200),
    st.lists(st.integers(0, 2**48)),
)
def test_elias_fano_supports_random_access_and_successor_queries(gaps, extra_queries):
    values = np.cumsum(np.array(gaps, np.int64))
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    queries = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), np.array([0, *extra_queries])]
    )
    indices, is_exact_match = sequence.successor(queries)
    assert indices.tolist() == [bisect_left(values, value) for value in queries]
    assert is_exact_match.tolist() == np.isin(queries, values).tolist()
    # Single lookups use the per-word bit counts, whereas bulk lookups use a scan.
    assert [sequence[np.array([i])][0] for i in range(0, len(values), 7)] == values[
        ::7
    ].tolist()
    assert [
        sequence.successor(np.array([value]))[0][0] for value in queries[::7]
    ] == indices[::7].tolist()
    assert (
        PackedIntegers(PackedIntegers.encode(5 - values))[
            np.arange(len(values))
        ].tolist()
        == (5 - values).tolist()
    )


def test_elias_fano_bits_per_value_is_close_to_log_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 8 + 3


@pytest.mark.parametrize("stored_grams", [0, 1, 3_000])
def test_memory_mapped_trie_finds_exactly_the_stored_prefixes(tmp_path, stored_grams):
    corpus_ngrams, query_ngrams = (
        np.random.default_rng(seed).zipf(1.5, (4, 3_000)).astype(np.uint64)
        for seed in (1, 2)
    )
    paths, counts = prune_and_count_paths(
        *build_paths(*np.unique(corpus_ngrams[:, :stored_grams], return_inverse=True))
    )
    write_trie(
        str(tmp_path / "trie"),
        paths,
        [{"count": level_counts} for level_counts in counts],
    )
    trie, (queries, _), prefixes = (
        Trie(str(tmp_path / "trie")),
        build_paths(*np.unique(query_ngrams, return_inverse=True)),
        [()],
    )
    for depth, (matched_indices, nodes) in enumerate(trie.walk(queries)):
        prefixes = [
            (*prefixes[parent], queries.vocabulary[word])
            for parent, word in zip(*queries.levels[depth])
        ]
        assert prefixes == sorted(set(map(tuple, query_ngrams[: depth + 1].T)))
        prefix_counts = Counter(map(tuple, corpus_ngrams[: depth + 1, :stored_grams].T))
        expected = {
            i: prefix_counts[prefix]
            for i, prefix in enumerate(prefixes)
            if prefix in prefix_counts
        }
        assert (
            dict(zip(matched_indices, trie.columns(depth)["count"][nodes])) == expected
        )


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceNgramModel(
        [random_text(random.Random(seed), 30, 6) for seed in range(20)], (3, 2)
    )
    outcomes = [*(ngram[0] for ngram in model.counts if len(ngram) == 1), "unknown"]
    for context in (
        (None, None),
        (None, "w1"),
        ("w1", "w2"),
        ("unseen", "w1"),
        ("w1", "unseen"),
    ):
        assert sum(
            model.probability((*context, word)) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("smoothing", "shard_tokens"),
    [((1000, 100), 1_000), ((5, 3, 2), 2**20), ((), 2**20)],
)
def test_scores_match_reference_with_skewed_ngrams_and_edge_cases(
    spark, tmp_path, smoothing, shard_tokens
):
    rng = random.Random(8)
    rows = [
        (doc_id, f"{random_text(rng, 40)} {'Of the ' * 30} {random_text(rng, 5)}")
        for doc_id in range(1, 400)
    ]
    rows += [(0, "only held out " * 3_000), *edge_case_documents()]
    reference_model = ReferenceNgramModel(
        (text for doc_id, text in rows if doc_id is not None and doc_id % 4), smoothing
    )
    path = str(tmp_path / "model")
    is_train = col("doc_id") % 4 != 0
    model, scored_df = train_and_score(
        documents(spark, rows), path, is_train, smoothing, shard_tokens
    )
    assert (model.tokens, model.vocabulary) == (
        reference_model.tokens,
        reference_model.vocabulary,
    )
    assert_scores_match(scored_df, rows, reference_model)

    unseen_rows = [
        (doc_id, f"of THE {random_text(rng, 20)} never seen of the")
        for doc_id in range(30)
    ]
    assert_scores_match(
        score_documents(documents(spark, unseen_rows), load_model(spark, path)),
        unseen_rows,
        reference_model,
    )


def test_empty_training_set_gives_zero_scores(spark, tmp_path):
    _, scored_df = train_and_score(
        documents(spark, [(1, "a b")]), str(tmp_path / "model"), lit(False)
    )
    assert to_tuples(scored_df) == [(1, False, 3, 0, 0.0, 0.0)]
