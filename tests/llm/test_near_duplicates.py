"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowferry.llm import minhash, near_duplicates
from rowferry.llm.arrays import counts_to_offsets
from rowferry.llm.cliques import jaccard_lower_bounds, find_clique_links
from rowferry.llm.components import connected_components
from rowferry.llm.minhash import JaccardSettings
from rowferry.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from tests.llm.corpora import (
    documents,
    ascii_lower,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support.compare import assert_same_rows


def shingle_set(text):
    words = words_of(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force(rows):
    """Yield each row's doc_id, the minimum doc_id in its cluster, and its number of near-duplicate links."""
    shingle_sets = [shingle_set(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[j]) - n)
            }
        )
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        yield doc_id, min({rows[j][0] for j in visited} - {None}, default=None), len(
            neighbors[i]
        )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_posterior_cutoff_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    settings = JaccardSettings()

    def posterior(num_matches, num_compared):
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= settings.threshold].sum() / density.sum()

    for hash_range, min_matches in minhash.build_pruning_steps(settings):
        assert (
            posterior(min_matches - 1, hash_range.stop)
            < settings.tolerance
            <= posterior(min_matches, hash_range.stop)
        )


@pytest.mark.parametrize(
    ("extra_words", "survivors"),
    [(20, 500), (120, 0)],
    ids=["similarity 0.8", "similarity 0.4"],
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    extra_words, survivors
):
    texts = [
        " ".join(f"{pair}.{i}" for i in range(84 + extra))
        for extra in (0, extra_words)
        for pair in range(500)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingles(pa.array(texts), 5), JaccardSettings()
    )
    pairs = np.arange(1_000).reshape(2, -1)
    steps = minhash.build_pruning_steps(JaccardSettings())
    assert (signatures[:500] == signatures[500:]).mean() == pytest.approx(
        80 / (80 + extra_words), abs=0.01
    )
    assert minhash.prune_candidate_pairs(signatures, pairs, steps).shape[1] == survivors


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 400), 500)),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node long, root long")),
        expected,
    )


def test_tiled_cluster_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(9)
    base_text = random_text(rng, 120)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    threshold_texts = [
        " ".join(f"t{i}" for i in range(num_words)) for num_words in (84, 104, 130)
    ]
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(300)]
        + edit_chain
        + threshold_texts
    )
    texts += [random_text(rng, 50) for _ in range(100)] + [
        base_text.upper(),
        "a b",
        "a  B",
        "a b c",
    ]
    rows = [*zip(rng.sample(range(5_000), len(texts)), texts), *edge_case_documents()]
    classes_df = jaccard_classes(documents(spark, rows), block_shingles=10_000)
    assert_same_rows(
        classes_df.select("doc_id", "class_id", "n_links"), brute_force(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(10)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    expected = [(1, text), (2, other_text), (3, None), (None, "alone"), (4, "twice")]
    docs_df = documents(
        spark,
        [
            *expected,
            (2, apply_random_edits(rng, text, 1)),
            (None, other_text),
            (3, ""),
            (5, " "),
            (4, "twice"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.selectExpr("doc_id", "nullif(text, '')"), expected)


@given(
    st.lists(st.lists(st.integers(0, 9), min_size=1), min_size=2),
    st.sets(st.integers(0, 9)),
)
def test_jaccard_lower_bounds_hold_for_any_centre(shingle_lists, centre):
    shingles = minhash.Shingles(
        np.concatenate(shingle_lists).astype(np.uint64),
        counts_to_offsets(np.array(list(map(len, shingle_lists)))),
    )
    lower_bounds = jaccard_lower_bounds(shingles, np.array(list(centre), np.uint64))
    for (left, left_bound), (right, right_bound) in combinations(
        zip(map(set, shingle_lists), lower_bounds), 2
    ):
        assert len(left & right) / len(left | right) >= min(left_bound, right_bound)


def test_clique_counts_duplicates_and_excludes_outliers_and_groups_without_centre(
    spark,
):
    text = " ".join(f"t{i}" for i in range(84))
    # The centre has 80 shingles, so two texts with 10 extra shingles each are exactly at the threshold.
    longer_texts = [
        text + "".join(f" {num_words}.{i}" for i in range(num_words))
        for num_words in (10, 11)
    ]
    rows = [
        (0, text, 2, 0, 0),
        (1, longer_texts[0], 5, 0, 1),
        (2, longer_texts[1], 1, 0, 1),
        (3, text, 1, 3, 1),
        (4, "", 1, 0, 2),
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, text string, copies long, home long, part long"
    )
    assert_same_rows(
        find_clique_links(nodes_df, JaccardSettings()), [(0, 5, -1), (1, 2, -1)]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_large_clusters_with_outliers_match_brute_force(spark, count_links):
    rng = random.Random(11)
    base_text, texts = random_text(rng, 120), []
    # Two large clusters that share LSH buckets but no links, each with outliers and a chain of successive edits.
    for centre in (base_text, apply_random_edits(rng, base_text, 6)):
        texts += [
            apply_random_edits(rng, centre, rng.choice((1, 1, 1, 2, 3, 4)))
            for _ in range(250)
        ] + [centre] * 3
        for _ in range(10):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    small_cluster_text = random_text(rng, 100)
    texts += [
        small_cluster_text,
        apply_random_edits(rng, small_cluster_text, 1),
        random_text(rng, 50),
    ]
    rows = [*zip(rng.sample(range(5_000), len(texts)), texts), *edge_case_documents()]
    classes_df = jaccard_classes(
        documents(spark, rows), block_shingles=2_000, count_links=count_links
    )
    expected = [
        (doc_id, class_id, n_links if count_links else None)
        for doc_id, class_id, n_links in brute_force(rows)
    ]
    assert_same_rows(classes_df.select("doc_id", "class_id", "n_links"), expected)


@pytest.mark.parametrize(("count_links", "n_links"), [(True, 1_999), (False, None)])
def test_tile_fanout_is_bounded_for_large_cluster(
    spark, monkeypatch, count_links, n_links
):
    base_text = random_text(random.Random(12), 100)
    fanout_counts = []
    original_verified_links = near_duplicates._verified_links

    def spy_verified_links(texts_df, assignments_df, *args):
        fanout_counts.append(assignments_df.selectExpr("explode(partners)").count())
        return original_verified_links(texts_df, assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    docs_df = documents(
        spark, [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(2_000)]
    )
    # The cluster spans 100 blocks, so an all-pairs comparison would replicate each text to 100 tiles.
    classes_df = jaccard_classes(
        docs_df, block_shingles=20 * 256, count_links=count_links
    )
    assert_same_rows(
        classes_df.groupBy("class_id", "n_links").count(), [(0, n_links, 2_000)]
    )
    assert sum(fanout_counts) < 3 * 2_000
