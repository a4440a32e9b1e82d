"""Count the links within a large group of near-duplicates without pairwise comparison.

Choose any set of p shingles as the group's *centroid*. If two texts are missing m and m' of them and have e and e'
extra shingles, their intersection is at least p - m - m' and their union is at most p + e + e'. All texts for which
(p - 2m) / (p + 2e) meets the threshold therefore form a clique. The choice of centroid affects only how many texts
this bound covers, never correctness.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col

from rowferry.llm.arrays import counts_to_run_ids, find_runs
from rowferry.llm.corpus import broadcast_if_small
from rowferry.llm.minhash import JaccardSettings, Shingles, compute_shingles
from rowferry.session import stage_as_parquet


def find_clique_links(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each clique ``node`` with its count of ``links`` to other members' rows and a shared negative ``root``.

    ``nodes`` has one row per distinct text: ``node``, ``text``, ``copies``, ``home`` (the group id) and ``part`` (a
    size-bounded partition of the group). The centroid is computed from partition 0 and sent once to each partition.
    A group without partition 0 has no centroid and produces no clique.
    """

    def compute_centroid(partition: pa.Table) -> pa.Table:
        centroid = get_majority_shingles(
            compute_shingles(partition["text"], settings.shingle_words)
        )
        return pa.table({"home": partition["home"][:1], "centre": [centroid.tobytes()]})

    def filter_members(partition: pa.Table, centroids: pa.Table) -> pa.Table:
        candidates = partition.select(["node", "home", "copies"])
        if not len(centroids):
            return candidates.slice(0, 0)
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        lower_bounds = jaccard_lower_bounds(
            compute_shingles(partition["text"], settings.shingle_words), centroid
        )
        return candidates.filter(lower_bounds >= settings.threshold)

    nodes = stage_as_parquet(nodes.select("node", "text", "copies", "home", "part"))
    first_partitions = nodes.filter(col("part") == 0).groupBy("home")
    centroids = stage_as_parquet(
        first_partitions.applyInArrow(compute_centroid, "home long, centre binary")
    )
    partition_centroids = stage_as_parquet(
        nodes.select("home", "part").distinct()
    ).join(centroids, "home")
    cogrouped = nodes.groupBy("home", "part").cogroup(
        partition_centroids.groupBy("home", "part")
    )
    members = stage_as_parquet(
        cogrouped.applyInArrow(filter_members, "node long, home long, copies long")
    )
    clique_sizes = stage_as_parquet(
        members.groupBy("home").agg(F.sum("copies").alias("size"))
    )
    return members.join(broadcast_if_small(clique_sizes), "home").select(
        "node",
        (col("size") - col("copies")).alias("links"),
        bitwise_not("home").alias("root"),
    )


def get_majority_shingles(shingles: Shingles) -> np.ndarray:
    """Return the shingles that occur in more than half of the texts."""
    hashes, doc_frequencies = np.unique(
        _deduplicate_shingles(shingles)[1], return_counts=True
    )
    return hashes[2 * doc_frequencies > len(shingles.bounds) - 1]


def jaccard_lower_bounds(shingles: Shingles, centroid: np.ndarray) -> np.ndarray:
    """Return one bound per text; the Jaccard similarity of any two texts is at least the smaller of their bounds."""
    text_indices, hashes = _deduplicate_shingles(shingles)
    shared_counts = np.bincount(text_indices, np.isin(hashes, centroid))
    missing_counts = len(centroid) - shared_counts
    extra_counts = np.bincount(text_indices) - shared_counts
    return (len(centroid) - 2 * missing_counts) / (len(centroid) + 2 * extra_counts)


def _deduplicate_shingles(shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each shingle, deduplicated within each text."""
    text_indices = counts_to_run_ids(np.diff(shingles.bounds))
    hashes = shingles.hashes[np.lexsort((shingles.hashes, text_indices))]
    run_starts, _ = find_runs(text_indices, hashes)
    return text_indices[run_starts], hashes[run_starts]
