"""Jaccard self-join on word shingles: MinHash LSH candidate generation, Bayesian pruning and exact verification.

Identical texts are first deduplicated into one *node*. Nodes that share a signature band are candidates, but candidate
pairs are never materialised as rows, as a large group of near-duplicates has quadratically many. Instead, similar nodes
are partitioned into bounded *blocks*, and two blocks that share a band form a *tile*. Each pair belongs to exactly one
tile, where a task prunes and verifies it, returning only per-node link counts and a spanning forest of the linked
nodes. This distributes a large group over many tasks without a size cap that would drop links.

Large groups skip most of their tiles. Nodes that need no comparison are first assigned a common *root*, and only nodes
with different roots are compared. When counting links, a root identifies a *clique*: texts so close to the group's
centre that any two provably reach the threshold. When only classes are needed, it identifies a connected component
found by comparing the group's blocks along the edges of a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rowferry.llm.arrays import to_list_array, find_runs
from rowferry.llm.cliques import find_clique_links
from rowferry.llm.components import connected_components
from rowferry.llm.corpus import (
    semi_join_docs,
    broadcast_if_small,
    rechunk_batches,
    with_doc_key,
    task_group_count,
    use_small_buffers,
    sanitize_text,
    anti_join_docs,
)
from rowferry.llm.minhash import (
    JaccardSettings,
    compute_band_keys,
    exact_jaccard,
    prune_candidate_pairs,
    build_pruning_steps,
    compute_shingles,
    compute_signatures,
)
from rowferry.session import disposable_staging, new_scratch_path, stage_as_parquet

_SKETCH_SCHEMA = (
    "doc_id long, doc_key long, digest binary, weight long, bands array<long>"
)
# A text's weight is its shingle count. This minimum ensures that a block's weight also bounds its number of texts.
_MIN_WEIGHT = 256
# Children per block in the tree of a large group. Groups with at most this many blocks do not benefit from a tree.
_FAN_OUT = 8


def jaccard_classes(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_shingles: int = 1 << 17,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``doc_key``, ``class_id``, ``n_links`` and ``is_first`` per row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold. ``n_links`` counts
    the other rows that a row is linked to, including exact duplicates. A class is a connected component of the links.
    It is identified by its minimum id, whose row is flagged ``is_first``; null ids sort last, and a hash breaks ties
    between different texts with the same id. Texts without words, including nulls, all match each other. Repeated rows
    count as exact duplicates.

    A block holds about ``block_shingles`` shingles; this does not affect the result. The cost of a large group of
    near-duplicates is its size times the number of its texts outside the clique. Without ``count_links`` the classes
    are the same, ``n_links`` is null, and only the texts that remain unconnected incur that cost.
    """
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession, "classes")
    use_small_buffers(spark)
    with disposable_staging(spark):
        texts = with_doc_key(docs).withColumn("digest", unhex(md5("text")))
        sketches = stage_as_parquet(
            texts.mapInArrow(partial(_compute_sketches, settings), _SKETCH_SCHEMA)
        )
        nodes = stage_as_parquet(_build_nodes(sketches))
        members = _get_bucket_members(nodes)
        blocks = _assign_blocks(_assign_home_groups(members, nodes), block_shingles)

        def verify_candidates(seats: DataFrame) -> DataFrame:
            return stage_as_parquet(
                _verified_links(
                    texts, stage_as_parquet(seats), settings, block_shingles
                )
            )

        large_groups = blocks.filter(col("parts") > _FAN_OUT)
        if large_groups.isEmpty():
            links = verify_candidates(
                _assign_partner_blocks(
                    members.withColumns({"root": col("node"), "in_bulk": lit(False)}),
                    blocks,
                )
            )
        else:
            known_links = (
                find_clique_links(_with_texts(texts, large_groups), settings)
                if count_links
                else _find_tree_links(large_groups, verify_candidates)
            )
            remaining_links = verify_candidates(
                _assign_cross_component_partners(
                    members, blocks, known_links, block_shingles
                )
            )
            links = remaining_links.unionByName(known_links, allowMissingColumns=True)
        classes = sketches.join(
            _build_duplicate_classes(nodes, links), "digest"
        ).select(
            "doc_id",
            "doc_key",
            col("class_first.doc_id").alias("class_id"),
            when(lit(count_links), col("n_links")).alias("n_links"),
            _row_order().eqNullSafe(col("class_first")).alias("is_first"),
        )
        classes.write.parquet(path)
    return spark.read.schema(classes.schema).parquet(path)


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the first row of each ``jaccard_classes`` class, with all columns. If it is repeated, keep any one copy."""
    grouped_by_doc = jaccard_classes(docs, settings, count_links=False).groupBy(
        "doc_id", "doc_key"
    )
    doc_flags = stage_as_parquet(
        grouped_by_doc.agg(
            F.max("is_first").alias("is_first"), (count("*") > 1).alias("is_repeated")
        )
    )
    unique_docs = anti_join_docs(
        docs, doc_flags.filter(~col("is_first") | col("is_repeated"))
    )
    repeated_keys = doc_flags.filter(col("is_first") & col("is_repeated"))
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = semi_join_docs(docs, repeated_keys).select(
        "doc_id", md5(sanitize_text()).alias("digest"), struct("*").alias("row")
    )
    return unique_docs.union(
        repeated_rows.dropDuplicates(["doc_id", "digest"]).select("row.*")
    )


def _row_order() -> Column:
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key")


def _compute_sketches(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        shingles = compute_shingles(chunk["text"], settings.shingle_words)
        bands = compute_band_keys(compute_signatures(shingles, settings), settings)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", "doc_key", "digest")},
                "weight": np.maximum(np.diff(shingles.bounds), _MIN_WEIGHT),
                "bands": to_list_array(
                    np.full(len(chunk), settings.bands), bands.ravel()
                ),
            }
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a node id. Materialise the result before use so the ids are stable."""
    shared_columns = (first(name).alias(name) for name in ("weight", "bands"))
    distinct_texts = sketches.groupBy("digest").agg(
        F.min(_row_order()).alias("first"), count("*").alias("copies"), *shared_columns
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``band`` it shares with another node, with the bucket's minimum node as ``least``.

    Here and below, aggregates are materialised before being joined back, as Spark splits a skewed join only if both
    sides are shuffled for that join.
    """
    bands = nodes.select("node", explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return stage_as_parquet(
        bands.join(
            broadcast_if_small(stage_as_parquet(buckets.filter(col("size") > 1))),
            "band",
        )
    )


def _assign_home_groups(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node that has candidates a group key, ``home``, that its near-duplicates are likely to share."""
    # Near-duplicates usually have the same minimum node across their buckets. Any other key would only add tiles.
    home_groups = members.groupBy("node").agg(F.min("least").alias("home"))
    return stage_as_parquet(
        home_groups.join(nodes.select("node", "digest", "copies", "weight"), "node")
    )


def _assign_blocks(grouped_nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Split each home group into ``parts`` of bounded weight, and add each node's ``part`` index and ``block`` id."""
    part_counts = grouped_nodes.groupBy("home").agg(
        ceil(F.sum("weight") / block_shingles).alias("parts")
    )
    return (
        grouped_nodes.join(
            broadcast_if_small(stage_as_parquet(part_counts.filter(col("parts") > 1))),
            "home",
            "left",
        )
        .withColumn("part", pmod(xxhash64("node"), coalesce("parts", lit(1))))
        .withColumn("block", xxhash64("home", "part"))
    )


def _assign_partner_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the nodes of ``blocks`` with ``partners``: the blocks holding their candidates with a different ``root``.

    Bucket members flagged ``in_bulk`` share a root, so they are never joined to each other.
    """
    root, in_bulk = col("root"), col("in_bulk")
    bucket_blocks = stage_as_parquet(
        members.join(blocks.select("node", col("block").alias("partner")), "node")
        .groupBy("band", "partner")
        .agg(
            F.min(root).alias("lowest"),
            F.max(root).alias("highest"),
            bool_and(in_bulk).alias("only_bulk"),
        )
    )
    dominant_root_candidates = members.filter(in_bulk).join(
        bucket_blocks.filter(~col("only_bulk")), "band"
    )
    candidates = (
        members.filter(~in_bulk)
        .join(bucket_blocks, "band")
        .union(dominant_root_candidates)
    )
    partners_by_node = candidates.filter(
        (col("lowest") != root) | (col("highest") != root)
    ).groupBy("node")
    return partners_by_node.agg(collect_set("partner").alias("partners")).join(
        blocks, "node"
    )


def _assign_tree_partners(blocks: DataFrame) -> DataFrame:
    """Add ``partners``, pairing each block only with its parent and children in a tree over its home group's parts."""
    parent = expr(f"(part - 1) div {_FAN_OUT}")
    first_child = col("part") * _FAN_OUT + 1
    adjacent_parts = array_append(
        sequence(first_child, first_child + _FAN_OUT - 1), parent
    )
    valid_parts = F.filter(adjacent_parts, lambda part: part < col("parts"))
    return blocks.withColumn(
        "partners", transform(valid_parts, lambda part: xxhash64("home", part))
    )


def _find_tree_links(
    blocks: DataFrame, verify_candidates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``node`` linked to another through its group's tree, with the ``root`` of its connected component."""
    components = connected_components(
        verify_candidates(_assign_tree_partners(blocks)).select("node", "root")
    )
    return components.union(components.select("root", "root").distinct())


def _assign_cross_component_partners(
    members: DataFrame, blocks: DataFrame, known_links: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign partner blocks for all candidates that do not share a root in ``known_links``.

    Nodes with the most frequent root of a home group are never compared with each other.
    """
    rooted_nodes = stage_as_parquet(
        blocks.join(known_links.select("node", "root"), "node", "left").select(
            "node",
            "digest",
            "copies",
            "weight",
            "home",
            coalesce("root", "node").alias("root"),
        )
    )
    members = _flag_dominant_root(
        stage_as_parquet(
            members.select("node", "band").join(
                rooted_nodes.select("node", "root"), "node"
            )
        ),
        "band",
    )
    # Move the dominant component to its own group, so the remaining nodes it must be compared with fill few blocks.
    group_key = when(col("in_bulk"), bitwise_not("home")).otherwise(col("home"))
    return _assign_partner_blocks(
        members,
        _assign_blocks(
            _flag_dominant_root(rooted_nodes, "home").withColumn("home", group_key),
            block_shingles,
        ),
    )


def _flag_dominant_root(rooted_nodes: DataFrame, group: str) -> DataFrame:
    """Add ``in_bulk``: whether a row's ``root`` is the most frequent in its ``group`` and occurs more than once."""
    root_counts = rooted_nodes.groupBy(group, "root").count().filter(col("count") > 1)
    dominant_roots = stage_as_parquet(
        root_counts.groupBy(group).agg(
            F.max(struct("count", "root"))["root"].alias("bulk")
        )
    )
    joined = rooted_nodes.join(broadcast_if_small(dominant_roots), group, "left")
    return stage_as_parquet(
        joined.withColumn("in_bulk", col("root").eqNullSafe(col("bulk"))).drop("bulk")
    )


def _with_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    matched_texts = texts.join(
        broadcast_if_small(nodes.select("digest")), "digest", "left_semi"
    )
    return (
        matched_texts.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(nodes, "digest")
    )


def _verified_links(
    texts: DataFrame, seats: DataFrame, settings: JaccardSettings, block_shingles: int
) -> DataFrame:
    """Verify the candidates in ``seats``, which assigns each node its block and partner blocks.

    Return a row per tile and linked ``node``, with its count of linked rows and its component ``root`` in that tile.
    """
    total_weight = seats.agg(F.sum(col("weight") * F.size("partners"))).first()[0]
    nodes_with_text = _with_texts(texts, seats)
    tile_rows = nodes_with_text.select(
        "node", "copies", "text", "block", explode("partners").alias("partner")
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    task_group = pmod(
        xxhash64("low", "high"),
        lit(task_group_count(texts, total_weight, 2 * block_shingles)),
    )

    def join_tiles(rows: pa.Table) -> pa.Table:
        return _join_tiles(
            rows.sort_by(
                [("low", "ascending"), ("high", "ascending"), ("node", "ascending")]
            ),
            settings,
        )

    return tile_rows.groupBy(task_group).applyInArrow(
        join_tiles, "node long, links long, root long"
    )


def _join_tiles(rows: pa.Table, settings: JaccardSettings) -> pa.Table:
    nodes, copies, blocks, low, high = (
        rows[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    _, first_indices, row_to_text = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    shingles = compute_shingles(
        rows["text"].take(first_indices), settings.shingle_words
    )
    signatures = compute_signatures(shingles, settings)
    pruning_steps = build_pruning_steps(settings)
    bands = compute_band_keys(signatures, settings)[row_to_text]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for start, size in zip(*find_runs(low, high)):
        tile = slice(start, start + size)
        text_indices = row_to_text[tile]
        pairs = prune_candidate_pairs(
            signatures[text_indices],
            _find_candidate_pairs(bands[tile], blocks[tile], low[start] == high[start]),
            pruning_steps,
        )
        if pairs.size:
            left, right = pairs[
                :, exact_jaccard(shingles, text_indices[pairs]) >= settings.threshold
            ]
            np.add.at(link_counts[tile], left, copies[tile][right])
            np.add.at(link_counts[tile], right, copies[tile][left])
            roots[tile] = nodes[tile][_label_components(left, right, size)]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        pc.field("links") > 0
    )


def _find_candidate_pairs(
    bands: np.ndarray, blocks: np.ndarray, within_block: bool
) -> np.ndarray:
    """Return the pairs in a tile that share a band. A tile of two different blocks includes only cross-block pairs."""
    shares_band = np.zeros((len(bands), len(bands)), bool)
    for band_chunk in np.array_split(
        bands.T, min(bands.shape[1], 1 + len(bands) // 16)
    ):
        shares_band |= (band_chunk[:, :, None] == band_chunk[:, None, :]).any(axis=0)
    left, right = np.nonzero(
        shares_band if within_block else shares_band & (blocks[:, None] != blocks)
    )
    return np.stack([left, right])[:, left < right]


def _label_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` vertices with the minimum index in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _build_duplicate_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``digest`` with ``n_links`` and ``class_first``, the first row of its class.

    Components within each tile are already resolved. Only roots from different tiles remain to be merged, through
    nodes with multiple roots, so a class contained in one tile is not involved in this step.
    """
    node_links = links.groupBy("node").agg(
        F.sum("links").alias("links"), collect_set("root").alias("roots")
    )
    members = stage_as_parquet(
        nodes.join(node_links, "node", "left").select(
            "digest",
            "first",
            "roots",
            coalesce(array_min("roots"), "node").alias("node"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
    )
    components = connected_components(
        members.select("node", explode("roots").alias("root"))
    )
    rooted_nodes = members.join(
        broadcast_if_small(components), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    first_rows = stage_as_parquet(
        rooted_nodes.filter(col("roots").isNotNull())
        .groupBy("root")
        .agg(F.min("first").alias("class_first"))
    )
    return rooted_nodes.join(broadcast_if_small(first_rows), "root", "left").select(
        "digest", "n_links", coalesce("class_first", "first").alias("class_first")
    )
