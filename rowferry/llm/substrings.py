"""Exact substring deduplication using suffix automata built over reference shards.

Texts are streamed through the automaton of a reference shard. A window is a duplicate if its match length reaches the
threshold and the match first occurs earlier in the corpus; overlapping duplicates are merged into maximal spans.
Only the automata identify duplicates, and they compare actual words rather than hashes.

Matching every text against every shard would be quadratic, so texts are routed. Identical windows share an *anchor*,
their minimum-hash short n-gram (minimizer). An *anchor run* is a sequence of consecutive windows with the same anchor.
A run with a unique anchor contains no duplicates; any other is routed to a single shard that contains an earlier run
with that anchor. This resolves nearly all windows. The rest get a second pass that uses the whole window as the anchor.

Near-duplicates fragment each other into many short passages. To limit the overhead, those in the same chunk colocate
their shared passages in one shard, selected by a cluster key (``home``), and all of a document's passages for a shard
are shuffled there and back as a single row, a *passage group*.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    last,
    lead,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rowferry.llm.arrays import (
    counts_to_offsets,
    coverage_mask,
    to_list_array,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
)
from rowferry.llm.corpus import (
    rechunk_batches,
    with_doc_key,
    task_group_count,
    chunked_text_udf,
    sanitize_text,
    join_doc_results,
)
from rowferry.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    matching_statistics,
)
from rowferry.llm.words import Words, binary_array, hash_ngrams, split_words
from rowferry.operators.frames import union_all
from rowferry.operators.skew import find_hot_keys
from rowferry.session import disposable_staging, new_scratch_path, stage_as_parquet

# A passage is a slice of a document beginning at word offset ``start``. Its role determines how it is processed.
_REFERENCE, _STREAMED, _IN_DOUBT, _REPEATED = range(4)
_PASSAGE_GROUP_SCHEMA = """holder long, doc_id long, doc_key long,
    passages array<struct<role: long, start: long, n_words: long, text: binary>>"""
_ANCHOR_RUN_SCHEMA = """anchor long, doc_id long, doc_key long, start long, first long, windows long, copies long,
    holder long, home long"""
_CLEANED_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"

# Periodically promote one of an anchor's runs to be the reference for the following runs, to avoid hot shards.
_FAN_OUT, _MAX_FAN_OUT = 64, 256
_MAX_ID = np.iinfo(np.int64).max
_START_BITS = 32


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    shard_words: int = 200_000,
    broadcast_words: int = 400_000,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller ``doc_id`` or a
    smaller start offset in the same text, based on the original input. Adds ``n_words``, ``n_removed`` and ``removed``,
    the maximal removed spans as half-open word ranges. Whitespace following a removed word is also removed.

    Returns one row per input row. Null text becomes an empty string. Rows with the same id and text are treated as one
    document; different texts with the same id are ordered by hash, and null ids sort last.

    Each shard gets about ``shard_words`` words. The automata are broadcast if the reference passages total at most
    ``broadcast_words`` words; otherwise each is built in the task that its texts are routed to.
    """
    spark = docs.sparkSession
    documents = with_doc_key(docs).selectExpr(
        "doc_id", "doc_key", "array(struct(0L as start, text)) as passages"
    )
    path = new_scratch_path(spark, "repeats")
    with disposable_staging(spark):
        duplicates = []
        for anchor_words in (max(1, 2 * min_words // 5), min_words):
            routed = stage_as_parquet(
                _route_passages(documents, min_words, anchor_words)
            )
            matched = stage_as_parquet(
                _matched(routed, min_words, shard_words, broadcast_words)
            )
            duplicates.append(_filter_by_roles(matched, _REPEATED))
            documents = _group_by_document(
                _filter_by_roles(routed.union(matched), _IN_DOUBT), "start", "text"
            )
        spans = _group_by_document(
            union_all(duplicates), "start", "n_words"
        ).withColumnRenamed("passages", "removed")
        spans.write.parquet(path)
    joined = join_doc_results(docs, spark.read.schema(spans.schema).parquet(path))
    cleaned = joined.withColumn(
        "removed",
        chunked_text_udf(_remove_spans, _CLEANED_SCHEMA)(sanitize_text(), "removed"),
    )
    return cleaned.withColumns(
        {
            name: col("removed")[name]
            for name in ("text", "removed", "n_words", "n_removed")
        }
    )


def _filter_by_roles(groups: DataFrame, *roles: int) -> DataFrame:
    """Keep only passages with one of the given roles, dropping passage groups that become empty."""
    filtered = F.filter("passages", lambda passage: passage.role.isin(*roles))
    return groups.withColumn("passages", filtered).filter(size("passages") > 0)


def _group_by_document(groups: DataFrame, *fields: str) -> DataFrame:
    """Merge passage groups into one row per document, keeping only the given fields of ``passages``."""
    projected = transform(
        "passages",
        lambda passage: struct(*(passage[name].alias(name) for name in fields)),
    )
    return groups.groupBy("doc_id", "doc_key").agg(
        flatten(collect_set(projected)).alias("passages")
    )


def _route_passages(
    documents: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the slices of ``passages`` with repeated anchors, as passage groups with ``holder`` as the shard key.

    Routes are aggregated before the join, so each document joins as one row no matter how many passages its
    near-duplicates have fragmented it into.
    """
    runs = stage_as_parquet(
        documents.mapInArrow(
            partial(_find_anchor_runs, min_words, anchor_words), _ANCHOR_RUN_SCHEMA
        )
    )
    route = struct(
        "start", "first", "windows", "holder", "home", "is_reference", "in_doubt"
    ).alias("route")
    routes = union_all(df.select("doc_key", route) for df in _find_repeated_runs(runs))
    doc_routes = stage_as_parquet(
        routes.groupBy("doc_key").agg(collect_set("route").alias("routes"))
    )
    return documents.join(doc_routes, "doc_key").mapInArrow(
        partial(_slice_passages, min_words), _PASSAGE_GROUP_SCHEMA
    )


def _find_repeated_runs(runs: DataFrame) -> Iterator[DataFrame]:
    """Yield runs with repeated anchors. All but an anchor's first run get a ``holder`` that routes to an earlier run.

    On input, only the leaders (an anchor's earliest run in each chunk) have no ``holder``. Hot anchors that occur in
    many chunks are salted and resolved per bucket, so only the bucket leaders are shuffled to a single task.
    """
    leaders = runs.filter(col("holder").isNull())
    resolved_cols = {"in_doubt": lit(False)}
    yield runs.filter(col("holder").isNotNull()).withColumns(
        {"is_reference": lit(False), **resolved_cols}
    )
    if hot_keys := find_hot_keys(leaders, ["anchor"]):
        salted = leaders.filter(hot_keys.is_hot()).withColumn(
            "salt", pmod("doc_key", hot_keys.part_count())
        )
        ranked = stage_as_parquet(_relayed(salted, "anchor", "salt"))
        yield ranked.filter(col("rank") > 0).withColumns(resolved_cols)
        bucket_leaders = ranked.filter(col("rank") == 0).withColumn(
            "copies", col("total")
        )
        leaders = leaders.filter(~hot_keys.is_hot()).union(
            bucket_leaders.select(*leaders.columns)
        )
    # Not every later run is compared with the first one, so the first run's windows also need the second pass.
    needs_second_pass = (col("rank") == 0) & (col("total") > 2)
    yield _relayed(leaders, "anchor", least_total=2).withColumn(
        "in_doubt", needs_second_pass
    )


def _relayed(leaders: DataFrame, *keys: str, least_total: int = 1) -> DataFrame:
    """Rank leaders in corpus order within ``keys``, and route each to the shard of the nearest preceding reference."""
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(
        coalesce("doc_id", lit(_MAX_ID)), "doc_key", "start", "first"
    )
    # Most references are sampled by cluster key, so that adjacent anchors in a text share the same references.
    cluster_key = coalesce("home", "doc_key")
    is_promoted = (xxhash64(cluster_key) % _FAN_OUT == 0) | (
        col("rank") % _MAX_FAN_OUT == 0
    )
    last_reference_key = last(when(is_promoted, cluster_key), ignorenulls=True)
    return (
        leaders.withColumn("total", F.sum("copies").over(key_window))
        .filter(col("total") >= least_total)
        .withColumns(
            {
                "rank": row_number().over(ordered_window) - 1,
                "next": lead("anchor").over(ordered_window),
            }
        )
        .withColumns(
            {
                "holder": last_reference_key.over(
                    ordered_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "is_reference": (col("copies") > 1)
                | (is_promoted & col("next").isNotNull()),
            }
        )
    )


def _sort_by_corpus_position(
    passages: pa.RecordBatch | pa.Table,
) -> pa.RecordBatch | pa.Table:
    return passages.take(np.lexsort(_corpus_positions(passages)[::-1]))


def _corpus_positions(passages: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the passages' sort keys as a 3 x n array: document id, document key and start offset."""
    columns = (
        passages["doc_id"].fill_null(_MAX_ID),
        passages["doc_key"],
        passages["start"],
    )
    return np.stack([column.to_numpy() for column in columns])


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened elements and a packed key for each: row index in the high bits, ``start`` in the low."""
    flat = lists.flatten()
    return (
        flat,
        counts_to_run_ids(lists.value_lengths().to_numpy()) << _START_BITS
        | flat.field("start").to_numpy(),
    )


def _extract_passages(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Explode documents into one row per start offset, keeping the longest passage at each.

    If there is a ``routes`` column, attach each passage's routes and drop passages that have none.
    """
    passages, passage_keys = _flatten_lists(documents["passages"])
    indices = np.lexsort(
        (-pc.binary_length(passages.field("text")).to_numpy(), passage_keys)
    )
    indices, columns = indices[find_runs(passage_keys[indices])[0]], {}
    if "routes" in documents.schema.names:
        routes, route_keys = _flatten_lists(documents["routes"])
        order = np.argsort(route_keys)
        starts, ends = (
            np.searchsorted(route_keys, passage_keys[indices], side, order)
            for side in ("left", "right")
        )
        counts = ends - starts
        columns["routes"] = to_list_array(
            counts[counts > 0], routes.take(order[concat_ranges(starts, counts)])
        )
        indices = indices[counts > 0]
    columns |= {
        name: documents[name].take(passage_keys[indices] >> _START_BITS)
        for name in ("doc_id", "doc_key")
    }
    return pa.record_batch(
        columns
        | {name: passages.field(name).take(indices) for name in ("start", "text")}
    )


def _find_anchor_runs(
    min_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor.

    An anchor's earliest run in a chunk is the reference for its other runs there, and the only one shuffled by anchor.
    A reference run's shard is selected by ``home``, or by its own document key if ``home`` is null.
    """
    for chunk in map(
        _sort_by_corpus_position, rechunk_batches(map(_extract_passages, batches))
    ):
        words = split_words(chunk["text"])
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
        anchor_positions = _sliding_window_argmin(
            ngram_hashes, min_words - anchor_words + 1
        )[window_starts]
        run_starts, lengths = find_runs(anchor_positions)
        anchors = ngram_hashes[anchor_positions[run_starts]].view(np.int64)
        rows = np.searchsorted(words.bounds, window_starts[run_starts], "right") - 1
        _, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        leaders = first_idx[inverse]
        shared = counts[inverse] > 1
        doc_keys = chunk["doc_key"].to_numpy()[rows]
        cluster_keys = np.where(
            shared,
            _assign_document_clusters(doc_keys, leaders, lengths * shared)[leaders],
            doc_keys,
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                **{
                    name: chunk[name].take(rows)
                    for name in ("doc_id", "doc_key", "start")
                },
                "first": window_starts[run_starts] - words.bounds[rows],
                "windows": lengths,
                "copies": counts[inverse],
                "holder": pa.array(
                    cluster_keys, mask=leaders == np.arange(len(anchors))
                ),
                "home": pa.array(cluster_keys, mask=cluster_keys == doc_keys),
            }
        )


def _assign_document_clusters(
    doc_keys: np.ndarray, leaders: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the cluster key of each run's document. Runs must be in corpus order.

    Each document joins the cluster of the document whose leaders account for the largest share of its weight. This
    groups near-duplicates without merging all documents that merely share a common passage.
    """
    doc_starts, counts = find_runs(doc_keys)
    doc_indices = counts_to_run_ids(counts)
    pairs, pair_indices = np.unique(
        doc_indices * len(doc_starts) + doc_indices[leaders], return_inverse=True
    )
    follower_docs, leader_docs = np.divmod(pairs, len(doc_starts))
    by_weight_desc = np.lexsort((-np.bincount(pair_indices, weights), follower_docs))
    parents = leader_docs[by_weight_desc[find_runs(follower_docs)[0]]]
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return doc_keys[doc_starts[parents[doc_indices]]]


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _slice_passages(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same role and shard key, and extract their text as passages."""
    for chunk in rechunk_batches(map(_extract_passages, batches)):
        words = split_words(chunk["text"])
        routes = chunk["routes"].flatten()
        rows = counts_to_run_ids(chunk["routes"].value_lengths().to_numpy())
        starts = routes.field("first").to_numpy()
        n_windows = routes.field("windows").to_numpy()
        doc_keys = chunk["doc_key"].to_numpy()[rows]
        target_keys = routes.field("holder")
        in_bounds = starts + n_windows + min_words - 1 <= words.counts[rows]
        slices = []
        for role, has_role, shard_keys in (
            (
                _REFERENCE,
                routes.field("is_reference"),
                pc.coalesce(routes.field("home"), doc_keys).to_numpy(),
            ),
            (_STREAMED, target_keys.is_valid(), target_keys.fill_null(0).to_numpy()),
            (_IN_DOUBT, routes.field("in_doubt"), doc_keys),
        ):
            idx = np.flatnonzero(has_role.to_numpy(zero_copy_only=False) & in_bounds)
            idx = idx[np.lexsort((starts[idx], shard_keys[idx], rows[idx]))]
            idx = idx[find_runs(rows[idx], shard_keys[idx], starts[idx])[0]]
            first_idx, _ = find_runs(
                rows[idx],
                shard_keys[idx],
                starts[idx] - counts_to_offsets(n_windows[idx])[:-1],
            )
            lengths = np.add.reduceat(n_windows[idx], first_idx) + min_words - 1
            first_idx = idx[first_idx]
            slices.append(
                _parts(
                    chunk,
                    words,
                    role,
                    shard_keys[first_idx],
                    rows[first_idx],
                    starts[first_idx],
                    lengths,
                )
            )
        yield _pack_passages(pa.concat_batches(slices))


def _pack_passages(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate passages and group them into one row per shard key (``holder``) and document."""
    doc_ids, doc_keys, starts = _corpus_positions(passages)
    shard_keys, roles, lengths = (
        passages[name].to_numpy() for name in ("holder", "role", "n_words")
    )
    sort_keys = np.stack([shard_keys, doc_ids, doc_keys, roles, starts, lengths])
    order = np.lexsort(sort_keys[::-1])
    order = order[find_runs(*sort_keys[:, order])[0]]
    group_starts, counts = find_runs(*sort_keys[:3, order])
    structs = (
        passages.select(["role", "start", "n_words", "text"])
        .take(order)
        .to_struct_array()
    )
    groups = passages.select(["holder", "doc_id", "doc_key"]).take(order[group_starts])
    return groups.append_column("passages", to_list_array(counts, structs))


def _unpack_passages(groups: pa.Table, role: int) -> pa.Table:
    """Explode passage groups into one row per passage with the given role, keeping the group's other columns."""
    lists = groups["passages"].combine_chunks()
    rows = groups.drop_columns("passages").take(lists.value_parent_indices())
    passages = lists.flatten()
    for field in passages.type:
        rows = rows.append_column(field, passages.field(field.name))
    return rows.filter(pc.equal(rows["role"], role))


def _parts(
    passages: pa.RecordBatch,
    words: Words,
    role: int,
    shard_keys: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build new passages from word ranges of the given rows. Duplicates do not need their text, so it is left null."""
    word_indices = words.bounds[rows] + starts
    byte_ranges = zip(
        words.starts[word_indices].tolist(),
        words.ends[word_indices + lengths - 1].tolist(),
    )
    texts = [
        None if role == _REPEATED else words.data[start:end].tobytes()
        for start, end in byte_ranges
    ]
    return pa.record_batch(
        {
            "role": np.full(len(rows), role),
            "holder": shard_keys,
            "doc_id": passages["doc_id"].take(rows),
            "doc_key": passages["doc_key"].take(rows),
            "start": passages["start"].to_numpy()[rows] + starts,
            "n_words": lengths,
            "text": pa.array(texts, pa.binary()),
        }
    )


class _Shard(NamedTuple):
    """An automaton over reference passages in corpus order, with each passage's offset in it and corpus position."""

    automaton: SuffixAutomaton
    bounds: np.ndarray
    places: np.ndarray


def _build_shard(groups: pa.Table) -> _Shard:
    reference = _sort_by_corpus_position(_unpack_passages(groups, _REFERENCE))
    words = (
        word for text in reference["text"].to_pylist() for word in (*text.split(), None)
    )
    return _Shard(
        build_automaton(words),
        counts_to_offsets(reference["n_words"].to_numpy() + 1),
        _corpus_positions(reference),
    )


def _passage_weight(passages: Column) -> Column:
    """Return the passages' total size in words. Long words count as several, so this also bounds the size in bytes."""

    def add_weight(acc: Column, passage: Column) -> Column:
        return acc + greatest(
            passage.n_words, shiftright(octet_length(passage.text), 4)
        )

    return aggregate(passages, lit(0).cast("long"), add_weight)


def _matched(
    routed: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Split streamed passages into duplicate and unresolved ones, returning a passage group per document and shard."""
    references = F.filter("passages", lambda passage: passage.role == _REFERENCE)
    total_size, reference_size = routed.agg(
        F.sum(_passage_weight(col("passages"))), F.sum(_passage_weight(references))
    ).first()
    routed = routed.withColumn(
        "shard", pmod("holder", lit(task_group_count(routed, total_size, shard_words)))
    )

    def build_and_match(groups: pa.Table) -> pa.Table:
        return _match_against_shard(_build_shard(groups), groups, min_words)

    if (reference_size or 0) > broadcast_words:
        return (
            _filter_by_roles(routed, _REFERENCE, _STREAMED)
            .groupBy("shard")
            .applyInArrow(build_and_match, _PASSAGE_GROUP_SCHEMA)
        )

    def build_and_serialize(reference: pa.Table) -> pa.Table:
        automaton, bounds, positions = _build_shard(reference)
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "built": [pickle.dumps((tuple(automaton), bounds, positions))],
            }
        )

    shards = (
        _filter_by_roles(routed, _REFERENCE)
        .groupBy("shard")
        .applyInArrow(build_and_serialize, "shard long, built binary")
    )
    broadcast_shards = routed.sparkSession.sparkContext.broadcast(
        dict(shards.collect())
    )

    def load_and_match(groups: pa.Table) -> pa.Table:
        automaton, bounds, positions = pickle.loads(
            broadcast_shards.value[groups["shard"][0].as_py()]
        )
        return _match_against_shard(
            _Shard(SuffixAutomaton(*automaton), bounds, positions), groups, min_words
        )

    return (
        _filter_by_roles(routed, _STREAMED)
        .groupBy("shard")
        .applyInArrow(load_and_match, _PASSAGE_GROUP_SCHEMA)
    )


def _match_against_shard(shard: _Shard, groups: pa.Table, min_words: int) -> pa.Table:
    results = []
    for chunk in rechunk_batches(_unpack_passages(groups, _STREAMED).to_batches()):
        words = split_words(chunk["text"])
        text_stats = [
            matching_statistics(shard.automaton, text.split(), min_words)
            for text in chunk["text"].to_pylist()
        ]
        match_lengths, ends = np.concatenate(
            [np.array(stats)[:, min_words - 1 :] for stats in text_stats], axis=1
        )
        n_windows = words.counts - min_words + 1
        rows = counts_to_run_ids(n_windows)
        starts = concat_ranges(0, n_windows)

        reference_idx = np.searchsorted(shard.bounds, ends, "right") - 1
        window_positions = _corpus_positions(chunk)[:, rows]
        match_positions = shard.places[:, reference_idx]
        window_positions[2] += starts
        match_positions[2] += ends - shard.bounds[reference_idx] - min_words + 1
        is_earlier = np.zeros(len(rows), bool)
        for window_key, match_key in zip(window_positions[::-1], match_positions[::-1]):
            is_earlier = (match_key < window_key) | (
                (match_key == window_key) & is_earlier
            )
        is_duplicate = is_earlier & (match_lengths == min_words)

        run_starts, lengths = find_runs(rows, is_duplicate)
        for role, mask in (
            (_REPEATED, is_duplicate[run_starts]),
            (_IN_DOUBT, ~is_duplicate[run_starts]),
        ):
            idx = run_starts[mask]
            shard_keys = chunk["shard"].to_numpy()[rows[idx]]
            results.append(
                _parts(
                    chunk,
                    words,
                    role,
                    shard_keys,
                    rows[idx],
                    starts[idx],
                    lengths[mask] + min_words - 1,
                )
            )
    return (
        pa.table(_pack_passages(pa.concat_batches(results)))
        if results
        else groups.drop_columns("shard")[:0]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, flat = split_words(texts), spans.flatten()
    starts = (
        words.bounds[counts_to_run_ids(spans.value_lengths().fill_null(0).to_numpy())]
        + flat.field("start").to_numpy()
    )
    is_removed = coverage_mask(
        starts, starts + flat.field("n_words").to_numpy(), len(words.starts)
    )
    word_rows = counts_to_run_ids(words.counts)
    run_starts, lengths = find_runs(word_rows, is_removed)
    run_starts, lengths = (
        run_starts[is_removed[run_starts]],
        lengths[is_removed[run_starts]],
    )
    rows = word_rows[run_starts]
    text_ends = words.text_starts[1:] - 1

    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_starts + lengths], text_ends[rows]
    )
    removed_bytes = byte_ends - words.starts[run_starts]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(words.starts[run_starts], removed_bytes)
    ] = False
    output_lengths = (
        text_ends
        - words.text_starts[:-1]
        - np.bincount(rows, removed_bytes, len(texts)).astype(np.int64)
    )

    word_offsets = run_starts - words.bounds[rows]
    merged_spans = pa.StructArray.from_arrays(
        [word_offsets, word_offsets + lengths], ["start", "end"]
    )
    columns = {
        "text": binary_array(words.data[keep_mask], output_lengths).cast(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(word_rows[is_removed], minlength=len(texts)),
        "removed": to_list_array(np.bincount(rows, minlength=len(texts)), merged_spans),
    }
    return pa.record_batch(columns).to_struct_array()
