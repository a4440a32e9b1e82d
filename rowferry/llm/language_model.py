"""Score texts with an unpruned n-gram language model stored in Elias-Fano tries.

The model interpolates all orders. For order 3, with counts ``c`` and ``N`` training tokens::

    P(w | u v) = (P(w) + c(v w) / a2 + c(u v w) / a3) / (1 + c(v) / a2 + c(u v) / a3)

where ``P(w) = c(w) / (N + 1)``, and ``1 / (N + 1)`` is reserved for unknown words. Both parts of the fraction are
stored as quantised logarithms: the numerator (``mass``) at the node for ``u v w``, and the denominator (``total``) at
the node for ``u v``, which the previous token's lookup already visits. The tries store n-grams in reverse order, so
each token needs one traversal of one trie, and an unseen n-gram falls back to the values of its longest known suffix.

This allows the model to be sharded by last word, with each shard small enough for one task. N-grams are shuffled to
their shard once, in compressed blocks, and only per-document sums are returned. To handle skew, a *hot* suffix (one
too frequent for a single shard) is further partitioned by the preceding word. The exact counts of these few suffixes
are stored in a small *head* trie that every task memory-maps.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token. Words are identified
by a 64-bit hash.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, least, lit, xxhash64

from rowferry.llm.arrays import (
    counts_to_offsets,
    mix64,
    counts_to_run_ids,
    pack_arrays,
    lookup_indices,
    concat_ranges,
    find_runs,
    unpack_arrays,
)
from rowferry.llm.corpus import rechunk_batches, task_group_count, sanitize_text
from rowferry.llm.ngram_trie import (
    Paths,
    Trie,
    prune_and_count_paths,
    build_paths,
    write_trie,
)
from rowferry.llm.words import extend_hashes, split_words
from rowferry.session import stage_as_parquet
from rowferry.sources.filesystem import FileSystem

# End-of-text token, also used to pad the context at the start of a text.
_BOUNDARY_TOKEN = np.uint64(1)
_STEPS_PER_DECADE = 128
# Log counts are summed as fixed-point integers so results do not depend on summation order.
_FIXED_POINT_SCALE = 2**32
_PSEUDOCOUNT = 0.1

# Approximate sample size for finding frequent suffixes. Sampling only affects partitioning, never the scores.
_SAMPLE_TOKENS = 1 << 24
_MIN_SAMPLE_COUNT = 8
_MAX_SHORT_CODES = 1 << 18
_BYTES_PER_TOKEN = 6
_CHUNK_BYTES = 4 << 20
_BLOCK_SCHEMA = "shard long, chunk long, is_directory boolean, block binary"
_DOCUMENT_SUMS_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, log_counts double, steps long"


class LanguageModel(NamedTuple):
    """Metadata for a saved model: its directory, smoothing constants for orders 2 and up, and size statistics."""

    path: str
    smoothing: Sequence[float]
    shards: int
    documents: int = 0
    tokens: int = 0
    vocabulary: int = 0

    @property
    def order(self) -> int:
        return len(self.smoothing) + 1

    def trie_path(self, shard: int | str) -> str:
        return f"{self.path}/tries/{shard}.arrow"


class _Layout(NamedTuple):
    """Words indexed by short code (0 means no code), plus the hashes and training counts of hot suffixes by length."""

    coded_words: np.ndarray
    hot: list[np.ndarray]
    hot_counts: list[np.ndarray]


def train_and_score(
    docs: DataFrame,
    path: str,
    train_on: Column | None = None,
    smoothing: Sequence[float] = (1000, 100),
    shard_tokens: int = 1 << 20,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the documents matching ``train_on``, save it to a new directory, and score all documents.

    The output has the ``score_documents`` columns plus ``trained_on``. Training and scoring together shuffles the
    corpus only once. ``smoothing`` has one constant per order from 2 up; larger values give that order less weight.
    Each shard holds about ``shard_tokens`` tokens and is built and queried in memory.
    """
    spark = docs.sparkSession
    rows = _prepare_documents(docs, lit(True) if train_on is None else train_on)
    n_tokens = (
        rows.agg(F.sum(expr(f"octet_length(text) div {_BYTES_PER_TOKEN} + 1"))).first()[
            0
        ]
        or 1
    )
    model = LanguageModel(
        path, tuple(smoothing), task_group_count(docs, n_tokens, shard_tokens)
    )
    _find_frequent_suffixes(
        rows, model, min(1.0, _SAMPLE_TOKENS / n_tokens), n_tokens
    ).write.parquet(f"{path}/endings")
    layout, hot_ngrams = _read_layout(spark, model)
    model, layout = _compute_training_counts(rows, model, layout)
    _build_head_trie(model, layout, hot_ngrams)

    layout_bc = spark.sparkContext.broadcast(tuple(layout))
    sums_df = _compute_document_sums(rows, model, layout_bc, build=True)
    model = model._replace(vocabulary=_vocabulary_size(spark, model, layout_bc))
    FileSystem(spark, path).write_text(
        f"{path}/model.json", json.dumps(model._asdict())
    )
    return model, _compute_scores(sums_df, model)


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``train_and_score``."""
    return LanguageModel(
        **json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
        | {"path": path}
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` and ``base_score`` for each row.

    ``score`` is the text's log10 probability, with a quantisation error of at most 1/128 per token. ``base_score`` is
    the log10 probability under exact unigram counts with add-0.1 smoothing. A null or empty text consists of just the
    end token. Duplicate rows are counted and scored separately. A model with no training texts gives 0 for both scores.
    """
    layout, _ = _read_layout(docs.sparkSession, model)
    layout_bc = docs.sparkSession.sparkContext.broadcast(tuple(layout))
    return _compute_scores(
        _compute_document_sums(
            _prepare_documents(docs, lit(False)), model, layout_bc, build=False
        ),
        model,
    ).drop("trained_on")


def _prepare_documents(docs: DataFrame, train_on: Column) -> DataFrame:
    trained_on = coalesce(train_on, lit(False)).alias("trained_on")
    return docs.select(
        col("doc_id").cast("long"), trained_on, sanitize_text().alias("text")
    )


def _compute_scores(sums_df: DataFrame, model: LanguageModel) -> DataFrame:
    log_normaliser = math.log10(
        model.tokens + _PSEUDOCOUNT * (model.vocabulary + 1)
    ) - math.log10(_PSEUDOCOUNT)
    initial_log_total = math.log10(
        1 + sum(model.documents / constant for constant in model.smoothing)
    )
    return sums_df.select(
        "doc_id",
        "trained_on",
        "n_tokens",
        "n_known",
        least(col("steps") / _STEPS_PER_DECADE - initial_log_total, lit(0.0)).alias(
            "score"
        ),
        (col("log_counts") - col("n_tokens") * log_normaliser).alias("base_score"),
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text."""
    words = split_words(texts, lower=True)
    return (
        np.insert(words.hashes(), words.bounds[1:], _BOUNDARY_TOKEN),
        words.counts + 1,
    )


def _build_ngrams(
    tokens: np.ndarray, counts: np.ndarray, order: int, boundary: int = _BOUNDARY_TOKEN
) -> np.ndarray:
    """Build an n-gram matrix with one column per token, where row k holds the token k positions earlier."""
    ngrams = np.empty((order, len(tokens)), tokens.dtype)
    ngrams[0] = tokens
    for depth in range(1, order):
        ngrams[depth, 1:] = ngrams[depth - 1, :-1]
        ngrams[depth, counts_to_offsets(counts)[:-1]] = boundary
    return ngrams


def _hash_suffixes(ngrams: np.ndarray) -> np.ndarray:
    """Return suffix hashes, where row k covers the last k + 1 words of each n-gram."""
    hashes = ngrams.copy()
    for depth in range(1, len(ngrams)):
        hashes[depth] = extend_hashes(hashes[depth - 1], ngrams[depth])
    return hashes


def _find_frequent_suffixes(
    rows: DataFrame, model: LanguageModel, fraction: float, n_tokens: int
) -> DataFrame:
    """Use a sample to find the most frequent words and the ``is_hot`` suffixes, which would fill 1/8 of a shard."""

    def count_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            ngrams = _build_ngrams(*_hash_tokens(chunk["text"]), model.order)
            for length, hashes in enumerate(_hash_suffixes(ngrams), 1):
                _, first_idx, counts = np.unique(
                    hashes, return_index=True, return_counts=True
                )
                # Multi-word suffixes only matter if hot, and a hot one reaches half the threshold rate in some chunk.
                is_candidate = counts > (length > 1) * len(hashes) // (
                    16 * model.shards
                )
                words = (
                    ngrams[:length, first_idx[is_candidate]].T.ravel().view(np.int64)
                )
                suffixes = pa.FixedSizeListArray.from_arrays(words, length).cast(
                    pa.list_(pa.int64())
                )
                yield pa.record_batch({"words": suffixes, "uses": counts[is_candidate]})

    hot_threshold = max(_MIN_SAMPLE_COUNT, fraction * n_tokens / model.shards / 8)
    counts_df = rows.sample(fraction, seed=0).mapInArrow(
        count_suffixes, "words array<long>, uses long"
    )
    return (
        counts_df.groupBy("words")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("is_hot", col("uses") >= hot_threshold)
        .filter(col("is_hot") | (F.size("words") == 1))
        .orderBy(desc("uses"), F.size("words"))
        .limit(
            _MAX_SHORT_CODES + int(model.order * fraction * n_tokens / hot_threshold)
        )
    )


def _read_layout(
    spark: SparkSession, model: LanguageModel
) -> tuple[_Layout, np.ndarray]:
    """Return the layout (without counts) and the hot suffixes, ordered by length and zero-padded to full n-grams."""
    suffixes_df = spark.read.parquet(f"{model.path}/endings").withColumn(
        "last", col("words")[0]
    )
    suffixes = suffixes_df.toArrow().sort_by(
        [("uses", "descending"), ("last", "ascending")]
    )
    lengths = pc.list_value_length(suffixes["words"]).to_numpy()
    words = pc.list_flatten(suffixes["words"]).to_numpy()
    ngrams = np.zeros((len(suffixes), model.order), np.uint64)
    ngrams[np.arange(model.order) < lengths[:, None]] = words.view(np.uint64)
    hashes = _hash_suffixes(ngrams.T)
    is_hot = suffixes["is_hot"].to_numpy()
    hot_idx = [
        np.flatnonzero(is_hot & (lengths == depth + 1)) for depth in range(model.order)
    ]
    coded_words = np.append(np.uint64(0), ngrams[lengths == 1, 0])[:_MAX_SHORT_CODES]
    layout = _Layout(coded_words, [row[idx] for row, idx in zip(hashes, hot_idx)], [])
    return layout, ngrams[np.concatenate(hot_idx)].T


def _iter_hot_suffixes(
    ngrams: np.ndarray, layout: _Layout
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (n-gram indices, suffix hashes, hot suffix indices) for each suffix length.

    Only n-grams whose shorter suffixes are all hot are included. A negative index means the suffix is not hot.
    """
    idx = np.arange(ngrams.shape[1])
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for words, hot_hashes in zip(ngrams, layout.hot):
        hashes = extend_hashes(hashes, words[idx])
        hot_idx = lookup_indices(hashes, hot_hashes)
        yield idx, hashes, hot_idx
        idx = idx[hot_idx >= 0]
        hashes = hashes[hot_idx >= 0]


def _compute_training_counts(
    rows: DataFrame, model: LanguageModel, layout: _Layout
) -> tuple[LanguageModel, _Layout]:
    """Count documents, tokens and hot suffixes across the full training set."""
    layout_bc = rows.sparkSession.sparkContext.broadcast(tuple(layout))
    offsets = counts_to_offsets([2, *map(len, layout.hot)])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(offsets[-1], np.int64)
        for chunk in rechunk_batches(batches):
            ngrams = _build_ngrams(*_hash_tokens(chunk["text"]), model.order)
            totals[:2] += len(chunk), ngrams.shape[1]
            for offset, (_, _, hot_idx) in zip(
                offsets[1:], _iter_hot_suffixes(ngrams, _Layout(*layout_bc.value))
            ):
                totals += np.bincount(
                    offset + hot_idx[hot_idx >= 0], minlength=len(totals)
                )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts_df = rows.filter("trained_on").mapInArrow(
        count_partition, "place long, uses long"
    )
    aggregated = (
        partial_counts_df.groupBy("place").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(offsets[-1], np.int64)
    counts[aggregated["place"].to_numpy()] = aggregated["uses"].to_numpy()
    sizes, *hot_counts = np.split(counts, offsets[1:-1])
    return model._replace(
        documents=int(sizes[0]), tokens=int(sizes[1])
    ), layout._replace(hot_counts=hot_counts)


def _build_head_trie(
    model: LanguageModel, layout: _Layout, hot_ngrams: np.ndarray
) -> None:
    paths, leaves = build_paths(*np.unique(hot_ngrams, return_inverse=True))
    _build_trie(
        model, layout, "head", paths, leaves[np.concatenate(layout.hot_counts) > 0]
    )


def _build_trie(
    model: LanguageModel,
    layout: _Layout,
    shard: int | str,
    paths: Paths,
    leaves: np.ndarray,
) -> None:
    paths, counts = prune_and_count_paths(paths, leaves)
    write_trie(
        model.trie_path(shard), paths, _smooth_levels(model, layout, paths, counts)
    )


def _iter_hot_nodes(
    paths: Paths, layout: _Layout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each trie level's hot suffix nodes and their indices in ``layout.hot``."""
    nodes, hashes = np.zeros(1, np.int64), np.zeros(1, np.uint64)
    for level, hot_hashes in zip(paths.levels, layout.hot):
        start, end = (
            np.searchsorted(level.parents, nodes, side) for side in ("left", "right")
        )
        nodes = concat_ranges(start, end - start)
        hashes = extend_hashes(
            np.repeat(hashes, end - start), paths.vocabulary[level.words[nodes]]
        )
        hot_idx = lookup_indices(hashes, hot_hashes)
        nodes, hashes = nodes[hot_idx >= 0], hashes[hot_idx >= 0]
        yield nodes, hot_idx[hot_idx >= 0]


def _smooth_levels(
    model: LanguageModel,
    layout: _Layout,
    paths: Paths,
    local_counts: Sequence[np.ndarray],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each level's smoothed columns. Hot suffixes use global counts because shard-local counts are partial."""
    constants = (model.tokens + 1, *model.smoothing)
    mass = np.zeros(1)
    total = np.ones(1)
    for depth, (hot_nodes, hot_idx) in enumerate(_iter_hot_nodes(paths, layout)):
        parents = paths.levels[depth].parents
        counts = local_counts[depth].copy()
        counts[hot_nodes] = layout.hot_counts[depth][hot_idx]
        mass = mass[parents] + counts / constants[depth]
        columns = {"mass": _quantise_log10(mass)} | ({} if depth else {"count": counts})
        if depth + 1 < model.order:
            total = total[parents] + counts / constants[depth + 1]
            columns["total"] = _quantise_log10(total)
        yield columns


def _quantise_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * _STEPS_PER_DECADE).astype(np.int64)


def _compute_document_sums(
    rows: DataFrame, model: LanguageModel, layout_bc: Broadcast, build: bool
) -> DataFrame:
    def search_shard(blocks: pa.Table) -> pa.Table:
        return _search_shard(blocks, model, _Layout(*layout_bc.value), build)

    # Sort deterministically so a retried task produces the same chunks.
    sorted_df = rows.sortWithinPartitions(xxhash64(*rows.columns))
    blocks = sorted_df.mapInArrow(
        partial(_scatter_ngrams, model, layout_bc), _BLOCK_SCHEMA
    )
    if build:
        # Add an empty block per shard so shards with no n-grams still write a trie file.
        empty = lit(pack_arrays(*[np.zeros(0, np.int64)] * (4 + model.order)))
        blocks = blocks.union(
            rows.sparkSession.range(model.shards).select(
                "id", lit(None), lit(False), empty
            )
        )
    results_df = (
        blocks.groupBy("shard")
        .applyInArrow(search_shard, _BLOCK_SCHEMA)
        .filter(col("chunk").isNotNull())
    )
    return stage_as_parquet(
        results_df.groupBy("chunk").applyInArrow(
            _gather_shard_sums, _DOCUMENT_SUMS_SCHEMA
        )
    )


def _scatter_ngrams(
    model: LanguageModel, shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of documents, yield one n-gram block per shard and a directory block of document metadata."""
    for chunk_id, chunk in enumerate(
        rechunk_batches(batches, _CHUNK_BYTES), TaskContext.get().partitionId() << 32
    ):
        tokens, counts = map(
            np.concatenate,
            zip(*(_hash_tokens(part["text"]) for part in rechunk_batches([chunk]))),
        )
        has_id, trained_on = (
            np.asarray(flags)
            for flags in (chunk["doc_id"].is_valid(), chunk["trained_on"])
        )
        shards, blocks = zip(
            *_build_shard_blocks(
                tokens, counts, trained_on, model, _Layout(*shared.value), salt=chunk_id
            )
        )
        yield pa.record_batch(
            {
                "shard": [shards[chunk_id % len(shards)], *shards],
                "chunk": [chunk_id] * (1 + len(blocks)),
                "is_directory": [True] + [False] * len(blocks),
                "block": [
                    pack_arrays(
                        chunk["doc_id"].fill_null(0).to_numpy(),
                        has_id,
                        trained_on,
                        counts,
                    ),
                    *blocks,
                ],
            }
        )


def _build_shard_blocks(
    tokens: np.ndarray,
    counts: np.ndarray,
    trained_on: np.ndarray,
    model: LanguageModel,
    layout: _Layout,
    salt: int,
) -> Iterator[tuple[int, bytes]]:
    """Pack each shard's n-grams, grouped by document. Words use a short code, or their full hash if the code is 0."""
    ngrams = _build_ngrams(tokens, counts, model.order)
    # Fully hot n-grams keep a salted key: they are looked up in the head trie, so any shard can serve them.
    keys = np.arange(salt, salt + len(tokens), dtype=np.uint64)
    for idx, hashes, hot_idx in _iter_hot_suffixes(ngrams, layout):
        keys[idx] = np.where(hot_idx < 0, hashes, keys[idx])
    shards = ((mix64(keys) >> 32) * model.shards >> 32).astype(
        np.min_scalar_type(model.shards)
    )
    token_codes = (
        lookup_indices(np.append(tokens, _BOUNDARY_TOKEN), layout.coded_words)
        .clip(0)
        .astype(np.int32)
    )

    sort_idx = np.argsort(shards, kind="stable")
    shards = shards[sort_idx]
    doc_idx = counts_to_run_ids(counts).astype(np.int32)[sort_idx]
    codes = _build_ngrams(token_codes[:-1], counts, model.order, token_codes[-1]).take(
        sort_idx, axis=1
    )
    for start, size in zip(*find_runs(shards)):
        span = slice(start, start + size)
        run_starts, sizes = find_runs(doc_idx[span])
        documents = doc_idx[span][run_starts]
        rare_hashes = np.concatenate(
            [
                row[sort_idx[span][code == 0]]
                for row, code in zip(ngrams, codes[:, span])
            ]
        )
        gaps = np.diff(documents, prepend=0)
        yield int(shards[start]), pack_arrays(
            gaps, sizes, trained_on[documents], rare_hashes, *codes[:, span]
        )


class _Block(NamedTuple):
    """An unpacked block: delta-encoded document indices, per-document n-gram counts, and the encoded n-grams."""

    document_gaps: np.ndarray
    sizes: np.ndarray
    for_training: np.ndarray
    codes: np.ndarray
    spelled_out: np.ndarray


def _read_block(packed: pa.BinaryScalar) -> _Block:
    gaps, sizes, trained_on, rare_hashes, *codes = unpack_arrays(packed.as_py())
    return _Block(
        gaps,
        sizes,
        np.repeat(trained_on > 0, sizes),
        np.array(codes, np.int32),
        rare_hashes.view(np.uint64),
    )


def _build_query_paths(
    blocks: Sequence[_Block], layout: _Layout
) -> tuple[Paths, np.ndarray]:
    """Merge the blocks' n-grams into one trie. Word IDs are the short codes, followed by new IDs for uncoded words."""
    rare_words = pa.array(
        np.concatenate([block.spelled_out for block in blocks])
    ).dictionary_encode()
    rare_ids = rare_words.indices.to_numpy() + len(layout.coded_words)
    for block, offset in zip(
        blocks, counts_to_offsets([len(block.spelled_out) for block in blocks])
    ):
        block.codes[block.codes == 0] = rare_ids[
            offset : offset + len(block.spelled_out)
        ]
    vocabulary = np.append(layout.coded_words, rare_words.dictionary.to_numpy())
    return build_paths(
        vocabulary,
        np.hstack([block.codes for block in blocks]),
        shared=len(layout.coded_words),
    )


def _search_shard(
    rows: pa.Table, model: LanguageModel, layout: _Layout, build: bool
) -> pa.Table:
    """Compute per-document sums for each block, first building the shard's trie if ``build`` is set.

    Directory blocks pass through unchanged.
    """
    shard = rows["shard"][0].as_py()
    query_rows = rows.filter(~pc.field("is_directory"))
    blocks = list(map(_read_block, query_rows["block"]))
    gaps, sizes, for_training, _, _ = zip(*blocks)
    query, leaves = _build_query_paths(blocks, layout)
    if build:
        _build_trie(model, layout, shard, query, leaves[np.concatenate(for_training)])
    offsets = counts_to_offsets(np.concatenate(sizes))[:-1]
    sums = np.stack(
        [
            np.add.reduceat(values[leaves], offsets)
            for values in _look_up_ngrams(query, model, layout, shard)
        ]
    )
    results = [
        pack_arrays(block_gaps, n_unknown, log_counts, np.abs(steps), steps < 0)
        for block_gaps, (n_unknown, log_counts, steps) in zip(
            gaps, np.hsplit(sums, counts_to_offsets(list(map(len, gaps)))[1:-1])
        )
    ]
    result_rows = query_rows.set_column(
        query_rows.column_names.index("block"), rows.field("block"), [results]
    )
    return pa.concat_tables([result_rows, rows.filter(pc.field("is_directory"))])


def _look_up_ngrams(
    query: Paths, model: LanguageModel, layout: _Layout, shard: int
) -> tuple[np.ndarray, ...]:
    """Return the unknown-word flag, log count and score contribution of each n-gram.

    The first two describe its last word. The contribution is its ``mass`` minus its ``total`` as the next context.
    """
    head_trie = Trie(model.trie_path("head"))
    shard_trie = Trie(model.trie_path(shard))
    last_words = np.arange(len(query.levels[0].words))
    counts = np.zeros_like(last_words)
    mass = _quantise_log10(np.array([1 / (model.tokens + 1)]))
    total = np.array([0])
    walks = zip(
        shard_trie.walk(query), head_trie.walk(query), _iter_hot_nodes(query, layout)
    )
    for depth, (shard_hits, head_hits, (hot_nodes, _)) in enumerate(walks):
        parents = query.levels[depth].parents
        mass = mass[parents]
        total = total[parents]
        last_words = last_words[parents] if depth else last_words
        values = {"count": counts, "mass": mass, "total": total}
        for trie, (query_idx, nodes) in (
            (shard_trie, shard_hits),
            (
                head_trie,
                np.compress(np.isin(head_hits[0], hot_nodes), head_hits, axis=1),
            ),
        ):
            for name, column in trie.columns(depth).items():
                values[name][query_idx] = column[nodes]
    is_context = query.vocabulary[query.levels[0].words] != _BOUNDARY_TOKEN
    log_counts = np.rint(
        np.log10(1 + counts / _PSEUDOCOUNT) * _FIXED_POINT_SCALE
    ).astype(np.int64)
    return (
        (counts == 0).astype(np.int64)[last_words],
        log_counts[last_words],
        mass - total * is_context[last_words],
    )


def _gather_shard_sums(rows: pa.Table) -> pa.Table:
    """Aggregate the shards' partial sums for each document in a chunk."""
    doc_ids, has_id, trained_on, n_tokens = unpack_arrays(
        rows.filter(pc.field("is_directory"))["block"][0].as_py()
    )
    sums = np.zeros((3, len(doc_ids)), np.int64)
    for block in rows.filter(~pc.field("is_directory"))["block"]:
        gaps, n_unknown, log_counts, steps, is_negative = unpack_arrays(block.as_py())
        sums[:, np.cumsum(gaps)] += (
            n_unknown,
            log_counts,
            np.where(is_negative, -steps, steps),
        )
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=has_id == 0),
            "trained_on": trained_on > 0,
            "n_tokens": n_tokens,
            "n_known": n_tokens - sums[0],
            "log_counts": sums[1] / _FIXED_POINT_SCALE,
            "steps": sums[2],
        }
    )


def _vocabulary_size(
    spark: SparkSession, model: LanguageModel, shared: Broadcast
) -> int:
    """Count distinct training tokens. Each non-hot token appears in the first trie level of exactly one shard."""

    def count_shard_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        layout = _Layout(*shared.value)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            is_local = (
                lookup_indices(
                    Trie(model.trie_path(shard)).first_words(layout.coded_words),
                    layout.hot[0],
                )
                < 0
            )
            yield pa.record_batch({"words": [int(is_local.sum())]})

    n_local = (
        spark.range(model.shards)
        .mapInArrow(count_shard_words, "words long")
        .agg(F.sum("words"))
        .first()[0]
        or 0
    )
    return n_local + int(np.count_nonzero(_Layout(*shared.value).hot_counts[0]))
