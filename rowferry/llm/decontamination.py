"""Detect benchmark passages in training documents using a positional inverted index.

The index is partitioned by document: each row is a *segment* holding the terms and postings for a few megabytes of
text. Building it therefore needs no shuffle, posting lists do not grow with the corpus, and frequent terms do not
become hot keys. The index is written once and can be reused for any number of benchmarks. In each segment, a search
takes the postings of a phrase's rarest term, shifts them by the term's offset, and intersects them with the postings
of the remaining terms in order of increasing frequency.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from rowferry.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    counts_to_run_ids,
    pack_arrays,
    lookup_indices,
    split_by_weight,
    concat_ranges,
    unpack_arrays,
)
from rowferry.llm.corpus import (
    rechunk_batches,
    group_count,
    with_doc_key,
    use_small_buffers,
    sanitize_text,
)
from rowferry.llm.words import ALPHANUMERIC, binary_array, split_words
from rowferry.session import new_scratch_path, stage_as_parquet

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_SCHEMA = "documents array<struct<doc_id: long, doc_key: long, n_words: long>>, terms binary, postings binary"
_MATCH_SCHEMA = (
    "doc_id long, doc_key long, item_id string, item_start long, start long, end long"
)
_SEGMENT_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 1 << 20
# Segments are large rows, so Parquet must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write a positional inverted index of ``docs`` to a new directory and return it."""
    use_small_buffers(docs.sparkSession)
    with_doc_key(docs).mapInArrow(_build_index_segments, _INDEX_SCHEMA).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Search the index for all occurrences of the sliding windows of each ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words. A shorter item is a single window, and an item without words has
    none. Up to ``slop`` extra words may occur between a window's words, which must stay in order; the shortest match
    from each start is returned. Returns ``doc_id``, ``doc_key``, ``item_id`` as a string, ``item_start`` (the window's
    first position in the item) and the document's word offsets ``start`` and ``end`` (exclusive).

    Windows are broadcast in blocks of about ``block_bytes``, and each block requires one scan of the index.
    """
    spark = index.sparkSession
    windows = stage_as_parquet(_build_benchmark_windows(benchmark, window_words))
    window_bytes = octet_length(concat_ws(" ", "item_id", "words")) + 8 * window_words
    num_blocks = group_count(windows.agg(F.sum(window_bytes)).first()[0], block_bytes)
    path = new_scratch_path(spark, "matches")
    for block_id in range(num_blocks):
        block = windows.filter(
            pmod(xxhash64("item_id", "words"), lit(num_blocks)) == block_id
        ).toArrow()
        block_broadcast = spark.sparkContext.broadcast(block)
        index.mapInArrow(
            partial(_search_segments, block_broadcast, slop), _MATCH_SCHEMA
        ).write.mode("append").parquet(path)
        block_broadcast.destroy()
    return spark.read.schema(_MATCH_SCHEMA).parquet(path)


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (words inside a match) and ``items`` per indexed row.

    ``items`` lists the matching item ids, sorted as strings. An item with a null id counts toward ``n_hit`` but is not
    listed. Null text has no words. Duplicate documents each produce a row, and duplicate items are counted once.
    """
    hits = (
        find_matches(index, benchmark, window_words, slop)
        .groupBy(col("doc_id").alias("hit_id"), col("doc_key").alias("hit_key"))
        .agg(
            _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("hit_id")) & (
        col("doc_key") == col("hit_key")
    )
    return (
        index.select(inline("documents"))
        .join(stage_as_parquet(hits), join_condition, "left")
        .select(
            "doc_id",
            "doc_key",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the half-open spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        word_count = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    return aggregate(
        sort_array(spans), expr("named_struct('words', 0L, 'reach', 0L)"), merge_span
    ).words


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercase_text = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = posexplode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return (
        items.select("item_id", windows.alias("item_start", "words"))
        .groupBy("item_id", "words")
        .agg(F.min("item_start").cast("long").alias("item_start"))
    )


def _build_index_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(_build_index_segment, rechunk_batches(batches, _SEGMENT_BYTES))


def _build_index_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Build a chunk's inverted index. Positions continue across documents, and posting lists are delta-encoded."""
    words = split_words(chunk["text"], ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_ids, minlength=len(terms))
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    deltas = np.diff(positions, prepend=0)
    list_starts = counts_to_offsets(frequencies)[:-1]
    deltas[list_starts] = positions[list_starts]
    lengths = pc.binary_length(terms).to_numpy()
    term_bytes = np.frombuffer(terms.buffers()[2] or b"", np.uint8, lengths.sum())
    documents = pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "doc_key": chunk["doc_key"],
            "n_words": words.counts,
        }
    )
    return pa.record_batch(
        {
            "documents": to_list_array([len(chunk)], documents.to_struct_array()),
            "terms": [pack_arrays(term_bytes, lengths)],
            "postings": [pack_arrays(frequencies, deltas)],
        }
    )


class _Postings(NamedTuple):
    """A segment's concatenated posting lists, stored as sorted ``term_id << 32 | position`` keys."""

    frequencies: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    def distance_to(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, exceeding any text length if none."""
        search_keys = term_ids << 32 | positions
        return self.keys[np.searchsorted(self.keys, search_keys)] - search_keys


def _read_postings(packed: bytes) -> _Postings:
    frequencies, deltas = unpack_arrays(packed)
    offsets = counts_to_offsets(frequencies)
    prefix_sums = counts_to_offsets(deltas)
    keys = prefix_sums[1:] + np.repeat(
        (np.arange(len(frequencies)) << 32) - prefix_sums[offsets[:-1]], frequencies
    )
    return _Postings(frequencies, offsets, np.append(keys, len(frequencies) + 1 << 32))


def _search_segments(
    block: Broadcast, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not len(block.value):
        return
    windows = block.value.combine_chunks().to_batches()[0]
    lengths = windows["words"].value_lengths().to_numpy()
    query_terms = windows["words"].flatten().cast(pa.large_binary()).dictionary_encode()
    offsets = counts_to_offsets(lengths)
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        vocabulary = binary_array(*unpack_arrays(segment["terms"].as_py()))
        term_ids = lookup_indices(query_terms.dictionary, vocabulary)[
            query_terms.indices.to_numpy()
        ]
        has_all_terms = np.minimum.reduceat(term_ids, offsets[:-1]) >= 0
        if not has_all_terms.any():
            continue
        postings, documents = (
            _read_postings(segment["postings"].as_py()),
            segment["documents"].values,
        )
        doc_offsets = counts_to_offsets(documents.field("n_words").to_numpy())
        for length in np.unique(lengths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (lengths == length))
            for phrase_ids, starts, ends in _find_phrase_matches(
                postings, term_ids[offsets[candidates, None] + np.arange(length)], slop
            ):
                doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
                within_doc = ends <= doc_offsets[doc_indices + 1]
                doc_indices, window_indices = (
                    doc_indices[within_doc],
                    candidates[phrase_ids[within_doc]],
                )
                yield pa.record_batch(
                    {
                        **{
                            name: documents.field(name).take(doc_indices)
                            for name in ("doc_id", "doc_key")
                        },
                        **{
                            name: windows[name].take(window_indices)
                            for name in ("item_id", "item_start")
                        },
                        "start": starts[within_doc] - doc_offsets[doc_indices],
                        "end": ends[within_doc] - doc_offsets[doc_indices],
                    }
                )


def _find_phrase_matches(
    postings: _Postings, term_ids: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as (phrase ids, starts, ends) for equal-length phrases, one per row of ``term_ids``."""
    rarity_order = np.argsort(postings.frequencies[term_ids], axis=1, kind="stable")
    rarest_terms = term_ids[np.arange(len(term_ids)), rarity_order[:, 0]]
    for batch in split_by_weight(
        postings.frequencies[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        counts = postings.frequencies[rarest_terms[batch]]
        phrase_ids = counts_to_run_ids(counts) + batch.start
        starts = (
            postings.keys[concat_ranges(postings.bounds[rarest_terms[batch]], counts)]
            & 0xFFFFFFFF
        ) - rarity_order[phrase_ids, 0]
        shifted = starts[:, None] - np.arange(slop + 1)
        phrase_ids, starts = np.divmod(
            np.unique((phrase_ids[:, None] << 32 | shifted)[shifted >= 0]), 1 << 32
        )
        for offsets in rarity_order.T:
            offset = offsets[phrase_ids]
            within_slop = postings.distance_to(
                term_ids[phrase_ids, offset], starts + offset
            ) <= slop * (offset > 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        yield (
            _filter_ordered_matches(postings, term_ids, phrase_ids, starts, slop)
            if slop
            else (phrase_ids, starts, starts + term_ids.shape[1])
        )


def _filter_ordered_matches(
    postings: _Postings,
    term_ids: np.ndarray,
    phrase_ids: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the candidate matches whose terms occur in order with at most ``slop`` extra words between them."""
    ends = starts
    for offset in range(term_ids.shape[1]):
        ends = ends + postings.distance_to(term_ids[phrase_ids, offset], ends) + 1
        within_slop = ends - starts <= offset + 1 + slop
        phrase_ids = phrase_ids[within_slop]
        starts = starts[within_slop]
        ends = ends[within_slop]
    return phrase_ids, starts, ends
