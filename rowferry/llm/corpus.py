"""Shared helpers for document operators: reading text, resizing batches and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from rowferry.llm.arrays import counts_to_offsets, split_by_weight
from rowferry.session import stage_as_parquet

CHUNK_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 500_000

# Added to each row's text size, so that a chunk of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 256

_SMALL_BUFFER_CONF = {
    # A batch holds 10,000 texts by default and is copied off-heap, then again in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    # Each vectored read thread retains an off-heap buffer as large as all the text in a row group.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def use_small_buffers(spark: SparkSession) -> None:
    """Configure Spark to send text to Python in small batches, since executors retain their peak buffer memory.

    The settings remain on the session because DataFrames are evaluated lazily. Existing values are not overridden.
    """
    for name, value in _SMALL_BUFFER_CONF.items():
        if not any(
            spark.conf.get(prefix + name, None) for prefix in ("", "spark.hadoop.")
        ):
            spark.conf.set(name, value)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``doc_key`` hash that distinguishes texts with duplicate or null ids."""
    sanitized = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return sanitized.withColumn("doc_key", _doc_key(sanitized.doc_id, sanitized.text))


def _doc_key(doc_id: Column, text: Column) -> Column:
    return xxhash64(doc_id.cast("long"), text)


def _join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    doc_key = _doc_key(col("docs.doc_id"), sanitize_text("docs.text"))
    join_condition = col("docs.doc_id").eqNullSafe(col("found.doc_id")) & (
        doc_key == col("found.doc_key")
    )
    return docs.alias("docs").join(results.alias("found"), join_condition, how)


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``doc_id`` and ``doc_key``."""
    new_cols = [name for name in results.columns if name not in ("doc_id", "doc_key")]
    return _join_on_doc_key(docs.drop(*new_cols), results, "left").select(
        "docs.*", *(f"found.{name}" for name in new_cols)
    )


def semi_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``keys`` on ``doc_id`` and ``doc_key``."""
    return _join_on_doc_key(
        docs,
        broadcast_if_small(stage_as_parquet(keys.select("doc_id", "doc_key"))),
        "left_semi",
    )


def anti_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not match ``keys`` on ``doc_id`` and ``doc_key``."""
    return _join_on_doc_key(
        docs,
        broadcast_if_small(stage_as_parquet(keys.select("doc_id", "doc_key"))),
        "left_anti",
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small. Expects materialized data with few, fixed-width columns."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def group_count(total: int | None, group_size: int) -> int:
    """Return the number of groups of about ``group_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, -(-(total or 0) // group_size))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_group_count(df: DataFrame, total: int | None, group_size: int) -> int:
    """Return the larger of ``group_count`` and the number of shuffle partitions."""
    return max(group_count(total, group_size), get_shuffle_partitions(df))


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches by ``text`` size, so task memory scales with ``max_bytes`` and the longest text."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = counts_to_offsets(_estimate_row_bytes(batch["text"]))
        start = 0
        while start < len(batch):
            if buffer and offsets[start + 1] - offsets[start] > remaining_bytes:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1,
            )
            buffer.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
    if buffer:
        yield pa.concat_batches(buffer)


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF that calls ``func`` on chunks of the text column and any additional columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = split_by_weight(_estimate_row_bytes(columns[0]), max_bytes) or [
            slice(0)
        ]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter that uses its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()
