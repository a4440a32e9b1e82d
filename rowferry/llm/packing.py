"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The packer counts the partly filled windows at each fill level. Each document is assigned to the level, or to a new
window, that minimises the sum of squared counts. This keeps gaps of all sizes available, so most windows are filled
exactly without splitting a document. Each task packs its own partition as a stream, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.llm.corpus import rechunk_batches, with_doc_key, use_small_buffers
from rowferry.llm.token_ids import TextEncoder, read_tokenizer

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_SEQUENCES_PER_BATCH = 256
_UNAVAILABLE = 1 << 29


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids from offset ``start``, stored as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def part(self, start: int, end: int) -> Piece:
        """Return the slice from token offset ``start`` to ``end``, relative to this piece."""
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[4 * start : 4 * end],
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks the open windows of one stream by fill level."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.open_windows = 0
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(size)]
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows have no cost.
        self._leaving = np.full(size + 1, _UNAVAILABLE, np.int32)
        self._entering = np.ones(size + 1, np.int32)
        self._leaving[0] = self._entering[size] = 0

    def best_level(self, length: int) -> int:
        """Return the lowest-cost fill level for ``length`` more tokens (0 for a new window). Ties go to the fullest."""
        max_level = self.size - length
        return max_level - int(
            (self._leaving[max_level::-1] + self._entering[: length - 1 : -1]).argmin()
        )

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece no longer than the window size, and yield its window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        if level + piece.length == self.size:
            yield window
        else:
            self._at_level[level + piece.length].append(window)
            self._recount(level + piece.length, +1)

    def flush(self) -> Iterator[list[Piece]]:
        """Close all windows, splitting the emptiest to fill the fullest. At most one remains partly filled."""
        windows = [
            (level, self._take(level))
            for level, level_windows in enumerate(self._at_level)
            for _ in range(len(level_windows))
        ]
        pending_pieces: list[Piece] = []
        n_drained = 0
        while n_drained < len(windows):
            level, window = windows.pop()
            while level < self.size and (pending_pieces or n_drained < len(windows)):
                if not pending_pieces:
                    pending_pieces = windows[n_drained][1]
                    n_drained = n_drained + 1
                piece = pending_pieces.pop()
                free_space = self.size - level
                window.append(piece.part(0, free_space))
                level += window[-1].length
                if piece.length > free_space:
                    pending_pieces.append(piece.part(free_space, piece.length))
            yield window
        if pending_pieces:
            yield pending_pieces

    def _take(self, level: int) -> list[Piece]:
        window = self._at_level[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
        self._entering[level] = 1 + 2 * count
        self.open_windows += delta


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_open: int = 4096,
) -> DataFrame:
    """Return a row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` (little-endian 32-bit) and ``pieces``.

    Each document is encoded with a byte-level BPE file from the ``tokenizers`` library and terminated with ``end_id``;
    a null or empty text yields only that id. Every row is packed, including duplicates and rows with a null id. A
    document longer than ``size`` fills whole windows first, and its remainder is placed by the sum-of-squares rule. At
    the end of a partition, or when ``max_open`` windows are open, the open windows are flushed, which splits a few
    documents. A short sequence is padded to ``size`` unless its length is a power of two.

    Sequence ids are unique but not consecutive. The output is deterministic for a given partitioning.
    """
    use_small_buffers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_windows(
            _tokenize_documents(batches, tokenizer_broadcast, end_id), size, max_open
        )
        rows = map(
            partial(_build_sequence_row, size, pad_id),
            enumerate(windows, TaskContext.get().partitionId() << 32),
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    # Sort within partitions so that a retried task produces the same sequences.
    return (
        with_doc_key(docs)
        .sortWithinPartitions("doc_key")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", expr("substring(ids, 4 * `offset` + 1, 4 * length)")
    )


def pack_windows(
    documents: Iterable[Piece], size: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding each window as soon as it is closed."""
    packer = SumOfSquaresPacker(size)
    for document in documents:
        for start in range(0, document.length, size):
            yield from packer.place(document.part(start, start + size))
        if packer.open_windows >= max_open:
            yield from packer.flush()
    yield from packer.flush()


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_broadcast: Broadcast, end_id: int
) -> Iterator[Piece]:
    encoder = None
    for chunk in rechunk_batches(batches):
        encoder = encoder or TextEncoder(tokenizer_broadcast.value)
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            yield Piece(
                doc_id,
                len(token_ids) + 1,
                0,
                token_ids.tobytes() + end_id.to_bytes(4, "little"),
            )


def _build_sequence_row(
    size: int, pad_id: int, numbered_window: tuple[int, list[Piece]]
) -> dict:
    sequence_id, window = numbered_window
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    padding = pad_id.to_bytes(4, "little") * (
        0 if n_tokens.bit_count() == 1 else size - n_tokens
    )
    token_ids = b"".join(piece.ids for piece in window) + padding
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": token_ids,
        "pieces": pieces,
    }
