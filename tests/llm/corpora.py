"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
RESERVED_COLUMN_NAMES = (
    "row",
    "hash",
    "bucket",
    "lane",
    "doc_key",
    "start",
    "digest",
    "node",
    "label",
    "shard",
    "is_first",
    "a.b",
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random words, heavily skewed toward the start of the vocabulary."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return edge cases: nulls, blanks, non-ASCII, a very long text and word, duplicate rows and ids, extreme ids."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 40)
    shared_text = random_text(rng, 30)
    return [
        (-(2**63), shared_text),
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\r\n\x0b\x0c"),
        (9_004, "Ünï çödé spaces  😀 \x00 NUL\x00 İß K \x1c\x85 " * 6),
        (9_005, random_text(rng, 30_000)),
        (9_006, "x" * 300_000 + " y"),
        (9_007, duplicate_text),
        (9_007, duplicate_text),
        (9_008, random_text(rng, 25)),
        (9_008, random_text(rng, 26)),
        (None, f"lost {shared_text}"),
        (None, None),
        (2**63 - 2, "again " * 200),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.utf8()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns({name: lit(name) for name in RESERVED_COLUMN_NAMES})
    )


def sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
