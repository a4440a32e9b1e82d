"""Tests that operators receive texts in size-bounded batches, regardless of partition size."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.corpus import CHUNK_BYTES, rechunk_batches
from rowferry.llm.decontamination import build_index
from rowferry.llm.near_duplicates import jaccard_classes
from rowferry.llm.packing import pack_documents
from rowferry.llm.personal_data import redact_personal_data
from rowferry.llm.quality import fit_quality_model
from rowferry.llm.queries import default_tokenizer_file
from rowferry.session import new_scratch_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
OPERATORS = {
    "quality": lambda docs_df: fit_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "1 as label")
    ),
    "near_duplicates": jaccard_classes,
    "decontamination": lambda docs_df: build_index(
        docs_df, new_scratch_path(docs_df.sparkSession, "index")
    ),
    "personal_data": redact_personal_data,
    "packing": lambda docs_df: pack_documents(docs_df, default_tokenizer_file()),
}


def long_documents(session):
    return session.range(0, 600, 1, 1).selectExpr(
        "id as doc_id", "repeat(concat('w', id, ' '), 2000) as text"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_limits_arrow_batch_size(spark, name):
    docs_df = long_documents(spark.newSession())
    OPERATORS[name](docs_df.limit(2))
    sizes_df = docs_df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert max(row["size"] for row in sizes_df.collect()) < 1.1 * CHUNK_BYTES


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "5000000")
    redact_personal_data(long_documents(session))
    assert session.conf.get(BATCH_BYTES) == "5000000"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 3_000), max_size=6), max_size=6))
def test_rechunking_is_independent_of_input_batch_boundaries(sizes_by_batch):
    def rechunk(batches):
        inputs = (
            pa.record_batch(
                {"text": pa.array(["x" * size for size in batch], pa.string())}
            )
            for batch in batches
        )
        return [
            list(map(len, chunk["text"].to_pylist()))
            for chunk in rechunk_batches(inputs, 2_000)
        ]

    all_sizes = [size for batch in sizes_by_batch for size in batch]
    chunks = rechunk(sizes_by_batch)
    assert chunks == rechunk([all_sizes])
    assert [size for chunk in chunks for size in chunk] == all_sizes
    assert all(len(chunk) == 1 or sum(chunk) <= 2_000 for chunk in chunks)
