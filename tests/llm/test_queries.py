"""Tests for the built-in queries and the corpus pipeline on sample and empty corpora."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowferry.llm import queries
from rowferry.session import run_in_parallel, stage_as_parquet
from tests.llm import test_near_duplicates
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    sample_documents,
)
from tests.llm.patterns import PII_PATTERNS, SECRET_PATTERNS, reference_spans
from tests.llm.test_language_model import ReferenceNgramModel, assert_scores_match
from tests.support.compare import assert_same_rows, records
from tests.support.sql import assert_equals_sql

TABLES = ("documents", "labels", "benchmark", "embeddings")


def expected_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_contamination", "nearest_vectors"]
)
def test_query_matches_equivalent_sql(spark, sample_dir, name):
    assert_equals_sql(
        getattr(queries, name)(spark, sample_dir).toArrow(),
        queries.equivalent_sql(name),
        sample_dir,
    )


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if expected_fold(row["doc_id"], 4) == 2
    }
    scored = queries.quality_scores(spark, sample_dir).toArrow()
    assert all(
        row["held_out"] == (expected_fold(row["doc_id"], 4) == 2)
        for row in records(scored)
    )
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for row in records(scored)
            if held_out_labels.get(row["doc_id"]) == label
        ]
        assert np.mean(correct) > 0.9

    flipped = [
        (
            row | {"quality": 1 - row["quality"]}
            if row["doc_id"] in held_out_labels
            else row
        )
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored)


def test_trigram_model_matches_reference_and_outperforms_unigrams_on_held_out_data(
    spark, sample_dir
):
    rows = sample_documents(sample_dir)
    scored_df = queries.language_model_scores(spark, sample_dir)
    reference = ReferenceNgramModel(
        text for doc_id, text in rows if expected_fold(doc_id, 10)
    )
    assert_scores_match(scored_df, rows, reference)
    held_out = records(scored_df.filter("held_out"))
    assert {
        (expected_fold(row["doc_id"], 10), row["train_tokens"]) for row in held_out
    } == {(0, reference.tokens)}
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_near_duplicate_classes_match_brute_force(spark, sample_dir):
    expected = test_near_duplicates.brute_force(sample_documents(sample_dir))
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("name", "patterns"),
    [("secret_spans", SECRET_PATTERNS), ("personal_data_spans", PII_PATTERNS)],
)
def test_scan_reports_pattern_spans_without_flagging_clean_documents(
    spark, sample_dir, name, patterns
):
    texts = dict(sample_documents(sample_dir))
    report = records(getattr(queries, name)(spark, sample_dir))
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row["doc_id"]], patterns)
        span_strings, counts = [":".join(map(str, span)) for span in spans], Counter(
            kind for kind, _, _ in spans
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(row[f"n_{kind}"] == counts[kind] for kind in patterns)
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            span_strings
        ) == bool(row["spans"])


def test_packed_pieces_have_correct_checksums_and_little_padding(spark, sample_dir):
    encode = Tokenizer.from_file(queries.default_tokenizer_file()).encode
    ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in sample_documents(sample_dir)
    }
    pieces = records(queries.packed_pieces(spark, sample_dir))
    n_tokens = sum(map(len, ids.values()))
    for piece in pieces:
        expected_ids = ids[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    assert (
        sum(piece["length"] for piece in pieces)
        == n_tokens
        > 0.99 * 2048 * len({p["sequence_id"] for p in pieces})
    )


def test_shards_report_size_and_checksum_per_document(spark, sample_dir):
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_documents(sample_dir)
    )
    assert_same_rows(
        queries.shuffled_shards(spark, sample_dir).select(
            "doc_id", "size", "text_crc32"
        ),
        expected,
    )


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    all_queries = (
        *(
            queries.quality_scores,
            queries.repeated_passages,
            queries.packed_pieces,
            queries.language_model_scores,
        ),
        *(
            queries.benchmark_contamination,
            queries.nearest_vectors,
            queries.secret_spans,
            queries.personal_data_spans,
        ),
        *(queries.shuffled_shards, queries.near_duplicate_classes, corpus_pipeline.run),
    )
    assert not any(
        run_in_parallel(
            spark,
            [
                lambda query=query: query(spark, str(tmp_path)).collect()
                for query in all_queries
            ],
        )
    )


def test_pipeline_stages_filter_deduplicate_decontaminate_redact_and_pack(
    spark, tmp_path
):
    # The texts, email address and benchmark item are synthetic.
    rng = random.Random(14)
    high_quality = {doc_id: random_text(rng, 200) for doc_id in range(60)}
    benchmark_text = random_text(rng, 15)
    low_quality = {doc_id: "BUY!! NOW!! " * doc_id for doc_id in range(60, 100)}
    injected = {
        200: high_quality[1],
        201: f"{high_quality[2]} w9",
        202: f"{random_text(rng, 200)} {benchmark_text}",
    }
    email_prefix = random_text(rng, 200)
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in high_quality)}
        for doc_id in range(100)
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    rows = [
        *(high_quality | low_quality | injected).items(),
        (203, f"{email_prefix} ann@mail.example"),
        *edge_case_documents(),
    ]
    docs_df, dropped_by_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stage_as_parquet(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids = {row["doc_id"] for row in records(input_df)} - {
            row["doc_id"] for row in records(docs_df)
        }
        dropped_by_stage.append(dropped_ids & set(range(1_000)))
    assert dropped_by_stage == [set(low_quality), {200, 201}, {202}, set()]

    pieces = records(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .filter("doc_id = 203")
        .orderBy("start")
    )
    ids = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist()
    assert (
        Tokenizer.from_file(queries.default_tokenizer_file()).decode(ids[:-1])
        == f"{email_prefix} [EMAIL]"
    )
