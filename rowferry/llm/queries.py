"""Predefined queries that run each operator on a Parquet corpus and summarise its output.

A corpus folder contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``), ``benchmark``
(``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from rowferry.llm import credentials, personal_patterns
from rowferry.llm.corpus import sanitize_text
from rowferry.llm.decontamination import build_index, measure_contamination
from rowferry.llm.language_model import train_and_score
from rowferry.llm.near_duplicates import jaccard_classes
from rowferry.llm.packing import pack_documents, explode_pieces
from rowferry.llm.personal_data import find_personal_data
from rowferry.llm.quality import QualityModel, fit_quality_model, score_quality
from rowferry.llm.sharding import write_shards
from rowferry.llm.spans import format_spans, filter_spans_by_kind
from rowferry.llm.substrings import remove_repeated_passages
from rowferry.llm.top_k import quantise, top_k_by_inner_product
from rowferry.session import new_scratch_path

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read document ids and texts, repartitioning if there are too few partitions to use every core."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the named query's expected output over the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityModel:
    """Train the quality classifier on 75% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_quality_holdout())
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's k-NN quality score and prediction, and whether its label was held out."""
    docs = _read_documents(spark, folder)
    return score_quality(docs, train_quality_model(spark, docs, folder)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of at least 20 words, keeping the first occurrence.

    Return each document's total and removed word counts, and a hash of the remaining words.
    """
    deduplicated = remove_repeated_passages(
        _read_documents(spark, folder), min_words=20
    )
    normalised_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*|\x20\s+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each segment's position and token id checksum."""
    return build_segment_report(
        pack_documents(read_table(spark, folder, "documents"), default_tokenizer_file())
    )


def build_segment_report(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document segment in the packed sequences."""
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under trigram and unigram models trained on 90% of the corpus."""
    docs = _read_documents(spark, folder)
    model, scores = train_and_score(
        docs, new_scratch_path(spark, "language-model"), train_on=~_in_fold(0, 10)
    )
    return scores.select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_benchmark_matches(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Index the documents and search them for every 10-word window in the corpus's benchmark table."""
    index = build_index(docs, new_scratch_path(spark, "index"))
    return measure_contamination(
        index, read_table(spark, folder, "benchmark"), window_words=10
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    return find_benchmark_matches(spark, _read_documents(spark, folder), folder).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def _build_span_report(
    scanned_docs: DataFrame, pattern_kinds: Sequence[str]
) -> DataFrame:
    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans_by_kind("spans", *pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a hash of the regex-matched ones."""
    docs = _read_documents(spark, folder)
    return _build_span_report(
        credentials.find_secrets(docs, credentials.get_most_frequent_words(docs)),
        credentials.PATTERN_KINDS,
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all personal data spans in each document, plus counts and a hash of the regex-matched ones."""
    return _build_span_report(
        find_personal_data(_read_documents(spark, folder)),
        personal_patterns.PATTERN_KINDS,
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the corpus, write it as 24 shards balanced by row count, and return each document's shard and slot."""
    sharded_docs = write_shards(
        read_table(spark, folder, "documents"),
        new_scratch_path(spark, "shards"),
        shards=24,
    )
    return sharded_docs.select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + 8).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents sharing 80% of its 5-word shingles."""
    return jaccard_classes(_read_documents(spark, folder)).select(
        "doc_id", "class_id", "n_links"
    )
