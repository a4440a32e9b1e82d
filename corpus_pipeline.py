"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a corpus directory (see ``rowferry.llm.queries``).
Every stage but the last preserves the ``documents`` schema. Each result is materialized before the next stage reads
it, so losing an executor only recomputes part of one stage. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from rowferry.llm import queries
from rowferry.llm.corpus import anti_join_docs
from rowferry.llm.near_duplicates import drop_near_duplicates
from rowferry.llm.packing import pack_documents
from rowferry.llm.personal_data import redact_personal_data
from rowferry.llm.quality import score_quality
from rowferry.session import stage_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null and empty texts. Duplicate rows score the same."""
    nested_df = docs.select("text", struct("*").alias("row"))
    scored_df = score_quality(
        nested_df, queries.train_quality_model(spark, docs, sf_dir)
    )
    return scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Null and empty texts are kept, as are clean rows with the same id."""
    return anti_join_docs(
        docs,
        queries.find_benchmark_matches(spark, docs, sf_dir).filter(col("n_hit") > 0),
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept; null text becomes an empty string."""
    redacted_df = redact_personal_data(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its ``ids``. Null or empty text yields only the end token."""
    return queries.build_segment_report(
        pack_documents(docs, queries.default_tokenizer_file()), "ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
