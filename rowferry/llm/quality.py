"""Document quality classifier using cosine-weighted k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of terms: hashed words, word shapes, and repeat distances of words and n-grams.
The latent space comes from a truncated SVD of the labelled texts' TF-IDF matrix. The labelled vectors are broadcast,
and each text is compared with all of them by blocked matrix multiplication. Scoring takes one scan and no shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from rowferry.llm.arrays import counts_to_run_ids
from rowferry.llm.corpus import (
    with_doc_key,
    chunked_text_udf,
    use_small_buffers,
    sanitize_text,
)
from rowferry.llm.words import hash_ngrams, split_words

# Byte classes used for word shapes. Two more classes cover the remaining ASCII bytes and all non-ASCII bytes.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
)
_N_BYTE_KINDS = len(_BYTE_KINDS) + 2
_KIND_BY_BYTE = np.array(
    [
        next(
            (kind for kind, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
            _N_BYTE_KINDS - 2 + (byte > 127),
        )
        for byte in range(256)
    ]
)
_LENGTH_CLASS = np.array([0, 0, 1, 1, 1, 2, 2, 2, 2, 2, 3])
_REPEAT_NGRAM_SIZES = (1, 3)
_WORD_TERMS = 512
_SHAPE_TERMS = _N_BYTE_KINDS * _N_BYTE_KINDS * 4
_DISTANCE_TERMS = 8
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _DISTANCE_TERMS * len(_REPEAT_NGRAM_SIZES)

# Unit vectors are scaled by this and rounded so their dot products are exact in float32, regardless of blocking.
_QUANTISATION_SCALE = 2**11
_BLOCK_PRODUCTS = 1 << 21


class QualityModel(NamedTuple):
    """The term-to-latent-space projection, with the projected training vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``label`` between 0 and 1).

    At most ``max_labelled`` documents are sampled by id hash, which bounds the data collected to the driver and later
    broadcast. Null labels and ids are ignored. For duplicate ids, the labels are averaged and a single text is
    used.
    """
    use_small_buffers(docs.sparkSession)
    sample_order = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_labelled)
    )
    texts = (
        with_doc_key(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    terms_udf = chunked_text_udf(
        lambda chunk: pa.array(
            map(np.ndarray.tobytes, build_term_matrix(chunk)), pa.binary()
        ),
        "binary",
    )
    sample = (
        texts.select("doc_id", "label", terms_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32).reshape(
        -1, _N_TERMS
    )

    idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
    tfidf = _normalise_rows(terms * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, -max(1, min(dimensions, len(terms))) :]
    return QualityModel(
        projection,
        project_to_latent_space(terms, projection),
        sample["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    n_neighbours: int = 15,
    weight_exponent: float = 16,
) -> DataFrame:
    """Add ``score``: the mean label of the nearest ``n_neighbours``, weighted by ``cosine ** weight_exponent``.

    Neighbours tied at the cutoff are all included, and only positive similarities count. Null texts and texts with no
    words score 0, as does every text if the model has no labelled rows. Identical texts get identical scores.
    """
    use_small_buffers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        return pa.array(
            predict_knn(
                project_to_latent_space(
                    build_term_matrix(texts), local_model.projection
                ),
                local_model,
                n_neighbours,
                weight_exponent,
            )
        )

    return docs.withColumn("score", chunked_text_udf(score, "double")(sanitize_text()))


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build a document-term matrix whose entries are ``sqrt(term count / word count)``."""
    words = split_words(texts)
    text_ids = counts_to_run_ids(words.counts)
    hashes = words.hashes()
    boundary_kinds = (
        _KIND_BY_BYTE[words.data[words.starts]] * _N_BYTE_KINDS
        + _KIND_BY_BYTE[words.data[words.ends - 1]]
    )
    feature_groups = [
        (hashes.view(np.int64) % _WORD_TERMS, _WORD_TERMS),
        (
            boundary_kinds * 4
            + _LENGTH_CLASS.take(words.ends - words.starts, mode="clip"),
            _SHAPE_TERMS,
        ),
        *(
            (
                _bucket_repeat_distances(hashes, ngram_size, words.bounds[text_ids]),
                _DISTANCE_TERMS,
            )
            for ngram_size in _REPEAT_NGRAM_SIZES
        ),
    ]
    counts = [
        np.bincount(
            text_ids * n_terms + term_ids, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)
        for term_ids, n_terms in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _bucket_repeat_distances(
    hashes: np.ndarray, ngram_size: int, first_word_indices: np.ndarray
) -> np.ndarray:
    """For the n-gram ending at each word, bucket the distance to its previous occurrence in the text (0 if none)."""
    position_mask = np.uint64(2**30 - 1)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    sorted_keys = np.sort(
        ngram_hashes & ~position_mask | np.arange(len(ngram_hashes), dtype=np.uint64)
    )
    repeats = np.flatnonzero(sorted_keys[1:] ^ sorted_keys[:-1] <= position_mask)
    previous, current = (
        (sorted_keys[indices] & position_mask).view(np.int64)
        for indices in (repeats, repeats + 1)
    )
    same_text = previous >= first_word_indices[current + ngram_size - 1]
    buckets = np.zeros(len(hashes), np.int64)
    buckets[current + ngram_size - 1] = same_text * np.minimum(
        np.frexp(current - previous)[1] // 2 + 1, _DISTANCE_TERMS - 1
    )
    return buckets


def project_to_latent_space(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project term vectors into the latent space, then normalise and quantise them to integer values."""
    return np.rint(_normalise_rows(terms @ projection) * _QUANTISATION_SCALE).astype(
        np.float32
    )


def _safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return np.where(norms > 0, norms, 1)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _safe_row_norms(matrix)[:, None]


def predict_knn(
    vectors: np.ndarray, model: QualityModel, n_neighbours: int, weight_exponent: float
) -> np.ndarray:
    """Return the similarity-weighted mean label of each vector's nearest labelled neighbours."""
    scores = np.zeros(len(vectors))
    n_labelled = len(model.labels)
    if not n_labelled:
        return scores
    cutoff_index = max(n_labelled - n_neighbours, 0)
    block_rows = max(1, _BLOCK_PRODUCTS // n_labelled)
    labelled_norms = _safe_row_norms(model.vectors)
    for start in range(0, len(vectors), block_rows):
        block = vectors[start : start + block_rows]
        products = block @ model.vectors.T
        products /= labelled_norms
        thresholds = np.maximum(
            np.partition(products, cutoff_index, axis=1)[:, cutoff_index],
            np.finfo(np.float32).tiny,
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(products >= thresholds[:, None]), n_labelled
        )
        weights = (products[rows, neighbours] / _safe_row_norms(block)[rows]).astype(
            float
        ) ** weight_exponent
        weight_sums = np.bincount(rows, weights, len(block))
        weighted_label_sums = np.bincount(
            rows, weights * model.labels[neighbours], len(block)
        )
        np.divide(
            weighted_label_sums,
            weight_sums,
            out=scores[start : start + block_rows],
            where=weight_sums > 0,
        )
    return scores
