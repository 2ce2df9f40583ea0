"""Nearest-centroid language identification with several TF-IDF centroids per language."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from weirhouse.llm.frames import with_struct_fields
from weirhouse.llm.workers import prepare_workers, split_text_batches, to_utf8_list
from weirhouse.session import create_report_df
from weirhouse.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")
_CLUSTERING_PASSES = 8
_LENGTH_BANDS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, stored as matrix columns of 64 kB each, and their language labels.

    Short texts have low similarity to every centroid. To correct for this, each centroid has its
    language's calibration curve: ``lengths`` in distinct n-grams and their expected ``cosines``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lengths: list[list[float]]
    cosines: list[list[float]]

    def judge(
        self, text: bytes | None, min_relative_similarity: float
    ) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        features, counts = _count_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _compute_normalised_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        nearest = int(cosines.argmax())
        cosine = min(1.0, float(cosines[nearest]))
        lengths = self.lengths[nearest]
        length = len(features)
        expected_cosine = np.interp(length, lengths, self.cosines[nearest])
        # Below the shortest calibrated length, the cosine scales with the square root of length.
        expected_cosine *= min(1.0, length / lengths[0]) ** 0.5
        return (
            self.languages[nearest],
            cosine,
            bool(cosine < min_relative_similarity * expected_cosine),
        )


def fit_languages(
    labelled_df: DataFrame,
    examples_per_language: int = 1000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling up to ``examples_per_language`` per language.

    Rows are sampled by a hash of ``doc_id`` and the text. Rows with a null language or no letters
    are ignored, and duplicate texts count once. With no examples, the model has no languages.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    prepare_workers(labelled_df.sparkSession)
    examples_df = materialize(
        _sample_examples(labelled_df, examples_per_language), "language-examples"
    )
    doc_freq_df = (
        examples_df.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    doc_freq_table = doc_freq_df.toArrow()
    doc_freqs = np.bincount(
        doc_freq_table["feature"].to_numpy(),
        doc_freq_table["count"].to_numpy(),
        _N_FEATURES,
    )
    idf = (1 + np.log((1 + examples_df.count()) / (1 + doc_freqs))).astype(np.float32)

    def fit_language_centroids(examples: pa.Table) -> pa.Table:
        return _fit_centroids(examples.sort_by("lot"), idf, centroids_per_language)

    schema = (
        "lang string, centroid binary, lengths array<double>, cosines array<double>"
    )
    centroid_table = (
        examples_df.groupBy("lang")
        .applyInArrow(fit_language_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = np.frombuffer(
        b"".join(centroid_table["centroid"].to_pylist()), np.float32
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.reshape(-1, _N_FEATURES).T),
        *(centroid_table[name].to_pylist() for name in ("lang", "lengths", "cosines")),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_relative_similarity: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and ``rejected``, based only on ``text``.

    A text is rejected if its score is below ``min_relative_similarity`` times the expected score
    for its language and length; it is still labelled with the nearest language. Ties are broken
    alphabetically. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected, as is every text if the model has no languages. Rows, including duplicates, are
    classified independently. Texts are never truncated, empty input returns no rows, and other
    columns are preserved unless an output column has the same name.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.judge(text, min_relative_similarity)
            for text in to_utf8_list(texts)
        ]
        return pa.array(predictions, prediction_type)

    predict_udf = arrow_udf(predict, "lang_pred string, score double, rejected boolean")
    return with_struct_fields(
        docs, predict_udf.asNondeterministic()(col("text").cast("string"))
    )


def _sample_examples(labelled_df: DataFrame, examples_per_language: int) -> DataFrame:
    """Return n-gram counts for a stratified sample, downsampling before any text is shuffled."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string"), "doc_id"
    ).filter(col("lang").isNotNull())
    language_counts = (
        valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = [
        (language, 1.2 * examples_per_language / count)
        for language, count in language_counts
    ]
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**52)) / 2**52
    sampled_df = (
        valid_df.join(
            broadcast(
                create_report_df(
                    valid_df.sparkSession, fractions, "lang string, chance double"
                )
            ),
            "lang",
        )
        .withColumn("lot", sample_key)
        .filter((col("lot") < col("chance")) & col("text").rlike(r"\p{L}"))
        .groupBy("lang", "text")
        .agg(F.min("lot").alias("lot"))
    )
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    schema = "lang string, lot double, features array<int>, counts array<int>"
    features_df = sampled_df.mapInArrow(_with_ngram_counts, schema).filter(
        size("features") > 0
    )
    return (
        features_df.withColumn("place", sample_rank)
        .filter(col("place") <= examples_per_language)
        .drop("place")
    )


def _with_ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, 1 << 20):
        vectors = zip(*map(_count_ngrams, to_utf8_list(chunk["text"])))
        features, counts = (pa.array(part, pa.list_(pa.int32())) for part in vectors)
        labels = chunk.select(["lang", "lot"])
        yield labels.append_column("features", features).append_column("counts", counts)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = code_points.view("U1")
    lookup = np.where(
        np.strings.isalpha(chars), code_points, np.uint32(_SPACE_CODE_POINT)
    )
    uppercase = np.flatnonzero(
        np.strings.isupper(chars) & (lookup != _SPACE_CODE_POINT)
    )
    lookup[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return lookup


def _count_ngrams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed letter bigrams and trigrams, including word boundaries, and their counts."""
    padded = f" {(text or b'').decode(errors='replace')} "
    code_points = _build_lowercase_table().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    bigrams = (code_points[:-1] * _HASH_MULTIPLIER ^ code_points[1:]) * _HASH_MULTIPLIER
    trigrams = (bigrams[:-1] ^ code_points[2:]) * _HASH_MULTIPLIER
    hashes = np.concatenate([bigrams, trigrams]) >> np.uint32(32 - _FEATURE_BITS)
    counts = np.bincount(hashes)
    features = np.flatnonzero(counts > 0)
    return features.astype(np.int32), counts[features].astype(np.int32)


def _compute_normalised_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _fit_centroids(examples: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's examples, seeded with the first ``n_centroids``."""
    features = examples["features"].to_numpy()
    counts = examples["counts"].to_numpy()
    active_features = np.unique(np.concatenate(features))
    vectors = np.zeros((len(examples), len(active_features)), np.float32)
    for vector, doc_features, doc_counts in zip(vectors, features, counts):
        vector[np.searchsorted(active_features, doc_features)] = (
            _compute_normalised_tfidf(doc_features, doc_counts, idf)
        )

    centres = vectors[:n_centroids]
    # Very small clusters most likely consist of mislabelled examples.
    size_threshold = len(vectors) / (4 * n_centroids)
    for _ in range(_CLUSTERING_PASSES):
        nearest = (vectors @ centres.T).argmax(axis=1)
        membership = (
            nearest == np.flatnonzero(np.bincount(nearest) > size_threshold)[:, None]
        )
        sums = membership.astype(np.float32) @ vectors
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)

    lengths = np.array([len(doc_features) for doc_features in features])
    cosines = _compute_leave_one_out_cosines(vectors)
    length_bands = np.array_split(np.argsort(lengths), min(_LENGTH_BANDS, len(lengths)))
    centroids = np.zeros((len(centres), _N_FEATURES), np.float32)
    centroids[:, active_features] = centres
    calibration_curve = {
        "lengths": [float(np.median(lengths[band])) for band in length_bands],
        "cosines": [float(np.median(cosines[band])) for band in length_bands],
    }
    language = examples["lang"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"lang": language, "centroid": centroid.tobytes(), **calibration_curve}
            for centroid in centroids
        ]
    )


def _compute_leave_one_out_cosines(vectors: np.ndarray) -> np.ndarray:
    """Return each example's cosine with the mean of the others, to estimate unseen text scores."""
    total = vectors.sum(axis=0, dtype=np.float64)
    dot_products = vectors @ total.astype(np.float32)
    return (dot_products - 1) / np.sqrt(
        np.maximum(total @ total - 2 * dot_products + 1, 1)
    )
