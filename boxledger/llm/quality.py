"""Score document quality as the fraction of text in lines that a CRF rates as good.

Labels are only available per document, so each training line inherits its document's label. These
sequences contain no label transitions, so a model would learn that labels never change and that
individual lines carry little signal. To counter this, groups of sequences are concatenated to add
transitions between good and bad text, and the longest line of each is added as its own sequence.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from boxledger.llm.arrays import from_lists, lengths_to_offsets, concat_ranges, to_lists
from boxledger.llm.line_crf import LineCrf, fit_crf
from boxledger.llm.line_features import FEATURES, extract_line_features
from boxledger.llm.workers import make_text_udf

MIN_SCORE = 0.3

_CHAINS_PER_CONCATENATION = 16
_SLICE_BYTES = 512 << 10


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 32,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LineCrf:
    """Fit the model on a sample of the labelled documents, using text features only.

    Samples the ``max_documents`` documents with the lowest key hashes and takes up to ``max_lines``
    consecutive lines from the middle of each, which bounds the data collected to the driver. Labels
    other than 0 and 1, null keys, keys with conflicting labels, and blank texts are excluded. With
    no training data, the model assigns every line a probability of 0.5.
    """
    texts = documents.select(col(key_col).alias("key"), col(text_col).alias("text"))
    raw_labels = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    )
    is_binary = col("label").isin(0, 1)
    mean_labels = (
        raw_labels.where(is_binary).groupBy("key").agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.where(is_binary).join(texts, "key", "semi")
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("key"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = texts.join(broadcast(sampled_labels), "key").where(
        col("text").rlike(r"\S")
    )

    features_udf = make_text_udf(
        documents.sparkSession,
        partial(_extract_middle_line_features, max_lines),
        "array<float>",
        _SLICE_BYTES,
    )
    featurized = sample.select("draw", "label", features_udf("text").alias("features"))
    sequences = featurized.groupBy("draw", "label").agg(
        F.max("features").alias("features")
    )
    sequences = sequences.toArrow().sort_by("draw")

    values, offsets = from_lists(sequences["features"])
    features = values.reshape(-1, len(FEATURES))
    return _fit(
        features,
        offsets // len(FEATURES),
        sequences["label"].to_numpy().astype(np.int64),
    )


def _fit(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> LineCrf:
    log_words = features[:, FEATURES.index("log_words")]
    longest_line_idx = [
        start + log_words[start:end].argmax() for start, end in pairwise(offsets)
    ]
    merged_offsets = np.delete(
        offsets, np.arange(1, len(labels), _CHAINS_PER_CONCATENATION)
    )
    return fit_crf(
        np.concatenate([features, features[longest_line_idx]]),
        np.concatenate([merged_offsets, len(features) + 1 + np.arange(len(labels))]),
        np.concatenate([np.repeat(labels, np.diff(offsets)), labels]),
    )


def _extract_middle_line_features(max_lines: int, texts: pa.Array) -> pa.Array:
    features, _, offsets = extract_line_features(texts)
    counts = np.minimum(np.diff(offsets), max_lines)
    line_idx = concat_ranges(offsets[:-1] + (np.diff(offsets) - counts) // 2, counts)
    return to_lists(
        features[line_idx].ravel(), lengths_to_offsets(counts) * len(FEATURES)
    )


def quality_score(
    spark: SparkSession, model: LineCrf, text_col: Column | str
) -> Column:
    """Return the length-weighted mean of the line marginals, between 0 and 1.

    Null, empty and whitespace-only texts score 0.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        features, lengths, offsets = extract_line_features(texts)
        weighted_sums = np.add.reduceat(
            model.marginals(features, offsets) * lengths, offsets[:-1]
        )
        return pa.array(
            weighted_sums / np.maximum(np.add.reduceat(lengths, offsets[:-1]), 1)
        )

    return make_text_udf(spark, score_texts, "double", _SLICE_BYTES)(text_col)


def line_marginals(
    spark: SparkSession, model: LineCrf, text_col: Column | str
) -> Column:
    """Return the probability that each line is good. A null or empty text counts as one line."""

    def score_lines(texts: pa.Array) -> pa.Array:
        features, _, offsets = extract_line_features(texts)
        return to_lists(model.marginals(features, offsets), offsets)

    return make_text_udf(spark, score_lines, "array<double>", _SLICE_BYTES)(text_col)


def with_quality(
    documents: DataFrame, model: LineCrf, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column for every row, including duplicates."""
    return documents.withColumn(
        "score", quality_score(documents.sparkSession, model, text_col)
    )


def drop_low_quality(
    documents: DataFrame,
    model: LineCrf,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return documents.where(
        quality_score(documents.sparkSession, model, text_col) >= min_score
    )
