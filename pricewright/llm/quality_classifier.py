"""NBSVM quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios.

Implements Wang and Manning, "Baselines and Bigrams" (2012).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import BinaryType, DoubleType

from pricewright.llm.arrays import with_columns_evaluated_once
from pricewright.llm.batches import iter_rows, make_text_udf
from pricewright.llm.documents import join_labels, select_texts, sanitise_text
from pricewright.llm.linear_svm import (
    SparseRow,
    dual_coordinate_descent,
    platt_scaling,
    sigmoid,
)
from pricewright.llm.ngrams import distinct, ngram_hashes, word_hashes

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 4)
# Map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)
REPEAT_MARK = np.uint64(0xD1B54A32D192ED03)
MAX_FIT_ROWS = 20_000
MAX_FIT_INDICATORS = 10_000_000
CALIBRATION_STRIDE = 4
MIN_SCORE = 0.3


def extract_hashed_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed feature indices of a text's word n-grams and word shape n-grams.

    A word shape collapses runs of letters or digits, and is flagged if the word repeats the previous one. Shapes let
    signals such as all caps, markup and repeated words generalise to words not seen in training.
    """
    words = word_hashes(text)
    char_classes = np.frombuffer(b" " + text.translate(WORD_SHAPE_TABLE), np.uint8)
    shapes = ~word_hashes(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    )
    shapes[1:] += REPEAT_MARK * (words[1:] == words[:-1])
    ngrams = [ngram_hashes(words, n) for n in WORD_NGRAM_SIZES] + [
        ngram_hashes(shapes, n) for n in SHAPE_NGRAM_SIZES
    ]
    return distinct(
        (np.concatenate(ngrams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in high-quality versus low-quality texts.

    ``counts`` has one row per label. Smoothing is proportional to class size, so unseen features are neutral.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / class_totals + 1 / class_totals.min()
    return np.log(positive_freq / negative_freq).astype(np.float32)


def _scaled(indices: np.ndarray, ratios: np.ndarray) -> SparseRow:
    """Scale binary features by their ratios and normalise to roughly unit length, so long texts are not penalised."""
    values = ratios[indices]
    return SparseRow(indices, values / np.sqrt(values @ values + 1))


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: log-count ratios, plus weights and a bias on the log-odds scale."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, indices: np.ndarray) -> float:
        return (
            float(self.weights[indices] @ _scaled(indices, self.ratios).values)
            + self.bias
        )

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a non-null text is high quality. The model size is fixed by ``NUM_FEATURES``."""
        # Broadcast plain arrays so executors can deserialise them without this package installed.
        broadcast_params = spark.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )

        def make_scorer() -> Callable[[bytes], float]:
            model = QualityModel(*broadcast_params.value)
            return lambda raw: sigmoid(model.margin(extract_hashed_features(raw)))

        return make_text_udf(make_scorer, DoubleType())(text.cast("binary"))


def _count_features_by_class(labelled: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per label, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for label, text in iter_rows(batches):
            counts[label * NUM_FEATURES + extract_hashed_features(text)] += 1
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "texts": counts[nonzero_indices]}
        )

    partial_counts = labelled.select("label", col("text").cast("binary")).mapInArrow(
        count_partition, "cell long, texts long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    counts[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return counts.reshape(2, NUM_FEATURES)


def _fit_svm(
    examples: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(counts)
    rows = [_scaled(indices, ratios) for indices in examples]
    return QualityModel(
        ratios, *dual_coordinate_descent(rows, labels, NUM_FEATURES, cost)
    )


def _fit_calibrated(
    examples: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    """Fit on all examples and calibrate with Platt scaling.

    The scaling is fitted on a holdout set, scored by a separate model whose counts and training rows both exclude it.
    """
    n_holdout = len(examples) // CALIBRATION_STRIDE
    train_counts = counts.copy()
    for indices, label in zip(examples[:n_holdout], labels):
        train_counts[label, indices] -= 1
    calibration_model = _fit_svm(
        examples[n_holdout:], labels[n_holdout:], train_counts, cost
    )
    slope, intercept = platt_scaling(
        np.array(
            [calibration_model.margin(indices) for indices in examples[:n_holdout]]
        ),
        labels[:n_holdout],
    )
    model = _fit_svm(examples, labels, counts, cost)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = MAX_FIT_ROWS,
    max_fit_indicators: int = MAX_FIT_INDICATORS,
    cost: float = 1.0,
) -> QualityModel:
    """Train the classifier on text features only. ``labels`` has one row per ``doc_id`` with a ``label`` of 0 or 1.

    The log-count ratios use every labelled document. The weights are fitted on a sample selected by id hash: at most
    ``max_fit_rows`` documents, or fewer if that many would exceed ``max_fit_indicators`` non-zero features.
    With no labels every text scores 0.5; with a single class, all scores are biased towards that class.
    """
    counts = _count_features_by_class(join_labels(docs, labels))
    fraction = min(
        max_fit_rows / max(labels.count(), 1),
        max_fit_indicators / max(int(counts.sum()), 1),
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    features = make_text_udf(
        lambda: lambda raw: extract_hashed_features(raw).tobytes(), BinaryType()
    )(col("text").cast("binary"))
    sampled_docs = join_labels(
        docs,
        labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_fit_rows),
    )
    sample = (
        sampled_docs.select(
            sample_key.alias("draw"), "label", features.alias("features")
        )
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("features", "ascending")])
    examples = [
        np.frombuffer(features.as_buffer(), np.int32) for features in sample["features"]
    ]
    return _fit_calibrated(examples, sample["label"].to_numpy(), counts, cost)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= min_score``, else 0) for each row.

    A text with no words has no features, so its score depends only on the bias.
    """
    scored = with_columns_evaluated_once(
        select_texts(docs), score=model.score(docs.sparkSession, col("text"))
    )
    return scored.select(
        "doc_id", "score", (col("score") >= min_score).cast("int").alias("predicted")
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as high quality, preserving all columns, without a shuffle."""
    return docs.filter(model.score(docs.sparkSession, sanitise_text()) >= min_score)
