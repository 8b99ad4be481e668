"""Text quality classifier using an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features: its hashed word and word-shape n-grams. Features are
scaled by the log-count ratio of the two classes and L2-normalized, and a linear model with hinge
loss is fitted by dual coordinate descent (Hsieh et al., 2008). Platt scaling (Platt, 1999), fitted
on cross-validated margins, converts the margin to a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from tastemill.functions import arrays
from tastemill.functions.keys import uniform
from tastemill.llm import words
from tastemill.llm.frames import materialize_for_join, make_text_udf, iter_text_chunks
from tastemill.sources.scratch import materialize_with_metrics

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3)

# Word lengths are capped at this value in shape features.
_LONG_WORD = 3

_FOLDS = 3
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.1
_NEWTON_STEPS = 50

# Maps bytes to word-shape character classes: lowercase (including non-ASCII), uppercase or digit.
# Punctuation and other symbols map to themselves.
_KINDS = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def _hash_word_shapes(
    tokenized: words.Words, hashes: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Hash the shape of each word.

    A shape consists of the character classes of the first and last byte, the capped length, and
    whether the word repeats the previous one.
    """
    char_classes = np.frombuffer(_KINDS, np.uint8).astype(np.int64)
    first = tokenized.data[tokenized.bounds[:-1]]
    last = tokenized.data[tokenized.bounds[1:] - 2]
    length = np.minimum(np.diff(tokenized.bounds) - 1, _LONG_WORD)
    shapes = char_classes[first] << 24 | char_classes[last] << 16 | length << 8
    shapes[1:] += (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    return words.mixed(shapes.view(np.uint64))


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as one flat array, along with per-text offsets."""
    tokenized = words.split(texts)
    hashes = tokenized.hashes()
    text_idx = words.owners(tokenized.counts)
    row_prefixes = text_idx.astype(np.uint32) << FEATURE_BITS
    packed_keys = []
    for tokens, ngram_sizes in (
        (hashes, WORD_GRAMS),
        (_hash_word_shapes(tokenized, hashes, text_idx), SHAPE_GRAMS),
    ):
        for n in ngram_sizes:
            features = (words.gram_hashes(tokens, n) >> 64 - FEATURE_BITS).astype(
                np.uint32
            )
            start_prefixes = row_prefixes[: len(features)]
            packed_keys.append(
                (start_prefixes | features)[start_prefixes == row_prefixes[n - 1 :]]
            )
    features, _, offsets = words.count_cells(
        np.concatenate(packed_keys), len(texts), FEATURE_BITS
    )
    return features, offsets


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: log-count `ratios`, linear model coefficients and Platt calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the decision function value for each text's feature set."""
        text_idx = words.owners(np.diff(offsets))
        scaled = self.ratios[features]
        norms = np.sqrt(np.bincount(text_idx, scaled * scaled, len(offsets) - 1))
        dots = np.bincount(text_idx, scaled * self.weights[features], len(offsets) - 1)
        return dots / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(
            _sigmoid(
                self.slope * self.margins(*extract_features(texts)) + self.intercept
            )
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each feature's smoothed log-likelihood ratio of label 1 to label 0.

    `counts` has one row per label. Unseen features carry no information and get a ratio of 0.
    """
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1])
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def dual_coordinate_descent(
    examples: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Minimize |w|^2 / 2 + cost * hinge loss, solving exactly for one dual variable at a time.

    The bias is the weight of a constant feature. `examples` holds each example's feature ids, and
    `signs` holds the labels as 1 or -1.
    """
    scaled = [
        ratios[features] / (np.linalg.norm(ratios[features]) or 1)
        for features in examples
    ]
    hessian_diag = [values @ values + 1 for values in scaled]
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            gradient = signs[i] * (weights[examples[i]] @ scaled[i] + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := signs[i] * (new_alpha - alphas[i]):
                weights[examples[i]] += step * scaled[i]
                bias += step
                alphas[i], max_gradient = new_alpha, max(max_gradient, abs(gradient))
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return QualityModel(ratios, weights, float(bias))


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using damped Newton steps."""
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design = np.column_stack((margins, np.ones(len(margins))))
    params = np.zeros(2)
    # Weak L2 regularization toward the standard sigmoid stabilizes the fit with very few examples.
    prior, l2_penalty = np.array([1.0, 0.0]), 0.1
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ params)
        gradient = design.T @ (probs - targets) + l2_penalty * (params - prior)
        hessian = (design.T * probs * (1 - probs)) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max())
    return max(float(params[0]), 0.0), float(params[1])


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * FEATURES, np.int64)
    for chunk, texts in iter_text_chunks(batches):
        features, offsets = extract_features(texts)
        labels = np.repeat(arrays.values(chunk, "label"), np.diff(offsets))
        np.add.at(counts, labels * FEATURES + features, 1)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _collect_class_counts(examples_df: DataFrame) -> np.ndarray:
    partial_counts_df = examples_df.mapInArrow(
        _count_by_label, "cell bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(2 * FEATURES, np.int64)
    counts[arrays.values(totals, "cell")] = arrays.values(totals, "count")
    return counts.reshape(2, FEATURES)


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    features, offsets = extract_features(texts)
    return arrays.to_list_array(features.astype(np.int32), np.diff(offsets))


def _fit_calibrated_model(
    sample: pa.Table, counts: np.ndarray, cost: float, smoothing: float
) -> QualityModel:
    labels = arrays.values(sample, "label")
    features = arrays.flatten_list_column(sample, "features")
    offsets = np.append(arrays.spans(sample, "features")[0], len(features))
    examples = [features[start:end] for start, end in pairwise(offsets)]

    def fit_excluding(holdout_idx: np.ndarray) -> QualityModel:
        train_counts = counts.copy()
        train_idx = np.delete(np.arange(len(labels)), holdout_idx)
        for i in holdout_idx:
            train_counts[labels[i], examples[i]] -= 1
        ratios = log_count_ratios(train_counts, smoothing)
        signs = 2.0 * labels[train_idx] - 1
        return dual_coordinate_descent(
            [examples[i] for i in train_idx], signs, ratios, cost
        )

    margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        holdout_idx = np.arange(fold, len(labels), _FOLDS)
        holdout = [examples[i] for i in holdout_idx]
        holdout_offsets = np.cumsum([0, *map(len, holdout)])
        model = fit_excluding(holdout_idx)
        margins[holdout_idx] = model.margins(
            np.concatenate([features[:0], *holdout]), holdout_offsets
        )
    model = fit_excluding(np.arange(0))
    return QualityModel(
        model.ratios, model.weights, model.bias, *_fit_calibration(margins, labels)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    smoothing: float = 1.0,
    sample_rows: int = 8000,
    sample_bytes: int = 32 << 20,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a quality classifier on the documents labeled 0 or 1 in `labels`.

    Log-count ratios use all labeled documents. The SVM and its calibration are fitted on a
    deterministic sample of untruncated texts, capped at `sample_rows` and roughly `sample_bytes`.

    Rows with a null id or a label other than 0 or 1 (including null) are ignored. Labels are
    deduplicated, and an id with both labels is an example of both classes. With no training
    examples, every text scores 0.5.
    """
    valid_labels_df = labels.filter(col(label).try_cast("double").isin(0, 1))
    valid_labels_df = valid_labels_df.select(
        col(key).alias("id"), col(label).cast("int").alias("label")
    )
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    examples_df, metrics = materialize_with_metrics(
        texts.join(materialize_for_join(valid_labels_df.distinct()), "id"),
        rows=count("*"),
        size=F.sum(octet_length("text")),
    )
    fraction = min(
        sample_rows / (metrics["rows"] or 1), sample_bytes / (metrics["size"] or 1)
    )
    random_value = uniform(0, "example", "id", "label")
    sampled_df = examples_df.withColumn("draw", random_value).filter(
        col("draw") < fraction
    )
    features = make_text_udf(_extract_feature_lists, "array<int>")("text").alias(
        "features"
    )
    train_df = (
        sampled_df.select("draw", "label", features)
        .distinct()
        .orderBy("draw")
        .limit(sample_rows)
    )
    return _fit_calibrated_model(
        train_df.toArrow(), _collect_class_counts(examples_df), cost, smoothing
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if score >= `threshold`, else 0).

    The score depends only on the full text, so identical texts get the same score. Null and empty
    texts have no features and are scored from the bias alone. Empty input gives empty output. Other
    columns pass through unless an output column has the same name.
    """
    scored_df = docs.withColumn("score", make_text_udf(model.scores, "double")(text))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
