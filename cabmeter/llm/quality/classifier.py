"""Logistic regression quality classifier using byte frequency, length and repetition features."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from cabmeter.llm.support.workers import map_texts
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.files import child
from cabmeter.sources.scratch import create_temp_folder
from cabmeter.sources.tables import write_table

MAX_TRAINING_ROWS = 20_000
SLICE_BYTES = 2**20

_NUM_FEATURES = 256 + 12
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50

# Added to the text length to smooth byte frequencies, which would otherwise be extreme for short texts.
_DAMPING_BYTES = 50


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per full text: square roots of the byte frequencies, then length and repetition features."""
    features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(features, texts.cast(pa.large_binary()).to_pylist()):
        if words := text.split():
            byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            row[:256] = np.sqrt(byte_counts / (len(text) + _DAMPING_BYTES))
            row[256:] = _length_and_repetition_features(text, words)
    return features


def _length_and_repetition_features(text: bytes, words: list[bytes]) -> list[float]:
    word_counts = Counter(words)
    lines = text.splitlines()
    log_length = math.log10(len(words))
    repetition_ratios = [
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    length_features = [
        log_length,
        1 / len(words),
        math.log(len(text) / len(words)),
        math.log10(len(words) / len(lines)),
    ]
    # Long texts naturally repeat words, so add interaction terms between repetition and length.
    return [
        *length_features,
        *repetition_ratios,
        *(ratio * log_length for ratio in repetition_ratios),
    ]


@dataclass(frozen=True)
class TextClassifier:
    """Fitted model coefficients and the fraction of good documents in the training set."""

    weights: np.ndarray
    intercept: float
    good_share: float

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def weigh(self, texts: pa.Array) -> dict:
        """Return each text's log-likelihood ratio of good to bad (``evidence``) and whether it is ``blank``."""
        features = extract_text_features(texts)
        is_blank = ~features.any(axis=1)
        log_likelihood_ratio = (
            (features * self.weights).sum(axis=1) + self.intercept - self.prior_log_odds
        )
        return {
            "evidence": np.where(is_blank, 0.0, log_likelihood_ratio),
            "blank": is_blank,
        }


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Train a classifier on the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_training_rows`` documents are sampled by id hash, and only their features are collected to the driver.
    Labels with a null id or quality are ignored, and multiple labels for one id are averaged. Without examples of
    both classes, the classifier predicts the prior for every text.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    targets = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    with create_temp_folder(docs.sparkSession, "examples") as temp_dir:
        targets = write_table(targets, child(temp_dir, "targets"), overwrite=False)
        # Downsample first so that the sort and limit don't send every task's top rows to a single task.
        downsampled = targets.filter(
            pmod(sample_key, lit(targets.count() + 1)) < 2 * max_training_rows
        )
        sampled_targets = broadcast_if_small(
            downsampled.orderBy(sample_key).limit(max_training_rows),
            known_rows=max_training_rows,
        )
        examples = (
            docs.select("doc_id", "text")
            .join(sampled_targets, "doc_id")
            .select(sample_key, "good", "text")
        )
        featurized = map_texts(
            examples, _extract_serialized_features, "features binary", SLICE_BYTES
        )
        materialized = write_table(
            featurized.distinct(), child(temp_dir, "rows"), overwrite=False
        )
        sample = (
            materialized.orderBy("draw", "features").limit(max_training_rows).toArrow()
        )

    y = sample["good"].to_numpy()
    class_prior = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return TextClassifier(
            np.zeros(_NUM_FEATURES),
            math.log(class_prior / (1 - class_prior)),
            class_prior,
        )
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return TextClassifier(*_fit_logistic_regression(features, y), class_prior)


def _extract_serialized_features(texts: pa.Array) -> dict:
    return {
        "features": pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )
    }


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized weights and an intercept using Newton's method with step halving."""
    # Clip the standard deviation so that standardization doesn't inflate rare bytes into strong features.
    mean = features.mean(axis=0, dtype=np.float64)
    scale = features.std(axis=0, dtype=np.float64).clip(min=0.05)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(y))])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.logaddexp(0, log_odds) - y * log_odds
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (y - probs) - _RIDGE_PENALTY * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    coefficients = weights[:-1] / scale
    return coefficients, float(weights[-1] - coefficients @ mean)
