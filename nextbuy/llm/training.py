"""Shared text classifier utilities: bounded training samples, feature binning and scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from nextbuy.llm.batches import map_batches
from nextbuy.llm.documents import text_or_empty
from nextbuy.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000
# L2 regularization added to the hessian sum. Shrinks the weights of leaves with few rows.
L2_PENALTY = 1.0
# Broadcast the sampled ids and labels up to this row count (about 32 MB).
_MAX_BROADCAST_ROWS = 1_000_000
# A gap between adjacent feature values is wide if it exceeds this multiple of the median gap.
_WIDE_GAP_FACTOR = 2.5

FeatureExtractor = Callable[[bytes], Sequence[float]]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` must have ``doc_id`` and ``label``. Null ids, labels other than 0 and 1, and ids with
    conflicting labels are dropped. Documents are deduplicated by id, keeping the minimum text.
    """
    valid_labels = materialize(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("largest"))
        .filter(col("label") == col("largest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label", (xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"))
    )
    # Pre-filter on the hash so that only likely candidates reach the single top-N task.
    candidates = valid_labels.filter(
        col("draw") * valid_labels.count() <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy("draw", "doc_id").limit(max_rows).drop("draw")
    if max_rows <= _MAX_BROADCAST_ROWS:
        sampled_labels = broadcast(sampled_labels)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def collect_feature_matrix(
    sample: DataFrame, extractor: FeatureExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Extract features on the executors and collect the feature matrix and labels, sorted by id."""
    vector = map_batches(
        lambda texts: list(map(extractor, texts.to_pylist())),
        "array<double>",
        col("text"),
    )
    table = (
        sample.select("doc_id", "label", vector.alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return (
        values.reshape(table.num_rows, len(extractor(b""))),
        table["label"].to_numpy(),
    )


def with_scores(
    docs: DataFrame,
    extractor: FeatureExtractor,
    predict_proba: Callable[[np.ndarray], np.ndarray],
    threshold: float,
) -> DataFrame:
    """Add a ``score`` for each full text, and ``predicted`` (1 if score >= threshold, else 0)."""

    def score_batch(texts: pa.Array) -> np.ndarray:
        return predict_proba(np.array(list(map(extractor, texts.to_pylist()))))

    scored = docs.withColumn(
        "score", map_batches(score_batch, "double", text_or_empty())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class Bins:
    """Discretizes each feature into at most ``count`` bins, split midway between observed values."""

    edges: tuple[np.ndarray, ...]
    count: int

    @classmethod
    def fit(cls, values: np.ndarray, max_bins: int) -> "Bins":
        """Place up to half the edges in wide gaps and the rest at quantiles of the distinct values.

        This separates rare values from frequent ones, and clusters from each other.
        """
        edges = []
        for distinct in map(np.unique, values.T):
            cut_indices = np.arange(len(distinct) - 1)
            if len(cut_indices) >= max_bins:
                gaps = np.diff(distinct)
                widest_cuts = np.argsort(-gaps, kind="stable")[: (max_bins - 1) // 2]
                gap_cuts = widest_cuts[
                    gaps[widest_cuts] > _WIDE_GAP_FACTOR * np.median(gaps)
                ]
                quantile_cuts = np.linspace(
                    0, len(cut_indices) - 1, max_bins + 1 - len(gap_cuts)
                )[1:-1]
                cut_indices = np.union1d(np.rint(quantile_cuts).astype(int), gap_cuts)
            edges.append((distinct[cut_indices] + distinct[cut_indices + 1]) / 2)
        return cls(tuple(edges), max_bins)

    def of(self, values: np.ndarray) -> np.ndarray:
        """Map a (rows, features) matrix to bin indices of shape (features, rows)."""
        return np.array(list(map(np.searchsorted, self.edges, values.T)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def log_loss_derivatives(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative gradient (row 0) and hessian (row 1) of the log loss per example."""
    probabilities = sigmoid(margins)
    return np.array([labels - probabilities, probabilities * (1 - probabilities)])


def build_gradient_histogram(
    bin_indices: np.ndarray, derivatives: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sum the negative gradients and hessians from ``log_loss_derivatives`` per bin."""
    return np.array(
        [np.bincount(bin_indices, row, num_bins) for row in derivatives], float
    )


def leaf_weight(derivative_sums: np.ndarray) -> np.ndarray:
    """Return each leaf's Newton step from its negative gradient and hessian sums."""
    return derivative_sums[0] / (derivative_sums[1] + L2_PENALTY)


def leaf_gain(derivative_sums: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction from each leaf's Newton step."""
    return derivative_sums[0] * leaf_weight(derivative_sums)


def split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis. The last bin means no split."""
    left = np.cumsum(histogram, axis=-1)
    total = left[..., -1:]
    return leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total)


def find_best_split(gains: np.ndarray) -> int:
    """Return the bin to split after. Ties go to the middle bin to leave a margin on both sides."""
    best_bins = np.flatnonzero(gains == gains.max())
    return int(best_bins[len(best_bins) // 2])
