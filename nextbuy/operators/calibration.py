"""Probability calibration: reliability metrics, Platt scaling and isotonic regression.

Inputs are scored, labelled rows; each model version is handled independently.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    log,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from nextbuy.columns import LABEL_COL, SCORE_COL, MODEL_VERSION_COL
from nextbuy.functions.numeric import integer_divide
from nextbuy.functions.scores import log_loss, logit, score_bin, sigmoid
from nextbuy.operators.metrics import label_counts_by_score
from nextbuy.operators.ordering import RANK, SLICE, with_rank
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small, create_lookup_dataframe, small_frame
from nextbuy.tasks import ship_package

MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-9
# Per-task limits for the isotonic fit: distinct scores pooled, and pooled slices merged.
SCORES_PER_SLICE = 1_000_000
POOLING_FAN_IN = 64
# Number of equal-width buckets used to equi-join scores to their isotonic steps.
_SCORE_BUCKETS = 4_096

_SIGMOID_SCHEMA = """
    model_version bigint, row_count bigint, slope double, intercept double,
    log_loss_before double, log_loss_after double
"""


def reliability_table(scored_df: DataFrame) -> DataFrame:
    """Return mean score and purchase rate per score bin, with overall error metrics per version."""
    score, label = col(SCORE_COL), col(LABEL_COL)
    bins_df = scored_df.groupBy(
        MODEL_VERSION_COL, score_bin(score).alias("score_bin")
    ).agg(
        count("*").alias("row_count"),
        avg(score).alias("mean_score"),
        avg(label).alias("observed_rate"),
        F.abs(avg(score) - avg(label)).alias("calibration_error"),
        avg((score - label) ** 2).alias("brier_score"),
        avg(log_loss(logit(score), label)).alias("log_loss"),
    )
    version_window = Window.partitionBy(MODEL_VERSION_COL)
    row_count = col("row_count")
    return bins_df.withColumns(
        {
            name: F.sum(col(name) * row_count).over(version_window)
            / F.sum(row_count).over(version_window)
            for name in ("calibration_error", "brier_score", "log_loss")
        }
    )


@dataclass
class _NewtonSearch:
    """Newton's method state: the best slope and intercept so far, their loss, and the next step."""

    best: np.ndarray
    step: np.ndarray
    loss: float = math.inf

    @property
    def trial(self) -> dict[str, float]:
        return dict(zip(("slope", "intercept"), (self.best + self.step).tolist()))

    @property
    def converged(self) -> bool:
        relative_step = np.abs(self.step) / (1 + np.abs(self.best))
        return self.loss < math.inf and relative_step.max() < _CONVERGENCE_TOLERANCE

    def update(self, stats: dict[str, float]) -> None:
        # The tolerance prevents numerical noise near the minimum from being treated as overshoot.
        if stats["loss"] > self.loss * (1 + 1e-12):
            self.step = self.step / 2
            return
        hessian = [[stats["h_xx"], stats["h_x"]], [stats["h_x"], stats["h"]]]
        self.best, self.loss = self.best + self.step, stats["loss"]
        self.step = np.linalg.lstsq(hessian, [stats["g_x"], stats["g"]])[0]


def fit_sigmoids(scored_df: DataFrame) -> DataFrame:
    """Fit each version's Platt scaling ``slope`` and ``intercept`` on the log-odds.

    Newton's method minimises log loss for all versions together, with one aggregation per step. A
    version whose classes do not overlap has no minimum and gets null parameters.
    """
    counts_df = materialize(
        label_counts_by_score(scored_df, [MODEL_VERSION_COL]).withColumn(
            "x", logit(col(SCORE_COL))
        )
    )
    x = col("x")
    positives = col("positives")
    negatives = col("negatives")
    positive_x = when(positives > 0, x)
    negative_x = when(negatives > 0, x)
    classes_overlap = (F.min(positive_x) < F.max(negative_x)) & (
        F.min(negative_x) < F.max(positive_x)
    )
    version_stats = collect_small(
        counts_df.groupBy(MODEL_VERSION_COL).agg(
            F.sum(positives + negatives).alias("row_count"),
            _mean_log_loss(x).alias("log_loss_before"),
            classes_overlap.alias("overlap"),
            log(try_divide(F.sum(positives), F.sum(negatives))).alias("base_margin"),
            avg(x).alias("centre"),
            stddev_pop(x).alias("spread"),
        )
    )
    solvable_versions = {
        stats[MODEL_VERSION_COL]: stats for stats in version_stats if stats["overlap"]
    }
    for version, search in _minimise_log_loss(counts_df, solvable_versions).items():
        stats = solvable_versions[version]
        stats["slope"] = search.best[0] / stats["spread"]
        stats["intercept"] = search.best[1] - stats["slope"] * stats["centre"]
        stats["log_loss_after"] = min(search.loss, stats["log_loss_before"])
    return small_frame(scored_df.sparkSession, version_stats, _SIGMOID_SCHEMA)


def _minimise_log_loss(
    counts_df: DataFrame, stats_by_version: dict[int, dict]
) -> dict[int, _NewtonSearch]:
    """Run Newton's method on log-odds, standardised for stability on tightly clustered scores."""
    x = (col("x") - col("centre")) / col("spread")
    margin = col("slope") * x + col("intercept")
    row_count = col("positives") + col("negatives")
    probability = sigmoid(margin)
    residual = col("positives") - row_count * probability
    hessian = row_count * probability * (1 - probability)
    agg_exprs = [
        _mean_log_loss(margin).alias("loss"),
        F.sum(residual).alias("g"),
        F.sum(residual * x).alias("g_x"),
        F.sum(hessian).alias("h"),
        F.sum(hessian * x).alias("h_x"),
        F.sum(hessian * x * x).alias("h_xx"),
    ]
    schema = f"{MODEL_VERSION_COL} bigint, centre double, spread double, slope double, intercept double"
    searches = {
        version: _NewtonSearch(np.array([0.0, stats["base_margin"]]), np.zeros(2))
        for version, stats in stats_by_version.items()
    }
    for _ in range(MAX_NEWTON_STEPS):
        trials = [
            stats_by_version[v] | s.trial
            for v, s in searches.items()
            if not s.converged
        ]
        if not trials:
            return searches
        candidates_df = counts_df.join(
            create_lookup_dataframe(counts_df.sparkSession, trials, schema),
            MODEL_VERSION_COL,
        )
        for result in collect_small(
            candidates_df.groupBy(MODEL_VERSION_COL).agg(*agg_exprs)
        ):
            searches[result[MODEL_VERSION_COL]].update(result)
    raise RuntimeError(f"the sigmoid fit did not converge in {MAX_NEWTON_STEPS} steps")


def _mean_log_loss(margin: Column) -> Column:
    positives = col("positives")
    negatives = col("negatives")
    loss = positives * log_loss(margin, lit(1)) + negatives * log_loss(margin, lit(0))
    return F.sum(loss) / F.sum(positives + negatives)


def apply_sigmoids(scores_df: DataFrame, sigmoids_df: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` using fitted sigmoid parameters; null for versions without them."""
    params_df = sigmoids_df.select(MODEL_VERSION_COL, "slope", "intercept")
    probability = sigmoid(col("slope") * logit(col(SCORE_COL)) + col("intercept"))
    joined_df = salted_lookup_join(scores_df, params_df, [MODEL_VERSION_COL], "left")
    return joined_df.withColumn("calibrated_score", probability).drop(
        "slope", "intercept"
    )


def fit_isotonic(scored_df: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression per version, as steps starting at ``from_score``.

    Pooling adjacent violators is order-independent, so score ranges are pooled in parallel and
    adjacent ranges are then merged and pooled again until one remains. Intermediate results stay
    small: steps have distinct rates, so n rows produce at most about n^(2/3) steps.
    """
    ship_package(scored_df.sparkSession)
    counts_df = label_counts_by_score(scored_df, [MODEL_VERSION_COL])
    slice_id = integer_divide(col(RANK) - 1, SCORES_PER_SLICE).cast("int").alias(SLICE)
    blocks_df = with_rank(counts_df, [MODEL_VERSION_COL], [SCORE_COL]).select(
        *counts_df.columns, slice_id
    )
    schema = blocks_df.schema.toNullable()
    num_slices = (blocks_df.agg(F.max(SLICE)).first()[0] or 0) + 1
    blocks_df = blocks_df.groupBy(MODEL_VERSION_COL, SLICE).applyInArrow(
        _pool_adjacent_violators, schema
    )
    while num_slices > 1:
        merged_df = blocks_df.withColumn(
            SLICE, integer_divide(col(SLICE), POOLING_FAN_IN).cast("int")
        )
        blocks_df = merged_df.groupBy(MODEL_VERSION_COL, SLICE).applyInArrow(
            _pool_adjacent_violators, schema
        )
        num_slices = math.ceil(num_slices / POOLING_FAN_IN)
    rate = col("positives") / (col("positives") + col("negatives"))
    return blocks_df.select(
        MODEL_VERSION_COL,
        col(SCORE_COL).alias("from_score"),
        rate.alias("calibrated_score"),
    )


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until the purchase rate strictly increases with the score."""
    blocks = blocks.sort_by(SCORE_COL)
    counts = np.stack([blocks["positives"].to_numpy(), blocks["negatives"].to_numpy()])
    block_starts = np.arange(len(blocks))
    while True:
        increase_indices = np.flatnonzero(
            np.diff(counts[0] / counts.sum(axis=0), prepend=-1) > 0
        )
        if len(increase_indices) == len(block_starts):
            break
        counts = np.add.reduceat(counts, increase_indices, axis=1)
        block_starts = block_starts[increase_indices]
    pooled = blocks.take(block_starts).drop_columns(["positives", "negatives"])
    return pooled.append_column("positives", [counts[0]]).append_column(
        "negatives", [counts[1]]
    )


def apply_isotonic(scores_df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` from the last isotonic step starting at or below each score.

    Scores below the first step use that step. Versions without steps get null.
    """
    step_window = Window.partitionBy(MODEL_VERSION_COL).orderBy("from_score")
    is_first = lag("from_score").over(step_window).isNull()
    ranges_df = steps.select(
        MODEL_VERSION_COL,
        "calibrated_score",
        when(is_first, 0.0).otherwise(col("from_score")).alias("_from"),
        lead("from_score", default=math.nextafter(1, 2)).over(step_window).alias("_to"),
    )

    def to_bucket(score_col: str) -> Column:
        return floor(col(score_col) * _SCORE_BUCKETS)

    bucketed_ranges_df = ranges_df.withColumn(
        "_cell", explode(sequence(to_bucket("_from"), to_bucket("_to")))
    )
    in_range = (col("_from") <= col(SCORE_COL)) & (col(SCORE_COL) < col("_to"))
    bucketed_scores_df = scores_df.withColumn("_cell", to_bucket(SCORE_COL))
    joined_df = salted_lookup_join(
        bucketed_scores_df,
        bucketed_ranges_df,
        [MODEL_VERSION_COL, "_cell"],
        "left",
        in_range,
    )
    return joined_df.drop("_cell", "_from", "_to")
