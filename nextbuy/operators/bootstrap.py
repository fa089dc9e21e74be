"""Bootstrap confidence intervals for classification metrics, without materializing resamples.

In a Poisson bootstrap each row is sampled Poisson(1) times, so n rows with the same score and
label are sampled Poisson(n) times in total. Each task draws these counts for a range of scores and
emits one summary per resample; the summaries are merged like any other per-slice metrics.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, when, xxhash64
from pyspark.sql.types import StructType

from nextbuy.columns import DECISION_THRESHOLD, SCORE_COL
from nextbuy.functions.numeric import integer_divide
from nextbuy.functions.reshape import explode_records
from nextbuy.operators.metrics import (
    METRICS,
    merge_slice_metrics,
    label_counts_by_score,
)
from nextbuy.operators.ordering import RANK, SLICE, with_rank
from nextbuy.tasks import ship_package

SCORES_PER_PIECE = 16_384

_SUMMARY_SCHEMA = f"""
    {SLICE} bigint, resample bigint, wins double,
    positives bigint, negatives bigint, tp bigint, fp bigint
"""


def bootstrap_confidence_intervals(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    seed: int,
    num_resamples: int = 400,
    level: float = 0.95,
) -> DataFrame:
    """Return the ``estimate`` and its percentile bootstrap interval for each group and metric."""
    ship_package(scored_df.sparkSession)
    # Chunk by exact rank and seed each chunk separately so that reruns are reproducible.
    counts_df = (
        with_rank(label_counts_by_score(scored_df, group_cols), group_cols, [SCORE_COL])
        .withColumn(SLICE, integer_divide(col(RANK), SCORES_PER_PIECE))
        .withColumn("seed", xxhash64(lit(seed), *group_cols, SLICE))
    )
    schema = StructType(
        [
            *(counts_df.schema[name] for name in group_cols),
            *StructType.fromDDL(_SUMMARY_SCHEMA),
        ]
    )
    keys = [*group_cols, SLICE]
    summaries_df = counts_df.groupBy(*keys).applyInArrow(
        lambda chunk: _resample_chunk(chunk, keys, num_resamples), schema
    )
    metrics_df = merge_slice_metrics(summaries_df, [*group_cols, "resample"]).select(
        *group_cols,
        "resample",
        explode_records({"metric": f"val_{m}", "value": col(m)} for m in METRICS),
    )
    is_original = col("resample") == 0
    tail_probability = (1 - level) / 2
    resampled_value = when(~is_original, col("value"))
    return metrics_df.groupBy(*group_cols, "metric").agg(
        F.max(when(is_original, col("value"))).alias("estimate"),
        percentile(resampled_value, tail_probability).alias("lower_bound"),
        percentile(resampled_value, 1 - tail_probability).alias("upper_bound"),
    )


def _resample_chunk(
    chunk: pa.Table, keys: Sequence[str], num_resamples: int
) -> pa.Table:
    """Return one summary row per resample of a chunk. Resample 0 is the original data."""
    chunk = chunk.sort_by(SCORE_COL)
    counts = np.stack([chunk["positives"].to_numpy(), chunk["negatives"].to_numpy()])
    predictions = chunk[SCORE_COL].to_numpy() > DECISION_THRESHOLD
    # Adjacent scores with the same class and prediction share a draw: no metric distinguishes them.
    has_class = counts > 0
    is_boundary = np.diff([*has_class, predictions], prepend=False).any(axis=0)
    run_starts = np.flatnonzero(is_boundary | has_class.all(axis=0))

    rng = np.random.default_rng(chunk["seed"][0].as_py() % 2**64)
    positives, negatives = (
        np.vstack(
            [run_counts, rng.poisson(run_counts, (num_resamples, len(run_counts)))]
        )
        for run_counts in np.add.reduceat(counts, run_starts, axis=1)
    )
    return pa.table(
        {
            **{key: pa.repeat(chunk[key][0], num_resamples + 1) for key in keys},
            "resample": np.arange(num_resamples + 1),
            "wins": (positives * (negatives.cumsum(axis=1) - negatives / 2)).sum(
                axis=1
            ),
            "positives": positives.sum(axis=1),
            "negatives": negatives.sum(axis=1),
            "tp": positives @ predictions[run_starts],
            "fp": negatives @ predictions[run_starts],
        }
    )
