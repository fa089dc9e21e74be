"""Staged evaluation: a model's loss after each boosting iteration."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.columns import DECISION_THRESHOLD, LABEL_COL
from nextbuy.models.model import BoostedTreeModel
from nextbuy.operators.scoring import prepare_model_for_executors
from nextbuy.operators.vocabulary import encode

_LOSS_SUMS_SCHEMA = "tree_count int, rows bigint, loss double, right bigint"


def staged_losses(
    df: DataFrame, model: BoostedTreeModel, first_count: int = 0
) -> DataFrame:
    """Compute ``row_count``, ``log_loss`` and ``accuracy`` on labelled rows per ``tree_count``."""
    prepare_model_for_executors(model)
    encoded_df = encode(df, model.encoder, LABEL_COL)
    # Pre-aggregate each batch as it is scored, to avoid emitting a row per input row and tree.
    batch_sums_df = encoded_df.mapInArrow(
        partial(_sum_batch_losses, model, first_count), _LOSS_SUMS_SCHEMA
    )
    return batch_sums_df.groupBy("tree_count").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("loss") / F.sum("rows")).alias("log_loss"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
    )


def _sum_batch_losses(
    model: BoostedTreeModel, first_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labels, *feature_arrays = (values.to_numpy() for values in batch.columns)
        signs = 1.0 - 2.0 * labels
        losses = []
        correct_counts = []
        for margins in model.staged_margins(np.stack(feature_arrays), first_count):
            losses.append(
                (np.maximum(signs * margins, 0) + np.log1p(np.exp(-abs(margins)))).sum()
            )
            correct_counts.append(
                np.sum((1 / (1 + np.exp(-margins)) > DECISION_THRESHOLD) == labels)
            )
        tree_counts = np.arange(first_count, len(model.trees) + 1, dtype=np.int32)
        row_counts = [len(labels)] * len(tree_counts)
        yield pa.record_batch(
            {
                "tree_count": tree_counts,
                "rows": row_counts,
                "loss": losses,
                "right": correct_counts,
            }
        )
