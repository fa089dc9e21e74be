"""Batch model inference.

Spark imputes and encodes the features, and a single Arrow UDF evaluates the trees one batch at a
time. Scores are added directly to their input rows, so no shuffle is needed unless a vocabulary
is too large to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    PREDICTION_COLUMNS,
    SCORED_AT_COL,
    SCORE_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.names import column
from nextbuy.functions.reshape import explode_records
from nextbuy.functions.scores import predicts_purchase, sigmoid
from nextbuy.models.model import BoostedTreeModel
from nextbuy.operators.vocabulary import with_category_indices
from nextbuy.sources.registry import ModelVersion
from nextbuy.tasks import ship_package

# The full model is sent to every task. The largest model in the search space is about 4 MB.
MAX_MODEL_BYTES = 256 * 2**20

Kernel = Callable[[BoostedTreeModel, np.ndarray], np.ndarray]


def prepare_model_for_executors(model: BoostedTreeModel) -> None:
    """Check the model against the size limit and ship the package code to the executors."""
    if model.size_in_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {model.size_in_bytes} bytes is too large to send to tasks"
        )
    ship_package(SparkSession.active())


def make_batch_udf(
    model: BoostedTreeModel, kernel: Kernel, many: bool = False
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel(model, batch)`` over double columns.

    The kernel returns one scalar per row or, if ``many`` is set, a matrix that is converted to one
    array per row.
    """
    prepare_model_for_executors(model)

    def apply_model(*columns: pa.Array) -> pa.Array:
        result = kernel(model, np.stack([values.to_numpy() for values in columns]))
        if not many:
            return pa.array(result)
        offsets = np.arange(0, result.size + 1, len(result), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return arrow_udf(apply_model, ArrayType(DoubleType()) if many else DoubleType())


def score(model: BoostedTreeModel) -> Column:
    """Return the purchase probability of raw or prepared rows. Apply ``with_category_indices`` first."""
    return sigmoid(
        make_batch_udf(model, BoostedTreeModel.margins)(*model.encoder.columns())
    )


def with_scores(df: DataFrame, model: BoostedTreeModel) -> DataFrame:
    """Add the score and the predicted 0/1 label."""
    scored_df = with_category_indices(df, model.encoder).withColumn(
        SCORE_COL, score(model)
    )
    return with_predicted_label(scored_df.drop(*model.encoder.index_columns))


def with_predicted_label(scored_df: DataFrame) -> DataFrame:
    """Add the predicted 0/1 label by thresholding the score."""
    return scored_df.withColumn(
        PREDICTION_COL, predicts_purchase(col(SCORE_COL)).cast("int")
    )


def with_scores_per_model(
    df: DataFrame, models: Sequence[BoostedTreeModel], index_col: str
) -> DataFrame:
    """Emit one scored row per input row and model in one scan, with the model index in ``index_col``."""
    score_records = (
        {index_col: i, SCORE_COL: score(model)} for i, model in enumerate(models)
    )
    indexed_df = with_category_indices(df, *(model.encoder for model in models))
    return indexed_df.select(*map(column, df.columns), explode_records(score_records))


def with_staged_margins(
    df: DataFrame, model: BoostedTreeModel, first_count: int = 0
) -> DataFrame:
    """Explode each row by boosting stage, with the ``margin`` of the first ``tree_count`` trees."""
    kernel = partial(BoostedTreeModel.staged_margins, first_count=first_count)
    margins = make_batch_udf(model, kernel, many=True)(*model.encoder.columns())
    stages_df = with_category_indices(df, model.encoder).select(
        *map(column, df.columns), posexplode(margins).alias("tree_count", "margin")
    )
    return stages_df.withColumn("tree_count", col("tree_count") + first_count)


def build_predictions(
    df: DataFrame,
    model: BoostedTreeModel,
    version: ModelVersion,
    scored_at: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build prediction table rows with model and run metadata, followed by the ``keep`` columns."""
    metadata_cols = {
        "model_name": lit(version.model_name),
        MODEL_VERSION_COL: lit(version.model_version).cast("bigint"),
        SCORED_AT_COL: lit(scored_at),
    }
    return (
        with_scores(df, model)
        .withColumns(metadata_cols)
        .select(*PREDICTION_COLUMNS, *keep)
    )


def compare_versions(
    df: DataFrame, models: Mapping[int, BoostedTreeModel], pinned_version: int
) -> DataFrame:
    """Score each row with every model version and compare against the pinned version."""
    indexed_df = with_category_indices(
        df, *(model.encoder for model in models.values())
    )
    scores_df = indexed_df.select(
        CUSTOMER_ID_COL, *(score(m).alias(f"v{v}") for v, m in models.items())
    )
    unpivoted_df = scores_df.select(
        CUSTOMER_ID_COL,
        explode_records(
            {MODEL_VERSION_COL: lit(v).cast("bigint"), SCORE_COL: col(f"v{v}")}
            for v in models
        ),
        col(f"v{pinned_version}").alias("pinned_score"),
    )
    label_differs = predicts_purchase(col(SCORE_COL)) != predicts_purchase(
        col("pinned_score")
    )
    return with_predicted_label(unpivoted_df).select(
        CUSTOMER_ID_COL,
        MODEL_VERSION_COL,
        SCORE_COL,
        PREDICTION_COL,
        "pinned_score",
        label_differs.alias("label_differs"),
    )
