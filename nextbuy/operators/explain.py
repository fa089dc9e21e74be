"""Model explainability: Shapley values, partial dependence and permutation importance."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from nextbuy.columns import CUSTOMER_ID_COL, LABEL_COL, SCORE_COL
from nextbuy.functions.names import column
from nextbuy.functions.reshape import explode_records
from nextbuy.functions.scores import predicts_purchase, sigmoid
from nextbuy.models.model import BoostedTreeModel
from nextbuy.models.shapley import expected_margin, shapley_values
from nextbuy.operators.metrics import classification_metrics
from nextbuy.operators.ordering import RANK, with_rank
from nextbuy.operators.quantiles import exact_quantiles
from nextbuy.operators.scoring import make_batch_udf, score
from nextbuy.operators.vocabulary import encode, with_category_indices
from nextbuy.session import task_count
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small, small_frame

GRID_PERCENTS = (10, 30, 50, 70, 90)


def contributions(df: DataFrame, model: BoostedTreeModel) -> DataFrame:
    """Decompose each row's margin into a shared ``base_value`` and one Shapley value per slot."""
    shapley_udf = make_batch_udf(model, _margin_and_shapley_values, many=True)
    encoded_df = _repartition_evenly(encode(df, model.encoder, CUSTOMER_ID_COL))
    parts = col("parts")
    return encoded_df.withColumn(
        "parts", shapley_udf(*model.encoder.slot_names)
    ).select(
        CUSTOMER_ID_COL,
        parts[0].alias("margin"),
        lit(expected_margin(model)).alias("base_value"),
        *(
            parts[slot + 1].alias(f"c{slot}")
            for slot in range(len(model.encoder.slots))
        ),
    )


def mean_contributions(df: DataFrame, model: BoostedTreeModel) -> DataFrame:
    """Compute the mean and mean absolute Shapley value of each feature."""
    return contributions(df, model).agg(
        explode_records(
            {
                "feature": feature,
                "mean_contribution": avg(f"c{slot}"),
                "mean_abs_contribution": avg(F.abs(f"c{slot}")),
            }
            for slot, feature in enumerate(model.encoder.features)
        )
    )


def top_positive_contributions(
    df: DataFrame, model: BoostedTreeModel, top_n: int
) -> DataFrame:
    """Return up to ``top_n`` of the largest positive contributions for each row predicted to buy."""
    feature_cols = map(column, model.encoder.features)
    indexed_df = with_category_indices(
        df.select(CUSTOMER_ID_COL, *feature_cols), model.encoder
    )
    # Materialize so that the optimizer does not rewrite the filter for every encoded alias.
    predicted_buyers_df = materialize(
        indexed_df.filter(predicts_purchase(score(model)))
    )
    contribution_structs = (
        struct(col(f"c{slot}").alias("contribution"), lit(feature).alias("feature"))
        for slot, feature in enumerate(model.encoder.features)
    )
    top_contributions = F.slice(
        sort_array(array(*contribution_structs), asc=False), 1, top_n
    )
    return (
        contributions(predicted_buyers_df, model)
        .select(
            CUSTOMER_ID_COL,
            sigmoid(col("margin")).alias(SCORE_COL),
            posexplode(top_contributions),
        )
        .filter(col("col.contribution") > 0)
        .withColumn("reason_rank", col("pos") + 1)
        .select(
            CUSTOMER_ID_COL, SCORE_COL, "reason_rank", "col.feature", "col.contribution"
        )
    )


def partial_dependence_curves(
    df: DataFrame, model: BoostedTreeModel, percentiles: Sequence[int] = GRID_PERCENTS
) -> DataFrame:
    """Compute the mean score with each numeric feature in turn fixed at each given percentile."""
    encoded_df = _repartition_evenly(encode(df, model.encoder))
    numeric_cols = [slot.feature for slot in model.encoder.slots if not slot.is_text]
    quantiles = exact_quantiles(df, numeric_cols, parts=100)
    grid = [
        {
            "feature": f,
            "percent": p,
            "grid_value": quantiles[f].get(p),
            "positive_rows": 0,
        }
        for f in numeric_cols
        for p in percentiles
    ]
    if any(quantiles.values()):
        get_slot = model.encoder.features.index
        values_by_slot = {
            get_slot(f): [quantiles[f][p] for p in percentiles] for f in numeric_cols
        }
        margins_udf = make_batch_udf(
            model, partial(_margins_on_grid, values_by_slot), many=True
        )
        probability = sigmoid(col("margin"))
        grid_stats_df = (
            encoded_df.select(
                posexplode(margins_udf(*encoded_df.columns)).alias("point", "margin")
            )
            .groupBy("point")
            .agg(
                avg(probability).alias("mean_score"),
                count_if(predicts_purchase(probability)).alias("positive_rows"),
            )
        )
        for row in collect_small(grid_stats_df):
            grid[row["point"]].update(row)
    schema = "feature string, percent int, grid_value double, mean_score double, positive_rows long"
    return small_frame(df.sparkSession, grid, schema)


def permuted_feature_aucs(
    df: DataFrame, model: BoostedTreeModel, seed: int
) -> DataFrame:
    """Compute the AUC on labelled data before and after permuting each feature across all rows."""
    slot_names = model.encoder.slot_names
    encoded_df = encode(df, model.encoder, LABEL_COL).select(*slot_names, LABEL_COL)
    row_count = encoded_df.count()
    margins_udf = make_batch_udf(model, _permuted_feature_margins, many=True)
    variants_df = with_permuted_columns(encoded_df, row_count, slot_names, seed).select(
        LABEL_COL,
        posexplode(margins_udf(*slot_names, *(f"donor.{s}" for s in slot_names))).alias(
            "variant", "margin"
        ),
    )
    scored_df = variants_df.withColumn(SCORE_COL, sigmoid(col("margin")))
    metrics = collect_small(classification_metrics(scored_df, ["variant"]))
    auc_by_variant = {row["variant"]: row["roc_auc"] for row in metrics}
    records = [
        {
            "feature": f,
            "row_count": row_count,
            "base_auc": auc_by_variant.get(0),
            "shuffled_auc": auc_by_variant.get(i),
        }
        for i, f in enumerate(model.encoder.features, start=1)
    ]
    schema = "feature string, row_count bigint, base_auc double, shuffled_auc double"
    auc_drop = col("base_auc") - col("shuffled_auc")
    return small_frame(df.sparkSession, records, schema).withColumn(
        "auc_drop", auc_drop
    )


def with_permuted_columns(
    df: DataFrame, row_count: int, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``donor`` struct of ``columns`` permuted across rows, using each source row once.

    Rows are ranked by a hash of their values, which is pseudorandom and independent of file
    layout. Duplicate rows get adjacent ranks, so the target rank is the source rank times a large
    stride, modulo the row count. This spreads duplicates evenly across the table.
    """
    stride = int(row_count * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, row_count) > 1:
        stride += 1
    hashed_df = df.withColumns(
        {"_draw": xxhash64(lit(seed), *df.columns), "_origin": spark_partition_id()}
    )
    ranked_df = with_rank(hashed_df, [], ["_draw", "_origin"]).select(*df.columns, RANK)
    target_rank = (col(RANK).cast("decimal(19,0)") * stride % max(row_count, 1)).cast(
        "bigint"
    ) + 1
    permuted_df = ranked_df.select(
        target_rank.alias(RANK), struct(*columns).alias("donor")
    )
    num_partitions = task_count(df.sparkSession)
    return (
        ranked_df.repartition(num_partitions, RANK)
        .join(permuted_df.hint("merge"), RANK)
        .drop(RANK)
    )


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Balance partitions: file sizes vary, and explaining a row costs far more than shuffling it."""
    return df.repartition(task_count(df.sparkSession))


def _margin_and_shapley_values(
    model: BoostedTreeModel, batch: np.ndarray
) -> np.ndarray:
    return np.vstack([model.margins(batch), shapley_values(model, batch)])


def _margins_on_grid(
    grid: dict[int, list[float]], model: BoostedTreeModel, batch: np.ndarray
) -> np.ndarray:
    """Compute margins with one slot at a time set to each of its grid values."""
    ones = np.ones(batch.shape[1])
    margins = [
        model.margins_with(batch, slot, np.outer(values, ones))
        for slot, values in grid.items()
    ]
    return np.vstack(margins)


def _permuted_feature_margins(model: BoostedTreeModel, both: np.ndarray) -> np.ndarray:
    """Return the baseline margins, followed by the margins with each slot permuted in turn."""
    original, permuted = np.split(both, 2)
    permuted_margins = (
        model.margins_with(original, slot, permuted[[slot]])
        for slot in range(len(original))
    )
    return np.vstack([model.margins(original), *permuted_margins])
