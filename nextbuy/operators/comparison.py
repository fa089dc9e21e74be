"""Rank-based comparisons of paired scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    SCORE_COL,
    TRUE_PROPENSITY_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.numeric import correlation
from nextbuy.functions.reshape import explode_records
from nextbuy.operators.ordering import with_running_totals
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from nextbuy.sources.scratch import materialize


def with_cdf_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add each row's empirical CDF values within its group.

    For each value column and each named condition, adds ``<column>_<name>``: among the group's rows
    that meet the condition, the fraction with a lower value, counting ties as half.
    """
    df = materialize(df)
    counts_df = (
        df.select(
            "*",
            explode_records(
                {"_column": name, "_value": col(name)} for name in value_cols
            ),
        )
        .groupBy(*group_cols, "_column", "_value")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    totals_df = with_running_totals(
        counts_df, [*group_cols, "_column"], ["_value"], list(conditions)
    )
    cdf_exprs = {
        name: try_divide(col(f"running_{name}") - col(name) / 2, col(f"total_{name}"))
        for name in conditions
    }
    result_df = df
    for column in value_cols:
        lookup_df = totals_df.filter(col("_column") == column).select(
            *group_cols,
            col("_value").alias(column),
            *(cdf.alias(f"{column}_{name}") for name, cdf in cdf_exprs.items()),
        )
        join_keys = [*group_cols, column]
        result_df = salted_lookup_join(
            result_df, lookup_df, join_keys, hot=detect_hot_keys(df, join_keys)
        )
    return result_df


def compare_auc_with_pinned(scored_df: DataFrame, pinned_version: int) -> DataFrame:
    """Return each other version's AUC gain over the pinned version, with DeLong's standard error.

    Both AUCs use only customers scored by both versions, so the error accounts for correlation.
    """
    max_scores_df = (
        scored_df.filter(col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(MODEL_VERSION_COL, CUSTOMER_ID_COL)
        .agg(F.max(SCORE_COL).alias(SCORE_COL), F.max(LABEL_COL).alias(LABEL_COL))
    )
    is_pinned = col(MODEL_VERSION_COL) == pinned_version
    challengers_df = max_scores_df.filter(~is_pinned).select(
        MODEL_VERSION_COL, CUSTOMER_ID_COL, col(SCORE_COL).alias("own")
    )
    pinned_df = max_scores_df.filter(is_pinned).select(
        CUSTOMER_ID_COL, LABEL_COL, col(SCORE_COL).alias("pinned")
    )
    is_positive = col(LABEL_COL) == 1
    class_conditions = {"positives": is_positive, "negatives": ~is_positive}
    pairs_df = challengers_df.join(pinned_df, CUSTOMER_ID_COL).drop(CUSTOMER_ID_COL)
    cdf_df = with_cdf_values(
        pairs_df, [MODEL_VERSION_COL], ["own", "pinned"], class_conditions
    )

    def placement_value(score_col: str) -> Column:
        negatives_cdf = col(f"{score_col}_negatives")
        return when(is_positive, negatives_cdf).otherwise(
            1 - col(f"{score_col}_positives")
        )

    challenger_auc, pinned_auc = (
        avg(when(is_positive, placement_value(c))) for c in ("own", "pinned")
    )
    placement_diff = placement_value("own") - placement_value("pinned")
    variance = sum(
        try_divide(var_samp(when(in_class, placement_diff)), count_if(in_class))
        for in_class in class_conditions.values()
    )
    return cdf_df.groupBy(MODEL_VERSION_COL).agg(
        count("*").alias("customers"),
        challenger_auc.alias("roc_auc"),
        pinned_auc.alias("pinned_roc_auc"),
        (challenger_auc - pinned_auc).alias("auc_gain"),
        sqrt(variance).alias("std_error"),
    )


def true_propensity_metrics(scored_customers_df: DataFrame) -> DataFrame:
    """Return one row of error and correlation metrics comparing scores with the true propensity."""
    ground_truth_df = scored_customers_df.filter(col(TRUE_PROPENSITY_COL).isNotNull())
    pairs_df = ground_truth_df.select(
        col(SCORE_COL).alias("score"), (col(TRUE_PROPENSITY_COL) / 100).alias("truth")
    )
    ranked_df = with_cdf_values(pairs_df, [], ["score", "truth"], {"rank": lit(True)})
    error = col("score") - col("truth")
    return ranked_df.agg(
        count("*").alias("row_count"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mean_abs_error"),
        correlation(col("score"), col("truth")).alias("pearson"),
        correlation(col("score_rank"), col("truth_rank")).alias("spearman"),
    )
