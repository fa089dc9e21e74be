"""Exact classification metrics for scored, labelled rows, for any number of groups of any size.

Inputs must contain ``SCORE_COL`` and ``LABEL_COL``; ``group_cols`` names the grouping columns. Rows
are first aggregated to label counts per distinct score, so tied scores add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from nextbuy.columns import LABEL_COL, SCORE_COL
from nextbuy.functions.numeric import zero_if_null, safe_divide
from nextbuy.functions.reshape import array_literal, explode_records
from nextbuy.functions.scores import predicts_purchase
from nextbuy.operators.ordering import (
    SLICE,
    preceding_slices_window,
    running_slice_window,
    with_running_totals,
    repartition_by_slice,
    with_range_slice,
)

METRICS = ("roc_auc", "accuracy", "f1", "precision", "recall")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
# The ``validation_summary`` values for an empty group.
EMPTY_VALIDATION_SUMMARY = {
    **dict.fromkeys(["val_rows", *CONFUSION_COLUMNS], 0),
    **{f"val_{name}": None if name == "roc_auc" else 0.0 for name in METRICS},
}


def label_counts_by_score(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    return scored_df.groupBy(*group_cols, SCORE_COL).agg(
        count_if(col(LABEL_COL) == 1).alias("positives"),
        count_if(col(LABEL_COL) == 0).alias("negatives"),
    )


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``positives``, ``CONFUSION_COLUMNS`` and ``METRICS`` per group.

    ROC-AUC gives tied scores half credit and is null if only one class is present. Precision,
    recall and F1 refer to the positive (buyer) class. Metrics other than ROC-AUC are 0 if undefined.
    """
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = (
        F.sum(negatives).over(running_slice_window(group_cols, [SCORE_COL]))
        - negatives / 2
    )
    predicted = predicts_purchase(col(SCORE_COL)).cast("int")
    slice_stats_df = (
        repartition_by_slice(
            with_range_slice(
                label_counts_by_score(scored_df, group_cols), group_cols, [SCORE_COL]
            )
        )
        .withColumn("wins", positives * negatives_below)
        .groupBy(*group_cols, SLICE)
        .agg(
            *(F.sum(name).alias(name) for name in ("wins", "positives", "negatives")),
            F.sum(positives * predicted).alias("tp"),
            F.sum(negatives * predicted).alias("fp"),
        )
    )
    return merge_slice_metrics(slice_stats_df, group_cols)


def merge_slice_metrics(
    slice_stats_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates of consecutive score ranges into per-group metrics.

    Each input row has ``SLICE``, ``positives``, ``negatives``, ``tp``, ``fp`` and ``wins``: the
    number of pairs within the slice where the positive scores higher, with ties counted as half.
    """
    sum_cols = ("wins", "positives", "negatives", "tp", "fp")
    wins, positives, negatives, tp, fp = map(col, sum_cols)
    preceding_negatives = zero_if_null(
        F.sum(negatives).over(preceding_slices_window(group_cols))
    )
    totals_df = (
        slice_stats_df.withColumn(
            "wins", wins + positives.cast("double") * preceding_negatives
        )
        .groupBy(*group_cols)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in sum_cols))
    )
    fn = positives - tp
    tn = negatives - fp
    row_count = positives + negatives
    return totals_df.select(
        *group_cols,
        row_count.alias("row_count"),
        positives,
        tp,
        fp,
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(wins, positives.cast("double") * negatives).alias("roc_auc"),
        safe_divide(tp + tn, row_count).alias("accuracy"),
        _f1(tp, fp, fn).alias("f1"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, positives).alias("recall"),
    )


def validation_summary(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the metrics under their recorded names, such as ``val_rows`` and ``val_f1``."""
    return classification_metrics(scored_df, group_cols).select(
        *group_cols,
        col("row_count").alias("val_rows"),
        *CONFUSION_COLUMNS,
        *(col(name).alias(f"val_{name}") for name in METRICS),
    )


def class_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and support-weighted averages."""
    actual = col(LABEL_COL) == 1
    predicted = predicts_purchase(col(SCORE_COL))
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    counts_df = scored_df.groupBy(*group_cols).agg(
        *(count_if(c).alias(n) for n, c in zip(CONFUSION_COLUMNS, conditions))
    )
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision_value": safe_divide(true_pos, true_pos + false_pos),
            "recall_value": safe_divide(true_pos, true_pos + false_neg),
            "f1_value": _f1(true_pos, false_pos, false_neg),
        }

    neg_metrics = compute_class_metrics(tn, fn, fp)
    pos_metrics = compute_class_metrics(tp, fp, fn)
    neg_support = tn + fp
    pos_support = tp + fn
    row_count = tp + fp + fn + tn
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics
    }
    weighted_avg = {
        name: (neg_metrics[name] * neg_support + pos_metrics[name] * pos_support)
        / row_count
        for name in pos_metrics
    }
    entries = [
        {"entry": "0", **neg_metrics, "support": neg_support},
        {"entry": "1", **pos_metrics, "support": pos_support},
        {"entry": "macro", **macro_avg, "support": row_count},
        {"entry": "weighted", **weighted_avg, "support": row_count},
    ]
    return counts_df.select(*group_cols, explode_records(entries))


def curve_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a threshold."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return _confusion_by_threshold(scored_df, group_cols).select(
        *group_cols,
        "threshold",
        tp,
        fp,
        try_divide(tp, tp + fn).alias("true_positive_rate"),
        try_divide(fp, fp + tn).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_value"),
    )


def best_thresholds(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's F1-optimal threshold (highest on ties) and the default threshold's F1."""
    f1 = _f1(col("tp"), col("fp"), col("fn"))
    threshold_above_default = when(
        predicts_purchase(col("threshold")), col("threshold")
    )
    best_df = (
        _confusion_by_threshold(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max(struct(f1.alias("best_f1"), "threshold", "tp", "fp", "fn")).alias(
                "best"
            ),
            coalesce(min_by(f1, threshold_above_default), lit(0.0)).alias("default_f1"),
        )
    )
    best_cols = (f"best.{name}" for name in ("threshold", "tp", "fp", "fn", "best_f1"))
    return best_df.select(*group_cols, *best_cols, "default_f1")


def curve_summaries(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute average precision, its baseline (the purchase rate) and the KS statistic per group."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    recall_gain = try_divide("positives", tp + fn)
    tpr_minus_fpr = try_divide(tp, tp + fn) - try_divide(fp, fp + tn)
    return (
        _confusion_by_threshold(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(recall_gain * tp / (tp + fp)).alias("average_precision"),
            F.max((tp + fn) / (tp + fp + fn + tn)).alias("base_rate"),
            F.max(F.abs(tpr_minus_fpr)).alias("ks_statistic"),
        )
    )


def approximate_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC within ``max_error`` in one pass, shuffling only two sketches per group.

    Each class is approximated by evenly spaced quantiles of its scores. The spacing and the quantile
    sketch each shift a class's distribution by at most a quarter of ``max_error``. The bound is on
    rank error, so it also holds for tied or tightly clustered scores.
    """
    num_quantiles = int(2 / max_error)
    probabilities = array_literal(
        [(k + 0.5) / num_quantiles for k in range(num_quantiles)], "double"
    )
    sketches_df = scored_df.groupBy(*group_cols, LABEL_COL).agg(
        count("*").alias("rows"),
        percentile_approx(SCORE_COL, probabilities, 2 * num_quantiles).alias("scores"),
    )
    is_positive = col(LABEL_COL) == 1
    counts_df = (
        sketches_df.withColumn(SCORE_COL, explode("scores"))
        .groupBy(*group_cols, SCORE_COL)
        .agg(
            count_if(is_positive).alias("positive_points"),
            count_if(~is_positive).alias("negative_points"),
            F.max(when(is_positive, col("rows"))).alias("positives"),
            F.max(when(~is_positive, col("rows"))).alias("negatives"),
        )
    )
    negatives = col("negative_points")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy(SCORE_COL))
        - negatives / 2
    )
    pair_count = F.sum("positive_points") * F.sum(negatives)
    return (
        counts_df.withColumn("wins", col("positive_points") * negatives_below)
        .groupBy(*group_cols)
        .agg(
            *(
                zero_if_null(F.max(name)).alias(name)
                for name in ("positives", "negatives")
            ),
            try_divide(F.sum("wins"), pair_count).alias("roc_auc"),
        )
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def _confusion_by_threshold(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts_df = label_counts_by_score(scored_df, group_cols)
    totals_df = with_running_totals(
        counts_df, group_cols, [desc(SCORE_COL)], ["positives", "negatives"]
    )
    return totals_df.select(
        *group_cols,
        col(SCORE_COL).alias("threshold"),
        "positives",
        col("running_positives").alias("tp"),
        col("running_negatives").alias("fp"),
        (col("total_positives") - col("running_positives")).alias("fn"),
        (col("total_negatives") - col("running_negatives")).alias("tn"),
    )
