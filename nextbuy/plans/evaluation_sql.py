"""DuckDB SQL reference queries for the evaluation jobs."""

from nextbuy.plans.shared_sql import (
    BEST_PUBLISHED_SCORES,
    HOLDOUT,
    LABELLED_SCORING,
    CATEGORICAL_FEATURES,
    count_if,
    union_per_feature,
    metrics,
    midrank,
    ratio,
)

_METRICS_BY_VERSION = metrics(HOLDOUT, "model_version")

VALIDATION_METRICS = f"""
SELECT model_version, row_count AS val_rows, tp, fp, fn, tn, roc_auc AS val_roc_auc,
    accuracy AS val_accuracy, f1_value AS val_f1, precision_value AS val_precision,
    recall_value AS val_recall
FROM {_METRICS_BY_VERSION}
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_version, class::VARCHAR AS entry,
        {ratio("hits", "called", "0")} AS precision_value,
        {ratio("hits", "support", "0")} AS recall_value,
        {ratio("2 * precision_value * recall_value", "precision_value + recall_value", "0")}
            AS f1_value,
        support
    FROM (
        SELECT model_version, class, {count_if("y = class")} AS support,
            {count_if("(propensity_score > 0.5)::INT = class")} AS called,
            {count_if("(propensity_score > 0.5)::INT = class AND y = class")} AS hits
        FROM (SELECT *, unnest([0, 1]) AS class FROM {HOLDOUT}) GROUP BY ALL
    )
)
FROM classes
UNION ALL
SELECT model_version, 'macro', avg(precision_value), avg(recall_value), avg(f1_value),
    sum(support)::BIGINT
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted', sum(precision_value * support) / sum(support),
    sum(recall_value * support) / sum(support), sum(f1_value * support) / sum(support),
    sum(support)::BIGINT
FROM classes GROUP BY model_version
"""

_THRESHOLDS = f"""(
    SELECT DISTINCT model_version, propensity_score AS threshold,
        {count_if("y = 1")} OVER at_or_above AS tp,
        {count_if("y = 0")} OVER at_or_above AS fp,
        {count_if("y = 1")} OVER (PARTITION BY model_version) AS positives,
        {count_if("y = 0")} OVER (PARTITION BY model_version) AS negatives
    FROM {HOLDOUT}
    WINDOW at_or_above AS (PARTITION BY model_version ORDER BY propensity_score DESC)
)"""

THRESHOLD_CURVES = f"""
SELECT model_version, threshold, tp, fp, {ratio("tp", "positives")} AS true_positive_rate,
    {ratio("fp", "negatives")} AS false_positive_rate, tp / (tp + fp) AS precision_value
FROM {_THRESHOLDS}
"""

BEST_F1_THRESHOLD = f"""
SELECT model_version, threshold, tp, fp, positives - tp AS fn,
    2 * tp / (tp + fp + positives) AS best_f1, default_f1
FROM {_THRESHOLDS}
JOIN (SELECT model_version, f1_value AS default_f1 FROM {_METRICS_BY_VERSION}) USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY best_f1 DESC, threshold DESC) = 1
"""

AVERAGE_PRECISION = f"""
SELECT model_version, avg(precision_value) FILTER (y = 1) AS average_precision, avg(y) AS base_rate,
    max(abs(true_positive_rate - false_positive_rate)) AS ks_statistic
FROM (SELECT *, propensity_score AS threshold FROM {HOLDOUT})
JOIN ({THRESHOLD_CURVES}) USING (model_version, threshold)
GROUP BY model_version
"""

_SEGMENTS = union_per_feature(
    CATEGORICAL_FEATURES,
    "SELECT '{name}' AS feature, {filled} AS category, propensity_score, y FROM scored",
)
SEGMENT_METRICS = f"""
WITH scored AS (FROM {LABELLED_SCORING} JOIN {BEST_PUBLISHED_SCORES} USING (customer_id))
SELECT feature, category, row_count, positives, roc_auc, accuracy, precision_value, recall_value,
    f1_value
FROM {metrics(_SEGMENTS, "feature, category")}
"""


def _delong_placement(score_col: str) -> str:
    other_class_below = f"{midrank(score_col, 'model_version')} - {midrank(score_col, 'model_version, y')}"
    other_class_count = """count(*) OVER (PARTITION BY model_version)
        - count(*) OVER (PARTITION BY model_version, y)"""
    return f"if(y = 1, {ratio(other_class_below, other_class_count)}, 1 - {ratio(other_class_below, other_class_count)})"


PAIRED_AUC_COMPARISON = f"""
WITH best AS (
    SELECT model_version, customer_id, max(propensity_score) AS score, max(y) AS y,
        model_version = (SELECT model_version FROM model_versions WHERE pinned) AS is_pinned
    FROM {HOLDOUT} GROUP BY model_version, customer_id
), pairs AS (
    SELECT a.model_version, b.y, a.score AS own_score, b.score AS pinned_score
    FROM best a JOIN best b USING (customer_id) WHERE b.is_pinned AND NOT a.is_pinned
)
SELECT model_version, count(*) AS customers,
    avg(own) FILTER (y = 1) AS roc_auc, avg(pinned) FILTER (y = 1) AS pinned_roc_auc,
    roc_auc - pinned_roc_auc AS auc_gain,
    sqrt(var_samp(own - pinned) FILTER (y = 1) / {count_if("y = 1")}
       + var_samp(own - pinned) FILTER (y = 0) / {count_if("y = 0")}) AS std_error
FROM (
    SELECT *, {_delong_placement("own_score")} AS own, {_delong_placement("pinned_score")} AS pinned FROM pairs
)
GROUP BY model_version
"""

SCORE_TRUTH_AGREEMENT = f"""
SELECT count(*) AS row_count, avg(score - truth) AS mean_error,
    avg(abs(score - truth)) AS mean_abs_error,
    nullif(corr(score, truth), 'nan') AS pearson,
    nullif(corr(score_rank, truth_rank), 'nan') AS spearman
FROM (
    SELECT *, {midrank("score")} AS score_rank, {midrank("truth")} AS truth_rank
    FROM (
        SELECT propensity_score AS score, synthetic_true_propensity / 100 AS truth
        FROM scoring_customers JOIN {BEST_PUBLISHED_SCORES} USING (customer_id) WHERE truth IS NOT NULL
    )
)
"""
