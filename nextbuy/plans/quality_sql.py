"""DuckDB reference queries for the data quality jobs."""

from nextbuy.plans.shared_sql import (
    NUMERIC_FEATURES,
    PINNED_ENCODER,
    CATEGORICAL_FEATURES,
    count_if,
    union_per_feature,
    metrics,
)

SCORING_INPUT_VERDICTS = f"""
SELECT customer_id,
    CASE
        WHEN coalesce(customer_id, '') = '' THEN 'missing_id'
        WHEN variants > 1 THEN 'conflicting_id'
        WHEN {" OR ".join(f"isinf({name}::DOUBLE)" for name in NUMERIC_FEATURES)} THEN 'infinite_feature'
        WHEN copy_no > 0 THEN 'repeat'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS variants, unnest(range(copies)) AS copy_no
    FROM (SELECT *, count(*) AS copies FROM scoring_customers GROUP BY ALL)
)
"""

PREDICTION_COVERAGE = """
SELECT customer_id, coalesce(inputs, 0) AS input_rows, coalesce(scores, 0) AS score_rows,
    CASE WHEN score_rows = 0 THEN 'unscored' WHEN input_rows = 0 THEN 'orphan' ELSE 'repeated' END
        AS problem
FROM (SELECT customer_id, count(*) AS inputs FROM scoring_customers GROUP BY ALL)
FULL JOIN (SELECT customer_id, count(*) AS scores FROM published_scores GROUP BY ALL)
    USING (customer_id)
WHERE customer_id IS NOT NULL AND (input_rows <> 1 OR score_rows <> 1)
"""

_LEAKAGE_COLUMNS = ("synthetic_true_propensity", "next_30d_spend")
_LABELLED_NUMERIC_VALUES = union_per_feature(
    NUMERIC_FEATURES + _LEAKAGE_COLUMNS,
    """SELECT '{name}' AS column_name, {filled}::DOUBLE AS propensity_score, purchased_next_30d AS y
       FROM training_customers WHERE y IN (0, 1)""",
)
LEAKAGE_SCREEN = f"""
SELECT column_name, roc_auc, greatest(roc_auc, 1 - roc_auc) AS separation,
    column_name IN {_LEAKAGE_COLUMNS} AS is_dropped
FROM {metrics(_LABELLED_NUMERIC_VALUES, "column_name")}
"""

TARGET_AUDIT = """
SELECT purchased_next_30d AS stored_target,
    EXISTS (
        FROM purchases p
        WHERE p.customer_id = c.customer_id AND purchased_at::DATE
            - (SELECT mode(signup_date + tenure_days) FROM training_customers) BETWEEN 0 AND 29
    )::INT AS observed_target,
    count(*) AS row_count
FROM training_customers c WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

FEATURE_REDUNDANCY = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
        * REPLACE (last_purchase_date - DATE '1970-01-01' AS last_purchase_date)
    FROM training_customers
), cells AS (
    SELECT row_no, name, if(isfinite(value), value, NULL) AS value
    FROM {union_per_feature(
        (*NUMERIC_FEATURES, "last_purchase_date"),
        "SELECT row_no, '{name}' AS name, {name}::DOUBLE AS value FROM numbered",
    )}
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells a JOIN cells b USING (row_no) WHERE a.name < b.name GROUP BY ALL
"""

_RAW_NUMERIC_VALUES = union_per_feature(
    NUMERIC_FEATURES,
    """SELECT 'training' AS source, '{name}' AS feature, {name}::DOUBLE AS value
       FROM training_customers
       UNION ALL SELECT 'scoring', '{name}', {name}::DOUBLE FROM scoring_customers""",
)
NUMERIC_FEATURE_PROFILE = f"""
SELECT source, feature, count(*) AS row_count, {count_if("value IS NULL")} AS null_rows,
    {count_if("isnan(value)")} AS nan_rows, {count_if("isinf(value)")} AS infinite_rows,
    {count_if("value = 0")} AS zero_rows, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
    avg(if(isinf(value), NULL, coalesce(finite, 0))) AS filled_mean
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM {_RAW_NUMERIC_VALUES}) GROUP BY ALL
"""

_SCORING_CATEGORIES = union_per_feature(
    CATEGORICAL_FEATURES,
    "SELECT customer_id, '{name}' AS feature, {filled} AS category FROM scoring_customers",
)
UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    count(*) / (SELECT count(*) FROM scoring_customers) AS row_share
FROM {_SCORING_CATEGORIES} JOIN {PINNED_ENCODER} USING (feature)
WHERE NOT list_contains(categories, category) GROUP BY feature, category
"""
