"""DuckDB reference queries for the final output of the change streaming jobs."""

from nextbuy.plans.shared_sql import (
    NUMERIC_FEATURES,
    PINNED_ENCODER,
    PREPARED_COLUMNS,
    CATEGORICAL_FEATURES,
    count_if,
    fill_nulls,
    scoring_cte,
)

_DISTINCT_CHANGES = "(SELECT DISTINCT * FROM scoring_changes)"
_IS_UPSERT = "change_type = 'upsert'"

FEATURE_LOG = f"""
SELECT change_id, changed_at, {PREPARED_COLUMNS}
FROM {_DISTINCT_CHANGES} WHERE {_IS_UPSERT} AND customer_id IS NOT NULL
"""

SCORE_LOG = f"""
{scoring_cte(_DISTINCT_CHANGES)}
SELECT change_id, customer_id, changed_at, propensity_score, propensity_label, model_version
FROM scored WHERE {_IS_UPSERT}
"""

LIVE_PREDICTIONS = f"""
{scoring_cte(_DISTINCT_CHANGES)}
SELECT customer_id, change_id, changed_at, propensity_score, propensity_label, model_version
FROM scored WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND {_IS_UPSERT}
"""

LABEL_FLIPS = f"""
{scoring_cte(_DISTINCT_CHANGES)}
SELECT change_id, customer_id, changed_at, lag(propensity_score) OVER history AS previous_score,
    propensity_score, propensity_label
FROM scored WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at, change_id)
QUALIFY {_IS_UPSERT} AND lag(change_type) OVER history = 'upsert'
    AND lag(propensity_label) OVER history <> propensity_label
"""

_IMPUTED_VALUE_COUNT = " + ".join(
    [f"({name} IS NULL)::INT" for name in CATEGORICAL_FEATURES]
    + [f"coalesce(isnan({name}::DOUBLE), true)::INT" for name in NUMERIC_FEATURES]
)
_UNSEEN_CATEGORY_COUNT = " + ".join(f"""(NOT list_contains(
        (SELECT categories FROM {PINNED_ENCODER} WHERE feature = '{name}'), {fill_nulls(name)}
    ))::INT""" for name in CATEGORICAL_FEATURES)
SCORING_MONITOR = f"""
{scoring_cte(_DISTINCT_CHANGES)}
SELECT date_trunc('hour', changed_at) AS hour_start,
    {count_if(_IS_UPSERT)} AS upserts,
    {count_if("change_type = 'delete'")} AS deletes,
    {count_if("received_at > changed_at + INTERVAL 3600 SECOND")} AS late_changes,
    sum(if({_IS_UPSERT}, {_IMPUTED_VALUE_COUNT}, 0))::BIGINT AS filled_values,
    sum(if({_IS_UPSERT}, {_UNSEEN_CATEGORY_COUNT}, 0))::BIGINT AS unseen_values,
    {count_if(f"{_IS_UPSERT} AND propensity_score > 0.5")} AS positive_rows,
    avg(propensity_score) FILTER ({_IS_UPSERT}) AS mean_score
FROM scored GROUP BY 1
"""
