"""DuckDB SQL reference queries for the incremental jobs."""

from nextbuy.plans.shared_sql import (
    ALL_RUNS,
    LATEST_CHANGES,
    PREPARED_COLUMNS,
    RUN_AT,
    count_if,
    scoring_cte,
)

_LATEST_UPSERTS = f"(FROM {LATEST_CHANGES} WHERE change_type = 'upsert')"

MERGED_FEATURES = f"""
SELECT {PREPARED_COLUMNS} FROM scoring_customers ANTI JOIN scoring_changes USING (customer_id)
UNION ALL
SELECT {PREPARED_COLUMNS} FROM {_LATEST_UPSERTS}
"""

# Excludes scored_at because its value for rescored rows depends on when the job runs.
RESCORED_PREDICTIONS = f"""
{scoring_cte(_LATEST_UPSERTS)}
SELECT customer_id, propensity_score, propensity_label, model_name, model_version, true AS rescored
FROM scored
UNION ALL
SELECT customer_id, propensity_score, propensity_label, model_name, model_version, false
FROM published_scores ANTI JOIN scoring_changes USING (customer_id)
"""

DAILY_SCORE_SUMMARY = f"""
{scoring_cte("(FROM scoring_customers UNION ALL BY NAME FROM scoring_changes)")},
dates AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS score_date
    FROM scoring_changes
), applied AS (
    FROM dates JOIN scored ON changed_at::DATE <= score_date AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY score_date, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), standing AS (
    FROM applied WHERE change_type = 'upsert'
    UNION ALL
    FROM (FROM dates, scored WHERE change_id IS NULL)
    ANTI JOIN applied USING (score_date, customer_id)
)
SELECT score_date, count(row_no) AS score_rows, count(change_id) AS changed_rows,
    {count_if("propensity_score > 0.5")} AS positive_rows, avg(propensity_score) AS mean_score
FROM dates LEFT JOIN standing USING (score_date) GROUP BY ALL
"""

SCORE_TIMELINE = f"""
SELECT customer_id, valid_from, lead(valid_from) OVER timeline AS valid_to, model_version,
    propensity_score, (propensity_score > 0.5)::INT AS propensity_label,
    lag(propensity_score) OVER timeline AS previous_score
FROM (
    SELECT customer_id, {RUN_AT} AS valid_from, model_version,
        max(propensity_score) AS propensity_score
    FROM {ALL_RUNS} WHERE customer_id IS NOT NULL GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
"""
