"""DuckDB SQL reference queries for the observed outcome jobs."""

from nextbuy.plans.shared_sql import (
    ALL_RUNS,
    RUN_AT,
    SCORE_BIN,
    count_if,
    metrics,
    ratio,
    tile,
)

_PURCHASES = "(SELECT DISTINCT * FROM purchases)"
_SPEND = "coalesce(sum(amount), 0)::DECIMAL(22, 2)"


def _best_scores_per_run(scores: str) -> str:
    return f"""(
        SELECT scored_at, {RUN_AT} AS run_at, customer_id, max(propensity_score) AS propensity_score
        FROM {scores} WHERE customer_id IS NOT NULL GROUP BY ALL
    )"""


OBSERVED_OUTCOMES = f"""
SELECT scored_at, s.customer_id, propensity_score, (count(purchase_id) > 0)::INT AS purchased,
    count(purchase_id) AS purchase_count, {_SPEND} AS spend, min(purchased_at) AS first_purchase_at
FROM {_best_scores_per_run("score_history")} s
LEFT JOIN {_PURCHASES} p ON p.customer_id = s.customer_id
    AND purchased_at >= run_at AND purchased_at < run_at + INTERVAL 720 HOUR
GROUP BY ALL
"""

OBSERVED_LIFT_BY_RUN = f"""
SELECT scored_at, bucket, count(*) AS total, {count_if("purchased = 1")} AS buyers, baseline,
    buyers / total AS actual_cvr, {ratio("actual_cvr", "baseline")} AS lift
FROM (
    SELECT *, {tile(10, "scored_at")} AS bucket,
        avg(purchased) OVER (PARTITION BY scored_at) AS baseline
    FROM ({OBSERVED_OUTCOMES})
)
GROUP BY scored_at, bucket, baseline
"""

SCORE_DECAY = f"""
WITH windows AS (
    SELECT *, run_at + to_days(age_days) AS opens, opens + INTERVAL 30 DAY AS closes
    FROM (SELECT *, unnest([0, 30, 60]) AS age_days FROM {_best_scores_per_run("score_history")})
), labelled AS (
    SELECT *, EXISTS (
        FROM purchases p
        WHERE p.customer_id = w.customer_id AND purchased_at >= opens AND purchased_at < closes
    )::INT AS y
    FROM windows w WHERE closes <= (SELECT max(purchased_at) FROM purchases)
)
SELECT scored_at, age_days, row_count AS customers, positives AS buyers, roc_auc, precision_value,
    recall_value
FROM {metrics("labelled", "scored_at, age_days")}
"""

SPEND_BY_PRIOR_SCORE = f"""
SELECT date_trunc('month', purchased_at)::DATE AS purchase_month,
    if(propensity_score IS NULL, -1, {SCORE_BIN}) AS score_bin, count(*) AS purchase_count,
    count(DISTINCT p.customer_id) AS buyers, {_SPEND} AS spend
FROM {_PURCHASES} p
ASOF LEFT JOIN {_best_scores_per_run(ALL_RUNS)} s
    ON p.customer_id = s.customer_id AND purchased_at >= run_at
GROUP BY ALL
"""
