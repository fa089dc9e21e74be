"""DuckDB reference queries for the scoring jobs."""

from nextbuy.plans.shared_sql import scoring_cte

# Excludes scored_at because it is the run timestamp.
CUSTOMER_SCORES = f"""
{scoring_cte("scoring_customers")}
SELECT customer_id, propensity_score, propensity_label, model_name, model_version FROM scored
"""

READY_VERSION_SCORES = f"""
{scoring_cte("scoring_customers", "status = 'READY'")}
SELECT customer_id, model_version, propensity_score, propensity_label,
    max(propensity_score) FILTER (pinned) OVER (PARTITION BY row_no) AS pinned_score,
    (propensity_score > 0.5) <> (pinned_score > 0.5) AS label_differs
FROM scored
"""

_REFRESHED_CUSTOMERS = """(
    SELECT * EXCLUDE (days_since_last_purchase),
        (as_of_date - last_purchase_date)::INT AS days_since_last_purchase
    FROM (
        SELECT c.* REPLACE (greatest(last_purchase_date, latest) AS last_purchase_date),
            (SELECT max(purchased_at)::DATE + 1 FROM purchases) AS as_of_date
        FROM scoring_customers c
        LEFT JOIN (SELECT customer_id, max(purchased_at)::DATE AS latest FROM purchases GROUP BY 1)
            USING (customer_id)
    )
)"""
REFRESHED_RECENCY_SCORES = f"""
{scoring_cte(_REFRESHED_CUSTOMERS)}
SELECT customer_id, as_of_date, last_purchase_date, days_since_last_purchase,
    propensity_score, propensity_label
FROM scored
"""
