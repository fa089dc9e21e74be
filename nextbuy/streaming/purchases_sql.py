"""DuckDB reference queries for the final output of the purchase streaming jobs."""

from nextbuy.plans.shared_sql import RUN_AT, ratio, tile

_CONVERSION_JOIN_CONDITION = f"""p.customer_id = s.customer_id
    AND purchased_at >= {RUN_AT} AND purchased_at < {RUN_AT} + INTERVAL 720 HOUR"""

CONVERSIONS = f"""
SELECT DISTINCT scored_at, purchase_id, p.customer_id, model_version, purchased_at, amount
FROM score_history s JOIN purchases p ON {_CONVERSION_JOIN_CONDITION} WHERE propensity_label = 1
"""

LIVE_LIFT = f"""
WITH deciles AS (
    SELECT *, {tile(10)} AS bucket
    FROM (
        SELECT scored_at, customer_id, max(propensity_score) AS propensity_score
        FROM published_scores WHERE customer_id IS NOT NULL GROUP BY ALL
    )
)
SELECT *, buyers / total AS actual_cvr,
    {ratio("actual_cvr", "sum(buyers) OVER () / sum(total) OVER ()")} AS lift
FROM (
    SELECT bucket, count(DISTINCT s.customer_id) AS total, count(DISTINCT p.customer_id) AS buyers,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS spend
    FROM deciles s LEFT JOIN (SELECT DISTINCT * FROM purchases) p ON {_CONVERSION_JOIN_CONDITION} GROUP BY ALL
)
"""
