"""DuckDB reference queries for the campaign jobs."""

from nextbuy.plans.shared_sql import (
    ALL_RUNS,
    BEST_PUBLISHED_SCORES,
    RUN_AT,
    count_if,
    ratio,
)

AUDIENCE_DECISIONS = f"""
SELECT customer_id, propensity_score, CASE
    WHEN NOT EXISTS (FROM scoring_customers c WHERE c.customer_id = s.customer_id)
        THEN 'not_a_customer'
    WHEN customer_id IN (SELECT customer_id FROM scoring_customers WHERE email_opt_in IS NOT TRUE)
        THEN 'no_consent'
    WHEN customer_id IN (
        SELECT customer_id
        FROM campaign_contacts, (SELECT min({RUN_AT}) AS run_at FROM published_scores)
        WHERE is_control IS NOT TRUE
            AND contacted_at >= run_at - INTERVAL 720 HOUR AND contacted_at < run_at
    ) THEN 'resting'
    WHEN ('0x' || substr(md5('next_offer:' || customer_id), 1, 8))::BIGINT % 100 < 10 THEN 'control'
    ELSE 'contact' END AS decision
FROM {BEST_PUBLISHED_SCORES} s WHERE propensity_score > 0.5
"""

_TREATED = ratio("contacted_buyers", "contacted")
_CONTROL = ratio("control_buyers", "controls")
UPLIFT_BY_DECILE = f"""
WITH members AS (
    FROM campaign_contacts
    WHERE campaign IS NOT NULL AND customer_id IS NOT NULL AND is_control IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign, customer_id ORDER BY contacted_at, contact_id
    ) = 1
), described AS (
    SELECT *,
        (SELECT propensity_score FROM {ALL_RUNS} s
         WHERE s.customer_id = m.customer_id AND {RUN_AT} <= contacted_at
         ORDER BY {RUN_AT} DESC, propensity_score DESC LIMIT 1) AS score,
        EXISTS (FROM purchases p
                WHERE p.customer_id = m.customer_id AND purchased_at >= contacted_at
                    AND purchased_at < contacted_at + INTERVAL 720 HOUR) AS bought
    FROM members m
), tiled AS (
    SELECT *, if(score IS NULL, 0, ntile(10) OVER (
        PARTITION BY campaign, score IS NULL ORDER BY score DESC, customer_id
    ))::INT AS decile
    FROM described
)
SELECT campaign, decile,
    {count_if("NOT is_control")} AS contacted, {count_if("is_control")} AS controls,
    {count_if("bought AND NOT is_control")} AS contacted_buyers,
    {count_if("bought AND is_control")} AS control_buyers,
    {_TREATED} - {_CONTROL} AS uplift,
    sqrt({_TREATED} * (1 - {_TREATED}) / contacted + {_CONTROL} * (1 - {_CONTROL}) / controls)
        AS std_error
FROM tiled GROUP BY campaign, decile
"""
