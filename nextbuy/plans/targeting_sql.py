"""DuckDB reference queries for the targeting jobs."""

from nextbuy.plans.shared_sql import (
    BEST_PUBLISHED_SCORES,
    IS_TRUE_BUYER,
    LABELLED_SCORING,
    count_if,
    ratio,
    tile,
)

DECILE_LIFT = f"""
WITH pairs AS (
    SELECT p.customer_id AS scored_id, propensity_label, {IS_TRUE_BUYER} AS converts,
        (ntile(10) OVER (
            ORDER BY propensity_score DESC NULLS LAST, c.customer_id, {IS_TRUE_BUYER} DESC
        ))::INT AS bucket
    FROM scoring_customers c LEFT JOIN published_scores p USING (customer_id)
)
SELECT *,
    (sum(num_positive_actual) OVER ())::BIGINT AS positive_actual_total,
    (sum(total) OVER ())::BIGINT AS total_,
    {ratio("positive_actual_total", "total_")} AS baseline,
    {ratio("num_positive_actual", "total")} AS actual_cvr,
    {ratio("actual_cvr", "baseline")} AS lift
FROM (
    SELECT bucket,
        count(DISTINCT scored_id) FILTER (converts) AS num_positive_actual,
        count(DISTINCT scored_id) AS total,
        count(DISTINCT scored_id) FILTER (propensity_label = 1) AS num_positive_predicted
    FROM pairs GROUP BY ALL
)
"""

_REGION_MEMBERS = f"""(
    SELECT coalesce(region, 'UNKNOWN') AS region, customer_id, propensity_score,
        bool_or({IS_TRUE_BUYER}) AS converts
    FROM scoring_customers JOIN {BEST_PUBLISHED_SCORES} USING (customer_id) GROUP BY 1, 2, 3
)"""

LIFT_BY_REGION = f"""
SELECT region, bucket, count(*) AS total, {count_if("converts")} AS num_positive_actual,
    {count_if("propensity_score > 0.5")} AS num_positive_predicted, baseline,
    num_positive_actual / total AS actual_cvr, {ratio("actual_cvr", "baseline")} AS lift
FROM (
    SELECT *, {tile(10, "region")} AS bucket,
        avg(converts::INT) OVER (PARTITION BY region) AS baseline
    FROM {_REGION_MEMBERS}
)
GROUP BY region, bucket, baseline
"""


def _cumulative_share(value_col: str) -> str:
    return ratio(
        f"sum({value_col}) OVER (ORDER BY percentile)", f"sum({value_col}) OVER ()"
    )


CUMULATIVE_GAINS = f"""
WITH outcomes AS (
    SELECT customer_id, propensity_score, max(y) AS y, max(coalesce(next_30d_spend, 0)) AS spend
    FROM {LABELLED_SCORING} JOIN {BEST_PUBLISHED_SCORES} USING (customer_id) GROUP BY ALL
)
SELECT *,
    {_cumulative_share("customers")} AS customer_share,
    {_cumulative_share("buyers")} AS buyer_share,
    {_cumulative_share("spend")} AS spend_share,
    buyer_share / customer_share AS cumulative_lift
FROM (
    SELECT percentile, count(*) AS customers, {count_if("y = 1")} AS buyers, sum(spend) AS spend
    FROM (SELECT *, {tile(100)} AS percentile FROM outcomes) GROUP BY ALL
)
"""

CUSTOMER_SCORE_DECILES = f"""
SELECT *, row_number() OVER (ORDER BY propensity_score DESC, customer_id) AS score_rank,
    {tile(10)} AS decile, {tile(100)} AS percentile
FROM {BEST_PUBLISHED_SCORES}
"""

TOP_CUSTOMERS_PER_REGION = f"""
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY propensity_score DESC, customer_id))::INT
        AS region_rank,
    customer_id, propensity_score
FROM {_REGION_MEMBERS} QUALIFY region_rank <= 100
"""
