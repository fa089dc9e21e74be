"""DuckDB reference query for the calibration table."""

from nextbuy.plans.shared_sql import HOLDOUT, SCORE_BIN

CALIBRATION_TABLE = f"""
WITH bands AS (
    SELECT model_version, {SCORE_BIN} AS score_bin, count(*) AS row_count,
        avg(propensity_score) AS mean_score, avg(y) AS observed_rate
    FROM {HOLDOUT} GROUP BY ALL
), gaps AS (
    SELECT model_version,
        sum(abs(mean_score - observed_rate) * row_count) / sum(row_count) AS calibration_error
    FROM bands GROUP BY ALL
), losses AS (
    SELECT model_version, avg(pow(propensity_score - y, 2)) AS brier_score,
        avg(-ln(if(y = 1, p, 1 - p))) AS log_loss
    FROM (SELECT *, least(greatest(propensity_score, 0.000001), 0.999999) AS p FROM {HOLDOUT})
    GROUP BY ALL
)
FROM bands JOIN gaps USING (model_version) JOIN losses USING (model_version)
"""
