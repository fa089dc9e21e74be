"""DuckDB SQL reference queries for the monitoring jobs."""

from nextbuy.plans.shared_sql import (
    ALL_RUNS,
    NUMERIC_FEATURES,
    RUN_AT,
    SCORE_BIN,
    CATEGORICAL_FEATURES,
    count_if,
    union_per_feature,
    tile,
)

_PSI = """sum((greatest(s, 0.0001) - greatest(t, 0.0001))
    * ln(greatest(s, 0.0001) / greatest(t, 0.0001)))"""


def _consecutive_runs(scores: str) -> str:
    return f"""(
        SELECT scored_at, lag(scored_at) OVER (ORDER BY {RUN_AT}) AS previous_scored_at
        FROM (SELECT DISTINCT scored_at FROM {scores}) QUALIFY previous_scored_at IS NOT NULL
    )"""


FEATURE_DRIFT = f"""
WITH customers AS (
    SELECT *, true AS trains FROM training_customers
    UNION ALL BY NAME SELECT *, false AS trains FROM scoring_customers
),
numbers AS {union_per_feature(
    NUMERIC_FEATURES, "SELECT trains, '{name}' AS feature, {filled}::DOUBLE AS value FROM customers"
)},
cuts AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS at
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM numbers WHERE trains GROUP BY 1)
), binned AS (
    SELECT trains, feature, len([cut FOR cut IN cuts.at IF cut < value])::VARCHAR AS bin
    FROM numbers JOIN cuts USING (feature)
    UNION ALL FROM {union_per_feature(CATEGORICAL_FEATURES, "SELECT trains, '{name}', {filled} FROM customers")}
)
SELECT feature, count(*) AS bins, {_PSI} AS psi
FROM (
    SELECT feature,
        {count_if("trains")} / (SELECT count(*) FROM training_customers) AS t,
        {count_if("NOT trains")} / (SELECT count(*) FROM scoring_customers) AS s
    FROM binned GROUP BY feature, bin
)
GROUP BY feature
"""

SCORE_DRIFT = f"""
WITH weighted AS (
    SELECT scored_at AS run, propensity_score, 1 / count(*) OVER (PARTITION BY scored_at) AS weight
    FROM {ALL_RUNS}
), compared AS (
    SELECT scored_at, previous_scored_at, propensity_score,
        if(run = scored_at, weight, 0) AS s, if(run = scored_at, 0, weight) AS t
    FROM {_consecutive_runs(ALL_RUNS)} JOIN weighted ON run IN (scored_at, previous_scored_at)
), bins AS (
    SELECT scored_at, previous_scored_at, {SCORE_BIN}, fsum(s) AS s, fsum(t) AS t
    FROM compared GROUP BY ALL
), gaps AS (
    SELECT scored_at, sum(s - t) OVER (PARTITION BY scored_at ORDER BY propensity_score) AS gap
    FROM compared
)
FROM (SELECT scored_at, previous_scored_at, {_PSI} AS psi FROM bins GROUP BY ALL)
JOIN (SELECT scored_at, max(abs(gap)) AS ks_distance FROM gaps GROUP BY ALL) USING (scored_at)
"""

SCORE_RUN_AUDIT = f"""
WITH members AS (
    SELECT DISTINCT scored_at, customer_id FROM {ALL_RUNS} WHERE customer_id IS NOT NULL
), lost AS (
    SELECT runs.scored_at, customer_id
    FROM {_consecutive_runs(ALL_RUNS)} runs JOIN members ON members.scored_at = previous_scored_at
    EXCEPT FROM members
)
SELECT scored_at, model_version, status, coalesce(status = 'READY', false) AS is_ready,
    count(*) AS score_rows, {count_if("customer_id IS NULL")} AS null_id_rows,
    {count_if("propensity_label = 1")} AS positive_rows, avg(propensity_score) AS mean_score,
    count(DISTINCT customer_id) AS customers,
    (SELECT count(*) FROM lost WHERE lost.scored_at = scores.scored_at) AS lost_customers
FROM {ALL_RUNS} scores LEFT JOIN model_versions USING (model_version)
GROUP BY scored_at, model_version, status
"""

DECILE_MIGRATION = f"""
WITH deciles AS (
    SELECT scored_at, customer_id, {tile(10, "scored_at")} AS decile
    FROM (
        SELECT scored_at, customer_id, max(propensity_score) AS propensity_score
        FROM {ALL_RUNS} WHERE customer_id IS NOT NULL GROUP BY ALL
    )
), runs AS {_consecutive_runs("deciles")}
SELECT scored_at, coalesce(earlier.decile, 0) AS from_decile,
    coalesce(later.decile, 0) AS to_decile, count(*) AS customers
FROM (
    SELECT runs.scored_at, customer_id, decile
    FROM runs JOIN deciles ON deciles.scored_at = previous_scored_at
) earlier
FULL JOIN (FROM deciles SEMI JOIN runs USING (scored_at)) later USING (scored_at, customer_id)
GROUP BY ALL
"""
