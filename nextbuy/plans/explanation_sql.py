"""DuckDB SQL reference queries for the explanation jobs."""

from nextbuy.plans.shared_sql import LABELLED_SCORING, scoring_cte

LOSS_BY_TREE_COUNT = f"""
{scoring_cte(LABELLED_SCORING)},
stages AS (
    SELECT row_no, tree_no + 1 AS tree_count,
        sum(weight) OVER (PARTITION BY row_no ORDER BY tree_no) AS weights
    FROM reached
    UNION ALL SELECT row_no, 0, 0 FROM numbered
), chances AS (
    SELECT tree_count, y, 1 / (1 + exp(-((SELECT base_margin FROM chosen) + weights))) AS p
    FROM stages JOIN numbered USING (row_no)
)
SELECT *, row_number() OVER (ORDER BY log_loss, tree_count) = 1 AS is_best
FROM (
    SELECT tree_count, avg(-ln(if(y = 1, p, 1 - p))) AS log_loss,
        avg(((p > 0.5)::INT = y)::INT) AS accuracy
    FROM chances GROUP BY ALL
)
"""
