"""DuckDB SQL reference queries for the model version comparison jobs."""

from nextbuy.plans.shared_sql import (
    SPLIT_BUCKET,
    LABELLED_SCORING,
    PINNED_ENCODER,
    CATEGORICAL_FEATURES,
    union_per_feature,
    metrics,
    scoring_cte,
)

BEST_VERSION = f"""
{scoring_cte(LABELLED_SCORING, "status = 'READY'")}
SELECT model_version, row_count, roc_auc, accuracy, pinned AS was_pinned,
    if(roc_auc IS NULL, pinned, row_number() OVER (ORDER BY roc_auc DESC, model_version DESC) = 1)
        AS is_chosen
FROM {metrics("scored", "model_version, pinned")}
"""


def _category_counts(relation: str) -> str:
    unpivoted = union_per_feature(
        CATEGORICAL_FEATURES,
        f"SELECT '{{name}}' AS feature, {{filled}} AS category FROM {relation}",
    )
    return f"(SELECT feature, category, count(*) AS row_count FROM {unpivoted} GROUP BY ALL)"


_TRAINING_SPLIT = (
    f"training_customers WHERE purchased_next_30d IN (0, 1) AND {SPLIT_BUCKET} < 80"
)
VOCABULARY_CHANGES = f"""
WITH trained AS (
    SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, category) - 1)::INT
        AS new_index
    FROM {_category_counts(_TRAINING_SPLIT)}
), pinned AS (
    SELECT feature, unnest(categories) AS category,
        (generate_subscripts(categories, 1) - 1)::INT AS pinned_index
    FROM {PINNED_ENCODER}
)
SELECT feature, category, new_index, pinned_index,
    CASE WHEN pinned_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped'
         WHEN new_index = pinned_index THEN 'same' ELSE 'moved' END AS change,
    coalesce(t.row_count, 0) AS train_rows, coalesce(s.row_count, 0) AS scoring_rows
FROM (FROM trained FULL JOIN pinned USING (feature, category)) t
LEFT JOIN {_category_counts("scoring_customers")} s USING (feature, category)
"""
