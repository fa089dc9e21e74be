"""DuckDB SQL reference queries for the preparation jobs."""

from nextbuy.plans.shared_sql import (
    SPLIT_BUCKET,
    NUMERIC_FEATURES,
    PINNED_ENCODER,
    PREPARED_COLUMNS,
    SPLIT_NAME,
    SLOT_VALUE,
    CATEGORICAL_FEATURES,
    fill_nulls,
    union_per_feature,
    ratio,
)

TRAINING_FEATURES = (
    f"SELECT {PREPARED_COLUMNS}, purchased_next_30d FROM training_customers"
)

SCORING_FEATURES = (
    f"SELECT {PREPARED_COLUMNS}, purchased_next_30d FROM scoring_customers"
)

COLUMN_ROLES = """
WITH described AS (
    SELECT (row_number() OVER ())::INT AS column_no, column_name,
        CASE
            WHEN column_name = 'customer_id' THEN 'key'
            WHEN column_name = 'purchased_next_30d' THEN 'target'
            WHEN column_name IN ('customer_name', 'last_purchase_date',
                                 'synthetic_true_propensity', 'next_30d_spend') THEN 'dropped'
            WHEN column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN 'numeric'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            ELSE 'ignored'
        END AS role
    FROM (DESCRIBE training_customers)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM training_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), floating AS (
    SELECT column_name FROM (DESCRIBE training_customers) WHERE column_type IN ('FLOAT', 'DOUBLE')
)
SELECT column_no, column_name AS raw_name, column_name AS clean_name, role, count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR cell IN ('nan', '-nan') AND column_name IN (FROM floating))
        AS missing_rows,
    if(role IN ('numeric', 'categorical'), missing_rows, 0) AS filled_rows
FROM described JOIN cells USING (column_name)
GROUP BY column_no, column_name, role
"""

TRAIN_VALIDATION_SPLIT = f"""
SELECT customer_id, purchased_next_30d, {SPLIT_NAME} AS side FROM training_customers
"""

_TRAINING_CATEGORIES = union_per_feature(
    CATEGORICAL_FEATURES,
    "SELECT '{name}' AS feature, {filled} AS category FROM training_customers"
    f" WHERE {SPLIT_BUCKET} < 80",
)
CATEGORY_VOCABULARY = f"""
SELECT feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index,
    count(*) AS train_rows
FROM {_TRAINING_CATEGORIES} GROUP BY feature, category
"""

_VECTOR = (
    [
        f"""coalesce(
        (SELECT category_index FROM vocabulary
         WHERE feature = '{name}' AND category = {fill_nulls(name)}),
        (SELECT count(*) FROM vocabulary WHERE feature = '{name}'))"""
        for name in CATEGORICAL_FEATURES
    ]
    + [fill_nulls(name) for name in NUMERIC_FEATURES]
)
TRAINING_FEATURE_VECTORS = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT customer_id, {SPLIT_NAME} AS side, purchased_next_30d,
    {", ".join(f"{value}::DOUBLE AS f{slot}" for slot, value in enumerate(_VECTOR))}
FROM training_customers
"""

SCORING_FEATURE_VECTORS = f"""
SELECT customer_id, {", ".join(f"vector[{slot + 1}] AS f{slot}" for slot in range(14))}
FROM (
    SELECT customer_id, list({SLOT_VALUE} ORDER BY slot) AS vector
    FROM (SELECT row_number() OVER () AS row_no, * FROM scoring_customers), {PINNED_ENCODER}
    GROUP BY row_no, customer_id
)
"""

COMPLETE_FEATURE_ROWS = f"""
SELECT customer_id, purchased_next_30d, {", ".join(f"{n}::DOUBLE AS {n}" for n in NUMERIC_FEATURES)}
FROM training_customers WHERE {" AND ".join(f"NOT isnan({n}::DOUBLE)" for n in NUMERIC_FEATURES)}
"""

PURCHASE_SNAPSHOT = f"""
WITH dated AS (
    SELECT DISTINCT *, as_of_date - purchased_at::DATE AS days_ago
    FROM (SELECT *, (max(purchased_at) OVER ())::DATE - 30 AS as_of_date FROM purchases)
)
SELECT customer_id, as_of_date, min(days_ago)::INT AS days_since_last_purchase,
    count(*) FILTER (days_ago <= 365) AS order_count_365d,
    coalesce(sum(amount), 0)::DOUBLE AS total_spend, total_spend / count(*) AS avg_order_value,
    {ratio(
        "coalesce(sum(amount) FILTER (days_ago <= 90), 0)",
        "(sum(amount) FILTER (days_ago BETWEEN 91 AND 180))::DOUBLE",
    )} AS spend_trend,
    (customer_id IN (SELECT customer_id FROM dated
                     WHERE customer_id IS NOT NULL AND days_ago BETWEEN -29 AND 0))::INT
        AS purchased_next_30d
FROM dated WHERE customer_id IS NOT NULL AND days_ago >= 1 AND received_at < as_of_date
GROUP BY customer_id, as_of_date
"""
