"""DuckDB SQL fragments shared by the statements of several jobs.

The statements are written for plainness, not speed, and share no logic with the jobs. They assume
the standard customer table and default configuration.
"""

CATEGORICAL_FEATURES = (
    "region",
    "loyalty_tier",
    "acquisition_channel",
    "favorite_category",
)
NUMERIC_FEATURES = (
    "age",
    "tenure_days",
    "days_since_last_purchase",
    "order_count_365d",
    "total_spend",
    "avg_order_value",
    "spend_trend",
    "site_visits_30d",
    "cart_adds_30d",
    "email_open_rate",
)

SPLIT_BUCKET = (
    "('0x' || substr(md5('42:' || coalesce(customer_id, '')), 1, 8))::BIGINT % 100"
)
SPLIT_NAME = f"if({SPLIT_BUCKET} < 80, 'train', 'validation')"
IS_TRUE_BUYER = "coalesce(synthetic_true_propensity > 50, false)"
RUN_AT = "replace(scored_at, '+00:00', '')::TIMESTAMP"
SCORE_BIN = "least(floor(10 * propensity_score), 9)::INT"

ALL_RUNS = "(FROM score_history UNION ALL BY NAME FROM published_scores)"
HOLDOUT = """(
    SELECT *, purchased_next_30d AS y FROM holdout_scores WHERE purchased_next_30d IN (0, 1)
)"""
LABELLED_SCORING = """(
    SELECT *, purchased_next_30d AS y FROM scoring_customers WHERE purchased_next_30d IN (0, 1)
)"""
BEST_PUBLISHED_SCORES = """(
    SELECT customer_id, max(propensity_score) AS propensity_score
    FROM published_scores WHERE customer_id IS NOT NULL GROUP BY ALL
)"""
LATEST_CHANGES = """(
    FROM scoring_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)"""
PINNED_ENCODER = (
    "(FROM model_encoders JOIN model_versions USING (model_version) WHERE pinned)"
)


def count_if(condition: str) -> str:
    """The number of rows that meet a condition."""
    return f"count(*) FILTER ({condition})"


def ratio(numerator: str, denominator: str, otherwise: str = "NULL") -> str:
    """A quotient, or ``otherwise`` for a zero divisor."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), {otherwise})"


def fill_nulls(name: str) -> str:
    """A feature with its gaps filled."""
    if name in CATEGORICAL_FEATURES:
        return f"coalesce({name}, 'UNKNOWN')"
    return f"if({name} IS NULL OR isnan({name}::DOUBLE), 0, {name})"


def union_per_feature(names: tuple[str, ...], select: str) -> str:
    """The union of ``select`` for each name, which it mentions as ``{name}`` and ``{filled}``."""
    selects = (select.format(name=name, filled=fill_nulls(name)) for name in names)
    return f"({' UNION ALL '.join(selects)})"


_PREPARED_COLUMN_ORDER = """
    customer_id age region household_size signup_date tenure_days loyalty_tier acquisition_channel
    favorite_category days_since_last_purchase order_count_365d total_spend avg_order_value
    spend_trend site_visits_30d cart_adds_30d email_opt_in email_open_rate store_credit
"""
PREPARED_COLUMNS = ", ".join(
    (
        f"{fill_nulls(name)} AS {name}"
        if name in CATEGORICAL_FEATURES + NUMERIC_FEATURES
        else name
    )
    for name in _PREPARED_COLUMN_ORDER.split()
)

# For a customer row joined to an encoder row: the value of that slot.
SLOT_VALUE = "CASE feature {} {} END::DOUBLE".format(
    " ".join(
        f"WHEN '{name}' THEN coalesce(list_position(categories, {fill_nulls(name)}) - 1,"
        " len(categories))::DOUBLE"
        for name in CATEGORICAL_FEATURES
    ),
    " ".join(
        f"WHEN '{name}' THEN {fill_nulls(name)}::DOUBLE" for name in NUMERIC_FEATURES
    ),
)


def scoring_cte(rows: str, versions: str = "pinned") -> str:
    """A WITH clause that walks ``rows`` through the stored trees of the chosen versions.

    It defines ``scored``, the rows with each version's score and label, and ``reached``, the weight
    of the leaf that each ``row_no`` of ``numbered`` reaches in each tree.
    """
    return f"""
    WITH RECURSIVE
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {rows}),
    chosen AS (SELECT model_version, model_name, base_margin, pinned FROM model_versions
               WHERE {versions}),
    vectors AS MATERIALIZED (
        SELECT row_no, model_version, slot, {SLOT_VALUE} AS value
        FROM numbered, (FROM model_encoders SEMI JOIN chosen USING (model_version))
    ),
    tree_nodes AS MATERIALIZED (
        SELECT model_version, tree_no, generate_subscripts(nodes, 1) - 1 AS node_no,
               unnest(nodes, recursive := true)
        FROM model_trees SEMI JOIN chosen USING (model_version)
    ),
    walk AS (
        SELECT row_no, model_version, tree_no, node_no FROM numbered, tree_nodes WHERE node_no = 0
        UNION ALL
        SELECT row_no, model_version, tree_no, if(value < threshold, left_node, right_node)
        FROM walk
        JOIN tree_nodes USING (model_version, tree_no, node_no)
        JOIN vectors USING (row_no, model_version, slot)
    ),
    reached AS (
        SELECT row_no, model_version, tree_no, weight
        FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no) WHERE slot IS NULL
    ),
    scored AS (
        SELECT numbered.*, model_name, model_version, pinned,
               1 / (1 + exp(-(base_margin + weights))) AS propensity_score,
               (propensity_score > 0.5)::INT AS propensity_label
        FROM (SELECT row_no, model_version, sum(weight ORDER BY tree_no) AS weights
              FROM reached GROUP BY ALL)
        JOIN numbered USING (row_no) JOIN chosen USING (model_version)
    )
    """


def metrics(rows: str, by: str) -> str:
    """The classification metrics of rows with a score and a label ``y``; the AUC is by rank sum."""
    return f"""(
    SELECT *,
        {ratio("rank_sum - positives * (positives + 1) / 2", "positives * (fp + tn)")} AS roc_auc,
        (tp + tn) / row_count AS accuracy,
        {ratio("tp", "tp + fp", "0")} AS precision_value,
        {ratio("tp", "tp + fn", "0")} AS recall_value,
        {ratio("2 * tp", "2 * tp + fp + fn", "0")} AS f1_value
    FROM (
        SELECT {by}, count(*) AS row_count, {count_if("y = 1")} AS positives,
            sum(y * midrank) AS rank_sum,
            {count_if("y = 1 AND propensity_score > 0.5")} AS tp,
            {count_if("y = 0 AND propensity_score > 0.5")} AS fp,
            {count_if("y = 1 AND propensity_score <= 0.5")} AS fn,
            {count_if("y = 0 AND propensity_score <= 0.5")} AS tn
        FROM (SELECT *, {midrank("propensity_score", by)} AS midrank FROM {rows})
        GROUP BY {by}
    ))"""


def midrank(value: str, by: str = "true") -> str:
    """A value's rank in its group, tied values sharing their average."""
    return f"""(rank() OVER (PARTITION BY {by} ORDER BY {value})
        + (count(*) OVER (PARTITION BY {by}, {value}) - 1) / 2)"""


def tile(count: int, by: str = "true") -> str:
    """A customer's tile within their group, best scores first."""
    order = "propensity_score DESC, customer_id"
    return f"(ntile({count}) OVER (PARTITION BY {by} ORDER BY {order}))::INT"
