"""DDL schemas for streaming sources, stored models and experiment runs."""

CHANGES = """
    change_id bigint, change_type string, changed_at timestamp_ntz, received_at timestamp_ntz,
    customer_id string, customer_name string, age int, region string, household_size smallint,
    signup_date date, tenure_days int, loyalty_tier string, acquisition_channel string,
    favorite_category string, last_purchase_date date, days_since_last_purchase int,
    order_count_365d bigint, total_spend double, avg_order_value double, spend_trend double,
    site_visits_30d int, cart_adds_30d int, email_opt_in boolean, email_open_rate float,
    store_credit decimal(10,2)
"""

PURCHASES = """
    purchase_id bigint, customer_id string, purchased_at timestamp_ntz, amount decimal(12,2)
"""

PREDICTIONS = """
    customer_id string, propensity_score double, propensity_label int, model_name string,
    model_version bigint, scored_at string
"""

MODEL_VERSIONS = """
    model_version bigint, model_name string, status string, pinned boolean, model_uri string,
    run_id string, registered_at timestamp_ntz, max_depth int, learning_rate double,
    n_estimators int, base_margin double
"""

# If a categorical slot's list is empty, its categories are stored in the vocabularies table.
MODEL_ENCODERS = (
    "model_version bigint, slot int, feature string, categories array<string>"
)

MODEL_VOCABULARIES = (
    "model_version bigint, feature string, category string, category_index int"
)

MODEL_TREES = """
    model_version bigint, tree_no int,
    nodes array<struct<
        slot int, threshold double, left_node int, right_node int, weight double, cover bigint
    >>
"""

EXPERIMENT_RUNS = """
    run_id string, parent_run_id string, trial int, wave int, model_name string,
    model_version bigint, max_depth int, learning_rate double, n_estimators int, train_rows bigint,
    val_rows bigint, val_roc_auc double, val_accuracy double, val_f1 double, val_precision double,
    val_recall double, logged_at string
"""
