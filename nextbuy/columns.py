"""Column names and business constants shared by all jobs.

Internal columns start with an underscore. Sanitised input names never do, so they cannot collide.
"""

CUSTOMER_ID_COL = "customer_id"
SCORE_COL = "propensity_score"
PREDICTION_COL = "propensity_label"
MODEL_VERSION_COL = "model_version"
SCORED_AT_COL = "scored_at"
TRUE_PROPENSITY_COL = "synthetic_true_propensity"
FUTURE_SPEND_COL = "next_30d_spend"

# Ground-truth label (always 0 or 1), regardless of the target column's name in the source table.
LABEL_COL = "_label"

PREDICTION_COLUMNS = (
    CUSTOMER_ID_COL,
    SCORE_COL,
    PREDICTION_COL,
    "model_name",
    MODEL_VERSION_COL,
    SCORED_AT_COL,
)

# Placeholder for missing string values.
UNKNOWN = "UNKNOWN"
# A customer is predicted to buy when the score is strictly above this.
DECISION_THRESHOLD = 0.5
# A customer counts as a true buyer when the true propensity (0 to 100) is strictly above this.
TRUE_PROPENSITY_THRESHOLD = 50
# A score is the probability of a purchase within this many days.
HORIZON_DAYS = 30
