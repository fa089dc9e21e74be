"""Column expressions for scores, margins and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from nextbuy.columns import (
    DECISION_THRESHOLD,
    TRUE_PROPENSITY_COL,
    TRUE_PROPENSITY_THRESHOLD,
)
from nextbuy.functions.numeric import clip

SCORE_BINS = 10
# Scores are clipped to [epsilon, 1 - epsilon] before taking logarithms.
_LOGIT_EPSILON = 1e-6
# Lower bound applied to bin proportions before taking logarithms.
_MIN_PSI_PROPORTION = 1e-4


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def logit(score: Column) -> Column:
    """Convert a probability to log-odds. The result is finite even for exactly 0 and 1."""
    probability = clip(score, _LOGIT_EPSILON, 1 - _LOGIT_EPSILON)
    return log(probability / (1 - probability))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of a binary label from log-odds, avoiding overflow."""
    error_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(error_margin)))


def predicts_purchase(score: Column) -> Column:
    """Return true where the score exceeds the decision threshold."""
    return score > DECISION_THRESHOLD


def is_true_buyer() -> Column:
    """Return whether the true propensity exceeds the buyer threshold, or false if it is null."""
    return coalesce(col(TRUE_PROPENSITY_COL) > TRUE_PROPENSITY_THRESHOLD, lit(False))


def score_bin(score: Column) -> Column:
    """Assign the score to an equal-width bin, 0 to 9. A score of 1 maps to 9; null stays null."""
    return (
        when(score >= 1, SCORE_BINS - 1)
        .otherwise(floor(score * SCORE_BINS))
        .cast("int")
    )


def psi_term(proportion: Column, baseline_proportion: Column) -> Column:
    """Compute one bin's contribution to the population stability index (PSI)."""
    current = greatest(proportion, lit(_MIN_PSI_PROPORTION))
    baseline = greatest(baseline_proportion, lit(_MIN_PSI_PROPORTION))
    return (current - baseline) * log(current / baseline)
