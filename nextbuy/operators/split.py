"""Deterministic train/validation splits and folds based on a hash of the customer ID.

Unlike ``randomSplit``, this does not depend on row order or file layout, so separate jobs get the
same splits and no customer appears in both training and validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from nextbuy.columns import CUSTOMER_ID_COL
from nextbuy.functions.buckets import hash_bucket
from nextbuy.functions.numeric import integer_divide

DEFAULT_SEED = 42
TRAINING_PERCENT = 80


def is_training_row(seed: int = DEFAULT_SEED) -> Column:
    """Return true for about 80% of customers; the rest form the validation set."""
    return hash_bucket(col(CUSTOMER_ID_COL), seed) < TRAINING_PERCENT


def assign_split(seed: int = DEFAULT_SEED) -> Column:
    """Assign each customer to the ``train`` or ``validation`` split."""
    return when(is_training_row(seed), "train").otherwise("validation").alias("side")


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each customer a zero-based fold. With five folds, the last is the validation set."""
    return integer_divide(
        hash_bucket(col(CUSTOMER_ID_COL), seed) * num_folds, 100
    ).cast("int")
