"""Data quality jobs for the customer tables used in training and scoring."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, unix_date

from nextbuy.columns import CUSTOMER_ID_COL
from nextbuy.functions.names import column
from nextbuy.operators.profiling import (
    approximate_quantiles,
    number_profile,
    pairwise_correlations,
    single_column_separation,
    find_unseen_categories,
)
from nextbuy.operators.snapshots import infer_snapshot_date, target_agreement
from nextbuy.operators.validation import (
    ACCEPTED,
    find_coverage_issues,
    with_validation_status,
)
from nextbuy.workspace import ConfigSource, Workspace


def validate_scoring_input(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Validate and deduplicate the scoring input, quarantining rejected rows with a reason.

    Fails if the table is incompatible with the pinned encoder. Writes ``accepted_customers`` and
    ``quarantined_customers``, and returns the validation status of every row.
    """
    workspace = Workspace(spark, setup)
    encoder = workspace.registry.load_encoder(workspace.registry.pinned())
    validated_df = with_validation_status(workspace.read("scoring_customers"), encoder)
    is_accepted = col("verdict") == ACCEPTED
    accepted_df = workspace.table("accepted_customers").replace(
        validated_df.filter(is_accepted).drop("verdict")
    )
    quarantined_df = workspace.table("quarantined_customers").replace(
        validated_df.filter(~is_accepted)
    )
    return quarantined_df.select(CUSTOMER_ID_COL, "verdict").union(
        accepted_df.select(CUSTOMER_ID_COL, lit(ACCEPTED))
    )


def prediction_coverage(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Return customers who were not scored exactly once. An empty result means the check passed."""
    workspace = Workspace(spark, setup)
    return find_coverage_issues(
        workspace.read("scoring_customers"), workspace.read("published_scores")
    )


def leakage_screen(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Measure how well each raw numeric column predicts the target on its own.

    Near-perfect separation in a column that is not dropped suggests target leakage.
    """
    workspace = Workspace(spark, setup)
    return single_column_separation(
        workspace.read("training_customers"), workspace.rules
    )


def target_audit(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Check training labels against purchases in the 30-day window from the snapshot date.

    Late-arriving purchases leave buyers labelled 0, which biases model scores downward.
    """
    workspace = Workspace(spark, setup)
    training_df = workspace.read("training_customers")
    return target_agreement(
        training_df,
        workspace.read("purchases"),
        infer_snapshot_date(training_df),
        workspace.rules.target,
    )


def feature_redundancy(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Correlate the numeric features and last purchase date pairwise to find redundant features."""
    workspace = Workspace(spark, setup)
    training_df = workspace.read("training_customers")
    feature_cols = {
        name: column(name) for name in workspace.rules.number_features(training_df)
    }
    if "last_purchase_date" in training_df.columns:
        feature_cols["last_purchase_date"] = unix_date(to_date("last_purchase_date"))
    return pairwise_correlations(training_df, feature_cols)


def numeric_feature_profile(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Profile numeric training and scoring features, including how imputation shifts each mean."""
    return _profile_training_and_scoring(Workspace(spark, setup), number_profile)


def approx_feature_quantiles(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Estimate quantiles of numeric training and scoring features to detect outliers and drift."""
    return _profile_training_and_scoring(Workspace(spark, setup), approximate_quantiles)


def unseen_categories(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Return unseen scoring categories, which the pinned encoder maps to a single unknown index."""
    workspace = Workspace(spark, setup)
    encoder = workspace.registry.load_encoder(workspace.registry.pinned())
    return find_unseen_categories(workspace.read("scoring_customers"), encoder)


def _profile_training_and_scoring(
    workspace: Workspace, profile_fn: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    def profile_source(source: str) -> DataFrame:
        customers_df = workspace.read(f"{source}_customers")
        profile_df = profile_fn(
            customers_df, workspace.rules.number_features(customers_df)
        )
        return profile_df.select(lit(source).alias("source"), "*")

    return profile_source("training").union(profile_source("scoring"))
