"""Jobs that explain the pinned model's predictions on the scoring dataset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from nextbuy.operators.explain import (
    contributions,
    partial_dependence_curves,
    mean_contributions,
    permuted_feature_aucs,
    top_positive_contributions,
)
from nextbuy.operators.losses import staged_losses
from nextbuy.workspace import ConfigSource, Workspace


def score_contributions(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Decompose each prediction's margin into exact per-feature Shapley values.

    Columns ``c0``, ``c1``, ... follow encoder slot order and, with ``base_value``, sum to the margin.
    """
    workspace = Workspace(spark, setup)
    _, model = workspace.registry.load_pinned()
    return contributions(workspace.read("scoring_customers"), model)


def feature_attribution(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Rank features by mean absolute contribution to the margin. Labels are not required."""
    workspace = Workspace(spark, setup)
    _, model = workspace.registry.load_pinned()
    return mean_contributions(workspace.read("scoring_customers"), model)


def score_reasons(
    spark: SparkSession, setup: ConfigSource, count: int = 3
) -> DataFrame:
    """Return each predicted buyer's top positive contributions to guide campaign messaging."""
    workspace = Workspace(spark, setup)
    _, model = workspace.registry.load_pinned()
    return top_positive_contributions(workspace.read("scoring_customers"), model, count)


def partial_dependence(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute the mean score as each numeric feature varies from low to high."""
    workspace = Workspace(spark, setup)
    _, model = workspace.registry.load_pinned()
    return partial_dependence_curves(workspace.read("scoring_customers"), model)


def permutation_importance(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Rank features by the drop in AUC when each is permuted across customers."""
    workspace = Workspace(spark, setup)
    _, model = workspace.registry.load_pinned()
    return permuted_feature_aucs(
        workspace.read_labelled("scoring_customers"), model, workspace.config.seed
    )


def boosting_round_curve(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute log loss and accuracy per boosting round and flag the round with the lowest loss."""
    workspace = Workspace(spark, setup)
    _, model = workspace.registry.load_pinned()
    curve_df = staged_losses(workspace.read_labelled("scoring_customers"), model)
    # An unpartitioned window is safe because the curve has only one row per tree.
    is_best = row_number().over(Window.orderBy("log_loss", "tree_count")) == 1
    return curve_df.select(
        "tree_count", "log_loss", "accuracy", is_best.alias("is_best")
    )
