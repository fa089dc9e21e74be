"""Model evaluation jobs. Rows with an unknown target are excluded."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.columns import MODEL_VERSION_COL
from nextbuy.operators.bootstrap import bootstrap_confidence_intervals
from nextbuy.operators.comparison import (
    true_propensity_metrics,
    compare_auc_with_pinned,
)
from nextbuy.operators.metrics import (
    approximate_roc_auc,
    best_thresholds,
    class_report,
    curve_points,
    curve_summaries,
    validation_summary,
)
from nextbuy.operators.ranking import with_best_score
from nextbuy.operators.segments import metrics_by_segment
from nextbuy.workspace import ConfigSource, Workspace


def validation_metrics(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute each version's confusion matrix, exact ROC-AUC, accuracy, F1, precision and recall."""
    return validation_summary(
        Workspace(spark, setup).read_labelled("holdout_scores"), [MODEL_VERSION_COL]
    )


def classification_report(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute each version's per-class and average precision, recall and F1."""
    return class_report(
        Workspace(spark, setup).read_labelled("holdout_scores"), [MODEL_VERSION_COL]
    )


def threshold_curves(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute each version's full ROC and precision-recall curves, one point per distinct score."""
    return curve_points(
        Workspace(spark, setup).read_labelled("holdout_scores"), [MODEL_VERSION_COL]
    )


def best_f1_threshold(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Find each version's best threshold by F1. With imbalanced classes it is rarely 0.5."""
    return best_thresholds(
        Workspace(spark, setup).read_labelled("holdout_scores"), [MODEL_VERSION_COL]
    )


def average_precision(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute each version's average precision, more informative than AUC if positives are rare."""
    return curve_summaries(
        Workspace(spark, setup).read_labelled("holdout_scores"), [MODEL_VERSION_COL]
    )


def approx_roc_auc(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Estimate each version's ROC-AUC to within 0.002, in one pass and without a sort."""
    return approximate_roc_auc(
        Workspace(spark, setup).read_labelled("holdout_scores"), [MODEL_VERSION_COL]
    )


def bootstrap_metric_intervals(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Bootstrap 95% confidence intervals for each version's five metrics to show sampling error."""
    workspace = Workspace(spark, setup)
    return bootstrap_confidence_intervals(
        workspace.read_labelled("holdout_scores"),
        [MODEL_VERSION_COL],
        workspace.config.seed,
    )


def paired_auc_comparison(
    spark: SparkSession, setup: ConfigSource, model: str | None = None
) -> DataFrame:
    """Compare each version's AUC with the pinned version's on the customers scored by both.

    A gain below about two standard errors is not statistically significant. ``model`` names the
    model behind the holdout scores, defaulting to that of ``model_versions``, then the handle's.
    """
    workspace = Workspace(spark, setup)
    pinned_version = workspace.registry.pinned(
        model or workspace.registry.production_name()
    ).model_version
    return compare_auc_with_pinned(
        workspace.read_labelled("holdout_scores"), pinned_version
    )


def segment_metrics(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Evaluate the published scores per category to find segments where the model underperforms."""
    workspace = Workspace(spark, setup)
    customers = workspace.read_labelled("scoring_customers")
    scores = workspace.read("published_scores")
    return metrics_by_segment(
        customers, scores, workspace.rules.text_features(customers)
    )


def score_truth_agreement(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compare the published scores with the ground-truth propensity, by value and by rank."""
    workspace = Workspace(spark, setup)
    scored = with_best_score(
        workspace.read("scoring_customers"), workspace.read("published_scores")
    )
    return true_propensity_metrics(scored)
