"""Jobs that monitor production features and scores before labels are available."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators.drift import feature_stability, score_stability
from nextbuy.operators.runs import approximate_reach, audit_runs, decile_transitions
from nextbuy.workspace import ConfigSource, Workspace


def feature_drift(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Measure drift in each feature between the training and scoring tables.

    By convention, a population stability index (PSI) below 0.1 indicates no significant drift,
    and a value above 0.25 warrants retraining.
    """
    workspace = Workspace(spark, setup)
    training_df = workspace.read("training_customers")
    scoring_df = workspace.read("scoring_customers")
    return feature_stability(training_df, scoring_df, workspace.rules)


def score_drift(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Measure drift in the score distribution between consecutive runs."""
    return score_stability(Workspace(spark, setup).read_all_runs())


def score_run_audit(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Summarise scoring runs to identify those that were incomplete or used a non-ready model.

    Status is looked up by each run's model name and version, regardless of the pinned version.
    """
    workspace = Workspace(spark, setup)
    return audit_runs(workspace.read_all_runs(), workspace.registry.versions)


def decile_migration(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Count decile transitions between consecutive runs; high turnover disrupts campaigns."""
    return decile_transitions(Workspace(spark, setup).read_all_runs())


def approx_customer_reach(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Estimate cumulative distinct counts of scored customers and predicted buyers at each run."""
    return approximate_reach(Workspace(spark, setup).read_all_runs())
