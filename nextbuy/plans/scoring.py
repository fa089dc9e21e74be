"""Batch scoring jobs for the full customer base.

Each job loads its model first, so it fails before writing anything if the version is not ready.
"""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    SCORE_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.time import utc_now_iso
from nextbuy.operators.outcomes import with_current_recency
from nextbuy.operators.scoring import compare_versions, build_predictions
from nextbuy.plans.preparation import prepare_scoring_features
from nextbuy.sources.registry import ModelVersion
from nextbuy.workspace import ConfigSource, Workspace

_RECENCY_COLUMNS = ("as_of_date", "last_purchase_date", "days_since_last_purchase")


def write_predictions(workspace: Workspace, version: ModelVersion) -> DataFrame:
    """Prepare the scoring features, score them with ``version`` and overwrite ``predictions``."""
    model = workspace.registry.load(version)
    features_df = prepare_scoring_features(workspace.spark, workspace.config)
    return workspace.table("predictions").replace(
        build_predictions(features_df, model, version, utc_now_iso())
    )


def score_customers(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Predict the purchase probability for every scoring row with the pinned model.

    Writes ``scoring_features`` and overwrites ``predictions``.
    """
    workspace = Workspace(spark, setup)
    return write_predictions(workspace, workspace.registry.pinned())


def score_with_ready_versions(
    spark: SparkSession, setup: ConfigSource, model: str | None = None
) -> DataFrame:
    """Score with every ready version and flag labels that differ from the pinned version's.

    ``model`` is the model name. It defaults to the one in ``model_versions``, then the handle's.
    Writes ``version_scores``, partitioned by version. Does not modify the live predictions.
    """
    workspace = Workspace(spark, setup)
    pinned_version = workspace.registry.pinned(
        model or workspace.registry.production_name()
    )
    pinned_version.require_ready()
    models = workspace.registry.load_all(
        workspace.registry.ready_versions(pinned_version.model_name)
    )
    scores_df = compare_versions(
        workspace.read("scoring_customers"), models, pinned_version.model_version
    )
    return workspace.table("version_scores").replace(
        scores_df, partition_by=MODEL_VERSION_COL
    )


def refresh_recency_and_score(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Recompute days since last purchase from ``purchases`` and rescore customers.

    Recency is the feature that goes stale fastest. Overwrites ``predictions``, which also records
    the dates used.
    """
    workspace = Workspace(spark, setup)
    version, model = workspace.registry.load_pinned()
    customers_df = with_current_recency(
        workspace.read("scoring_customers"), workspace.read("purchases")
    )
    predictions_df = build_predictions(
        customers_df, model, version, utc_now_iso(), keep=_RECENCY_COLUMNS
    )
    return (
        workspace.table("predictions")
        .replace(predictions_df)
        .select(CUSTOMER_ID_COL, *_RECENCY_COLUMNS, SCORE_COL, PREDICTION_COL)
    )
