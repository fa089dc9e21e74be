"""Jobs that measure and correct score calibration, so that scores match observed purchase rates."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.columns import CUSTOMER_ID_COL, SCORE_COL, MODEL_VERSION_COL
from nextbuy.operators.calibration import (
    apply_isotonic,
    apply_sigmoids,
    fit_isotonic,
    fit_sigmoids,
    reliability_table,
)
from nextbuy.workspace import ConfigSource, Workspace


def calibration_table(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compare each model version's scores with observed purchase rates per score bin."""
    return reliability_table(Workspace(spark, setup).read_labelled("holdout_scores"))


def sigmoid_calibration(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Fit a two-parameter sigmoid (Platt scaling) on each model version's holdout scores.

    Writes ``sigmoid_corrections``.
    """
    workspace = Workspace(spark, setup)
    corrections = fit_sigmoids(workspace.read_labelled("holdout_scores"))
    return workspace.table("sigmoid_corrections").replace(corrections)


def sigmoid_calibrated_scores(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Calibrate the published scores with a sigmoid fitted on their version's holdout scores.

    Unlike isotonic regression, a sigmoid introduces no new ties. Writes ``sigmoid_corrections`` and
    overwrites ``calibrated_predictions``.
    """
    workspace = Workspace(spark, setup)
    corrections = sigmoid_calibration(spark, workspace.config)
    scores = workspace.read("published_scores").select(
        CUSTOMER_ID_COL, MODEL_VERSION_COL, SCORE_COL
    )
    return workspace.table("calibrated_predictions").replace(
        apply_sigmoids(scores, corrections)
    )


def isotonic_calibration(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Calibrate the published scores with isotonic regression fitted on the holdout scores.

    The step function is non-parametric and never reverses a ranking. Writes ``isotonic_steps`` and
    overwrites ``calibrated_predictions``.
    """
    workspace = Workspace(spark, setup)
    steps = workspace.table("isotonic_steps").replace(
        fit_isotonic(workspace.read_labelled("holdout_scores"))
    )
    scores = workspace.read("published_scores").select(
        CUSTOMER_ID_COL, MODEL_VERSION_COL, SCORE_COL
    )
    return workspace.table("calibrated_predictions").replace(
        apply_isotonic(scores, steps)
    )
