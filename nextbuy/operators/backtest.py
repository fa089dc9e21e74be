"""Measure model decay by training on historical snapshots and evaluating on later ones."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextbuy.columns import HORIZON_DAYS, SCORE_COL
from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.operators.boosting import TrainerOptions
from nextbuy.operators.features import FeatureRules, filter_labelled
from nextbuy.operators.holdout import fit_single_model, evaluate_models
from nextbuy.operators.metrics import classification_metrics
from nextbuy.operators.outcomes import PURCHASED_AT
from nextbuy.operators.snapshots import purchase_features
from nextbuy.session import run_concurrently
from nextbuy.sources.scratch import materialize

_FEATURES = (
    "days_since_last_purchase",
    "order_count_365d",
    "total_spend",
    "spend_trend",
)
_FEATURE_RULES = FeatureRules()


@dataclass(frozen=True)
class _Snapshot:
    """Labelled rows for one snapshot date, with their order count baseline AUC and fitted model."""

    day: date
    rows: DataFrame
    size: int
    buyers: int
    count_auc: float | None
    model: BoostedTreeModel | None


def get_backtest_dates(purchases: DataFrame) -> list[date]:
    """Return the quarter start dates with earlier purchases and at least 30 days of later data."""
    min_ts, max_ts = purchases.agg(F.min(PURCHASED_AT), F.max(PURCHASED_AT)).first()
    years = range(min_ts.year, max_ts.year + 1) if min_ts else ()
    quarter_starts = (
        datetime(year, month, 1) for year in years for month in (1, 4, 7, 10)
    )
    return [
        start.date()
        for start in quarter_starts
        if min_ts < start <= max_ts - timedelta(HORIZON_DAYS)
    ]


def backtest(
    purchases: DataFrame,
    snapshot_dates: list[date],
    params: BoostingParams,
    options: TrainerOptions,
    num_threads: int,
) -> list[dict[str, Any]]:
    """Evaluate each snapshot's model on every later snapshot.

    Each result has the train and test sizes, and the model and baseline AUCs on the test snapshot.
    The AUCs are null if either snapshot lacks buyers or non-buyers.
    """

    def build_snapshot(snapshot_date: date) -> _Snapshot:
        features = purchase_features(purchases, snapshot_date, _FEATURE_RULES.target)
        labelled_df = filter_labelled(
            materialize(features.select(*_FEATURES, _FEATURE_RULES.target))
        )
        baseline_df = labelled_df.withColumn(
            SCORE_COL, col("order_count_365d").cast("double")
        )
        metrics = classification_metrics(baseline_df).select(
            "row_count", "positives", "roc_auc"
        )
        row_count, buyer_count, baseline_auc = metrics.first() or (0, 0, None)
        should_train = baseline_auc is not None and snapshot_date < max(snapshot_dates)
        model = (
            fit_single_model(labelled_df, _FEATURE_RULES, params, options)
            if should_train
            else None
        )
        return _Snapshot(
            snapshot_date,
            labelled_df,
            row_count or 0,
            buyer_count or 0,
            baseline_auc,
            model,
        )

    spark = purchases.sparkSession
    snapshots = run_concurrently(spark, build_snapshot, snapshot_dates, num_threads)
    evaluations = run_concurrently(
        spark,
        lambda test: list(_evaluate_on_snapshot(test, snapshots)),
        snapshots,
        num_threads,
    )
    return [result for results in evaluations for result in results]


def _evaluate_on_snapshot(
    test: _Snapshot, snapshots: list[_Snapshot]
) -> Iterator[dict[str, Any]]:
    train_snapshots = [snapshot for snapshot in snapshots if snapshot.day < test.day]
    models = {train.day: train.model for train in train_snapshots if train.model}
    metrics = dict(
        zip(models, evaluate_models(test.rows, [*models.values()]) if models else ())
    )
    for train in train_snapshots:
        auc = metrics[train.day]["val_roc_auc"] if train.model else None
        yield {
            "train_day": train.day,
            "test_day": test.day,
            "train_rows": train.size,
            "train_buyers": train.buyers,
            "test_rows": test.size,
            "test_buyers": test.buyers,
            "roc_auc": auc,
            "count_roc_auc": None if auc is None else test.count_auc,
        }
