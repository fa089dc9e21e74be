"""Test that sigmoid and isotonic calibration each reach the exact optimum of their objective."""

import math
import random
from statistics import fmean

import pytest

from nextbuy.columns import LABEL_COL
from nextbuy.operators import calibration
from nextbuy.plans.calibration import isotonic_calibration, sigmoid_calibrated_scores
from nextbuy.workspace import Workspace
from tests.support import assert_same_rows, reference_sigmoid, read_records


def create_holdout_df(spark, pairs_by_version):
    rows = [
        (version, *pair)
        for version, pairs in pairs_by_version.items()
        for pair in pairs
    ]
    return spark.createDataFrame(
        rows, f"model_version long, propensity_score double, {LABEL_COL} int"
    )


def generate_score_label_pairs(count, score_fn):
    rng = random.Random(11)
    probs = [rng.random() for _ in range(count)]
    return [(score_fn(prob), int(rng.random() < prob)) for prob in probs]


def log_odds(score):
    clipped = min(max(score, 1e-6), 1 - 1e-6)
    return math.log(clipped / (1 - clipped))


def test_sigmoid_fit_has_zero_gradient(spark):
    pairs_by_version = {
        1: generate_score_label_pairs(300, lambda prob: prob**3)
        + [(0.0, 1), (1.0, 0), (1.0, 1)],
        2: generate_score_label_pairs(300, lambda prob: 0.25 + prob / 1e4),
        3: generate_score_label_pairs(300, lambda prob: 1 - int(prob * 4) / 4),
        4: [(0.1, 0)] * 200 + [(0.5, 1), (0.51, 0)] + [(0.9, 1)] * 200,
    }
    fits = calibration.fit_sigmoids(
        create_holdout_df(spark, pairs_by_version)
    ).collect()
    assert len(fits) == len(pairs_by_version)
    for fit in fits:
        points = [
            (log_odds(score), label)
            for score, label in pairs_by_version[fit.model_version]
        ]
        residuals = [
            label - reference_sigmoid(fit.slope * x + fit.intercept)
            for x, label in points
        ]
        assert fmean(residuals) == pytest.approx(0, abs=1e-9)
        assert fmean(r * x for r, (x, _) in zip(residuals, points)) == pytest.approx(
            0, abs=1e-9
        )
        assert fit.log_loss_after == pytest.approx(
            fmean(-math.log(1 - abs(r)) for r in residuals)
        )
        uncalibrated_loss = fmean(
            -math.log(1 - abs(label - reference_sigmoid(x))) for x, label in points
        )
        assert (
            fit.log_loss_after
            <= fit.log_loss_before
            == pytest.approx(uncalibrated_loss)
        )


def test_sigmoid_is_undefined_without_class_overlap(spark):
    pairs_by_version = {
        1: [(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1)],
        2: [(0.2, 1), (0.8, 0)],
        3: [(0.2, 1), (0.8, 1)],
        4: [(0.0, 1), (1e-8, 0), (1e-7, 1)],
    }
    fits_df = calibration.fit_sigmoids(create_holdout_df(spark, pairs_by_version)).drop(
        "log_loss_before"
    )
    assert_same_rows(
        fits_df,
        [
            (version, len(pairs), None, None, None)
            for version, pairs in pairs_by_version.items()
        ],
    )


def reference_isotonic_value(pairs, score):
    """Evaluate isotonic regression at the step containing ``score``, using the max-min formula."""
    thresholds = sorted({s for s, _ in pairs})
    step_start = max(
        (threshold for threshold in thresholds if threshold <= score),
        default=thresholds[0],
    )
    return max(
        min(
            fmean(y for s, y in pairs if low <= s <= high)
            for high in thresholds
            if high >= step_start
        )
        for low in thresholds
        if low <= step_start
    )


def test_isotonic_fit_and_lookup_match_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(calibration, "POOLING_FAN_IN", 2)
    monkeypatch.setattr(calibration, "SCORES_PER_SLICE", 7)
    pairs_by_version = {
        1: generate_score_label_pairs(150, lambda prob: (1 + int(prob * 30)) / 32),
        2: generate_score_label_pairs(40, lambda prob: 0.25 + prob / 1e6),
        3: [(0.0, 1), (0.5, 1), (1.0, 0)],
        4: [(0.0, 0), (1.0, 1)],
    }
    lookups = [
        (version, score)
        for version, pairs in pairs_by_version.items()
        for score in {0.0, 0.2500005, 0.51, 1.0, *(s for s, _ in pairs)}
    ]
    schema = "model_version long, propensity_score double"
    scores_df = spark.createDataFrame([*lookups, (9, 0.5)], schema)
    steps_df = calibration.fit_isotonic(create_holdout_df(spark, pairs_by_version))
    expected = [
        (version, s, reference_isotonic_value(pairs_by_version[version], s))
        for version, s in lookups
    ]
    assert_same_rows(
        calibration.apply_isotonic(scores_df, steps_df), [*expected, (9, 0.5, None)]
    )


def test_isotonic_job_preserves_row_count_and_score_order(spark, config):
    rows = sorted(
        isotonic_calibration(spark, config).collect(), key=lambda r: r.propensity_score
    )
    assert len(rows) == len(read_records(config.data_dir, "published_scores"))
    calibrated_scores = [row.calibrated_score for row in rows]
    assert calibrated_scores == sorted(calibrated_scores)
    steps = Workspace(spark, config).read("isotonic_steps").collect()
    assert set(calibrated_scores) <= {step.calibrated_score for step in steps}


def test_sigmoid_job_applies_saved_calibration(spark, config):
    rows = sigmoid_calibrated_scores(spark, config).collect()
    assert len(rows) == len(read_records(config.data_dir, "published_scores"))
    saved_fits = Workspace(spark, config).read("sigmoid_corrections").collect()
    fit = next(fit for fit in saved_fits if fit.model_version == rows[0].model_version)
    for row in rows:
        margin = fit.slope * log_odds(row.propensity_score) + fit.intercept
        assert row.calibrated_score == pytest.approx(reference_sigmoid(margin))
