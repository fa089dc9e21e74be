"""Tests that high-cardinality vocabularies are fully preserved from training to scoring."""

from dataclasses import replace

import pytest

from nextbuy.columns import LABEL_COL, SCORE_COL
from nextbuy.config import MODEL_TABLES
from nextbuy.models.model import BoostingParams
from nextbuy.operators import linear, vocabulary
from nextbuy.operators.boosting import TrainerOptions
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.holdout import fit_single_model
from nextbuy.operators.scoring import with_scores
from nextbuy.operators.vocabulary import encode, fit_vocabulary
from nextbuy.plans import scoring
from nextbuy.sources.registry import ModelTables
from nextbuy.workspace import Workspace
from tests.support import assert_same_rows, pairwise_auc


@pytest.fixture(scope="module")
def channels(spark):
    """Return 3,000 equally frequent categories, of which only the last 1,000 have a positive label."""
    return spark.range(9_000).selectExpr(
        "format_string('c%04d', id % 3000) AS channel",
        f"int(id % 3000 >= 2000) AS {LABEL_COL}",
    )


def test_category_indices_are_preserved_after_save_and_export(
    spark, channels, config, tmp_path
):
    model = fit_single_model(
        channels, FeatureRules(), BoostingParams(3, 0.5, 5), TrainerOptions()
    )
    scores = with_scores(channels, model).distinct().collect()
    assert pairwise_auc((row[SCORE_COL], row[LABEL_COL]) for row in scores) > 0.99

    workspace = Workspace(spark, config)
    version = workspace.register(model, "wide", {})
    workspace.registry.export(
        version, ModelTables(*(workspace.table(f"exported_{n}") for n in MODEL_TABLES))
    )
    tables = {name: f"{config.output_dir}/exported_{name}" for name in MODEL_TABLES}
    other_workspace = Workspace(
        spark, replace(config, output_dir=str(tmp_path / "other"), tables=tables)
    )
    indices_df = fit_vocabulary(channels, ["channel"]).selectExpr(
        "category", "double(category_index)"
    )
    for loaded_model in (
        workspace.registry.load(version),
        other_workspace.registry.load_pinned()[1],
    ):
        assert_same_rows(
            encode(channels, loaded_model.encoder, "channel").distinct(), indices_df
        )
        assert_same_rows(with_scores(channels, loaded_model).distinct(), scores)


def test_linear_baseline_distinguishes_rare_categories(channels, monkeypatch):
    monkeypatch.setattr(linear, "JOINT_CATEGORIES", 100)
    scores_df = linear.fit_linear(channels, FeatureRules()).scores(
        channels, ["channel", LABEL_COL]
    )
    assert (
        pairwise_auc(scores_df.distinct().select(SCORE_COL, LABEL_COL).collect()) == 1
    )
