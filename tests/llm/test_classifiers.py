"""Tests for the additive and boosted-tree models and the text classifiers built on them."""

import random

import numpy as np
import pytest

from nextbuy.llm import lexicon
from nextbuy.llm.additive import AdditiveParams, fit_additive
from nextbuy.llm.boosted_trees import fit_calibrated_trees, fit_isotonic
from nextbuy.llm.quality_classifier import drop_low_quality, fit_quality, score_quality
from nextbuy.llm.saved_models import load_classifier, save_classifier
from nextbuy.llm.toxicity import ToxicityFeatures, fit_toxicity, score_toxicity
from nextbuy.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def test_additive_model_needs_pairwise_terms_to_learn_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def held_out_accuracy(model) -> float:
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    model = fit_additive(features[:2000], labels[:2000])
    assert model.pairs[0] == (1, 3) and held_out_accuracy(model) > 0.85
    main_effects_model = fit_additive(
        features[:2000], labels[:2000], AdditiveParams(pairs=0)
    )
    assert held_out_accuracy(main_effects_model) < 0.6


def test_isotonic_pools_violators_and_ties():
    margins, rates = fit_isotonic(
        np.array([0.0, 1, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert (margins.tolist(), rates.tolist()) == ([0, 1, 3, 4], [0, 0.5, 0.5, 1])


def test_trees_are_calibrated_on_held_out_data():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(8000, 3))
    true_probs = features[:, 0] * features[:, 1]
    model = fit_calibrated_trees(
        features[:6000], (rng.uniform(size=8000) < true_probs)[:6000] * 1
    )
    assert (
        np.abs(model.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.05
    )


def test_toxicity_features():
    # Synthetic abusive message.
    text = f"YOU are an idiot!! A st0pid l0ser, grumfel. {generate_text(40, 0)} Moron."
    features = ToxicityFeatures([" grumf"]).named(text.encode())
    assert (features["abusive_words"], features["learned_density"]) == (3, 1 / 49)
    assert (
        features["abuse_near_second_person"],
        features["disguised_abusive_words"],
    ) == (2, 1)
    assert features["disguise_rate"] == features["exclamation_rate"] == 2 / 49
    assert not any(ToxicityFeatures([])(b""))


def test_toxicity_learns_stem_without_overfitting_to_duplicates(spark):
    def make_toxic_text(seed: int) -> str:
        tokens = words(80, seed) + [f"grumf{suffix}" for suffix in words(3, -seed)]
        return " ".join(random.Random(seed).sample(tokens, len(tokens)))

    rows = [
        (n, make_toxic_text(n) if n % 8 == 0 else generate_text(83, n))
        for n in range(600)
    ]
    rows += [(1000 + 8 * n, make_toxic_text(0)) for n in range(30)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if not 400 <= n < 600]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.features.learned and all(
        e.startswith(" gru") for e in model.features.learned
    )
    predicted = to_multiset(score_toxicity(docs_df, model), "doc_id", "predicted")
    assert predicted == to_multiset((n, int(n % 8 == 0)) for n, _ in rows)


def generate_toxic_text(stem: str, seed: int) -> str:
    # Synthetic abusive message with three variants of an invented insult.
    tokens = words(80, seed) + [stem + suffix for suffix in words(3, -seed)]
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def test_duplicates_of_long_toxic_text_do_not_dominate_lexicon(spark):
    rows = [
        (n, " ".join(words(83, n)) if n % 8 else generate_toxic_text("grumf", n))
        for n in range(600)
    ]
    # Long synthetic abusive text. Its exact and near duplicates are a third of the labelled rows.
    long_text = words(6000, 1000) + ["stupid", "pathetic", "idiot"]
    duplicates = [apply_random_edits(long_text, 5 * (n % 2), n) for n in range(200)]
    rows += [(1000 + 8 * n, " ".join(tokens)) for n, tokens in enumerate(duplicates)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if not 400 <= n < 600]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.features.learned == (" grumf",)
    predicted = to_multiset(score_toxicity(docs_df, model), "doc_id", "predicted")
    assert predicted == to_multiset((n, int(n % 8 == 0)) for n, _ in rows)


def test_multi_pass_lexicon_matches_single_pass(spark, monkeypatch):
    insults = ["grumf", "snarg", "blorp"]
    rows = [
        (n, generate_text(83, n) if n % 4 else generate_toxic_text(insults[n % 3], n))
        for n in range(240)
    ]
    sample_df = create_documents_df(spark, rows).selectExpr(
        "*", "int(doc_id % 4 = 0) AS label"
    )
    single_pass_entries = lexicon.learn_lexicon_entries(sample_df)
    assert sorted(single_pass_entries) == sorted(f" {insult}" for insult in insults)
    monkeypatch.setattr(lexicon, "CANDIDATES_PER_PASS", 1)
    assert lexicon.learn_lexicon_entries(sample_df) == single_pass_entries


def test_learns_word_found_only_in_later_near_duplicates(spark):
    rows = [(n, generate_text(80, n)) for n in range(200)]
    # "grumf" is a synthetic insult.
    rows += [(1000 + n, f"{generate_text(80, n)} grumf") for n in range(0, 200, 8)]
    sample_df = create_documents_df(spark, rows).selectExpr(
        "*", "int(doc_id % 8 = 0) AS label"
    )
    assert lexicon.learn_lexicon_entries(sample_df) == [" grumf "]


def test_drops_only_low_quality_documents_including_held_out(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:40] * 9,
    ]
    texts = [generate_text(30 + n % 90, n) for n in range(400)]
    rows = [
        (n, corruptions[n % 3](text) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 > 0)) for n in range(250)], LABELS_SCHEMA
    )
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, fit_quality(docs_df, labels_df))
    assert to_multiset(filtered_df) == to_multiset(row for row in rows if row[0] % 5)


def test_sample_respects_limit_and_excludes_invalid_labels(spark, odd_docs):
    rows = [
        (1, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 1),
        (5, 1),
        (None, 1),
        (77, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(rows, LABELS_SCHEMA)
    sample_df = sample_labelled_documents(odd_docs, labels_df, 100)
    assert to_multiset(sample_df, "doc_id", "label") == to_multiset(
        [(1, 0), (5, 1), (9, 1)]
    )
    assert sample_labelled_documents(odd_docs, labels_df, 2).count() == 2


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_edge_case_rows(spark, odd_docs, fit, score):
    labels_df = spark.createDataFrame(
        [(1, 0), (4, 1), (5, 1), (7, 0), (None, 1), (9, None)], LABELS_SCHEMA
    )
    scored_rows = (
        score(odd_docs, fit(odd_docs, labels_df))
        .select("text", "score", "row")
        .collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.row == "mine" for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, fit, score):
    rows = [
        (n, generate_text(40, n) + " GRUMFEL grumfing grumfs!!" * (n % 3))
        for n in range(90)
    ]
    docs_df = create_documents_df(spark, rows)
    model_path = tmp_path / "model.json"
    model = fit(
        docs_df,
        spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(60)], LABELS_SCHEMA),
    )
    save_classifier(spark, model, str(model_path))
    scores = to_multiset(
        score(docs_df, load_classifier(spark, str(model_path))), "doc_id", "score"
    )
    assert scores == to_multiset(score(docs_df, model), "doc_id", "score")
    assert len({value for _, value in scores}) > 1

    with pytest.raises(FileExistsError):
        save_classifier(spark, model, str(model_path))
    outdated_path = tmp_path / "outdated.json"
    outdated_path.write_text(
        model_path.read_text().replace("capital_share", "another_share")
    )
    with pytest.raises(ValueError, match="other features"):
        load_classifier(spark, str(outdated_path))


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_empty_tables(spark, no_docs, fit, score):
    model = fit(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score(no_docs, model).collect() == []
    assert score(
        create_documents_df(spark, [(1, "text")]), model
    ).first().score == pytest.approx(0.5)
