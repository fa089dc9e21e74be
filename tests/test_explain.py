"""Test scoring and explanations on random trees against reference implementations."""

import math
import random
from collections import Counter
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql.functions import greatest, lit

from nextbuy.columns import LABEL_COL
from nextbuy.models.encoder import FeatureEncoder, FeatureSlot
from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.models.tree import Tree
from nextbuy.operators.explain import (
    contributions,
    partial_dependence_curves,
    mean_contributions,
    permuted_feature_aucs,
    top_positive_contributions,
    with_permuted_columns,
)
from nextbuy.operators.scoring import with_scores, with_staged_margins
from nextbuy.plans.explanation import (
    feature_attribution,
    partial_dependence,
    permutation_importance,
    score_contributions,
    score_reasons,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    pairwise_auc,
    reference_scores,
    reference_sigmoid,
    reference_feature_vector,
    read_records,
)

ENCODER = FeatureEncoder(
    (
        FeatureSlot("kind", ("a", "UNKNOWN", "")),
        FeatureSlot("x"),
        FeatureSlot("y"),
        FeatureSlot("unused"),
    )
)
SCHEMA = (
    f"customer_id string, kind string, x double, y int, unused float, {LABEL_COL} int"
)


def generate_random_tree(rng, depth):
    """Build a random tree. A path may split on a slot twice, so some leaves may be unreachable."""
    nodes = []

    def build_subtree(remaining_depth):
        node = {"slot": None, "weight": rng.gauss(0, 0.5), "cover": rng.randint(1, 50)}
        nodes.append(node)
        node_id = len(nodes) - 1
        if remaining_depth and rng.random() < 0.95:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node.update(
                slot=rng.randrange(3), threshold=rng.choice([0.0, 0.5, 1.0, 2.0, 3.0])
            )
            node.update(left_node=left, right_node=right, weight=None)
            node["cover"] = nodes[left]["cover"] + nodes[right]["cover"]
        return node_id

    build_subtree(depth)
    return Tree.from_records(nodes)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(4)
    return BoostedTreeModel(
        ENCODER,
        -0.4,
        tuple(generate_random_tree(rng, d) for d in (0, 1, 3, 5, 8)),
        BoostingParams(),
    )


@pytest.fixture(scope="module")
def customers(model):
    rng = random.Random(6)
    rows = [
        {
            "customer_id": f"c{i}",
            "kind": rng.choice(["a", "A", "", None]),
            "x": rng.choice([None, NAN, INF, -INF, -0.0, 0.5, 2.0, rng.uniform(-1, 4)]),
            "y": rng.choice([None, -1, 1, 2, 3]),
            "unused": float(i),
        }
        for i in range(120)
    ]
    scores = reference_scores(
        model, (reference_feature_vector(model, row) for row in rows)
    )
    return [
        {**row, LABEL_COL: int(rng.random() < score)}
        for row, score in zip(rows, scores)
    ]


@pytest.fixture
def frame(spark, customers):
    return spark.createDataFrame(customers, SCHEMA)


@pytest.fixture
def vectors(model, customers):
    return {
        row["customer_id"]: reference_feature_vector(model, row) for row in customers
    }


@pytest.mark.parametrize("tree_count", [0, 1, 5])
def test_scores_match_reference(model, frame, vectors, tree_count):
    model = model.with_trees(model.trees[:tree_count])
    scored_df = with_scores(frame, model).select("customer_id", "propensity_score")
    assert_same_rows(scored_df, zip(vectors, reference_scores(model, vectors.values())))


def test_staged_margins_match_truncated_models(model, frame, vectors):
    stages = with_staged_margins(frame, model, first_count=2).collect()
    assert Counter(stage.tree_count for stage in stages) == dict.fromkeys(
        range(2, 6), 120
    )
    for stage in stages:
        truncated_model = model.with_trees(model.trees[: stage.tree_count])
        [expected] = reference_scores(truncated_model, [vectors[stage.customer_id]])
        assert reference_sigmoid(stage.margin) == pytest.approx(expected)


def test_contributions_match_brute_force_shapley_values(model, frame, vectors):
    trees = [tree.to_records() for tree in model.trees]

    def expected_output(nodes, node_id, vector, subset):
        node = nodes[node_id]
        if node["slot"] is None:
            return node["weight"]
        children = (node["left_node"], node["right_node"])
        if node["slot"] in subset:
            return expected_output(
                nodes,
                children[vector[node["slot"]] >= node["threshold"]],
                vector,
                subset,
            )
        covers = [nodes[child]["cover"] for child in children]
        return fmean(
            [expected_output(nodes, child, vector, subset) for child in children],
            covers,
        )

    def reference_contributions(vector):
        orders = list(permutations(range(4)))
        subsets = {frozenset(order[:size]) for order in orders for size in range(5)}
        margins = {
            s: model.base_margin + sum(expected_output(t, 0, vector, s) for t in trees)
            for s in subsets
        }
        shap_values = []
        for slot in range(4):
            preceding = [frozenset(order[: order.index(slot)]) for order in orders]
            shap_values.append(
                fmean(
                    margins[subset | {slot}] - margins[subset] for subset in preceding
                )
            )
        return margins[frozenset(range(4))], margins[frozenset()], *shap_values

    expected = [
        (customer_id, *reference_contributions(vector))
        for customer_id, vector in vectors.items()
    ]
    assert_same_rows(contributions(frame, model), expected)


def test_mean_and_top_contributions_match_row_level_values(model, frame):
    rows = contributions(frame, model).collect()
    per_feature = zip(ENCODER.features, zip(*(tuple(row)[3:] for row in rows)))
    means = [
        (feature, fmean(values), fmean(map(abs, values)))
        for feature, values in per_feature
    ]
    assert_same_rows(mean_contributions(frame, model), means)

    reasons = []
    for customer_id, margin, _, *values in rows:
        top_contributions = sorted(zip(values, ENCODER.features), reverse=True)[:2]
        reasons += [
            (customer_id, reference_sigmoid(margin), rank, feature, value)
            for rank, (value, feature) in enumerate(top_contributions, start=1)
            if margin > 0 and value > 0
        ]
    assert reasons
    assert_same_rows(top_positive_contributions(frame, model, 2), reasons)


def test_partial_dependence_matches_reference(model, frame, vectors):
    expected = []
    for slot in (1, 2, 3):
        sorted_values = sorted(vector[slot] for vector in vectors.values())
        for percent in (10, 30, 50, 70, 90):
            grid_value = float(
                sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]
            )
            modified = (
                [*vector[:slot], grid_value, *vector[slot + 1 :]]
                for vector in vectors.values()
            )
            scores = reference_scores(model, modified)
            predicted_positives = sum(score > 0.5 for score in scores)
            expected.append(
                (
                    ENCODER.features[slot],
                    percent,
                    grid_value,
                    fmean(scores),
                    predicted_positives,
                )
            )
    assert_same_rows(partial_dependence_curves(frame, model), expected)


def test_permuted_aucs_are_deterministic_and_close_to_reference(
    model, frame, customers, vectors
):
    labels = [row[LABEL_COL] for row in customers]
    rng = random.Random(8)

    def sample_permuted_auc(slot):
        donors = rng.sample(list(vectors.values()), len(vectors))
        permuted = (
            [*v[:slot], d[slot], *v[slot + 1 :]]
            for v, d in zip(vectors.values(), donors)
        )
        return pairwise_auc(zip(reference_scores(model, permuted), labels))

    result = permuted_feature_aucs(frame, model, seed=1).collect()
    assert_same_rows(permuted_feature_aucs(frame.repartition(3), model, seed=1), result)
    base_auc = pairwise_auc(zip(reference_scores(model, vectors.values()), labels))
    for row in result:
        mean_auc = fmean(
            sample_permuted_auc(ENCODER.features.index(row.feature)) for _ in range(30)
        )
        assert (row.row_count, row.base_auc) == (120, pytest.approx(base_auc))
        assert row.shuffled_auc == pytest.approx(mean_auc, abs=1.2 / math.sqrt(120))
    assert {row.feature: row.auc_drop for row in result}["unused"] == 0


def test_permutation_preserves_values_and_spreads_duplicates_evenly(spark):
    df = spark.range(900).select(greatest("id", lit(299)).alias("x"))
    pairs = (
        with_permuted_columns(df, 900, ["x"], seed=1).select("x", "donor.x").collect()
    )
    assert Counter(original for original, _ in pairs) == Counter(
        permuted for _, permuted in pairs
    )
    assert sum(
        original == permuted == 299 for original, permuted in pairs
    ) == pytest.approx(100, abs=25)


def test_unused_features_have_no_importance(model):
    importance = model.feature_importance()
    assert importance["unused"] == 0
    assert sum(importance.values()) == pytest.approx(1)


def test_explanation_jobs_on_pinned_model(spark, config):
    rows = score_contributions(spark, config).collect()
    assert len(rows) == len(read_records(config.data_dir, "scoring_customers"))
    for _, margin, *terms in rows:
        assert sum(terms) == pytest.approx(margin)
    assert feature_attribution(spark, config).count() == 14
    predicted_positives = sum(row.margin > 0 for row in rows)
    assert (
        score_reasons(spark, config).filter("reason_rank = 1").count()
        == predicted_positives
    )
    assert (
        partial_dependence(spark, config).filter("mean_score BETWEEN 0 AND 1").count()
        == 50
    )
    assert permutation_importance(spark, config).filter("base_auc > 0.7").count() == 14
