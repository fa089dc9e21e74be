"""Test the distributed trainer against a row-by-row gradient boosting reference."""

import pickle
import random
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD

from nextbuy.columns import LABEL_COL
from nextbuy.models.model import BoostingParams
from nextbuy.operators import blocks, boosting
from nextbuy.operators.boosting import (
    TrainerOptions,
    extend,
    train_models,
    fit,
    refit_leaves,
)
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.growth import TreeGrower, grow_trees
from nextbuy.operators.holdout import learn_training_set
from nextbuy.operators.quantiles import bin_edges
from nextbuy.operators.scoring import with_scores
from tests.support import (
    INF,
    NAN,
    pairwise_auc,
    reference_leaf_index,
    reference_scores,
    reference_sigmoid,
    reference_feature_vector,
)

SCHEMA = f"kind string, x double, steps int, empty float, {LABEL_COL} int"


def generate_customers(count, seed):
    """Generate rows whose purchase probability depends on an interaction no single split captures."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        kind = rng.choice([None, *"abcdefgh"])
        x = rng.gauss(0, 1)
        steps = rng.randint(0, 5)
        margin = (2 if kind == "a" else 0) + 2 * x * (1 if steps > 1 else -1) - 1
        observed_x = rng.choices([x, None, NAN, INF, -INF], [40, 1, 1, 1, 1])[0]
        label = int(rng.random() < reference_sigmoid(margin))
        rows.append(
            {
                "kind": kind,
                "x": observed_x,
                "steps": steps,
                "empty": None,
                LABEL_COL: label,
            }
        )
    return rows


ROWS = generate_customers(600, seed=1)
LABELS = [row[LABEL_COL] for row in ROWS]


@pytest.fixture(scope="module")
def data(spark):
    return learn_training_set(spark.createDataFrame(ROWS, SCHEMA), FeatureRules())


def compute_newton_sums(row_indices, probs, labels=LABELS):
    """Return the residual sum and the Hessian sum, the latter including an L2 penalty of 1."""
    residual = sum(labels[n] - probs[n] for n in row_indices)
    return residual, 1 + sum(probs[n] * (1 - probs[n]) for n in row_indices)


def compute_split_gain(row_indices, goes_left, probs):
    sides = [[n for n in row_indices if goes_left(n) == side] for side in (True, False)]
    (g, h), (g_left, h_left), (g_right, h_right) = (
        compute_newton_sums(group, probs) for group in (row_indices, *sides)
    )
    is_valid_split = all(
        h >= 2 or len(side) >= 20 for h, side in zip((h_left, h_right), sides)
    )
    return g_left**2 / h_left + g_right**2 / h_right - g**2 / h if is_valid_split else 0


def assert_newton_leaves(model, rows, first_tree=0):
    """Assert each leaf weight is the Newton step given the prior trees; return leaf row counts."""
    vectors = [reference_feature_vector(model, row) for row in rows]
    labels = [row[LABEL_COL] for row in rows]
    counts = []
    for tree_index, tree in enumerate(model.trees[first_tree:], first_tree):
        probs = reference_scores(model.with_trees(model.trees[:tree_index]), vectors)
        nodes = tree.to_records()
        leaf_indices = [reference_leaf_index(nodes, vector) for vector in vectors]
        for leaf in tree.leaves:
            g, h = compute_newton_sums(
                [n for n, leaf_index in enumerate(leaf_indices) if leaf_index == leaf],
                probs,
                labels,
            )
            expected = model.settings.learning_rate * g / h
            assert nodes[leaf]["weight"] == pytest.approx(expected, abs=1e-6)
        counts.append([leaf_indices.count(leaf) for leaf in tree.leaves])
    return counts


def test_every_split_maximizes_gain(data):
    model = fit(data, BoostingParams(max_depth=3, learning_rate=0.3, n_estimators=3))
    vectors = [reference_feature_vector(model, row) for row in ROWS]
    assert reference_sigmoid(model.base_margin) == pytest.approx(fmean(LABELS))

    def check_subtree(nodes, probs, node_index, row_indices, depth):
        def gain(slot, edge):
            return compute_split_gain(
                row_indices, lambda n: vectors[n][slot] < edge, probs
            )

        node = nodes[node_index]
        assert node["cover"] == len(row_indices)
        best_gain = max(
            gain(slot, e)
            for slot, edges in enumerate(data.binning.edges)
            for e in edges
        )
        if node["slot"] is None:
            assert depth == 3 or best_gain < 1e-5
            return
        assert gain(node["slot"], node["threshold"]) == pytest.approx(
            best_gain, abs=1e-4
        )
        left = [n for n in row_indices if vectors[n][node["slot"]] < node["threshold"]]
        check_subtree(nodes, probs, node["left_node"], left, depth + 1)
        check_subtree(
            nodes,
            probs,
            node["right_node"],
            sorted(set(row_indices) - set(left)),
            depth + 1,
        )

    for tree_index, tree in enumerate(model.trees):
        probs = reference_scores(model.with_trees(model.trees[:tree_index]), vectors)
        check_subtree(tree.to_records(), probs, 0, range(len(ROWS)), 0)


def test_leaf_weights_are_exact_and_model_generalizes(spark, data):
    model = fit(data, BoostingParams(max_depth=3, learning_rate=0.1, n_estimators=12))
    covers = [tree.nodes["cover"][tree.leaves].tolist() for tree in model.trees]
    assert len(covers) == 12
    assert assert_newton_leaves(model, ROWS) == covers

    holdout_df = with_scores(
        spark.createDataFrame(generate_customers(1_000, seed=2), SCHEMA), model
    )
    assert (
        pairwise_auc(holdout_df.select("propensity_score", LABEL_COL).collect()) > 0.75
    )


def test_learns_rare_binary_feature(spark):
    df = spark.range(3_000).selectExpr(
        "int(id % 100 = 0) AS flag", f"flag AS {LABEL_COL}"
    )
    model = fit(learn_training_set(df, FeatureRules()), BoostingParams(2, 0.3, 3))
    scored = (
        with_scores(df, model)
        .select("propensity_score", LABEL_COL)
        .distinct()
        .collect()
    )
    assert pairwise_auc(scored) == 1


def test_binning_separates_rare_values_without_wasting_bins_on_ties(spark):
    df = spark.range(10_000).selectExpr(
        "double(if(id < 16, id, 0)) AS few", "double(if(id < 200, id - 1, 0)) AS many"
    )
    few, many = bin_edges(df, ["few", "many"], bins=16)
    assert few == list(range(1, 16))
    assert many[:2] == [0, 1] and 13 <= len(many) <= 15


def test_leaf_weights_are_clipped_only_when_configured(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    params = BoostingParams(3, 2.0, 1)
    unclipped, clipped = (
        fit(learn_training_set(df, FeatureRules(), options), params)
        .trees[0]
        .nodes["weight"]
        for options in (TrainerOptions(), TrainerOptions(max_leaf_weight=1.5))
    )
    assert abs(unclipped).max() > abs(clipped).max() == 1.5


def test_deep_trees_on_wide_table_split_passes_to_respect_max_sums():
    rng = np.random.default_rng(0)
    sizes = np.full(100, 256)
    bins = rng.integers(0, 256, (100, 4_000), dtype=np.uint8)
    block = blocks.Block(bins, rng.integers(0, 2, 4_000), np.zeros(4_000))

    def grow_with_limit(max_sums):
        pass_sizes = []

        def compute_totals(measures):
            pass_sizes.append(sum(measure.size for measure in measures.values()))
            return {model: measure.of(block) for model, measure in measures.items()}

        growers = [
            TreeGrower(BoostingParams(8, 0.1, 1), 1, sizes, None) for _ in range(8)
        ]
        dataset = SimpleNamespace(totals=compute_totals, add=lambda model, tree: None)
        return {
            model: tree.to_records()
            for model, tree in grow_trees(growers, max_sums, dataset)
        }, pass_sizes

    (default_trees, default_sizes), (limited_trees, limited_sizes) = grow_with_limit(
        blocks.MAX_SUMS
    ), grow_with_limit(4 * 3 * sizes.sum())
    assert default_trees == limited_trees and len(default_trees) == 8
    assert max(limited_sizes) <= 4 * 3 * sizes.sum() < max(default_sizes)


def test_histograms_are_exact_with_two_sums_per_slot(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = np.array([1, 256])
    count = 3 * (2**16 - 1)
    bins = rng.integers(0, sizes[:, None], (2, count)).astype(np.uint8)
    # Split the rows into thirds with maximum, zero and random Hessians.
    margins = np.repeat([0.0, 60.0, 1.0], count // 3)
    margins[margins == 1] = rng.normal(0, 3, count // 3)
    labels = rng.integers(0, 2, count)
    probs = 1 / (1 + np.exp(-margins))
    gradient_stats = (
        np.rint(np.array([labels - probs, probs * (1 - probs)]) * 2**24) / 2**24
    )
    expected = [
        np.concatenate([np.bincount(b, weights) for b in bins])
        for weights in (*gradient_stats, None)
    ]

    input_sizes, original_bincount = [], np.bincount

    def spy_bincount(indices, *args):
        input_sizes.append(len(indices))
        return original_bincount(indices, *args)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    measure = TreeGrower(BoostingParams(), 1, sizes, None).plan(blocks.MAX_SUMS)
    assert np.array_equal(
        measure.sums(blocks.Block(bins, labels, margins))[:, 0], expected
    )
    assert sum(input_sizes) == 2 * bins.size


def test_small_table_still_uses_distributed_aggregation(spark, data, monkeypatch):
    passes = []
    original_totals = blocks.DistributedBlockDataset.totals

    def spy_totals(self, measures):
        passes.append(measures)
        return original_totals(self, measures)

    monkeypatch.setattr(blocks.DistributedBlockDataset, "totals", spy_totals)
    model = fit(data, BoostingParams(max_depth=2, learning_rate=0.3, n_estimators=3))
    assert len(passes) == 2 * 3
    refit_leaves(spark.createDataFrame(ROWS, SCHEMA), model)
    assert len(passes) == 2 * 3 + 3


def test_partitioning_and_checkpointing_do_not_affect_model(data, monkeypatch):
    params = BoostingParams(max_depth=3, learning_rate=0.3, n_estimators=5)
    baseline = fit(data, params)
    monkeypatch.setattr(blocks, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_TASKS", 2)
    monkeypatch.setattr(blocks, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MAX_SUMS", 1)
    model = fit(data, params)
    assert [t.to_records() for t in model.trees] == [
        t.to_records() for t in baseline.trees
    ]


def test_histograms_stay_on_the_executors(data, monkeypatch):
    result_sizes = []

    def track_result_size(action):
        def wrapper(dataset):
            result = action(dataset)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    dataframe_cls = type(data.encoded)
    for cls, name in (
        (RDD, "collect"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "toArrow"),
    ):
        monkeypatch.setattr(cls, name, track_result_size(getattr(cls, name)))
    for task_rows in (600, 100):
        monkeypatch.setattr(blocks, "MAX_TASK_ROWS", task_rows)
        fit(data, BoostingParams(max_depth=3, learning_rate=0.3, n_estimators=1))
    histogram_bytes = 3 * 8 * data.binning.sizes.sum()
    assert len(result_sizes) == 2 * 3
    assert max(result_sizes) < histogram_bytes / 4


def test_reducer_count_does_not_affect_model(spark, data, monkeypatch):
    params = BoostingParams(4, 0.3, 2)
    df = spark.createDataFrame(ROWS, SCHEMA)
    baseline = fit(data, params)
    monkeypatch.setattr(blocks, "MAX_TASK_ROWS", 200)
    monkeypatch.setattr(blocks, "SUMS_PER_REDUCER", 1)
    for model in train_models(data, [(data.untrained(params), 2)] * 6):
        assert [t.to_records() for t in model.trees] == [
            t.to_records() for t in baseline.trees
        ]
    for collected_sums in (blocks.MAX_COLLECTED_SUMS, 0):
        monkeypatch.setattr(blocks, "MAX_COLLECTED_SUMS", collected_sums)
        assert_newton_leaves(refit_leaves(df, baseline)[0], ROWS)


def test_passes_replay_only_recent_trees(data, monkeypatch):
    replay_counts = []
    original_totals = blocks.DistributedBlockDataset.totals

    def spy_totals(self, measures):
        results = original_totals(self, measures)
        replay_counts.append(len(self._recent.get(0, [])))
        return results

    monkeypatch.setattr(blocks.DistributedBlockDataset, "totals", spy_totals)
    model = fit(data, BoostingParams(max_depth=1, learning_rate=0.3, n_estimators=8))
    assert max(replay_counts) == 2
    assert_newton_leaves(model, ROWS)


def test_row_order_does_not_affect_model(spark):
    rows = generate_customers(6_000, seed=4)
    dfs = (
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(rows[::-1], SCHEMA),
    )
    forward, backward = (
        fit(
            learn_training_set(df.coalesce(num_partitions), FeatureRules()),
            BoostingParams(3, 0.3, 3),
        )
        for df, num_partitions in zip(dfs, (8, 3))
    )
    assert [t.to_records() for t in forward.trees] == [
        t.to_records() for t in backward.trees
    ]


def test_cache_eviction_during_training_does_not_affect_model(spark, data, monkeypatch):
    params = BoostingParams(max_depth=2, learning_rate=0.3, n_estimators=4)
    baseline = fit(data, params)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 300)
    original_add = blocks.DistributedBlockDataset.add

    def add_and_clear_cache(*args):
        original_add(*args)
        spark.catalog.clearCache()

    monkeypatch.setattr(blocks.DistributedBlockDataset, "add", add_and_clear_cache)
    model = fit(data, params)
    assert [t.to_records() for t in model.trees] == [
        t.to_records() for t in baseline.trees
    ]


@pytest.mark.parametrize("block_rows", [50, 50_000], ids=["shared passes", "lanes"])
def test_joint_training_matches_individual_training(data, monkeypatch, block_rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(blocks, "TREES_PER_CHECKPOINT", 3)
    candidates = [
        BoostingParams(1, 0.5, 2),
        BoostingParams(6, 0.1, 7),
        BoostingParams(2, 0.3, 9),
    ]
    joint_models = train_models(
        data, [(data.untrained(p), p.n_estimators) for p in candidates]
    )
    for params, model in zip(candidates, joint_models):
        baseline = fit(data, params)
        assert [t.to_records() for t in model.trees] == [
            t.to_records() for t in baseline.trees
        ]


def test_warm_start_matches_uninterrupted_training(data):
    initial = fit(data, BoostingParams(max_depth=2, learning_rate=0.3, n_estimators=2))
    extended = extend(data, initial, 2)
    assert extended.trees[:2] == initial.trees
    assert len(assert_newton_leaves(extended, ROWS, first_tree=2)) == 2
    baseline = fit(data, BoostingParams(max_depth=2, learning_rate=0.3, n_estimators=4))
    assert [t.to_records() for t in extended.trees] == [
        t.to_records() for t in baseline.trees
    ]


@pytest.mark.parametrize("count", [0, 8, 200])
def test_refitting_leaves_preserves_splits(spark, data, count):
    original = fit(data, BoostingParams(max_depth=3, learning_rate=0.3, n_estimators=3))
    rows = generate_customers(count, seed=3)
    refitted, row_counts = refit_leaves(spark.createDataFrame(rows, SCHEMA), original)
    leaf_row_counts = [
        counts[tree.leaves].tolist() for counts, tree in zip(row_counts, refitted.trees)
    ]
    assert assert_newton_leaves(refitted, rows) == leaf_row_counts
    for before, after in zip(original.trees, refitted.trees):
        assert (
            after.with_fields(weight=before.nodes["weight"]).to_records()
            == before.to_records()
        )


def test_single_class_produces_constant_model(spark):
    df = spark.createDataFrame([{**row, LABEL_COL: 0} for row in ROWS[:20]], SCHEMA)
    model = fit(learn_training_set(df, FeatureRules()), BoostingParams(2, 0.3, 2))
    scores = {row.propensity_score for row in with_scores(df, model).collect()}
    assert len(scores) == 1
    assert scores.pop() < 1e-5


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        learn_training_set(spark.createDataFrame([], SCHEMA), FeatureRules())
