"""Test physical plans for the optimizations needed on large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from nextbuy.operators.changes import get_latest_changes
from nextbuy.operators.lift import lift_report
from nextbuy.operators.outcomes import run_outcomes
from nextbuy.operators.scoring import compare_versions, with_scores
from nextbuy.operators.segments import campaign_lists
from nextbuy.plans import evaluation, targeting
from nextbuy.workspace import Workspace
from tests.support import get_physical_plan, session_options


@pytest.fixture
def work(spark, config):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Workspace(spark, config)


def test_scoring_prunes_unused_columns_and_avoids_shuffle(work):
    _, model = work.registry.load_pinned()
    scored_df = with_scores(work.read("scoring_customers"), model)
    plan = get_physical_plan(
        scored_df.select("customer_id", "propensity_score", "propensity_label")
    )
    assert "Exchange" not in plan
    assert "customer_name" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("apply_model(") == 1


def test_all_versions_share_one_scan_and_one_arrow_eval(work):
    pinned = work.registry.pinned()
    models = work.registry.load_all(work.registry.ready_versions(pinned.model_name))
    comparison_df = compare_versions(
        work.read("scoring_customers"), models, pinned.model_version
    )
    plan = get_physical_plan(comparison_df)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_ranking_shuffles_only_slice_aggregates_to_single_partition(spark, config):
    plan = get_physical_plan(targeting.customer_score_deciles(spark, config))
    [exchange_child] = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert "HashAggregate(keys=[_slice" in exchange_child


def test_metrics_scan_once_and_push_down_the_label_filter(spark, work):
    plan = get_physical_plan(evaluation.validation_metrics(spark, work.config))
    assert plan.count("FileScan") == 1
    assert "In(purchased_next_30d" in plan
    assert "customer_id" not in plan


def test_outcomes_prune_purchase_scan_and_avoid_nested_loop_join(work):
    plan = get_physical_plan(
        run_outcomes(work.read("score_history"), work.read("purchases"))
    )
    assert "GreaterThanOrEqual(purchased_at" in plan
    assert "gift_note" not in plan
    assert "NestedLoop" not in plan


def test_window_group_limit_is_applied_before_shuffle(work):
    customers_df = work.read("scoring_customers")
    scores_df = work.read("published_scores")
    top_customers_df = campaign_lists(customers_df, scores_df, "region", 100)
    for df in (top_customers_df, get_latest_changes(work.read("scoring_changes"))):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(df))


def test_lift_report_reads_each_input_once(spark, work):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = work.read("scoring_customers"), work.read("published_scores")
    lift_report(
        *(df.mapInArrow(count_rows, df.schema) for df in inputs), lit(True)
    ).collect()
    assert rows_read.value == sum(df.count() for df in inputs)
