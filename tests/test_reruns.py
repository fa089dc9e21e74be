"""Tests for batch job idempotency, precondition checks and failure recovery."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from nextbuy.plans import (
    calibration,
    campaigns,
    incremental,
    incremental_sql,
    outcomes,
    outcomes_sql,
    preparation,
    publishing,
    quality,
    scoring,
    scoring_sql,
    targeting,
    targeting_sql,
)
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.registry import ModelNotReadyError
from nextbuy.sources.scratch import materialize
from nextbuy.streaming import changes
from nextbuy.workspace import Workspace
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    crash_on_nth_call,
    override_input_table,
)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_customers,
        scoring.score_with_ready_versions,
        scoring.refresh_recency_and_score,
        incremental.rescore_changed_customers,
        incremental.backfill_daily_scores,
        changes.stream_score_changes,
        changes.stream_current_predictions,
        changes.stream_label_flips,
        changes.stream_scoring_monitor,
    ],
)
def test_writes_nothing_when_pinned_version_is_not_ready(spark, config, tmp_path, job):
    sql = "SELECT * REPLACE (status = 'PENDING_REGISTRATION' AS pinned) FROM model_versions"
    with pytest.raises(ModelNotReadyError, match="PENDING_REGISTRATION"):
        job(spark, override_input_table(config, "model_versions", sql, tmp_path))
    assert not Path(config.output_dir).exists()


def test_scoring_runs_without_outcome_columns_and_overwrites_previous_run(
    spark, config, tmp_path
):
    first_scored_at = scoring.score_customers(spark, config).first().scored_at
    sql = """
        SELECT * EXCLUDE (purchased_next_30d, next_30d_spend, synthetic_true_propensity)
            RENAME (customer_id AS "Customer ID", order_count_365d AS "Order Count (365D)")
        FROM scoring_customers
    """
    scoring.score_customers(
        spark, override_input_table(config, "scoring_customers", sql, tmp_path)
    )
    predictions_df = Workspace(spark, config).read("predictions")
    assert_matches_sql(
        predictions_df.drop("scored_at"), scoring_sql.CUSTOMER_SCORES, config.data_dir
    )
    [[second_scored_at]] = predictions_df.select("scored_at").distinct().collect()
    assert second_scored_at.endswith("+00:00")
    assert datetime.fromisoformat(second_scored_at) > datetime.fromisoformat(
        first_scored_at
    )


def test_validation_splits_input_and_accepted_rows_pass_revalidation(spark, config):
    quality.validate_scoring_input(spark, config)
    workspace = Workspace(spark, config)
    accepted_df = workspace.read("accepted_customers")
    quarantined_df = workspace.read("quarantined_customers")
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("verdict")),
        workspace.read("scoring_customers"),
    )

    tables = {"scoring_customers": workspace.folder("accepted_customers").path}
    expected = [(row.customer_id, "ok") for row in accepted_df.collect()]
    revalidated_df = quality.validate_scoring_input(
        spark, replace(config, tables=tables)
    )
    assert_same_rows(revalidated_df, expected)


def test_merge_feature_changes_is_idempotent(spark, config):
    incremental.merge_feature_changes(spark, config)
    rerun_df = incremental.merge_feature_changes(spark, config)
    assert_matches_sql(rerun_df, incremental_sql.MERGED_FEATURES, config.data_dir)


def test_rescoring_is_idempotent_except_for_run_timestamp(spark, config):
    first_run_df = materialize(incremental.rescore_changed_customers(spark, config))
    rerun_df = incremental.rescore_changed_customers(spark, config)
    assert_same_rows(rerun_df.drop("scored_at"), first_run_df.drop("scored_at"))
    assert_same_rows(
        rerun_df.filter("NOT rescored"), first_run_df.filter("NOT rescored")
    )


def test_backfill_skips_completed_partitions_and_recomputes_requested_dates(
    spark, config, monkeypatch
):
    def list_partition_files():
        partition_dirs = Path(config.output_dir, "daily_predictions").glob(
            "score_date=*"
        )
        return {
            path.name.partition("=")[2]: set(path.iterdir()) for path in partition_dirs
        }

    monkeypatch.setattr(
        PartitionedTable, "overwrite", crash_on_nth_call(2, PartitionedTable.overwrite)
    )
    with pytest.raises(SimulatedCrash):
        incremental.backfill_daily_scores(spark, config)
    files_after_crash = list_partition_files()
    incremental.backfill_daily_scores(spark, config)
    files_after_resume = list_partition_files()
    assert (len(files_after_crash), len(files_after_resume)) == (7, 14)
    assert all(
        files_after_resume[day] == files_after_crash[day] for day in files_after_crash
    )

    summary_df = incremental.backfill_daily_scores(
        spark, config, redo=[date(2025, 7, 3)]
    )
    assert [
        day
        for day, files in list_partition_files().items()
        if files != files_after_resume[day]
    ] == ["2025-07-03"]
    assert_matches_sql(summary_df, incremental_sql.DAILY_SCORE_SUMMARY, config.data_dir)


def test_archiving_is_idempotent_and_handles_out_of_order_runs(spark, config, tmp_path):
    late_filter = "scored_at LIKE '2025-04%'"
    config = override_input_table(
        config, "score_history", f"FROM score_history WHERE NOT {late_filter}", tmp_path
    )
    late_config = override_input_table(
        config, "published_scores", f"FROM score_history WHERE {late_filter}", tmp_path
    )
    for run_config in (config, late_config, config, late_config):
        timeline_df = incremental.archive_published_scores(spark, run_config)
    assert_matches_sql(timeline_df, incremental_sql.SCORE_TIMELINE, config.data_dir)


def test_late_purchases_correct_stored_outcomes(spark, config, tmp_path):
    partial_config = override_input_table(
        config, "purchases", "FROM purchases WHERE purchase_id % 2 = 0", tmp_path
    )
    outcomes.observed_outcomes(spark, partial_config)
    corrected_df = outcomes.observed_outcomes(spark, config)
    assert_matches_sql(corrected_df, outcomes_sql.OBSERVED_OUTCOMES, config.data_dir)


def test_backfill_recomputes_from_date_of_late_changes(spark, config, tmp_path):
    sql = "FROM scoring_changes WHERE changed_at::DATE <> '2025-07-07' OR change_id % 2 = 0"
    incremental.backfill_daily_scores(
        spark, override_input_table(config, "scoring_changes", sql, tmp_path)
    )
    summary_df = incremental.backfill_daily_scores(spark, config)
    assert_matches_sql(summary_df, incremental_sql.DAILY_SCORE_SUMMARY, config.data_dir)
    predictions_df = spark.read.parquet(f"{config.output_dir}/daily_predictions")
    first_dates_df = (
        predictions_df.groupBy("scored_at").agg({"score_date": "min"}).drop("scored_at")
    )
    assert_same_rows(first_dates_df, [(date(2025, 7, 1),), (date(2025, 7, 7),)])


def test_calibration_is_refit_when_holdout_scores_change(spark, config, tmp_path):
    fresh_config = replace(config, output_dir=str(tmp_path / "fresh"))
    sql = "FROM holdout_scores ANTI JOIN published_scores USING (model_version)"
    calibration.sigmoid_calibration(
        spark, override_input_table(config, "holdout_scores", sql, tmp_path)
    )
    assert_same_rows(
        *(
            calibration.sigmoid_calibrated_scores(spark, c)
            for c in (config, fresh_config)
        )
    )


def test_training_features_are_reused_until_source_or_rules_change(
    spark, config, tmp_path
):
    def load_features(run_config):
        return preparation.load_or_build_training_features(Workspace(spark, run_config))

    assert sorted(load_features(config).inputFiles()) == sorted(
        load_features(config).inputFiles()
    )
    subset_config = override_input_table(
        config, "training_customers", "FROM training_customers LIMIT 25", tmp_path
    )
    assert load_features(subset_config).count() == 25
    assert (
        "age"
        not in load_features(replace(subset_config, dropped_columns=["age"])).columns
    )
    assert load_features(replace(config, data_dir=None)).count() == 25


def test_export_overwrites_previous_export(spark, config):
    targeting.top_customers_per_region(spark, config, length=1)
    targeting.top_customers_per_region(spark, config)
    exported_df = spark.read.parquet(
        f"{config.output_dir}/campaign_lists", recursiveFileLookup=True
    )
    assert_matches_sql(
        exported_df, targeting_sql.TOP_CUSTOMERS_PER_REGION, config.data_dir
    )


def test_campaign_overwrites_only_its_own_partitions(spark, config):
    other_campaign_df = campaigns.select_campaign_audience(
        spark, config, "other", rest_days=0
    )
    campaigns.select_campaign_audience(spark, config, rest_days=0)
    all_control_df = campaigns.select_campaign_audience(
        spark, config, rest_days=0, control_percent=100
    )
    send_lists_df = spark.read.parquet(f"{config.output_dir}/campaign_send_lists").drop(
        "campaign"
    )
    assert_same_rows(
        send_lists_df, other_campaign_df.filter("decision = 'contact'").drop("decision")
    )
    assert not send_lists_df.isEmpty()
    groups_df = spark.read.parquet(
        f"{config.output_dir}/campaign_groups/campaign=next_offer"
    )
    assert_same_rows(groups_df, all_control_df.filter("decision = 'control'"))


def test_publishing_is_idempotent_and_writes_plain_parquet_tables(spark, config):
    first_summary = publishing.publish_catalog_tables(
        spark, config, "published"
    ).collect()
    assert_same_rows(
        publishing.publish_catalog_tables(spark, config, "published"), first_summary
    )
    predictions_df = spark.table("published.predictions")
    assert_matches_sql(
        predictions_df.drop("scored_at"), scoring_sql.CUSTOMER_SCORES, config.data_dir
    )
    assert_same_rows(
        spark.read.parquet(predictions_df.inputFiles()[0].rpartition("/")[0]),
        predictions_df,
    )

    ids = [row.customer_id for row in predictions_df.collect()]
    counts = len(ids), ids.count(None), len(set(ids) - {None})
    assert ("predictions", "customer_id", 1, "string", *counts) in first_summary
    assert len(first_summary) == 20 + 20 + 6
