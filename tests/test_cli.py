"""Test configuration loading and the command-line interface."""

from pathlib import Path

import pytest

from nextbuy import cli
from nextbuy.config import Config
from nextbuy.models.model import BoostingParams
from nextbuy.plans.targeting_sql import DECILE_LIFT
from nextbuy.sources.tables import open_table
from nextbuy.workspace import Workspace
from tests.support import assert_matches_sql, assert_same_rows

ROOT = Path(__file__).parent.parent


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_example_config_is_valid():
    assert Config.from_yaml(ROOT / "config.example.yaml").settings == BoostingParams()


def test_rejects_unknown_config_keys():
    with pytest.raises(ValueError, match="target_colum"):
        Config.from_mapping({"target_colum": "bought"})
    with pytest.raises(ValueError, match="prediction'"):
        Config(tables={"prediction": "shop.scores"})


def test_missing_input_location_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="purchases"):
        Workspace(spark, Config()).read("purchases")


def test_every_job_is_documented_in_help_and_readme():
    usage = cli.build_parser().format_help()
    readme = (ROOT / "README.md").read_text()
    assert "score_customers" in cli.discover_jobs()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_accepts_catalog_tables_and_custom_target_column(spark, run):
    schema = "`Customer ID` string, Age int, `Did Buy` int"
    spark.createDataFrame([("a", None, None)], schema).write.saveAsTable(
        "raw_customers"
    )
    run(
        "prepare_training_features",
        *("--table", "training_customers", "spark_catalog.default.raw_customers"),
        *("--table", "training_features", "spark_catalog.default.prepared_customers"),
        *("--target-column", "Did Buy"),
    )
    assert_same_rows(spark.table("prepared_customers"), [("a", 0, None)])


def test_report_is_saved_and_printed(spark, run, small_tables, tmp_path, capsys):
    (tmp_path / "config.yaml").write_text(f"data_dir: {small_tables}\n")
    run(
        "decile_lift_report",
        "--config",
        tmp_path / "config.yaml",
        "--save",
        tmp_path / "lift",
    )
    assert "actual_cvr" in capsys.readouterr().out
    assert_matches_sql(
        open_table(spark, str(tmp_path / "lift")).read(), DECILE_LIFT, small_tables
    )


def test_set_option_overrides_job_parameters(spark, run, small_tables, tmp_path):
    dir_args = ("--data-dir", small_tables, "--output-dir", tmp_path)
    run("top_customers_per_region", *dir_args, "--set", "length", "2")
    exported_df = open_table(spark, str(tmp_path / "campaign_lists")).read()
    assert {row.region_rank for row in exported_df.collect()} == {1, 2}
