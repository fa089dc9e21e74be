"""Test in-place updates to output tables referenced by catalog name."""

from dataclasses import replace

import pytest

from nextbuy.plans import incremental, scoring
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.run_log import RunLog
from nextbuy.sources.tables import open_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> str:
    spark.sql(
        f"CREATE DATABASE in_place LOCATION '{tmp_path_factory.mktemp('db')}/with space'"
    )
    return "in_place"


def test_catalog_reflects_added_overwritten_and_dropped_partitions(spark, database):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key int, run string")

    table_name = f"{database}.runs"
    run = "2025-02-10T02:11:07+00:00"

    def open_partitioned_table():
        return PartitionedTable(
            open_table(spark, table_name), create_df().schema, "run"
        )

    open_partitioned_table().overwrite(create_df((1, run), (2, "a/b"), (3, "emptied")))
    assert spark.table(table_name).count() == 3
    open_partitioned_table().overwrite(create_df((4, run), (5, "added")), ["emptied"])
    assert_same_rows(spark.table(table_name), [(4, run), (2, "a/b"), (5, "added")])
    assert_same_rows(open_partitioned_table().read(), spark.table(table_name))
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 3


def test_rejects_non_parquet_table(spark, database):
    df = spark.range(2)
    df.write.saveAsTable(f"{database}.other", "orc")
    existing_name = f"{database}.other"
    new_name = f"{database}.new"
    for table in (open_table(spark, existing_name), open_table(spark, new_name, "orc")):
        with pytest.raises(ValueError, match="must be plain Parquet"):
            PartitionedTable(table, df.schema, "id")


def test_catalog_table_reflects_each_logged_run(spark, database):
    table_name = f"{database}.experiment_runs"
    for trial in (1, 2):
        RunLog(open_table(spark, table_name)).add_trial("search", {"trial": trial})
        assert spark.table(table_name).count() == trial


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("version_scores", scoring.score_with_ready_versions),
        ("score_timeline", incremental.archive_published_scores),
    ],
)
def test_catalog_table_matches_job_output_after_each_run(
    spark, config, database, table, job
):
    table_name = f"{database}.{table}"
    for _ in range(2):
        result_df = job(spark, replace(config, tables={table: table_name}))
        assert not result_df.isEmpty()
        assert_same_rows(spark.table(table_name).select(result_df.columns), result_df)
