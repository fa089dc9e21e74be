"""Tests for table storage, JSON documents, scratch tables and the model registry."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, input_file_name, rand, when

from nextbuy.sources import registry as registry_module
from nextbuy.sources.files import Location
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.registry import ModelNotReadyError
from nextbuy.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from nextbuy.sources.small import collect_small
from nextbuy.sources.tables import PathTable, compute_fingerprint, open_table
from nextbuy.workspace import Workspace
from tests.support import SimulatedCrash, assert_same_rows, stop, crash_on_nth_call


@pytest.fixture
def folder_table(spark, tmp_path):
    return open_table(spark, str(tmp_path / "table"))


@pytest.fixture(params=["folder", "catalog"])
def any_table(request, spark, folder_table, tmp_path):
    catalog_table = open_table(spark, f"spark_catalog.default.{tmp_path.name}")
    return folder_table if request.param == "folder" else catalog_table


def read_table_directly(table):
    """Read the table with plain Spark APIs, as an external consumer would."""
    if isinstance(table, PathTable):
        return table.spark.read.parquet(table.location.path, recursiveFileLookup=True)
    return table.spark.table(table.name)


def create_failing_df(spark):
    return spark.range(8).filter(assert_true(col("id") < 7).isNull())


def test_replace_supports_schema_change_and_self_overwrite(spark, any_table):
    assert not any_table.exists()
    any_table.replace(spark.range(3))
    any_table.replace(any_table.read().select(col("id").cast("string").alias("text")))
    assert read_table_directly(any_table).columns == ["text"]
    assert_same_rows(read_table_directly(any_table), [("0",), ("1",), ("2",)])


def test_failed_write_leaves_table_unchanged(spark, any_table):
    with pytest.raises(Exception, match="is not true"):
        any_table.replace(create_failing_df(spark))
    assert not any_table.exists()
    any_table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        any_table.replace(create_failing_df(spark))
    assert_same_rows(read_table_directly(any_table), [(0,), (1,)])


def test_replacing_spark_written_table_is_visible_to_external_readers(spark, any_table):
    if isinstance(any_table, PathTable):
        spark.range(5).write.parquet(any_table.location.path)
    else:
        spark.range(5).write.saveAsTable(any_table.name)
    any_table.replace(spark.range(1))
    assert_same_rows(read_table_directly(any_table), [(0,)])


@pytest.mark.parametrize("step", [1, 2, 3])
def test_interrupted_swap_leaves_old_or_new_table(spark, any_table, monkeypatch, step):
    any_table.replace(spark.range(1))
    target, attr = (
        (Location, "move_to") if isinstance(any_table, PathTable) else (spark, "sql")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, attr, crash_on_nth_call(step, getattr(target, attr)))
        any_table.replace(spark.range(1, 2).toDF("other"))
    assert_same_rows(any_table.read(), [(1 if step == 3 else 0,)])
    any_table.replace(spark.range(2, 3))
    assert_same_rows(read_table_directly(any_table), [(2,)])


def test_replace_with_same_schema_does_not_drop_catalog_table(
    spark, tmp_path, monkeypatch
):
    spark.sql(f"CREATE DATABASE switched LOCATION '{tmp_path}/with space'")
    table = open_table(spark, "switched.numbers")
    statements = []
    original_sql = spark.sql
    table.replace(spark.range(1)).collect()
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    table.replace(spark.range(1, 2))
    assert not any("DROP" in statement for statement in statements)
    assert_same_rows(read_table_directly(table), [(1,)])
    assert len(list((tmp_path / "with space").iterdir())) == 2


def test_cluster_by_range_partitions_files_and_splits_skewed_key(spark, any_table):
    key = when(col("id") % 2 == 0, 2_000).otherwise(col("id")).alias("key")
    stored_df = any_table.replace(
        spark.range(0, 4_000, 1, 16).select(key), cluster_by="key"
    )
    stats_df = stored_df.groupBy(input_file_name()).agg(
        F.min("key"), F.max("key"), count("*")
    )
    file_stats = sorted(tuple(row)[1:] for row in stats_df.collect())
    assert all(prev[1] <= curr[0] for prev, curr in zip(file_stats, file_stats[1:]))
    assert max(row_count for _, _, row_count in file_stats) < 1_000


@pytest.fixture
def runs(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "run string, key int, value int")

    return (
        PartitionedTable(
            Location(spark, str(tmp_path / "runs")), make_df().schema, "run"
        ),
        make_df,
    )


def test_overwrite_replaces_only_target_partitions(spark, runs):
    table, make_df = runs
    run_id = "2025-02-10T02:11:07+00:00"
    table.overwrite(make_df((run_id, 1, 1), ("a/b", 2, 2), ("emptied", 3, 3)))
    table.overwrite(make_df((run_id, 4, 4)), ["emptied"])
    assert table.partitions() == [run_id, "a/b"]
    assert_same_rows(
        spark.read.parquet(table.location.path), [(4, 4, run_id), (2, 2, "a/b")]
    )
    assert_same_rows(table.read(["a/b", "emptied"]), [("a/b", 2, 2)])


def test_interrupted_upsert_recovers_on_retry(spark, runs, monkeypatch):
    table, make_df = runs
    table.upsert(make_df(("a", 1, 1), ("a", 2, 1), ("b", 3, 1), ("c", 4, 1)), ["key"])
    unaffected_files = table.read(["c"]).inputFiles()

    def remove_partition_and_crash(*_):
        (table.location / "run=a").move_to(table.location.parent / "lost")
        stop()

    changes_df = make_df(("a", 1, 2), ("b", 3, None))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "overwrite", remove_partition_and_crash)
        table.upsert(changes_df, ["key"], col("value").isNull())
    table.upsert(changes_df, ["key"], col("value").isNull())
    expected = [(1, 2, "a"), (2, 1, "a"), (4, 1, "c")]
    assert_same_rows(spark.read.parquet(table.location.path), expected)
    assert table.read(["c"]).inputFiles() == unaffected_files


def test_overwrite_rejects_mismatched_partition_layout(spark, runs):
    table, make_df = runs
    spark.range(1).write.parquet(table.location.path)
    with pytest.raises(ValueError, match="not partitioned by run"):
        table.overwrite(make_df(("a", 1, 1)))


def test_replace_backs_up_old_files_in_swap_directory(spark, folder_table, tmp_path):
    folder_table.replace(spark.range(1))
    folder_table.replace(spark.range(2))
    [backup_dir] = (tmp_path / "_table.swap" / "replaced").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), [(0,)])


def test_fingerprint_ignores_row_order_but_detects_data_changes(spark):
    datasets = [
        [(1, None), (2, 2)],
        [(2, 2), (1, None)],
        [(None, 1), (2, 2)],
        [(2, 2)] * 2,
    ]
    hashes = [
        compute_fingerprint(spark.createDataFrame(rows, "a int, b int"))
        for rows in datasets
    ]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_write_json_overwrites_only_when_replace_is_enabled(spark, tmp_path):
    document = Location(spark, str(tmp_path)) / "new" / "document.json"
    assert document.read_json(default=[]) == []
    document.write_json({"text": "é"}, replace=False)
    with pytest.raises(FileExistsError):
        document.write_json({}, replace=False)
    assert document.read_json() == {"text": "é"}
    document.write_json([1])
    assert document.read_json() == [1]


def test_scratch_tables_are_stable_and_deleted_on_scope_exit(spark):
    materialized_df = materialize(spark.range(5).select(rand().alias("draw")))
    with scratch_scope():
        [file_path, *_] = materialize(materialized_df).inputFiles()
        assert Location(spark, file_path).exists()
    assert not Location(spark, file_path).exists()
    assert_same_rows(materialized_df, materialized_df.collect())


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_small_enforces_row_limit(spark):
    assert len(collect_small(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), limit=3)


@pytest.fixture
def registry(spark, config):
    return Workspace(spark, config).registry


def test_registered_model_round_trips(registry):
    imported_version, model = registry.load_pinned()
    first, second = (registry.register(model, "copy", {"auc": 0.5}) for _ in range(2))
    assert [v.model_version for v in registry.versions("copy")] == [1, 2]
    assert registry.versions("copy")[0].metrics == {"auc": 0.5}
    assert registry.pinned() == imported_version

    registry.pin(second)
    registry.pin(first)
    version, loaded_model = registry.load_pinned()
    assert version == first
    assert Path(registry.handle.read_json()["model_uri"]).is_dir()
    assert loaded_model.with_trees([]) == model.with_trees([])
    assert [t.to_records() for t in loaded_model.trees] == [
        t.to_records() for t in model.trees
    ]


def test_numbering_continues_after_imported_versions(registry):
    imported_version, model = registry.load_pinned()
    latest = registry.versions(imported_version.model_name)[-1].model_version
    assert (
        registry.register(model, imported_version.model_name, {}).model_version
        == latest + 1
    )


def test_interrupted_registration_is_not_marked_ready(registry, monkeypatch):
    _, model = registry.load_pinned()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(registry_module, "small_frame", stop)
        registry.register(model, "copy", {})
    [pending_version] = registry.versions("copy")
    for operation in (registry.load, registry.pin):
        with pytest.raises(ModelNotReadyError, match="PENDING_REGISTRATION"):
            operation(pending_version)
    assert [registry.register(model, "copy", {})] == registry.ready_versions("copy")


def test_handle_with_unknown_version_is_rejected(registry):
    registry.handle.write_json({"model_name": "other", "model_version": 1})
    with pytest.raises(ModelNotReadyError, match="found 0"):
        registry.pinned()
