"""Tests that streams match batch results regardless of arrival order, batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nextbuy.sources import schemas
from nextbuy.sources.files import Location
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.tables import open_table
from nextbuy.streaming import changes, changes_sql, purchases, purchases_sql
from nextbuy.streaming.history import ChangeHistory
from nextbuy.streaming.sinks import DatePartitionedLog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_nth_call,
    override_input_table,
)

SOURCE_TABLES = ("scoring_changes", "purchases", "score_history")
NUM_INPUT_CHUNKS = 3
TABLES = (
    *("feature_log", "score_log", "live_predictions", "label_flips", "scoring_monitor"),
    *("conversions", "live_lift"),
)
STREAM_CASES = [
    (changes.stream_prepare_features, changes_sql.FEATURE_LOG),
    (changes.stream_score_changes, changes_sql.SCORE_LOG),
    (changes.stream_current_predictions, changes_sql.LIVE_PREDICTIONS),
    (changes.stream_label_flips, changes_sql.LABEL_FLIPS),
    (changes.stream_scoring_monitor, changes_sql.SCORING_MONITOR),
    (purchases.stream_conversions, purchases_sql.CONVERSIONS),
    (purchases.stream_observed_lift, purchases_sql.LIVE_LIFT),
]


@pytest.fixture
def live(config, tmp_path):
    """Return a config with empty source directories, read one file per micro-batch."""
    for source in SOURCE_TABLES:
        (tmp_path / source).mkdir()
    tables = {source: str(tmp_path / source) for source in SOURCE_TABLES}
    return replace(config, tables=tables, stream_options={"maxFilesPerTrigger": "1"})


def write_input_chunk(config, chunk_index):
    """Write one input chunk to each source. Rows are unordered and duplicates are far apart."""
    for source in SOURCE_TABLES:
        rows = pq.read_table(f"{config.data_dir}/{source}.parquet")
        chunk = rows.take(list(range(chunk_index, len(rows), NUM_INPUT_CHUNKS)))
        staging_path = Path(config.tables[source], ".arriving")
        pq.write_table(chunk, staging_path)
        staging_path.rename(staging_path.with_name(f"{chunk_index}.parquet"))


def delete_last_checkpoint_commits(config):
    """Delete each checkpoint's last commit to simulate a post-write crash and force a batch replay."""
    commit_dirs = list(Path(config.output_dir).glob("checkpoints/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("table", TABLES)
def test_stream_handles_late_rows_restarts_and_replayed_batches(spark, live, table):
    job, sql = STREAM_CASES[TABLES.index(table)]
    initial_rows = job(spark, live).collect()
    assert all(row.asDict().get("buyers") == 0 for row in initial_rows)
    write_input_chunk(live, 0)
    write_input_chunk(live, 1)
    job(spark, live)
    delete_last_checkpoint_commits(live)
    write_input_chunk(live, 2)
    result_df = job(spark, live)
    assert_matches_sql(result_df, sql, live.data_dir)
    stored_df = spark.read.parquet(f"{live.output_dir}/{table}")
    assert_same_rows(stored_df.select(result_df.columns), result_df)


@pytest.mark.parametrize("table", ["score_log", "live_predictions", "conversions"])
def test_catalog_table_reflects_each_input_chunk(spark, live, table):
    job, _ = STREAM_CASES[TABLES.index(table)]
    qualified_name = f"default.streamed_{table}"
    for chunk_index in range(2):
        write_input_chunk(live, chunk_index)
        result_df = job(
            spark, replace(live, tables={**live.tables, table: qualified_name})
        )
        assert_same_rows(
            spark.table(qualified_name).select(result_df.columns), result_df
        )
    assert not result_df.isEmpty()


def test_crash_between_writes_within_batch_loses_no_data(spark, live, monkeypatch):
    for chunk_index in range(NUM_INPUT_CHUNKS):
        write_input_chunk(live, chunk_index)
    monkeypatch.setattr(
        changes, "flip_updates", crash_on_nth_call(2, changes.flip_updates)
    )
    with pytest.raises(StreamingQueryException):
        changes.stream_label_flips(spark, live)
    assert not spark.streams.active
    flips_df = changes.stream_label_flips(spark, live)
    assert_matches_sql(flips_df, changes_sql.LABEL_FLIPS, live.data_dir)


def test_null_id_changes_are_quarantined_with_unnormalized_column_name(
    spark, config, tmp_path
):
    sql = 'SELECT * RENAME (customer_id AS "Customer ID") FROM scoring_changes'
    changes.stream_prepare_features(
        spark, override_input_table(config, "scoring_changes", sql, tmp_path)
    )
    quarantined_df = spark.read.parquet(f"{config.output_dir}/quarantined_changes")
    expected_sql = "SELECT DISTINCT * FROM scoring_changes WHERE customer_id IS NULL"
    assert_matches_sql(quarantined_df, expected_sql, config.data_dir)


def test_stream_rejects_source_with_missing_columns(spark, small_tables):
    with pytest.raises(ValueError, match="lacks the columns"):
        open_table(spark, f"{small_tables}/purchases.parquet").stream(
            schemas.CHANGES, {}
        )


def test_log_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    batch_df = spark.createDataFrame([(datetime(2025, 7, 1),)], "at timestamp_ntz")
    log = DatePartitionedLog(
        Location(spark, str(tmp_path / "log")), batch_df.schema, "at"
    )
    for batch_id in (0, 1, 1):
        log.append(batch_df, batch_id)
    assert log.read().count() == 2
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        log.append(batch_df, 0)


def test_history_prunes_partitions_before_earliest_change_in_batch(
    spark, tmp_path, monkeypatch
):
    def create_batch(day: int, hour: int):
        changed_at = datetime(2025, 7, 1) + timedelta(days=day, hours=hour)
        rows = [
            (f"c{n}", (changed_at, 10_000 * day + 100 * hour + n)) for n in range(10)
        ]
        schema = "customer_id string, change struct<changed_at timestamp_ntz, change_id bigint>"
        return spark.createDataFrame(rows, schema)

    rows_read = []
    original_read = PartitionedTable.read

    def read_and_count(table, partitions=None):
        df = original_read(table, partitions)
        rows_read[-1] += df.count()
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_and_count)
    history = ChangeHistory(
        Location(spark, str(tmp_path)), create_batch(0, 0).schema[1].dataType, 2
    )
    for batch_id in range(4):
        rows_read.append(0)
        history.add(create_batch(2 * batch_id, 0), batch_id)
    assert rows_read[1] == rows_read[2] == rows_read[3]

    late_result_df = history.add(create_batch(3, 1), 4).filter("customer_id = 'c0'")
    expected = [(20_000, 30_100), (30_100, 40_000)]
    assert_same_rows(
        late_result_df.select("previous.change_id", "change.change_id"), expected
    )


def test_stream_with_trigger_interval_updates_table_while_running(spark, live):
    live = replace(live, stream_interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(changes.stream_current_predictions, spark, live)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for chunk_index in range(NUM_INPUT_CHUNKS):
                write_input_chunk(live, chunk_index)
            # Wait twice: the first call may rely on a file listing started before the last chunk arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            count_while_running = spark.read.parquet(
                f"{live.output_dir}/live_predictions"
            ).count()
        finally:
            query.stop()
    assert future.result().count() == count_while_running
    assert_matches_sql(future.result(), changes_sql.LIVE_PREDICTIONS, live.data_dir)
