"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nextbuy.sources.scratch import scratch_scope
from nextbuy.tasks import ship_package
from nextbuy.workspace import Workspace

# State holds one entry per id ever seen, so store it on disk with RocksDB instead of on the heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(workspace: Workspace, table_name: str, schema: str) -> DataFrame:
    """Read an input table as a stream with the given schema."""
    return workspace.table(table_name).stream(schema, workspace.config.stream_options)


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on a non-null id column, no matter how late duplicates arrive."""
    # Streaming deduplication shuffles all rows with the same id to one task. Deduplicate within
    # each Arrow batch first so that heavy redelivery does not skew that task.
    ship_package(stream_df.sparkSession)
    locally_deduplicated = stream_df.mapInArrow(
        partial(_deduplicate_within_batches, id_column), stream_df.schema
    )
    return locally_deduplicated.dropDuplicates([id_column])


def append_streams(workspace: Workspace, streams: Mapping[str, DataFrame]) -> None:
    """Append each stream to the table of the same name using Spark's exactly-once file sink."""
    tables = {name: workspace.table(name) for name in streams}
    writers = {}
    for name, stream_df in streams.items():
        tables[name].announce(stream_df.schema)
        path = tables[name].location.path
        writers[name] = stream_df.writeStream.format("parquet").option("path", path)
    run_streams(workspace, writers)
    for name, stream_df in streams.items():
        tables[name].announce(stream_df.schema)


def create_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create an update-mode writer that calls ``process_batch`` with each micro-batch and its id.

    A micro-batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )


def resolve_bucket_count(workspace: Workspace, stream_name: str) -> int:
    """Return a stream's customer bucket count, fixed at the value configured on its first run."""
    bucket_count_file = workspace.checkpoint(stream_name) / "buckets.json"
    if not bucket_count_file.exists():
        bucket_count_file.write_json(workspace.config.stream_buckets)
    return bucket_count_file.read_json()


def run_streams(workspace: Workspace, writers: Mapping[str, DataStreamWriter]) -> None:
    """Start the named streams from their checkpoints and block until all terminate or one fails."""
    interval = workspace.config.stream_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as cleanup_stack:
        active_queries = []
        for name, writer in writers.items():
            writer.trigger(**trigger).option(
                "checkpointLocation", workspace.checkpoint(name).path
            )
            with _temporary_conf_defaults(workspace.spark, STATE_STORE_OPTIONS):
                active_queries.append(writer.start())
            cleanup_stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def _deduplicate_within_batches(
    id_column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, unique_indices = np.unique(batch[id_column], return_index=True)
        yield batch.take(unique_indices)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the config options that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    with ExitStack() as cleanup_stack:
        for key in unset_keys:
            spark.conf.set(key, options[key])
            cleanup_stack.callback(spark.conf.unset, key)
        yield
