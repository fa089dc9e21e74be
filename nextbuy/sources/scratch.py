"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nextbuy.session import is_local
from nextbuy.sources.files import Location, ScratchFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextbuy-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet directory and read them back.

    The result survives executor loss, is identical on every read, and has size statistics that let
    the planner decide whether to broadcast it. Unlike a checkpoint it is columnar, so downstream
    queries benefit from column pruning.
    """
    spark = rows.sparkSession
    scratch_dir = ScratchFolder(get_checkpoint_dir(spark))
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(scratch_dir.discard)
    rows.write.mode("append").parquet(scratch_dir.path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this block when it exits, instead of at application shutdown."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared directory for reliable checkpoints unless a directory is already set."""
    checkpoint_dir = get_checkpoint_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir.path)
