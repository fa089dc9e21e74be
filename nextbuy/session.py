"""SparkSession setup and parallelism helpers. The jobs work with any session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    name: str = "nextbuy",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` to use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions before AQE coalescing."""
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), int(aqe_initial_partitions or 0)
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Submit independent Spark jobs from a thread pool to reduce cluster idle time."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each item gets its own copy of the caller's job group, scheduler pool and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
