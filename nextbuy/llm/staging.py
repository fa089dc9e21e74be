"""Limit the disk usage of a multi-step operator to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from nextbuy.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``operator`` to materialize its result and clean up its intermediate data.

    Each materialized step's shuffle files are deleted immediately, and its table is deleted once
    the final result is written. Tables are stored in the shared directory, so losing an executor
    only requires recomputing one step.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope(), _enable_shuffle_cleanup(df.sparkSession):
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
