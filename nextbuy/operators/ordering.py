"""Ranks, running totals and lags over groups too large for one task.

A standard window sorts each group in a single task. Here rows are range-partitioned into *slices*,
so a large group spans several slices that are sorted in parallel. One aggregate row per group and
slice then provides the offset or lag value from the preceding slices.

In every function, ``group_cols`` names the grouping columns (empty for a single group) and
``order_by`` must be unique within a group. Tied rows are always assigned to the same slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from nextbuy.functions.numeric import zero_if_null
from nextbuy.session import shuffle_partitions
from nextbuy.sources.scratch import materialize

SLICE = "_slice"
RANK = "_rank"
GROUP_SIZE = "_group_size"

Order = Sequence[Column | str]


def with_range_slice(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``SLICE``, the range partition ID, which is non-decreasing in sort order.

    Range boundaries are resampled on every evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE, spark_partition_id()
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice ID for windowing. Hash partitioning would put several slices in one task."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), SLICE)


def running_slice_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a cumulative window within each group and slice, including the current row."""
    window = Window.partitionBy(*group_cols, SLICE).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slices. Expects one row per group and slice."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``RANK``, the 1-based row number within the group, and ``GROUP_SIZE``."""
    sliced_df = materialize(
        with_range_slice(df, group_cols, order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    slice_stats_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    preceding_row_count = zero_if_null(
        F.sum("_rows").over(preceding_slices_window(group_cols))
    )
    offsets = {
        "_shift": preceding_row_count + 1 - col("_first_place"),
        GROUP_SIZE: F.sum("_rows").over(Window.partitionBy(*group_cols)),
    }
    return (
        _join_slice_aggregates(sliced_df, slice_stats_df, group_cols, offsets)
        .withColumn(RANK, col("_place") + col("_shift"))
        .drop(SLICE, "_place", "_shift")
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for ``sum_cols``."""
    sliced_df = materialize(with_range_slice(df, group_cols, order_by))
    slice_stats_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets, running_totals = {}, {}
    for name in sum_cols:
        offsets[f"running_{name}"] = zero_if_null(
            F.sum(name).over(preceding_slices_window(group_cols))
        )
        offsets[f"total_{name}"] = F.sum(name).over(Window.partitionBy(*group_cols))
        slice_running_total = F.sum(name).over(
            running_slice_window(group_cols, order_by)
        )
        running_totals[f"running_{name}"] = col(f"running_{name}") + slice_running_total
    joined_df = _join_slice_aggregates(sliced_df, slice_stats_df, group_cols, offsets)
    return repartition_by_slice(joined_df).withColumns(running_totals).drop(SLICE)


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``lag_cols`` (null for a group's first row)."""
    sliced_df = materialize(with_range_slice(df, group_cols, order_by))
    row_struct = struct(*lag_cols)
    last_rows_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        max_by(row_struct, struct(*order_by)).alias("_last")
    )
    cross_slice_lag = {
        "previous": lag("_last").over(Window.partitionBy(*group_cols).orderBy(SLICE))
    }
    within_slice_lag = lag(row_struct).over(
        Window.partitionBy(*group_cols, SLICE).orderBy(*order_by)
    )
    return (
        repartition_by_slice(
            _join_slice_aggregates(sliced_df, last_rows_df, group_cols, cross_slice_lag)
        )
        .withColumn("previous", coalesce(within_slice_lag, "previous"))
        .drop(SLICE)
    )


def _join_slice_aggregates(
    sliced_df: DataFrame,
    slice_stats_df: DataFrame,
    group_cols: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    # Joining on a struct lets null group keys match.
    join_key = struct(*group_cols, SLICE).alias("_piece")
    summary_df = slice_stats_df.select(
        join_key, *(expr.alias(name) for name, expr in exprs.items())
    )
    # A single group has one summary row per partition, so it is safe to broadcast. With groups the
    # row count is unknown, so the planner picks the join strategy from the materialized size.
    summary_df = materialize(summary_df) if group_cols else broadcast(summary_df)
    return sliced_df.select("*", join_key).join(summary_df, "_piece").drop("_piece")
