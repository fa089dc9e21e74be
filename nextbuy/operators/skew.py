"""Salted joins for skewed data, where one key, such as a walk-in account or null, has most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from nextbuy.functions.names import column
from nextbuy.functions.reshape import array_literal
from nextbuy.session import task_count

HOT_KEY_ROWS = 5_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
PROBE_FRACTION = 0.01
_MIN_SALTS = 8

# Maps a key hash to its number of salt buckets.
HotKeys = dict[int, int]


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``rows`` to find keys too frequent for one task, and return a salt count for each.

    The estimate only affects how the join is partitioned, never its result.
    """
    threshold = HOT_KEY_ROWS * PROBE_FRACTION
    num_tasks = task_count(rows.sparkSession)
    hot_key_counts = (
        rows.select(xxhash64(*map(column, keys)).alias("key_hash"))
        .sample(PROBE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(col("count") >= threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        key_hash: min(num_tasks, int(_MIN_SALTS * n / threshold))
        for key_hash, n in hot_key_counts.collect()
    }


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a ``lookup`` that has few rows per key.

    Hot keys are salted to spread their rows across tasks, and their lookup rows are replicated for
    each salt. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is
    expensive to compute, pass the ``hot`` keys of a cheaper table with the same skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
    hot = detect_hot_keys(rows, keys) if hot is None else hot
    join_keys = list(keys)
    if hot:
        # Equal keys of different types hash differently, so cast both sides to the left key types.
        key_hash = xxhash64(
            *(column(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        salt_counts = map_from_arrays(
            array_literal(hot, "long"), array_literal(hot.values(), "int")
        )
        num_salts = when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)
        # Salting by source partition spreads even identical rows and is deterministic across task
        # retries.
        rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        join_keys.append("_salt")

    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(join_keys)}
    join_conditions = [column(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined = rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how)
    return joined.drop("_salt", *aliases.values())
