"""Bucketing expressions for ranks, numeric values and strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    conv,
    greatest,
    lit,
    md5,
    pmod,
    substring,
)

from nextbuy.functions.numeric import integer_divide
from nextbuy.functions.reshape import array_literal


def ntile_from_rank(rank: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute ``NTILE(num_tiles)`` from a 1-based ``rank`` among ``row_count`` rows.

    Tile sizes differ by at most one row, and the larger tiles come first.
    """
    base_size = integer_divide(row_count, num_tiles)
    remainder = row_count % num_tiles
    large_tile_index = integer_divide(rank - 1, base_size + 1)
    small_tile_index = integer_divide(rank - 1 - remainder, greatest(base_size, lit(1)))
    return (greatest(large_tile_index, small_tile_index) + 1).cast("int")


def bucketize(value: Column, boundaries: Iterable[float]) -> Column:
    """Count the boundaries strictly below the value. Intended for a small number of boundaries."""
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(0))


def category_index(value: Column, categories: Sequence[str]) -> Column:
    """Return the value's 0-based index in ``categories``, or ``len(categories)`` if not found."""
    position = array_position(array_literal(categories, "string"), value)
    return pmod(position - 1, lit(len(categories) + 1))


def hash_bucket(key: Column, seed: int | str) -> Column:
    """Hash the key and seed to a deterministic bucket from 0 to 99."""
    digest = md5(concat(lit(f"{seed}:"), coalesce(key.cast("string"), lit(""))))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")
