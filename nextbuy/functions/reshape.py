"""Expressions for building array literals and unpivoting columns into rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def array_literal(values: Iterable[str | float], element_type: str) -> Column:
    """Build an array literal from constant-folded JSON, which is much faster than ``F.lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression with one row per record. Values may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
