"""Imputation rules for missing feature values, shared by training and scoring."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from nextbuy.columns import UNKNOWN
from nextbuy.functions.names import column

_FLOATING_TYPES = (FloatType, DoubleType)
# Only these types count as numeric; smallint, decimal and boolean columns are not features.
_NUMERIC_TYPES = (IntegerType, LongType, *_FLOATING_TYPES)


def is_number(field: StructField) -> bool:
    """Return whether the field has a supported numeric feature type."""
    return isinstance(field.dataType, _NUMERIC_TYPES)


def is_text(field: StructField) -> bool:
    """Return whether the field has a string type."""
    return isinstance(field.dataType, StringType)


def is_missing(field: StructField) -> Column:
    """Return true for null and NaN. Empty strings and infinity are not considered missing."""
    value = column(field.name)
    if isinstance(field.dataType, _FLOATING_TYPES):
        return value.isNull() | isnan(value)
    return value.isNull()


def fill_missing(field: StructField) -> Column:
    """Fill missing values with ``UNKNOWN`` for strings and 0 otherwise, preserving the type."""
    default = lit(UNKNOWN if is_text(field) else 0).cast(field.dataType)
    return when(is_missing(field), default).otherwise(column(field.name))


def fill_missing_numeric(name: str) -> Column:
    """Cast a numeric feature to double, replacing null and NaN with 0."""
    return nanvl(coalesce(column(name).cast("double"), lit(0.0)), lit(0.0))


def fill_missing_string(name: str) -> Column:
    """Replace nulls in a string feature with ``UNKNOWN``."""
    return coalesce(column(name), lit(UNKNOWN))
