"""Column-name handling."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Characters that table formats reject in column names.
_SEPARATORS = re.compile(r"[ ,;{}()\n\t=]+")


def clean_name(name: str) -> str:
    """``"Order Count (365D)"`` becomes ``"order_count_365d"``."""
    return _SEPARATORS.sub("_", name).strip("_").lower()


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Sanitise all column names, raising ``ValueError`` if two of the results collide."""
    original_names: dict[str, str] = {}
    for raw in df.columns:
        clean = clean_name(raw)
        if clean in original_names:
            raise ValueError(
                f"columns {original_names[clean]!r} and {raw!r} both clean to {clean!r}"
            )
        original_names[clean] = raw
    return df.toDF(*original_names)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
