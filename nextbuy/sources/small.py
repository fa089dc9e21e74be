"""Transfer small datasets, such as settings, models and summaries, between Python and Spark."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

Record = Mapping[str, Any]


def small_frame(
    spark: SparkSession, records: Iterable[Record], schema: str
) -> DataFrame:
    """Create a DataFrame from records. Missing keys become null and extra keys are ignored."""
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def create_lookup_dataframe(
    spark: SparkSession, records: Iterable[Record], schema: str
) -> DataFrame:
    """Create a lookup DataFrame for joins, with a broadcast hint if it is small enough."""
    arrow_table = _to_arrow_table(records, schema)
    df = spark.createDataFrame(arrow_table, schema)
    return broadcast(df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else df


def collect_small(
    df: DataFrame, limit: int = MAX_COLLECTED_ROWS
) -> list[dict[str, Any]]:
    """Collect rows to the driver as dicts, raising ``ValueError`` if there are more than ``limit``.

    Intended for results whose size does not grow with the number of customers.
    """
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"expected at most {limit} rows of ({', '.join(df.columns)})")
    return arrow_table.to_pylist()


def _to_arrow_table(records: Iterable[Record], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )
