"""Streaming state persisted across micro-batches as plain Parquet. Batch writes are idempotent."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from nextbuy.columns import CUSTOMER_ID_COL
from nextbuy.sources.files import Location
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.tables import Table

DAY = "day"
BATCH = "batch"
ID_BUCKET = "id_bucket"


def id_bucket(num_buckets: int) -> Column:
    """Hash the customer id to a deterministic bucket in ``[0, num_buckets)``."""
    return pmod(F.hash(CUSTOMER_ID_COL), lit(num_buckets)).alias(ID_BUCKET)


class DatePartitionedLog:
    """Append-only streaming log, partitioned by event date and then by batch id.

    Committed batches are never rewritten, and reads scan only the requested date partitions.
    """

    def __init__(self, target: Table | Location, schema: StructType, time_column: str):
        table_schema = StructType([*schema]).add(DAY, "date").add(BATCH, "long")
        self._table = PartitionedTable(target, table_schema, DAY, BATCH)
        self._time_column = time_column
        self._last_batch = self._table.location / "_last_batch.json"

    def append(self, df: DataFrame, batch_id: int, *sort_by: str) -> None:
        """Write a batch, overwriting any partial attempt. Skip it if it is already committed."""
        last_batch_id = self._last_batch.read_json(default=-1)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self._table.location.path} is ahead of its stream's checkpoint"
            )
        if last_batch_id < batch_id:
            partition_cols = {
                DAY: col(self._time_column).cast("date"),
                BATCH: lit(batch_id),
            }
            self._table.overwrite(
                df.withColumns(partition_cols).sortWithinPartitions(
                    *partition_cols, *sort_by
                )
            )
            self._last_batch.write_json(batch_id)

    def days(self) -> list[date]:
        """Return the partition dates that contain rows."""
        return list(map(date.fromisoformat, self._table.partitions()))

    def read(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered to ``days`` and to batch ids below ``before``."""
        df = self._table.read(None if days is None else map(str, days))
        return (df if before is None else df.filter(col(BATCH) < before)).drop(
            DAY, BATCH
        )
