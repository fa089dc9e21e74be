"""Append-only Parquet log of tuning trials and training runs."""

import threading
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextbuy.functions.time import utc_now_iso
from nextbuy.sources import schemas
from nextbuy.sources.small import collect_small, small_frame
from nextbuy.sources.tables import Table


class RunLog:
    """Stores one row per completed run. Trials reference their search via ``parent_run_id``."""

    def __init__(self, table: Table):
        self._table = table
        self.location = table.location
        # Spark appends to the same path share a staging directory, so they must be serialized.
        self._appending = threading.Lock()

    def read(self) -> DataFrame:
        """Return all logged runs."""
        spark = self.location.spark
        if not self.location.exists():
            return small_frame(spark, [], schemas.EXPERIMENT_RUNS)
        return spark.read.schema(schemas.EXPERIMENT_RUNS).parquet(self.location.path)

    def add(self, entry: Mapping[str, Any]) -> None:
        """Append an entry as a single file, so an interrupted write leaves no partial data."""
        record = {**entry, "logged_at": utc_now_iso()}
        entry_df = small_frame(self.location.spark, [record], schemas.EXPERIMENT_RUNS)
        with self._appending:
            entry_df.coalesce(1).write.parquet(self.location.path, "append")
            self._table.announce(entry_df.schema)

    def trials(self, search_id: str) -> list[dict[str, Any]]:
        """Return the completed trials of a hyperparameter search."""
        return collect_small(self.read().filter(col("parent_run_id") == search_id))

    def add_trial(self, search_id: str, trial: Mapping[str, Any]) -> None:
        """Log a trial as a child run of the given search."""
        self.add(
            {
                **trial,
                "run_id": f"{search_id}-{trial['trial']}",
                "parent_run_id": search_id,
            }
        )
