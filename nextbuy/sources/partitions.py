"""Partitioned Parquet tables with incremental, partition-level updates."""

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nextbuy.sources.files import Location, UniqueFolder
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small
from nextbuy.sources.tables import (
    PathTable,
    Table,
    archive_replaced_files,
    get_sidecar_dir,
)


class PartitionedTable:
    """A Hive-style (``column=value``) partitioned table, written by dynamic partition overwrite.

    Partitions are identified by the string value of the first partition column. If the table has
    a catalog name, every write also syncs the catalog's partition metadata.
    """

    def __init__(
        self, target: Table | Location, schema: StructType, *partition_by: str
    ):
        self._table = PathTable(target) if isinstance(target, Location) else target
        self.location = self._table.location
        self.schema = schema
        self.partition_by = partition_by
        self._pending = get_sidecar_dir(self.location) / "pending.json"

    def partitions(self) -> list[str]:
        """Return the sorted values of the existing partitions."""
        return sorted(self._folders())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        values_df = df.select(
            col(self.partition_by[0]).cast("string").alias("value")
        ).distinct()
        return sorted(row["value"] for row in collect_small(values_df))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any others."""
        partition_dirs = self._folders()
        selected_partitions = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        reader = self.location.spark.read.schema(self.schema)
        if selected_partitions:
            reader.option("basePath", self.location.path)
        return reader.parquet(
            *(partition_dirs[name].path for name in selected_partitions)
        ).select(self.schema.names)

    def overwrite(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``.

        A failure can leave only some partitions written, so the caller must be able to retry.
        """
        existing_dirs = self._folders()
        writer = df.select(self.schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location.path, "overwrite", list(self.partition_by))
        if target_partitions := existing_dirs.keys() & set(partitions):
            for name in target_partitions - set(self.partitions_of(df)):
                archive_replaced_files(existing_dirs[name], self.location)
        self._table.announce(self.schema, self.partition_by)

    def update(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Like ``overwrite``, but safe when ``df`` is derived from the partitions it replaces.

        The data is staged first, so ``recover`` can complete an interrupted update.
        """
        staging_dir = UniqueFolder(get_sidecar_dir(self.location))
        df.select(self.schema.names).write.parquet(staging_dir.path, "append")
        self._pending.write_json(
            {"rows": staging_dir.path, "partitions": list(partitions)}
        )
        self.recover()
        staging_dir.discard()

    def recover(self) -> None:
        """Complete any pending update. The table's writer calls this before reading."""
        if pending_update := self._pending.read_json():
            staged_df = self.location.spark.read.schema(self.schema).parquet(
                pending_update["rows"]
            )
            self.overwrite(staged_df, pending_update["partitions"])
            self._pending.write_json(None)

    def upsert(
        self,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        deleted: Column | None = None,
    ) -> None:
        """Insert or update rows by key, treating rows that match ``deleted`` as deletes.

        Keys must be unique and determine the partition. Only affected partitions are
        rewritten, and the operation is idempotent.
        """
        self.recover()
        updates_df = materialize(updates_df)
        if affected_partitions := self.partitions_of(updates_df):
            unchanged_df = self.read(affected_partitions).join(
                updates_df, list(key_cols), "left_anti"
            )
            upserts_df = updates_df if deleted is None else updates_df.filter(~deleted)
            merged_df = unchanged_df.unionByName(upserts_df.select(self.schema.names))
            self.update(
                merged_df.repartitionByRange(*self.partition_by, *key_cols),
                affected_partitions,
            )

    def _folders(self) -> dict[str, Location]:
        prefix = f"{self.partition_by[0]}="
        names = list(self.location.names())
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.location.path} is not partitioned by {self.partition_by[0]}"
            )
        return {
            unquote(name.removeprefix(prefix)): self.location / name for name in names
        }
