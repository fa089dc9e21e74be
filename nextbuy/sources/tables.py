"""A common interface for catalog tables and path-based Parquet tables.

Overwrites are fully staged next to the table and then swapped in, so a job can overwrite a table
that it also reads. If a job is interrupted mid-swap, the next access to the table completes the
swap. Replaced files are retained, except for managed tables, whose files the catalog deletes as it
does on any overwrite.

To update a table in place, write to its ``location`` and then call ``announce``.
"""

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, spark_partition_id, to_json, xxhash64
from pyspark.sql.types import StructField, StructType

from nextbuy.functions.names import clean_name, column, sanitize_column_names
from nextbuy.sources.files import Location, ScratchFolder

_NON_TRANSACTIONAL_FORMATS = ("parquet", "orc")


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort rows by ``key`` so that lookups can skip irrelevant files."""
    # Use the source partition id as a tiebreaker so that a hot key can span multiple files.
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(column(key), "_origin")
        .drop("_origin")
        .sortWithinPartitions(column(key))
    )


def compute_fingerprint(rows: DataFrame) -> str:
    """Hash a table's schema and contents, independent of row order and storage location."""
    # Spark cannot hash maps and skips nulls, so serialize maps to JSON and hash null flags too.
    cols = [
        to_json(column(name)) if "map<" in dtype else column(name)
        for name, dtype in rows.dtypes
    ]
    row_hash = xxhash64(*cols, *map(isnull, cols)).cast("decimal(38,0)")
    return compute_digest(rows.dtypes, *rows.agg(count("*"), F.sum(row_hash)).first())


def compute_digest(*values: object) -> str:
    """Return a truncated SHA-256 hex digest of plain Python values, based on their ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal, for clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_sidecar_dir(table_location: Location) -> Location:
    """Return the sibling directory for staged and archived files, hidden from Spark readers."""
    return table_location.parent / f"_{table_location.name}.swap"


def archive_replaced_files(source: Location, table_location: Location) -> None:
    """Archive obsolete files under ``replaced`` in the table's sidecar directory."""
    archive_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    source.move_to(get_sidecar_dir(table_location) / "replaced" / archive_name)


class CatalogTable:
    """A table registered in the session catalog, such as ``main.shop.customers``.

    Transactional formats handle overwrites natively. Parquet and ORC tables are written to a new
    directory under the database location. If the schema is unchanged, the table's location is then
    switched atomically. Otherwise the directory is registered as a staging table and renamed to
    replace the original.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str = "parquet"):
        self.spark = spark
        self.name = name
        self.table_format = table_format
        self._next = f"{name}__next"

    @property
    def location(self) -> Location:
        """The directory of an unbucketed Parquet table. New tables go under the database path."""
        defaults = {"provider": self.table_format}
        metadata = self._details() if self.exists() else defaults
        if (
            metadata.get("provider", "").lower() != "parquet"
            or "num_buckets" in metadata
        ):
            raise ValueError(
                f"{self.name} is updated in place, so it must be plain Parquet"
            )
        return Location(self.spark, metadata.get("location") or self._default_folder())

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        self._finish_swap()
        return self.spark.catalog.tableExists(self.name)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, selecting and casting columns to match ``schema`` if provided."""
        self._finish_swap()
        df = self.spark.table(self.name)
        return _conform_to_schema(df, schema) if schema else df

    def stream(self, schema: str, options: Mapping[str, str]) -> DataFrame:
        """Read rows appended to the table as a stream with the given schema."""
        return _conform_to_schema(
            self.spark.readStream.options(**options).table(self.name), schema
        )

    def replace(
        self,
        rows: DataFrame,
        cluster_by: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        self._finish_swap()
        if cluster_by:
            rows = cluster_by_key(rows, cluster_by)
        writer = rows.write.format(self.table_format)
        if partition_by:
            writer.partitionBy(partition_by)

        if self.table_format not in _NON_TRANSACTIONAL_FORMATS:
            writer.saveAsTable(self.name, mode="overwrite", overwriteSchema="true")
        elif not partition_by and self._is_one_folder_like(rows):
            new_path = self._new_folder()
            writer.save(new_path)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(new_path)}"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._next}")
            writer.saveAsTable(self._next, path=self._new_folder())
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        return self.read().select(*map(column, rows.columns))

    def announce(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Sync the catalog with the files at ``location``, creating the table if needed."""
        location = self.location
        if not self.exists():
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
                f"LOCATION {to_sql_literal(location.path)}"
            )
        if partition_by and location.exists():
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _is_one_folder_like(self, rows: DataFrame) -> bool:
        if not self.exists() or self.read().dtypes != rows.dtypes:
            return False
        metadata = self._details()
        return (
            metadata["type"] == "EXTERNAL"
            and metadata.get("provider", "").lower() == self.table_format
            and not metadata.keys() & {"partition_columns", "num_buckets"}
        )

    def _default_folder(self) -> str:
        catalog, (database, _, table_name) = self.spark.catalog, self.name.rpartition(
            "."
        )
        database_uri = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        return f"{unquote(database_uri)}/{table_name}"

    def _new_folder(self) -> str:
        return f"{self._default_folder()}-{uuid.uuid4().hex}"

    def _finish_swap(self) -> None:
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name) and catalog.tableExists(self._next):
            name_without_catalog = ".".join(self.name.split(".")[-2:])
            self.spark.sql(f"ALTER TABLE {self._next} RENAME TO {name_without_catalog}")


class PathTable:
    """A table backed by a Parquet file or directory. Overwrites are swapped in with two renames."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location

    def exists(self) -> bool:
        """Return whether the path contains anything to read."""
        self._finish_swap()
        return any(self.location.names())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. Pass ``schema`` to skip schema inference."""
        self._finish_swap()
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location.path)

    def stream(self, schema: str, options: Mapping[str, str]) -> DataFrame:
        """Read Parquet files arriving at this path as a stream with the given schema."""
        source_columns = self.read().columns if self.exists() else []
        sanitized_to_source = {clean_name(name): name for name in source_columns}
        declared_schema = StructType.fromDDL(schema)
        if source_columns and (
            missing_columns := sorted(
                set(declared_schema.names) - set(sanitized_to_source)
            )
        ):
            raise ValueError(
                f"{self.location.path} lacks the columns {missing_columns}"
            )
        fields = [
            StructField(sanitized_to_source.get(f.name, f.name), f.dataType)
            for f in declared_schema
        ]

        path = self.location.path
        if self.location.is_file():
            # The file source only accepts directories and globs, so match a single file by glob.
            parent_dir, _, filename = path.rpartition("/")
            path = f"{parent_dir}/{{{filename}}}"
        reader = self.spark.readStream.schema(StructType(fields)).options(**options)
        return sanitize_column_names(reader.parquet(path)).select(
            *declared_schema.names
        )

    def replace(
        self,
        rows: DataFrame,
        cluster_by: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        staging_dir = ScratchFolder(get_sidecar_dir(self.location))
        output_df = cluster_by_key(rows, cluster_by) if cluster_by else rows
        output_df.write.parquet(staging_dir.path, "append", partition_by)
        self._finish_swap()
        if self._next.exists():
            archive_replaced_files(self._next, self.location)
        staging_dir.move_to(self._next)
        if self.location.exists():
            archive_replaced_files(self.location, self.location)
        return self.read(rows.schema).select(*map(column, rows.columns))

    def announce(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """No-op: path-based readers discover files by listing the directory."""

    @property
    def _next(self) -> Location:
        return get_sidecar_dir(self.location) / "next"

    def _finish_swap(self) -> None:
        if not self.location.exists() and self._next.exists():
            try:
                self._next.move_to(self.location)
            except OSError:
                # A reader may race the writer to complete the swap; only one needs to succeed.
                if not self.location.exists():
                    raise


Table = CatalogTable | PathTable


def open_table(
    spark: SparkSession, name_or_path: str, table_format: str = "parquet"
) -> Table:
    """Return a path table if ``name_or_path`` contains a slash, otherwise a catalog table."""
    if "/" in name_or_path:
        return PathTable(Location(spark, name_or_path))
    return CatalogTable(spark, name_or_path, table_format)


def _conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return sanitize_column_names(rows).select(
        *(column(f.name).cast(f.dataType) for f in fields)
    )
