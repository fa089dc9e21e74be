"""Document schema, keys and row-wrapping helpers shared by all corpus operators.

A document table has an integer ``doc_id``, a string ``text`` and any number of other columns.

- Null text is treated as empty.
- A document is a distinct (id, text) pair. Rows that match on both are *duplicate rows* of one
  document; rows that share only the id are different documents.
- When documents are ranked by id, null ids have the lowest priority.
- Pass-through columns are nested in a struct to avoid name collisions with intermediate columns.
  An output column overwrites an input column of the same name.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

from nextbuy.functions.names import column

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build the ``doc`` struct that identifies a document, stable across passes and retries.

    The key is never null and sorts by id. The hash only needs to distinguish texts sharing an id.
    """
    # Cast to the exact type read back from Parquet so joins on the key can reuse a partitioning.
    key = struct("doc_id", xxhash64(text_or_empty()))
    return key.cast("struct<id: long, variant: long>").alias("doc")


def min_by_doc_id(*columns: str) -> Column:
    """Aggregate to a struct of ``doc`` and ``columns``, from the row with the smallest id."""
    return F.min(struct(col("doc.id").isNull().alias("unnamed"), "doc", *columns))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and a ``row`` struct containing all input columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def unwrap_documents(
    rows: DataFrame, output_columns: Mapping[str, Column]
) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting ``output_columns``."""
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per document, in the schema of ``wrap_documents``."""
    tie_breaker = to_json(struct(*map(column, docs.drop("text").columns)))
    rows = docs.select(
        document_key(), struct("*").alias("row"), tie_breaker.alias("rest")
    )
    return rows.groupBy("doc").agg(min_by("row", "rest").alias("row"))


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per document whose key appears in the ``doc`` column of ``keys``."""
    return (
        deduplicate_documents(docs)
        .join(keys.select("doc"), "doc", "left_semi")
        .select("row.*")
    )
