"""Exact deduplication by deterministic block naming, using only built-in DataFrame functions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same surrogate
id. Adjacent ids are then paired and assigned new ids in the same way, level by level, until each
document has a single id (Karp, Miller and Rosenberg, 1972). Ids come from comparing content, never
from hashes, so different texts cannot collide, and no sort key is larger than a block.

Texts are equal if they match after collapsing each run of ASCII whitespace to a single space.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
)

from nextbuy.functions.names import column
from nextbuy.llm.documents import (
    document_key,
    min_by_doc_id,
    filter_documents_by_key,
    unwrap_documents,
    text_or_empty,
)
from nextbuy.llm.staging import staged
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize

BLOCK_BYTES = 1024
PROBE_FRACTION = 0.01
# A key is hot if it covers at least 1 in N sampled rows, so at most N blocks are broadcast.
_HOT_KEY_SAMPLE_INTERVAL = 4096
# Matches whitespace runs other than a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised_text() -> Column:
    """Normalise text for comparison: treat null as empty and collapse whitespace runs."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row and drop the ``text`` column.

    Each group of equal texts keeps exactly one row, the one with the smallest id, even if that row
    is duplicated. ``keep_id`` is its id, null only if all ids in the group are null. ``group_size``
    is the row count. Null and empty texts form one group. Empty input produces empty output.
    """
    output_columns = {name: col(name) for name in ("keep_id", "group_size", "kept")}
    return unwrap_documents(_resolve_duplicates(docs, block_bytes), output_columns)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with all columns and the original text."""
    marked = _resolve_duplicates(docs.select("doc_id", "text"), block_bytes)
    return filter_documents_by_key(docs, marked.filter("kept"))


@staged
def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    sample = _blocks(docs.sample(PROBE_FRACTION, seed=0), block_bytes)
    blocks = _assign_surrogate_ids(_blocks(docs, block_bytes), sample)

    first_blocks = blocks.filter(col("position") == 0).select("doc", "row", "place")
    rows = materialize(first_blocks.join(_compute_content_ids(blocks), "doc"))
    groups = rows.groupBy("identity").agg(
        count("*").alias("group_size"), min_by_doc_id("place").alias("keeper")
    )
    return salted_lookup_join(rows, materialize(groups), ["identity"]).select(
        "doc",
        "row",
        col("keeper.doc.id").alias("keep_id"),
        "group_size",
        (col("place") == col("keeper.place")).alias("kept"),
    )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one or more blocks. The first holds the pass-through columns."""
    passthrough = struct(*map(column, docs.drop("text").columns))
    position = col("position")
    return (
        docs.select(
            document_key(),
            passthrough.alias("row"),
            normalised_text().cast("binary").alias("bytes"),
        )
        .withColumn("width", greatest(ceil(length("bytes") / block_bytes), lit(1)))
        .withColumn("position", explode(sequence(lit(0), col("width").cast("int") - 1)))
        .select(
            "doc",
            "width",
            "position",
            when(position == 0, col("row")).alias("row"),
            substring("bytes", position * block_bytes + 1, block_bytes).alias(
                "content"
            ),
        )
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Reduce each document to one surrogate id, and return it with its level as ``identity``."""
    max_width = blocks.agg(F.max("width")).first()[0] or 1
    levels = [blocks]
    for _ in range((max_width - 1).bit_length()):
        pairs = _pair_adjacent_ids(levels[-1].filter(col("width") > 1))
        levels.append(
            _assign_surrogate_ids(pairs, pairs.sample(PROBE_FRACTION, seed=0))
        )
    content_ids = (
        level.filter(col("width") == 1).select(
            "doc", struct(lit(level_index).alias("level"), "name").alias("identity")
        )
        for level_index, level in enumerate(levels)
    )
    return materialize(reduce(DataFrame.union, content_ids).distinct())


def _pair_adjacent_ids(blocks: DataFrame) -> DataFrame:
    """Pair adjacent ids, halving each document's width. An unpaired last id is padded with null."""
    side = col("position") % 2
    surrogate_id = col("name")
    left = F.max(when(side == 0, surrogate_id))
    right = F.max(when(side == 1, surrogate_id))
    return blocks.groupBy(
        "doc",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(struct(left.alias("left"), right.alias("right")).alias("content"))


def _assign_surrogate_ids(items: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace ``content`` with ``name``, a surrogate id unique to each distinct value.

    Each row gets a unique ``place`` in sort order, and the id is the minimum among equal values.
    Hot keys found in ``sample`` would cause skew, so they get negative ids from a broadcast lookup
    table instead and their rows are salted. The sample affects partitioning, never the grouping.
    """
    counts = sample.groupBy("content").count()
    counts = materialize(counts.withColumn("name", -1 - monotonically_increasing_id()))
    sample_size = counts.agg(F.sum("count")).scalar()
    hot_keys = counts.filter(
        col("count") * _HOT_KEY_SAMPLE_INTERVAL >= sample_size
    ).drop("count")
    is_cold_key = col("name").isNull()
    partition_keys = {
        "content": when(is_cold_key, col("content")),
        "salt": when(~is_cold_key, F.hash("doc", "position", spark_partition_id())),
    }
    min_row_id = F.min("place").over(Window.partitionBy(*partition_keys))
    return materialize(
        items.join(broadcast(hot_keys), "content", "left")
        .withColumns(partition_keys)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .withColumn("place", monotonically_increasing_id())
        .withColumn("name", coalesce("name", min_row_id))
        .drop(*partition_keys)
    )
