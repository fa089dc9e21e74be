"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the context window. Spark counts the chunks by length, a
packing plan is built from that histogram, and each chunk is assigned a slot in the plan based on
its rank among chunks of the same length. Only the histogram is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    monotonically_increasing_id,
    posexplode,
    rpad,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nextbuy.llm.documents import unwrap_documents
from nextbuy.llm.pack_plan import PackingPattern, plan_patterns
from nextbuy.llm.staging import staged
from nextbuy.llm.tokenizer import ID_TYPE
from nextbuy.llm.tokens import TokenCodec, token_count
from nextbuy.operators.ordering import RANK, with_rank
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import create_lookup_dataframe

MAX_SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame, codec: TokenCodec, end_id: int, window: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks of ``window`` tokens.

    The last chunk may be shorter. Returns ``doc_id``, ``start``, ``length``, the packed ``ids`` and
    ``doc_tokens``; other columns are dropped. Null or empty text yields only ``end_id``. Null
    document ids are passed through, and duplicate rows are chunked independently. Empty input
    returns an empty DataFrame.
    """
    chunks = codec.encode_in_windows(col("text"), window, end_id)
    full_windows = (size("pieces") - 1).cast("long")
    return (
        docs.select("doc_id", chunks.alias("pieces"))
        .withColumn(
            "doc_tokens", full_windows * window + token_count(element_at("pieces", -1))
        )
        .select("doc_id", "doc_tokens", posexplode("pieces").alias("number", "ids"))
        .select(
            "doc_id",
            (col("number").cast("long") * window).alias("start"),
            token_count(col("ids")).alias("length"),
            "ids",
            "doc_tokens",
        )
    )


def pack_chunks(pieces: DataFrame, window: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``, and is
    evaluated once. Offsets start at 0 with no gaps. Chunks of equal length are ordered by a hash of
    id and start, so the result does not depend on partitioning, except that chunks with the same
    id, start and length may swap positions. Empty input returns an empty DataFrame.
    """
    chunk_id = monotonically_increasing_id().alias("piece")
    chunks = materialize(pieces.select(struct("*").alias("row"), chunk_id))
    sort_key = xxhash64("row.doc_id", "row.start").alias("order")
    positions = _assign_sequence_positions(
        chunks.select("piece", "row.length", sort_key), window
    )
    output_columns = {name: col(name) for name in ("sequence_id", "offset")}
    return unwrap_documents(chunks.join(positions, "piece"), output_columns)


def padded_length(num_tokens: Column, window: int = MAX_SEQUENCE_LENGTH) -> Column:
    """Return the padded length: ``num_tokens`` if it is a power of two, otherwise ``window``."""
    return when(bit_count(num_tokens) == 1, num_tokens).otherwise(window)


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return the padded ``ids`` of each ``sequence_id``, with its chunk ``lengths`` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_bytes = (padded_length(col("tokens"), window) * ID_TYPE.itemsize).cast("int")
    padded_ids = rpad(ids, padded_bytes, lit(np.array(pad_id, ID_TYPE).tobytes()))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


@staged
def _assign_sequence_positions(pieces: DataFrame, window: int) -> DataFrame:
    # Map out-of-range lengths to 0, which the planner rejects.
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = dict(pieces.groupBy(length).count().collect())
    slots = create_lookup_dataframe(
        pieces.sparkSession,
        _slots(plan_patterns(histogram, window)),
        "slot_length long, first_rank long, repeats long, first_sequence long, offset long",
    )
    repeat_index = col(RANK) - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (repeat_index >= 0)
        & (repeat_index < col("repeats"))
    )
    return (
        with_rank(pieces, ["length"], ["order", "piece"])
        .join(slots, join_condition)
        .select(
            "piece",
            (col("first_sequence") + repeat_index).alias("sequence_id"),
            "offset",
        )
    )


def _slots(patterns: Sequence[PackingPattern]) -> Iterator[dict]:
    """Yield each slot of each pattern, with the range of per-length chunk ranks assigned to it."""
    assigned_counts, next_sequence_id = Counter(), 0
    for pattern in patterns:
        for length, end in zip(
            pattern.lengths, accumulate(pattern.lengths), strict=True
        ):
            yield {
                "slot_length": length,
                "first_rank": assigned_counts[length] + 1,
                "repeats": pattern.repeats,
                "first_sequence": next_sequence_id,
                "offset": end - length,
            }
            assigned_counts[length] += pattern.repeats
        next_sequence_id += pattern.repeats
