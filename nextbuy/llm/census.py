"""Distributed counting of billions of fingerprints, shuffling only a few bytes for each.

The corpus is partitioned into *blocks* and the fingerprints into *shards*. Each block
pre-aggregates its fingerprints and sends one packed message per shard, so even a hot key reaches
its shard only once per block. Shards respond with the fingerprints that occur more than once.

Counts saturate at a ceiling. Responses for saturated fingerprints are emitted as messages stream
in, so a shard's memory usage does not grow with the number of blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from nextbuy.llm.batches import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    release_worker_memory,
    rebatch_by_bytes,
    run_offsets,
)
from nextbuy.tasks import ship_package

BLOCK_BYTES = 4 * 2**20
SHARD_FINGERPRINTS = 2**20
# Bytes of messages a shard processes per batch. A shard without hot keys fits in one batch.
REBATCH_BYTES = 16 * 2**20
MAX_COUNT = 2**16 - 1


def assign_block_id(spark: SparkSession, total_bytes: int, *keys: str) -> Column:
    """Deterministically hash-partition rows by ``keys`` into blocks of about ``BLOCK_BYTES``."""
    num_blocks = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // BLOCK_BYTES)
    )
    return pmod(xxhash64(*keys), lit(num_blocks))


def unpack_messages(messages: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary messages into a flat array of ``dtype`` and each message's offset into it."""
    data, offsets = flatten_binary_array(
        messages.cast(pa.large_binary()).combine_chunks()
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class Census:
    """Approximate counter for 64-bit fingerprints, saturating at ``ceiling``.

    Counts are consistent across blocks and, up to the ceiling, never underestimated. A shard stores
    32 bits per fingerprint, so about one in 4,000 collides and shares its count with another.
    A count of 1 still guarantees that a fingerprint is unique.
    """

    expected: int
    ceiling: int = MAX_COUNT
    portion_bytes: int = REBATCH_BYTES

    def repeats(
        self, rows: DataFrame, fingerprint_fn: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return the shard responses listing the duplicate fingerprints of each ``block`` of rows.

        ``fingerprint_fn`` computes a block's fingerprints. The ``repeated`` column is the number
        of fingerprints in a response.
        """
        ship_package(rows.sparkSession)
        message_schema = "block long, shard long, keys binary, counts binary"
        response_schema = "block long, keys binary, counts binary, repeated long"

        def aggregate_shard(shard: tuple[pa.Scalar, ...], messages: Batches) -> Batches:
            return self.answers(shard[0].as_py(), messages)

        return (
            rows.groupBy("block")
            .applyInArrow(
                lambda block: self._report(block, fingerprint_fn(block)), message_schema
            )
            .groupBy("shard")
            .applyInArrow(aggregate_shard, response_schema)
        )

    def answers(self, shard: int, messages: Batches) -> Batches:
        """Yield a shard's responses, buffering only unsaturated fingerprints until the end."""
        release_worker_memory()
        pending = None
        saturated_keys = np.empty(0, np.uint32)
        for batch, is_last in rebatch_by_bytes(messages, self.portion_bytes):
            entries = _decode_fingerprint_counts(batch)
            if pending:
                entries = list(map(np.concatenate, zip(pending, entries, strict=True)))
            blocks, keys, counts = entries
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            totals = np.minimum(np.bincount(inverse, counts), self.ceiling).astype(
                np.uint16
            )
            totals[np.isin(unique_keys, saturated_keys)] = self.ceiling
            saturated_keys = np.union1d(
                saturated_keys, unique_keys[totals == self.ceiling]
            )

            totals = totals[inverse]
            emit_mask = totals > 1 if is_last else totals == self.ceiling
            yield _build_count_response(
                shard, blocks[emit_mask], keys[emit_mask], totals[emit_mask]
            )
            if not is_last:
                pending = [values[~emit_mask] for values in entries]

    def counts(self, responses: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each of a block's fingerprints in its responses."""
        keys, _ = unpack_messages(responses["keys"], np.uint64)
        counts, _ = unpack_messages(responses["counts"], np.uint16)
        if not len(keys):
            return np.ones(len(fingerprints), np.uint16)
        order = np.argsort(keys)
        lookup_keys = self._keys(fingerprints)
        indices = order[
            np.minimum(np.searchsorted(keys[order], lookup_keys), len(keys) - 1)
        ]
        return np.where(keys[indices] == lookup_keys, counts[indices], 1)

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Build keys by replacing the high 32 bits of each fingerprint with its shard id."""
        num_shards = np.uint64(self.expected // SHARD_FINGERPRINTS + 1)
        return ((fingerprints >> 32) * num_shards >> 32 << 32) | (
            fingerprints & 0xFFFFFFFF
        )

    def _report(self, block: pa.Table, fingerprints: np.ndarray) -> pa.Table:
        release_worker_memory()
        keys, counts = np.unique(self._keys(fingerprints), return_counts=True)
        counts = np.minimum(counts, self.ceiling).astype(np.uint16)
        shards = (keys >> 32).astype(np.int64)
        offsets = run_offsets(shards)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shards[offsets[:-1]],
                "keys": to_binary_array(keys.astype(np.uint32), offsets).cast(
                    pa.binary()
                ),
                "counts": to_binary_array(counts, offsets).cast(pa.binary()),
            }
        )


def _decode_fingerprint_counts(messages: pa.Table) -> list[np.ndarray]:
    """Decode messages into parallel arrays of block ids, keys and counts."""
    keys, offsets = unpack_messages(messages["keys"], np.uint32)
    counts, _ = unpack_messages(messages["counts"], np.uint16)
    return [np.repeat(messages["block"].to_numpy(), np.diff(offsets)), keys, counts]


def _build_count_response(
    shard: int, blocks: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> pa.RecordBatch:
    offsets = run_offsets(blocks)
    return pa.record_batch(
        {
            "block": blocks[offsets[:-1]],
            "keys": to_binary_array(keys | np.uint64(shard << 32), offsets).cast(
                pa.binary()
            ),
            "counts": to_binary_array(totals, offsets).cast(pa.binary()),
            "repeated": np.diff(offsets),
        }
    )
