"""Tests for distributed fingerprint counting across blocks, checked against local counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from nextbuy.llm.batches import mix64
from nextbuy.llm.census import SHARD_FINGERPRINTS, Census
from tests.support import session_options


@pytest.mark.parametrize("portion_bytes", [1, 2**20])
def test_each_block_receives_capped_global_counts(spark, portion_bytes):
    rng = np.random.default_rng(0)
    blocks = rng.integers(30, size=3000)
    values = mix64(rng.zipf(1.3, size=3000).astype(np.uint64))
    df = spark.createDataFrame(
        pa.table({"block": blocks, "value": values.view(np.int64)})
    )
    census = Census(3 * SHARD_FINGERPRINTS, ceiling=20, portion_bytes=portion_bytes)
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        responses = census.repeats(
            df, lambda block: block["value"].to_numpy().view(np.uint64)
        )
        responses = responses.toArrow()

    totals = Counter(values.tolist())
    for block in range(30):
        block_values = values[blocks == block]
        counts = census.counts(
            responses.filter(pc.field("block") == block), block_values
        )
        assert counts.tolist() == [
            min(20, totals[value]) for value in block_values.tolist()
        ]
    distinct_pairs = set(zip(blocks.tolist(), values.tolist(), strict=True))
    assert pc.sum(responses["repeated"]).as_py() == sum(
        totals[value] > 1 for _, value in distinct_pairs
    )


def test_responses_stream_incrementally_for_fingerprint_in_every_block():
    sent_blocks, answered_blocks = [], []

    def generate_messages():
        keys = [np.uint32(7).tobytes()]
        counts = [np.uint16(1).tobytes()]
        for block in range(200):
            sent_blocks.append(block)
            yield pa.record_batch({"block": [block], "keys": keys, "counts": counts})

    for response in Census(1, ceiling=10, portion_bytes=1).answers(
        0, generate_messages()
    ):
        answered_blocks += response["block"].to_pylist()
        assert len(sent_blocks) - len(answered_blocks) <= 10
    assert answered_blocks == list(range(200))
