"""Tests for sequence packing: the NNLS solver, the packing plan and token placement."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from nextbuy.llm.pack_plan import plan_patterns, enumerate_length_triples, solve_nnls
from nextbuy.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from nextbuy.llm.tokenizer import ID_TYPE
from nextbuy.llm.tokens import TokenCodec
from tests.llm.corpus import to_multiset, with_conflicting_columns

HISTOGRAMS = st.dictionaries(
    st.integers(1, 48), st.integers(1, 20) | st.integers(1, 10**12)
)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_nnls_solution_satisfies_optimality_conditions(histogram):
    triples = enumerate_length_triples(48)
    counts = np.array([histogram.get(length, 0) for length in range(49)], float)
    matrix = np.array([np.bincount(triple, minlength=49)[1:] for triple in triples])
    repeats = solve_nnls(triples, counts)
    neg_gradient = matrix @ (counts[1:] - repeats @ matrix) / max(1, counts.max())
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.allclose(neg_gradient[repeats > 0], 0)
    )


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([48, 50, 600]))
def test_plan_uses_each_chunk_once_and_fits_window(histogram, window):
    planned_counts = Counter()
    for pattern in plan_patterns(histogram, window):
        assert sum(pattern.lengths) <= window and pattern.repeats > 0
        for length in pattern.lengths:
            planned_counts[length] += pattern.repeats
    assert planned_counts == histogram


@pytest.mark.parametrize("median", [100, 600])
def test_padding_is_under_half_a_percent(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1, 200_000).astype(int)
        % 2048
        + 1
    )
    num_sequences = sum(
        pattern.repeats for pattern in plan_patterns(Counter(lengths.tolist()), 2048)
    )
    assert lengths.sum() / (2048 * num_sequences) > 0.995


def test_edge_case_rows_round_trip_through_packing(odd_docs):
    codec = TokenCodec("byte_bpe_50k.json")
    itemsize = ID_TYPE.itemsize
    packed_df = pack_chunks(
        chunk_documents(odd_docs, codec, end_id=1, window=200), window=200
    )
    sequences = dict(
        assemble_sequences(packed_df, 0, 200).select("sequence_id", "ids").collect()
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(ids) == 200 * itemsize or len(ids).bit_count() == 1
        for ids in sequences.values()
    )

    expected = []
    for doc_id, ids in odd_docs.select("doc_id", codec.encode(col("text"))).collect():
        ids += np.array(1, ID_TYPE).tobytes()
        starts = range(0, len(ids) // itemsize, 200)
        expected += [
            (doc_id, n, len(ids) // itemsize, ids[n * itemsize :][: 200 * itemsize])
            for n in starts
        ]
    actual = []
    for chunk in packed_df.drop("ids").collect():
        ids = sequences[chunk.sequence_id][chunk.offset * itemsize :][
            : chunk.length * itemsize
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids))
    assert to_multiset(actual) == to_multiset(expected)


def test_chunk_placement_is_independent_of_partitioning(spark):
    chunks_df = with_conflicting_columns(spark.range(300).toDF("doc_id"))
    chunks_df = chunks_df.withColumns(
        {"start": lit(0), "length": col("doc_id") % 7 * 9 + 1}
    )
    assert to_multiset(pack_chunks(chunks_df.coalesce(1), 64)) == to_multiset(
        pack_chunks(chunks_df.repartition(5), 64)
    )
    with pytest.raises(ValueError, match="lengths"):
        pack_chunks(chunks_df, 50)


def test_empty_table(no_docs):
    assert (
        pack_chunks(
            chunk_documents(no_docs, TokenCodec("byte_bpe_50k.json"), end_id=1)
        ).collect()
        == []
    )
