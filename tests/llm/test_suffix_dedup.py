"""Test substring deduplication against a brute-force reference."""

import random
from functools import partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nextbuy.llm import census, suffix_dedup
from nextbuy.llm.prefix_free import PrefixFreeParser
from nextbuy.llm.suffix_dedup import mark_duplicate_spans, remove_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.support import session_options


def run_suffix_dedup(docs_df, min_length=50):
    rows = (
        mark_duplicate_spans(docs_df, min_length)
        .select("doc_id", "removed", "remaining")
        .collect()
    )
    return to_multiset(
        (doc_id, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in rows
    )


def generate_overlapping_docs(seed: int) -> list[tuple[int, str]]:
    """Build documents from variable-length substrings of a few source texts, some periodic."""
    rng = random.Random(seed)
    sources = [
        generate_text(150, seed),
        "ab" * 200,
        "\x00" * 300,
        "".join(rng.choices("xy", k=600)),
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([5, 20, 48, 49, 50, 51, 75, 200])]

    ids = rng.sample(range(1000), 120)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randrange(8))))
        for doc_id in ids
    ]


@given(st.binary(min_size=50) | st.text("ab", min_size=50).map(str.encode))
def test_every_min_length_string_contains_a_trigger(text):
    for length in (8, 9, 21, 50):
        data = np.frombuffer(text[:length], np.uint8)
        assert len(PrefixFreeParser(length).triggers(data, np.array([0, length])))


@pytest.mark.parametrize("length", [9, 50])
def test_matches_brute_force(spark, length):
    rows = generate_overlapping_docs(length)
    assert run_suffix_dedup(create_documents_df(spark, rows), length) == to_multiset(
        brute_force.repeats(rows, length)
    )


def test_chunking_sharding_and_hot_triggers_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 64)
    monkeypatch.setattr(suffix_dedup, "SHARD_PHRASES", 50)
    monkeypatch.setattr(suffix_dedup, "HOT_TRIGGER_COUNT", 6)
    monkeypatch.setattr(census, "BLOCK_BYTES", 1000)
    rows = generate_overlapping_docs(3) + [(500, generate_text(30, 3))] * 150
    assert run_suffix_dedup(create_documents_df(spark, rows)) == to_multiset(
        brute_force.repeats(rows)
    )


@pytest.mark.parametrize("hot_count", [3, 1000])
def test_batching_shard_messages_does_not_affect_result(spark, monkeypatch, hot_count):
    batched_census = partial(census.Census, ceiling=hot_count + 1, portion_bytes=1)
    monkeypatch.setattr(suffix_dedup, "Census", batched_census)
    monkeypatch.setattr(suffix_dedup, "HOT_TRIGGER_COUNT", hot_count)
    monkeypatch.setattr(census, "BLOCK_BYTES", 2000)
    footer = generate_text(12, 5)
    rows = [
        (doc_id, f"{footer}{text}{footer}")
        for doc_id, text in generate_overlapping_docs(5)
    ] + [(None, footer)]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert run_suffix_dedup(create_documents_df(spark, rows)) == to_multiset(
            brute_force.repeats(rows)
        )


def test_adjacent_repeats_within_a_document_are_resolved_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "HOT_TRIGGER_COUNT", 1)
    shared_text = "the forty-nine bytes that every instance has too."
    rows = [
        (1, f"q{shared_text}A"),
        (2, f"p{shared_text}A p{shared_text}B p{shared_text}A"),
    ]
    assert run_suffix_dedup(create_documents_df(spark, rows)) == to_multiset(
        brute_force.repeats(rows)
    )


def test_long_periodic_texts(spark):
    rows = [
        (1, "ab" * 1_500_000),
        (2, "a" * 1_000_000),
        (3, "x" + "ba" * 999_999 + "a" * 60 + "y"),
    ]
    removed_df = mark_duplicate_spans(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(removed)"
    )
    assert to_multiset(removed_df) == to_multiset([(3, 1, 2_000_059)])


def test_edge_case_rows(odd_docs):
    assert run_suffix_dedup(odd_docs) == to_multiset(
        brute_force.repeats(EDGE_CASE_ROWS)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(20, 0)
    rows = [
        (1, f"é{passage}é"),
        (2, f"one ©{passage}è two"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    assert to_multiset(
        remove_duplicate_spans(create_documents_df(spark, rows))
    ) == to_multiset([rows[0], (2, "one ©è two"), (4, None), (5, "")])


def test_empty_table(no_docs):
    assert mark_duplicate_spans(no_docs).collect() == []
