"""Tests for exact deduplication, checked against a brute-force group-by on the text."""

import itertools

from nextbuy.llm import exact_dedup
from nextbuy.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_distinct_texts_sharing_blocks_are_not_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "PROBE_FRACTION", 0.05)
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product("aé\n", repeat=n)
    ]
    rows = list(enumerate(texts + ["aéa"] * 500))
    assert to_multiset(
        mark_exact_duplicates(create_documents_df(spark, rows), block_bytes=2)
    ) == to_multiset(brute_force.find_exact_duplicates(rows))


def test_normalizes_only_ascii_whitespace_runs(spark):
    rows = list(
        enumerate(
            ["a b", "a \t\r\n\x0b\x0c b", "a\tb", " a b", "A b", "a\u00a0b", "ab"]
        )
    )
    actual = to_multiset(
        mark_exact_duplicates(create_documents_df(spark, rows)), "doc_id", "keep_id"
    )
    assert actual == to_multiset(enumerate([0, 0, 0, 3, 4, 5, 6]))


def test_edge_case_rows(odd_docs):
    marked_df = mark_exact_duplicates(odd_docs, block_bytes=2**16)
    assert to_multiset(marked_df, *RESULT_COLUMNS) == to_multiset(
        brute_force.find_exact_duplicates(EDGE_CASE_ROWS)
    )
    assert to_multiset(marked_df, "row", "name", "`a.b`") == {
        ("mine",) * 3: len(EDGE_CASE_ROWS)
    }


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs, block_bytes=2**20)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        r[:1] for r in brute_force.find_exact_duplicates(EDGE_CASE_ROWS) if r[3]
    )
    assert (4, generate_text(40, 1)) in to_multiset(deduped_df, "doc_id", "text")


def test_empty_table(no_docs):
    assert mark_exact_duplicates(no_docs).collect() == []
