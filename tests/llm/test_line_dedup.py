"""Tests for line-level deduplication, checked against hand-computed results."""

from nextbuy.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
COMMON_LINE = "é" * 10 + " this line has forty code pts."
SHORT_LINE = COMMON_LINE[:-1]


def test_keeps_common_line_only_in_last_document(spark, as_if_large):
    rows = [
        (1, f"one\n{COMMON_LINE}\n\n{COMMON_LINE}"),
        (2, f" \t{COMMON_LINE.replace('this', 'THIS')}\r\ntwo\n"),
        (3, COMMON_LINE),
        (4, f"{COMMON_LINE}\n{COMMON_LINE.upper()}"),
        (9, f"{COMMON_LINE}\n{COMMON_LINE}"),
    ]
    assert len(COMMON_LINE) == 40
    assert to_multiset(
        drop_common_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == to_multiset(
        [
            (1, "one\n", 4, 2),
            (2, "two\n", 3, 1),
            (3, "", 1, 1),
            (4, COMMON_LINE.upper(), 2, 1),
            (9, f"{COMMON_LINE}\n{COMMON_LINE}", 2, 0),
        ]
    )


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(n, f"{COMMON_LINE}\n{COMMON_LINE}") for n in (1, 2, 3, 4, 4)]
    rows += [(n, SHORT_LINE) for n in range(9, 19)]
    assert to_multiset(
        drop_common_lines(create_documents_df(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


def test_edge_case_rows(odd_docs):
    result = to_multiset(
        drop_common_lines(odd_docs, min_documents=2), *RESULT_COLUMNS, "lines"
    )
    lines = LONG_TEXT.split("\n")
    assert result.total() == len(EDGE_CASE_ROWS)
    assert result[1, "", 1, 0, "mine"] == result[None, "", 1, 0, "mine"] == 1
    assert (
        result[None, "", 2, 2, "mine"]
        == result[4, generate_text(40, 1), 2, 0, "mine"]
        == 1
    )
    assert result[5, generate_text(40, 3), 2, 0, "mine"] == 3
    assert result[7, lines[-1], len(lines), len(lines) - 1, "mine"] == 1


def test_empty_table(no_docs):
    assert drop_common_lines(no_docs).collect() == []
