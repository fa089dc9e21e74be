"""Test the queries on stored tables against SQL, brute-force references and held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
import tokenizers

from nextbuy.llm import queries, queries_sql
from nextbuy.llm.tokenizer import ID_TYPE
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, read_document_rows


def load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP_SQL),
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
    ],
    ids=["exact_dedup", "warc_round_trip", "line_dedup"],
)
def test_query_matches_sql(spark, medium_tables, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(str(medium_tables / f"{name}.parquet")).create_view(
            name
        )
    result_df = query(spark, medium_tables)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_revisit_record_resolves_to_response_payload(spark, tmp_path):
    rows = [
        (1, "a", "é"),
        (2, None, "é"),
        (3, "c", None),
        (4, "d", ""),
        (5, "e", "other"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = (
        duckdb.connect()
        .register("pages", pages_df.toArrow())
        .sql(queries_sql.WARC_ROUND_TRIP_SQL)
    )
    assert to_multiset(queries.warc_round_trip(spark, tmp_path)) == to_multiset(
        expected.fetchall()
    )


def test_bpe_round_trip(spark, small_tables):
    reference = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_document_rows(small_tables):
        ids = reference.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, ID_TYPE).tobytes(),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(content).hexdigest() for content in contents))
        )
    assert to_multiset(queries.bpe_round_trip(spark, small_tables)) == to_multiset(
        expected
    )


def test_suffix_dedup(spark, medium_tables):
    expected = []
    for doc_id, spans, remaining in brute_force.repeats(
        read_document_rows(medium_tables)
    ):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining) + removed_bytes,
                removed_bytes,
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert to_multiset(queries.suffix_dedup(spark, medium_tables)) == to_multiset(
        expected
    )


def test_near_dedup(spark, medium_tables):
    expected = brute_force.find_near_duplicates(read_document_rows(medium_tables))
    assert to_multiset(queries.near_dedup(spark, medium_tables)) == to_multiset(
        expected
    )


def test_quality_rules_keep_good_documents(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    labeled_df = queries.quality_rules(spark, medium_tables).join(labels_df, "doc_id")
    outcomes = to_multiset(labeled_df, "base_failed", "quality", "kept")
    assert not outcomes[True, 0, True] and not outcomes[True, 1, True]
    assert (
        outcomes[False, 1, False] + outcomes[False, 0, True] <= 0.01 * outcomes.total()
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [(queries.toxicity, "toxic", 3, 1), (queries.quality_classifier, "quality", 5, 0)],
)
def test_held_out_accuracy(spark, medium_tables, query, label, folds, fold):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    rows = query(spark, medium_tables).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert np.mean([row.predicted == row[label] for row in rows if row.held_out]) > 0.95
    training_ids = to_multiset(
        queries.read_training_labels(spark, medium_tables, label), "doc_id"
    )
    assert training_ids == to_multiset(
        (row.doc_id,) for row in rows if not row.held_out
    )


def test_packing(spark, medium_tables):
    reference = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    sequence_lengths = Counter()
    packed_per_doc = Counter()
    tokens = {
        doc_id: [*reference.encode(text).ids, 1]
        for doc_id, text in read_document_rows(medium_tables)
    }
    for segment in queries.packing(spark, medium_tables).orderBy("offset").collect():
        ids = np.array(
            tokens[segment.doc_id][segment.start :][: segment.length], ID_TYPE
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(ids),
            len(tokens[segment.doc_id]),
        )
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
        packed_per_doc[segment.doc_id] += segment.length
    assert packed_per_doc == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
