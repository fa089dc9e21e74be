"""End-to-end tests for the five-stage pipeline, on a corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from nextbuy.llm.queries import PACKING_TOKENIZER
from nextbuy.llm.tokens import TokenCodec
from nextbuy.sources.scratch import materialize
from tests.llm.corpus import to_multiset, create_documents_df, generate_text

PASSAGE = generate_text(60, 500)
CLEAN_DOCS = [(n, generate_text(90 + n, n)) for n in range(10, 90)]
LOW_QUALITY_DOCS = [
    (n, generate_text(90, n).replace(" ", "$$$ ")) for n in range(100, 130)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1].replace(" ", "  ")),
    (201, CLEAN_DOCS[1][1] + " More."),
    (202, f"{generate_text(90, 202)}\n{PASSAGE}"),
    (203, f"{PASSAGE} {generate_text(90, 203)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ).write.parquet(str(data_dir / "documents.parquet"))
    labels = [(n, 1) for n, _ in CLEAN_DOCS] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:20]
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, folder):
    decoded_text = TokenCodec(PACKING_TOKENIZER).decode(
        expr("substring(ids, 1, length(ids) - 4)")
    )
    assert to_multiset(
        corpus_pipeline.run(spark, folder).select("doc_id", decoded_text)
    ) == to_multiset(
        [*CLEAN_DOCS, INJECTED_DOCS[2], (203, f" {generate_text(90, 203)}")]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, folder, odd_docs, name, stage
):
    docs_df = odd_docs.withColumn("n_chars", length("text").cast("long"))
    result_df = materialize(stage(spark, docs_df, folder))
    assert not result_df.isEmpty()
    assert stage(spark, docs_df.filter(lit(False)), folder).collect() == []
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "n_chars <> length(text) OR row <> 'mine' OR score <> 'mine'"
        ).isEmpty()
