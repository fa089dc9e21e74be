"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Edge cases are handled as documented by each
operator in ``nextbuy.llm``: null text is treated as empty, null ids sort last in tie-breaks,
duplicate rows are collapsed, extra columns pass through, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from nextbuy.llm.exact_dedup import drop_exact_duplicates
from nextbuy.llm.near_dedup import drop_near_duplicates
from nextbuy.llm.packing import pack_chunks
from nextbuy.llm.quality_classifier import drop_low_quality, fit_quality
from nextbuy.llm.queries import (
    build_checksummed_chunks,
    read_table,
    read_training_labels,
)
from nextbuy.llm.staging import staged
from nextbuy.llm.suffix_dedup import remove_duplicate_spans


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    training_df = read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, fit_quality(training_df, read_training_labels(spark, sf_dir, "quality"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop fully duplicated documents.

    Recomputes the ``n_chars`` column if present.
    """
    deduped_df = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(length, "n_chars"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents into chunks of token ids and pack the chunks into sequences."""
    return pack_chunks(build_checksummed_chunks(docs))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@staged
def _run_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)
