"""Run each operator on a full table with production settings, and report counts and digests.

Every query takes a Spark session and the directory containing ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from nextbuy.llm.exact_dedup import mark_exact_duplicates, normalised_text
from nextbuy.llm.line_dedup import drop_common_lines
from nextbuy.llm.near_dedup import mark_near_duplicates
from nextbuy.llm.packing import chunk_documents, pack_chunks
from nextbuy.llm.quality_classifier import fit_quality, score_quality
from nextbuy.llm.quality_rules import BASE_RULES, apply_cascade, plan_cascade
from nextbuy.llm.suffix_dedup import mark_duplicate_spans
from nextbuy.llm.tokens import TokenCodec, token_count
from nextbuy.llm.toxicity import fit_toxicity, score_toxicity
from nextbuy.llm.warc import (
    PAGE_ID_HEADER,
    payload_digest,
    read_warc,
    resolve_revisits,
    write_warc,
)
from nextbuy.sources.files import Location, ScratchFolder
from nextbuy.sources.scratch import get_checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
# Label -> (number of folds, fold excluded from training). Folds are assigned by the id's checksum.
HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet((Location(spark, str(data_dir)) / f"{name}.parquet").path)


def held_out(label: str) -> Column:
    """Return whether a row's id is in the held-out evaluation fold. False for null ids."""
    num_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks for packing, each with the CRC-32 of its token ids."""
    chunks = chunk_documents(docs, TokenCodec(PACKING_TOKENIZER), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark the first in each group as kept."""
    digest = sha2(normalised_text(), 256).alias("text_sha256")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", digest)
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back by byte range, and return each record's metadata."""
    scratch_dir = ScratchFolder(get_checkpoint_dir(spark))
    write_warc(read_table(spark, sf_dir, "pages"), scratch_dir.path)
    metadata_columns = {
        "page_id": col("headers")[PAGE_ID_HEADER.lower()].cast("long"),
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": payload_digest(col("payload")),
    }
    records = read_warc(spark, scratch_dir.path).withColumns(metadata_columns)
    records = records.select("record_type", "record_id", "refers_to", *metadata_columns)
    return resolve_revisits(records, list(metadata_columns)).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text to token ids and decode it back."""
    tokens = TokenCodec(WORD_TOKENIZER).round_trip(col("text")).alias("tokens")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", tokens)
    return docs.select(
        "doc_id",
        token_count(col("tokens.ids")).alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every span of 50 bytes or more that also occurs in a document with a smaller id."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return mark_duplicate_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("remaining")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents from all but the one with the highest id."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = sha2("text", 256).alias("kept_sha256")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, and mark the first in each group as kept.

    Documents match if their five-word shingles have a Jaccard similarity of at least 75%.
    """
    return mark_near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the rule cascade to every text, and report the statistics behind the base rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = greatest(*(rule.name for rule in BASE_RULES)).alias("base_failed")
    evaluated_docs = apply_cascade(docs, plan_cascade(docs), stat_names, BASE_RULES)
    return evaluated_docs.select("doc_id", *stat_names, base_failed, "kept")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every text."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("toxic"), "score", "predicted"
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model with a fifth of the labels held out, then score every text."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out("quality"), "score", "predicted"
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_chunks(
        build_checksummed_chunks(read_table(spark, sf_dir, "documents")).drop("ids")
    )
