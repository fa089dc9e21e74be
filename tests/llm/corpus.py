"""Small synthetic corpora and helpers for tests."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba de fi go hu ja ké lo mü na or pe qui ra so tu ve wa xi zo".split()
# Names that collide with the operators' intermediate and output columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc row name position content count hash lines dropped spans cut block node group size "
    "verdict piece start length kept score predicted a.b"
).split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(num_words, seed)
    sentences = [
        " ".join(tokens[n : n + 10]).capitalize() + "." for n in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def apply_random_edits(tokens: list[str], num_edits: int, seed: int) -> list[str]:
    edited = list(tokens)
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        edited[index] = f"edit{seed}x{index}"
    return edited


LONG_TEXT = generate_text(100_000, 99)
EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, generate_text(40, 1)),
    (None, generate_text(40, 2)),
    (4, generate_text(40, 1)),
    *[(5, generate_text(40, 3))] * 3,
    (5, generate_text(40, 4)),
    (-6, generate_text(40, 4)),
    (7, LONG_TEXT),
    (8, LONG_TEXT + " end"),
    (9, "\x00 \u00a0日本語 😀 É\u0301"),
    (10, "a" * 20_000),
    (2**62, "a" * 70),
]


def create_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table([[row[0] for row in rows], [row[1] for row in rows]], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_document_rows(data_dir: Path) -> Rows:
    table = pq.read_table(data_dir / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))
