"""Line-level deduplication across documents, using only built-in DataFrame functions.

Finding common lines shuffles only hashes and line numbers. The texts are shuffled at most once, to
join them with the positions of the lines to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from nextbuy.llm.documents import (
    WHITESPACE,
    document_key,
    unwrap_documents,
    text_or_empty,
    wrap_documents,
)
from nextbuy.llm.staging import staged
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
# At this hash size, the collision probability across a trillion distinct lines is about 1e-15.
_HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove common lines from each row's ``text`` and add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A normalised line is common if it has at least ``min_characters`` and appears in at least
    ``min_documents`` documents. It is kept only in the one with the largest id.

    Null or empty text counts as one empty line and is returned empty. Duplicate rows count as one
    document and get the same result. Empty input produces empty output.
    """
    lines_to_drop = _find_lines_to_drop(docs, min_characters, min_documents)
    rows = wrap_documents(docs.withColumn("text", text_or_empty())).join(
        lines_to_drop, "doc", "left"
    )
    rows = rows.withColumn("lines", split("row.text", "\n"))
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_positions, lambda i: col("lines")[i]), "\n"
    )
    output_columns = {
        "text": coalesce(cleaned_text, "row.text"),
        "n_lines": size("lines").cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return unwrap_documents(rows, output_columns)


@staged
def _find_lines_to_drop(
    docs: DataFrame, min_characters: int, min_documents: int
) -> DataFrame:
    """Return the line positions to remove from each affected document, as ``dropped``."""
    lines = materialize(
        docs.select(document_key(), split(text_or_empty(), "\n").alias("lines"))
        .select("doc", posexplode("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_characters)
        .select("doc", "position", _hash_line(col("line")).alias("hash"))
    )
    common_lines = materialize(
        lines.select("hash", "doc")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.max("doc").alias("keeper"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        salted_lookup_join(lines, common_lines, ["hash"])
        .filter(col("doc") != col("keeper"))
        .groupBy("doc")
        .agg(collect_set("position").alias("dropped"))
    )


def _hash_line(line: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = length(line) == octet_length(line)
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    key = when(is_ascii, lower(line)).otherwise(translated)
    return unhex(substring(sha2(key, 256), 1, 2 * _HASH_BYTES))
