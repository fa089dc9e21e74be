"""Column functions that encode text to BPE token ids and decode it back, without a shuffle.

Ids are little-endian unsigned 32-bit integers packed in a binary value. Training data loaders read
this format, and Spark can compute its length, slice it and hash it without unpacking.
"""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, make_valid_utf8

from nextbuy.llm.batches import map_batches, get_or_create_cached
from nextbuy.llm.tokenizer import ID_TYPE, Tokenizer


class TokenCodec:
    """Encodes and decodes columns using a tokenizer file read on the driver and shipped to tasks.

    Output matches the ``tokenizers`` library with special token insertion, truncation and padding
    disabled. Nulls are treated as empty when encoding and decoding, invalid UTF-8 is replaced with
    U+FFFD, and texts are encoded in full. Each row is encoded independently of other rows and
    columns.
    """

    def __init__(self, path: str | os.PathLike):
        """Load a tokenizer file, resolving a relative ``path`` against ``TOKENIZER_DIR`` if set."""
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        # Fail fast on the driver if the file is unsupported, rather than in every task.
        Tokenizer(definition)
        self._definition = zlib.compress(definition, 1)

    @property
    def tokenizer(self) -> Tokenizer:
        """The batch tokenizer, built once per process."""
        return get_or_create_cached(
            self._definition, lambda: Tokenizer(zlib.decompress(self._definition))
        )

    def encode(self, text: Column) -> Column:
        """Encode a text column as packed token ids."""
        return map_batches(
            lambda texts: self.tokenizer.encode(texts), "binary", _to_valid_utf8(text)
        )

    def encode_in_windows(self, text: Column, window_size: int, eos_id: int) -> Column:
        """Encode text, append ``eos_id`` and split the ids into windows. The last may be shorter."""
        eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
        window_bytes = window_size * ID_TYPE.itemsize

        def encode_and_split(texts: pa.Array) -> list[list[bytes]]:
            documents = (
                ids + eos_bytes for ids in self.tokenizer.encode(texts).to_pylist()
            )
            return [
                [ids[i : i + window_bytes] for i in range(0, len(ids), window_bytes)]
                for ids in documents
            ]

        return map_batches(encode_and_split, "array<binary>", _to_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to text."""
        ids = coalesce(ids, lit(b""))
        return map_batches(lambda packed: self.tokenizer.decode(packed), "string", ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.tokenizer.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self.tokenizer.decode(ids)], ["ids", "decoded"]
            )

        return map_batches(
            encode_and_decode,
            "struct<ids: binary, decoded: string>",
            _to_valid_utf8(text),
        )


def token_count(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (length(ids) / ID_TYPE.itemsize).cast("long")


def _to_valid_utf8(text: Column) -> Column:
    return coalesce(make_valid_utf8(text), lit(""))
