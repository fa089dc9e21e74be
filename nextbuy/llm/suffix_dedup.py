"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

1. Split texts into overlapping chunks and partition them into blocks of a few megabytes.
2. Count triggers across the corpus. A phrase whose trigger occurs once shares its suffix array
   range with no other phrase and needs no sorting. In most corpora this applies to most phrases.
3. Deduplicate the remaining phrases within each block and shard them by trigger. Each shard
   combines the suffix arrays of its dictionary and its parse, and scans the result for duplicates.
4. Shuffle the duplicate byte ranges back to their blocks and merge them into spans.

Hashes are only used to route phrases. Duplicates are found by comparing bytes, and none is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from nextbuy.llm.batches import (
    Batches,
    to_binary_array,
    release_worker_memory,
    map_batches,
    sizes_to_offsets,
    rebatch_by_bytes,
    run_offsets,
    slice_by_size,
)
from nextbuy.llm.census import Census, assign_block_id, unpack_messages
from nextbuy.llm.documents import (
    document_key,
    unwrap_documents,
    text_or_empty,
    wrap_documents,
)
from nextbuy.llm.prefix_free import (
    PrefixFreeParser,
    deduplicate_rows,
    hash_rows,
    extract_windows,
)
from nextbuy.llm.staging import staged
from nextbuy.session import shuffle_partitions
from nextbuy.sources.scratch import materialize

MIN_BYTES = 50
PIECE_BYTES = 2**18
SHARD_PHRASES = 40_000
# Triggers more frequent than this are hot keys: their suffixes are sharded individually.
# Must be below the count cap of Census.
HOT_TRIGGER_COUNT = 10_000

_HOT_ROW_COUNT = 100
_NO_ID = np.iinfo(np.int64).max
# Batching bounds memory even for periodic text, which has a trigger at every byte.
_PHRASE_BATCH_SIZE = 2**19
# Larger corpora have more shards and thus shorter messages. Short messages are sent uncompressed.
_MIN_COMPRESSED_PHRASES = 16
_MESSAGE_SCHEMA = "block long, kind byte, shard int, content binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class _MessageKind(IntEnum):
    """Message payload type. Only phrases are sorted; other kinds pass through to their block."""

    PHRASES = 0
    COMPRESSED_PHRASES = 1
    # Duplicate byte ranges as (start, end) pairs.
    SPANS = 2
    # Phrases repeated within a document, which reuse the result of the occurrence that was sent.
    # Holds the range of that occurrence's suffix start positions and the offset to the repeat.
    ECHOES = 3


def mark_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``removed`` (maximal duplicate byte spans) and ``remaining`` (all other bytes) columns.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that
    also occurs in a document with a smaller id. Substrings are matched against the original input
    and never cross documents. Spans are end-exclusive and may split a multi-byte character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Empty input returns an empty DataFrame.
    """
    result_type = f"struct<removed: {_SPANS_TYPE}, remaining: binary>"
    df = _with_spans(docs, min_bytes)
    df = df.withColumn(
        "cut",
        map_batches(
            _remove_byte_spans, result_type, _row_text_or_empty(), col("spans")
        ),
    )
    return unwrap_documents(
        df, {name: col("cut")[name] for name in ("removed", "remaining")}
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``mark_duplicate_spans`` from ``text`` and drop emptied rows.

    Characters only partly covered by a span are kept. Texts with nothing to remove, including null
    and empty ones, are returned unchanged.
    """
    df = _with_spans(docs, min_bytes)
    df = df.withColumn(
        "cut",
        map_batches(
            _remove_character_spans, "string", _row_text_or_empty(), col("spans")
        ),
    )
    is_unchanged = col("spans").isNull()
    text = when(is_unchanged, col("row.text")).otherwise(col("cut"))
    return unwrap_documents(
        df.filter(is_unchanged | (col("cut") != "")), {"text": text}
    )


def _with_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    return wrap_documents(docs).join(
        _find_duplicate_spans(docs, PrefixFreeParser(min_bytes)), "doc", "left"
    )


def _row_text_or_empty() -> Column:
    return coalesce("row.text", lit(""))


@staged
def _find_duplicate_spans(docs: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return the unsorted, unmerged duplicate ``spans`` of each document that has any."""
    chunks = _split_overlapping_chunks(docs, parsing.length)
    grouped_chunks = chunks.groupBy("doc", "start", F.length("bytes").alias("size"))
    layout = materialize(grouped_chunks.agg(F.count("*").alias("rows")))
    total_bytes, max_row_count = (
        layout.agg(F.sum("size"), F.max("rows")).fillna(0).first()
    )
    if max_row_count > _HOT_ROW_COUNT:
        # Deduplicate before repartitioning to avoid skew: all copies of a row go to one block.
        chunks = chunks.dropDuplicates(["doc", "start"])
    block_id = assign_block_id(docs.sparkSession, total_bytes, "doc", "start")

    def partition_chunks() -> DataFrame:
        partitioned = chunks.withColumn("block", block_id).repartition("block")
        return partitioned.dropDuplicates(["block", "doc", "start"])

    census = Census(2 * total_bytes // parsing.reach)
    trigger_counts = materialize(
        census.repeats(
            partition_chunks(), lambda rows: _Block(parsing, rows).fingerprints
        )
    )
    num_phrases = trigger_counts.agg(F.sum("repeated")).first()[0] or 0
    exchange = _PhraseExchange(
        parsing, census, num_phrases // SHARD_PHRASES + 1, HOT_TRIGGER_COUNT
    )

    def find_shard_duplicates(
        shard: tuple[pa.Scalar, ...], messages: Batches
    ) -> Batches:
        return exchange.find_repeats(shard[0].as_py(), messages)

    replies = (
        partition_chunks()
        .groupBy("block")
        .cogroup(trigger_counts.groupBy("block"))
        .applyInArrow(
            lambda rows, counts: exchange.send_phrases(rows, counts), _MESSAGE_SCHEMA
        )
        # Shards are similar in size, so round-robin assignment balances tasks better than hashing.
        .repartitionById(
            min(exchange.shards, shuffle_partitions(docs.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, _MESSAGE_SCHEMA)
    )
    span_schema = (
        f"doc {layout.schema['doc'].dataType.simpleString()}, start long, end long"
    )
    return (
        layout.withColumn("block", block_id)
        .groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(_to_document_spans, span_schema)
        .groupBy("doc")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def _split_overlapping_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks so each ``length``-byte window fits in exactly one."""
    starts = sequence(lit(0), F.length("bytes") - length, lit(PIECE_BYTES))
    return (
        docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))
        .filter(F.length("bytes") >= length)
        .withColumn("start", explode(starts))
        .withColumn(
            "bytes", substring("bytes", col("start") + 1, PIECE_BYTES + length - 1)
        )
    )


def _sort_block_chunks(chunks: pa.Table) -> pa.Table:
    """Sort a block's chunks into a deterministic order for concatenation."""
    sort_keys = [(name, "ascending") for name in ("doc.id", "doc.variant", "start")]
    return chunks.flatten().append_column("doc", chunks["doc"]).sort_by(sort_keys)


class _Block:
    """The concatenated chunks of a block and their triggers."""

    def __init__(self, parsing: PrefixFreeParser, chunks: pa.Table):
        chunks = _sort_block_chunks(chunks)
        self.number = chunks["block"][0].as_py()
        self.data, self.offsets = unpack_messages(chunks["bytes"], np.uint8)
        self.triggers = parsing.triggers(self.data, self.offsets)
        batches = np.array_split(
            self.triggers, len(self.triggers) // _PHRASE_BATCH_SIZE + 1
        )
        hashes = [
            hash_rows(extract_windows(self.data, batch, parsing.window))
            for batch in batches
        ]
        self.fingerprints = np.concatenate(hashes)
        self._ids = chunks["doc.id"].fill_null(_NO_ID).to_numpy()

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each position."""
        return self._ids[np.searchsorted(self.offsets, positions, "right") - 1]


@dataclass(frozen=True)
class _PhraseExchange:
    """Map and reduce sides of the phrase shuffle between blocks and shards."""

    parsing: PrefixFreeParser
    census: Census
    shards: int
    hot_count: int

    @cached_property
    def _record(self) -> np.dtype:
        return np.dtype(
            [("context", self.parsing.context), ("owner", "i8"), ("position", "u4")]
        )

    @property
    def _text_bytes(self) -> int:
        return self.parsing.length + self.parsing.reach

    def send_phrases(self, chunks: pa.Table, trigger_counts: pa.Table) -> pa.Table:
        """Build messages for all phrases in a block whose trigger occurs more than once."""
        release_worker_memory()
        block = _Block(self.parsing, chunks)
        counts = self.census.counts(trigger_counts, block.fingerprints)
        trigger_indices = np.flatnonzero(counts > 1)
        is_hot = counts[trigger_indices] > self.hot_count
        batches = slice_by_size(
            np.where(is_hot, self.parsing.reach // 2, 1), _PHRASE_BATCH_SIZE
        )
        return pa.concat_tables(
            messages
            for batch in [*batches] or [slice(0)]
            for messages in self._messages(block, trigger_indices[batch], is_hot[batch])
        )

    def find_repeats(self, shard: int, messages: Batches) -> Batches:
        """Yield replies with each block's spans that also occur in an earlier document.

        The same context may arrive from every block, so only occurrences with the smallest document
        id so far are buffered for sorting. The rest are known duplicates and are streamed out.
        """
        if shard < 0:
            yield from messages
            return
        release_worker_memory()
        buffered = None
        for batch, is_last in rebatch_by_bytes(messages, self.census.portion_bytes):
            received = self._received(batch)
            if buffered:
                received = list(
                    map(np.concatenate, zip(buffered, received, strict=True))
                )
            block_ids, records = received
            unique_indices, context_ids, min_doc_ids = _deduplicate_contexts(records)
            if is_last:
                suffix_min_ids = self.parsing.least_owners(
                    records["context"][unique_indices], min_doc_ids
                )
            else:
                suffix_min_ids = min_doc_ids[:, None]
                buffered = [
                    values[min_doc_ids[context_ids] == records["owner"]]
                    for values in received
                ]
            yield from self._replies(
                shard, block_ids, records, suffix_min_ids[context_ids]
            ).to_batches()

    def _received(self, messages: pa.Table) -> list[np.ndarray]:
        """Deserialize messages into the block id and record of each phrase."""
        is_compressed = messages["kind"].to_numpy() == _MessageKind.COMPRESSED_PHRASES
        payloads = _convert_selected(
            messages["content"].combine_chunks(), is_compressed, self._expanded
        )
        records, offsets = unpack_messages(pa.chunked_array([payloads]), self._record)
        return [np.repeat(messages["block"].to_numpy(), np.diff(offsets)), records]

    def _replies(
        self,
        shard: int,
        block_ids: np.ndarray,
        records: np.ndarray,
        min_doc_ids: np.ndarray,
    ) -> pa.Table:
        repeated = min_doc_ids < records["owner"][:, None]
        spans, record_indices = self._spans(
            records, repeated & self.parsing.suffixes(records["context"])
        )
        offsets = run_offsets(block_ids[record_indices])
        payloads = to_binary_array(spans.ravel(), 2 * offsets)
        return _build_message_table(
            block_ids[record_indices[offsets[:-1]]], _MessageKind.SPANS, shard, payloads
        )

    def _messages(
        self, block: _Block, trigger_indices: np.ndarray, is_hot: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield messages that send each distinct context once, from its earliest document.

        Occurrences in later documents are known duplicates and need no reply from a shard.
        """
        phrases = np.empty(len(trigger_indices), self._record)
        phrases["context"] = self.parsing.contexts(
            block.data, block.offsets, block.triggers, trigger_indices
        )
        phrases["position"] = block.triggers[trigger_indices]
        phrases["owner"] = block.owners(phrases["position"])

        hot_phrases = phrases[is_hot]
        is_first_hot = (
            hot_phrases["owner"]
            == hot_phrases["owner"][_find_first_occurrences(hot_phrases)]
        )
        contexts, source_indices = self.parsing.single_suffixes(
            hot_phrases["context"][is_first_hot]
        )
        hot_suffixes = hot_phrases[is_first_hot][source_indices]
        hot_suffixes["context"] = contexts
        records = np.concatenate([phrases[~is_hot], hot_suffixes])
        shard_keys = np.concatenate(
            [block.fingerprints[trigger_indices[~is_hot]], hash_rows(contexts)]
        )

        first_indices = _find_first_occurrences(records)
        is_sent = first_indices == np.arange(len(records))
        in_later_doc = records["owner"] != records["owner"][first_indices]
        yield self._by_shard(block.number, records[is_sent], shard_keys[is_sent])

        passthrough_shard = -1 - block.number
        duplicates = np.concatenate([hot_phrases[~is_first_hot], records[in_later_doc]])
        spans, _ = self._spans(duplicates, self.parsing.suffixes(duplicates["context"]))
        yield _build_message_table(
            block.number,
            _MessageKind.SPANS,
            passthrough_shard,
            [_merge_spans(spans).tobytes()],
        )

        is_same_doc_repeat = ~is_sent & ~in_later_doc
        positions = records["position"].astype(np.int32)
        sent_positions = positions[first_indices[is_same_doc_repeat]]
        repeats = records["context"][is_same_doc_repeat]
        starts = sent_positions - repeats["before"]
        ends = sent_positions - self.parsing.reach + repeats["after"]
        repeat_refs = np.column_stack(
            [starts, ends + 1, positions[is_same_doc_repeat] - sent_positions]
        )
        yield _build_message_table(
            block.number,
            _MessageKind.ECHOES,
            passthrough_shard,
            [repeat_refs.tobytes()],
        )

    def _by_shard(
        self, block: int, records: np.ndarray, shard_keys: np.ndarray
    ) -> pa.Table:
        shard_ids = (shard_keys >> 32) * np.uint64(self.shards) >> 32
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order])
        should_compress = np.diff(offsets) >= _MIN_COMPRESSED_PHRASES
        compress = partial(self._compressed, zstandard.ZstdCompressor(level=1))
        payloads = to_binary_array(
            records[order].view(np.uint8), offsets * records.itemsize
        )
        payloads = _convert_selected(payloads, should_compress, compress)
        kinds = np.where(
            should_compress, _MessageKind.COMPRESSED_PHRASES, _MessageKind.PHRASES
        )
        return _build_message_table(
            block, kinds, shard_ids[order[offsets[:-1]]], payloads
        )

    def _compressed(
        self, compressor: zstandard.ZstdCompressor, records: bytes
    ) -> bytes:
        """Compress the text and the byte-transposed numeric fields separately for a better ratio."""
        matrix = np.frombuffer(records, np.uint8).reshape(-1, self._record.itemsize)
        text, numeric_fields = np.split(matrix, [self._text_bytes], axis=1)
        stream = compressor.compressobj(len(records))
        compressed_text = stream.compress(text.tobytes()) + stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
        return (
            compressed_text
            + stream.compress(numeric_fields.T.tobytes())
            + stream.flush()
        )

    def _expanded(self, content: bytes) -> bytes:
        data = np.frombuffer(zstandard.decompress(content), np.uint8)
        count = len(data) // self._record.itemsize
        text, numeric_fields = np.split(data, [count * self._text_bytes])
        return np.hstack(
            [text.reshape(count, -1), numeric_fields.reshape(-1, count).T]
        ).tobytes()

    def _spans(
        self, records: np.ndarray, repeated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans covered by repeated suffixes and the indices of their records.

        The suffixes of one phrase overlap, so they cover a single span.
        """
        record_indices = np.flatnonzero(repeated.any(axis=1))
        triggers = records["position"][record_indices]
        repeated = repeated[record_indices]
        starts = triggers - (self.parsing.reach - repeated[:, ::-1].argmax(axis=1))
        ends = triggers - repeated.argmax(axis=1) + self.parsing.length
        return np.column_stack([starts, ends]).astype(np.int32), record_indices


def _build_message_table(
    block_ids, kinds, shard_ids, payloads: pa.Array | list[bytes]
) -> pa.Table:
    """Build one message per payload. Other fields may be arrays or scalars applied to every row."""
    fields = {
        "block": (block_ids, np.int64),
        "kind": (kinds, np.int8),
        "shard": (shard_ids, np.int32),
    }
    columns = {name: np.full(len(payloads), *field) for name, field in fields.items()}
    return pa.table(columns | {"content": pa.array(payloads).cast(pa.binary())})


def _convert_selected(
    payloads: pa.Array, mask: np.ndarray, convert: Callable
) -> pa.Array:
    """Apply ``convert`` to the payloads selected by ``mask``, leaving the rest unchanged."""
    converted = pa.array(map(convert, payloads.filter(mask).to_pylist()), payloads.type)
    return pc.replace_with_mask(payloads, pa.array(mask), converted)


def _deduplicate_contexts(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``deduplicate_rows`` on the contexts and also return each one's smallest document id."""
    unique_indices, context_ids = deduplicate_rows(records["context"])
    min_doc_ids = np.full(len(unique_indices), _NO_ID)
    np.minimum.at(min_doc_ids, context_ids, np.ascontiguousarray(records["owner"]))
    return unique_indices, context_ids, min_doc_ids


def _find_first_occurrences(records: np.ndarray) -> np.ndarray:
    """Map each record to the index of a record with the same context and smallest document id."""
    unique_indices, context_ids, min_doc_ids = _deduplicate_contexts(records)
    candidates = np.flatnonzero(records["owner"] == min_doc_ids[context_ids])
    unique_indices[context_ids[candidates]] = candidates
    return unique_indices[context_ids]


def _to_document_spans(layout: pa.Table, replies: pa.Table) -> pa.Table:
    """Convert a block's spans, including within-document repeats, to document-relative spans."""

    def unpack_replies(kind: _MessageKind, width: int) -> np.ndarray:
        payloads = replies.filter(pc.field("kind") == kind.value)["content"]
        return unpack_messages(payloads, np.int32)[0].reshape(-1, width)

    spans, (starts, ends, shifts) = (
        unpack_replies(_MessageKind.SPANS, 2),
        unpack_replies(_MessageKind.ECHOES, 3).T,
    )
    spans = spans[np.argsort(spans[:, 0])]
    lower, upper = np.searchsorted(spans[:, 0], [starts, ends])
    repeat_spans = spans[lower[lower < upper]] + shifts[lower < upper, None]
    spans = _merge_spans(np.concatenate([spans, repeat_spans])).astype(np.int64)

    layout = _sort_block_chunks(layout)
    offsets = sizes_to_offsets(layout["size"].to_numpy())
    chunk_indices = np.searchsorted(offsets, spans[:, 0], "right") - 1
    spans += (layout["start"].to_numpy() - offsets[:-1])[chunk_indices, None]
    return pa.table(
        {
            "doc": layout["doc"].take(chunk_indices),
            "start": spans[:, 0],
            "end": spans[:, 1],
        }
    )


def _merge_spans(spans: np.ndarray, touching: bool = False) -> np.ndarray:
    """Sort and merge overlapping spans.

    Adjacent spans are merged only if ``touching`` is set, because within a block they may belong
    to different texts.
    """
    spans = spans[np.argsort(spans[:, 0])]
    starts = spans[:, 0]
    ends = np.maximum.accumulate(spans[:, 1])
    is_first = np.ones(len(spans), bool)
    is_first[1:] = starts[1:] >= ends[:-1] + touching
    return np.column_stack([starts[is_first], ends[np.roll(is_first, -1)]])


def _iter_texts_with_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes, list[list[int]]]]:
    """Yield each text with its merged duplicate spans."""
    flat_spans = np.column_stack(
        [field.to_numpy() for field in spans.flatten().flatten()]
    )
    offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    for text, (start, end) in zip(texts.to_pylist(), pairwise(offsets), strict=True):
        yield text, (
            _merge_spans(flat_spans[start:end], touching=True).tolist()
            if end > start
            else []
        )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    return [
        (list(map(tuple, runs)), _delete_spans(text, runs))
        for text, runs in _iter_texts_with_spans(texts, spans)
    ]


def _remove_character_spans(texts: pa.Array, spans: pa.Array) -> list[str]:
    return [
        _delete_spans(text, map(partial(_align_to_char_boundaries, text), runs)).decode(
            errors="replace"
        )
        for text, runs in _iter_texts_with_spans(texts, spans)
    ]


def _align_to_char_boundaries(text: bytes, run: list[int]) -> tuple[int, int]:
    start, end = run
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _delete_spans(text: bytes, runs) -> bytes:
    bounds = [0, *(bound for run in runs for bound in run), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
