"""Batched byte-level BPE tokenization from a tokenizer file in the ``tokenizers`` library format.

Texts are split into chunks at whitespace, and each distinct chunk in a batch is normalized,
pre-tokenized and encoded once. The library provides the Unicode rules; all ids come from ``bpe``.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from nextbuy.llm.batches import to_binary_array, flatten_binary_array, sizes_to_offsets
from nextbuy.llm.bpe import MergeTable, PrefixEncoder

ID_TYPE = np.dtype("<u4")

# Implicit split pattern of a ByteLevel pre-tokenizer with ``use_regex`` enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters outside Latin, Greek, Cyrillic and common punctuation. Their categories may differ
# between Unicode versions, so chunks containing them fall back to the library's regex engine.
_REGEX_FALLBACK_CHARS = r"[^\x00-\x{052F}\x{2010}-\x{2027}]"
_CHARACTER_CLASS = re.compile(r"(?<!\\)(\[(\\.|[^]])+]|\\[pP]{\w+}|\\[sSwWdD])")
# Joins fast-path chunks, which never contain it, so they can be normalized in a single call.
_SEPARATOR = chr(0xFFFF)
# Lookup table of bytes that can end a non-ASCII whitespace character in UTF-8.
_IS_UNICODE_SPACE_LAST_BYTE = np.isin(
    np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)
_WORD_END = 256
_FIRST_SPECIAL = 512


def _build_byte_alphabet() -> str:
    """Build the byte-to-character map. Visible bytes map to themselves, others to U+0100 and up."""
    spare_code_points = iter(range(256, 512))
    visible_mask = (chr(byte).isprintable() and byte != 32 for byte in range(256))
    return "".join(
        chr(byte if is_visible else next(spare_code_points))
        for byte, is_visible in enumerate(visible_mask)
    )


class Tokenizer:
    """Encodes and decodes arrays of UTF-8 texts. Ids are packed as ``ID_TYPE`` in binary values."""

    def __init__(self, definition: str | bytes):
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        self._model = spec["model"]
        self._decodes_bytes = spec["decoder"] is not None
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        rules_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(rules_spec)
        ).normalizer
        pattern = _get_split_pattern(spec["pre_tokenizer"])
        self._find_words = _compile_fast_pattern(pattern).findall
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", True
        )
        specials = list(map(re.escape, sorted(self._specials, key=len, reverse=True)))
        self._around_specials = re.compile(f"({'|'.join(specials) or '(?!)'})")
        self._unusual = "|".join([_REGEX_FALLBACK_CHARS, *specials])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Special tokens are recognized but never added."""
        data, offsets = flatten_binary_array(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary.cast(pa.large_string()))
        ids, id_offsets = flatten_binary_array(encoded.take(chunks.indices))
        return to_binary_array(ids, id_offsets[np.searchsorted(chunk_offsets, offsets)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens and skipping unknown ids.

        If the tokenizer file has no decoder, the token strings are joined with spaces.
        """
        data, offsets = flatten_binary_array(ids)
        clipped_ids = np.minimum(data.view(ID_TYPE), len(self._token_texts) - 1)
        text, text_offsets = flatten_binary_array(self._token_texts.take(clipped_ids))
        joined = to_binary_array(
            text, text_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        start = 0 if self._decodes_bytes else 1
        return pa.array(
            [value[start:].decode(errors="replace") for value in joined], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words, special_tokens = self._words(chunks)
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        data, offsets = flatten_binary_array(
            pa.array(list(chain.from_iterable(words)), pa.large_string())
        )
        symbols = data.astype(np.int32)
        if self._model["end_of_word_suffix"]:
            symbols[offsets[1:] - 1] += _WORD_END
        for chunk_index, word_index, token_id in special_tokens:
            symbols[offsets[word_offsets[chunk_index] + word_index]] = (
                _FIRST_SPECIAL + token_id
            )
        ids, id_offsets = self._encoder.encode(symbols, offsets)
        return to_binary_array(ids.astype(ID_TYPE), id_offsets[word_offsets])

    def _words(
        self, chunks: pa.Array
    ) -> tuple[list[Sequence[str]], list[tuple[int, int, int]]]:
        """Normalize and pre-tokenize chunks.

        Returns each chunk's words and a (chunk index, word index, token id) tuple per special
        token. In the word lists, a single space is the placeholder for a special token.
        """
        needs_fallback = pc.match_substring_regex(chunks, self._unusual)
        fast_chunks = (
            pc.if_else(needs_fallback, "", chunks)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        if self._normalizer is not None and fast_chunks:
            fast_chunks = self._normalizer.normalize_str(
                _SEPARATOR.join(fast_chunks)
            ).split(_SEPARATOR)
        # Tuples of strings avoid the garbage collection overhead of lists.
        words = list(map(tuple, map(self._find_words, fast_chunks)))
        special_tokens = []

        for chunk_index in pc.indices_nonzero(needs_fallback).to_pylist():
            words[chunk_index] = chunk_words = []
            for part in self._around_specials.split(chunks[chunk_index].as_py()):
                if part in self._specials:
                    special_tokens.append(
                        (chunk_index, len(chunk_words), self._specials[part])
                    )
                    chunk_words.append(" ")
                    continue
                if self._normalizer is not None:
                    part = self._normalizer.normalize_str(part)
                chunk_words.extend(
                    word for word, _ in self._splitter.pre_tokenize_str(part)
                )
        return words, special_tokens

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        """BPE encoder whose input symbols are bytes, end-of-word bytes and special tokens."""
        vocabulary = self._model["vocab"]
        suffix = self._model["end_of_word_suffix"]
        base_tokens = list(_build_byte_alphabet())
        if suffix:
            base_tokens += [char + suffix for char in base_tokens]
        symbol_to_id = {
            symbol: vocabulary[token] for symbol, token in enumerate(base_tokens)
        }
        symbol_to_id |= {
            _FIRST_SPECIAL + token_id: token_id for token_id in self._specials.values()
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in self._model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        return PrefixEncoder(MergeTable(symbol_to_id, merges))

    @cached_property
    def _token_texts(self) -> pa.Array:
        """Decoded bytes indexed by token id, with a trailing empty entry for out-of-range ids."""
        char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        token_to_id = self._model["vocab"] | self._specials
        texts = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            if not self._decodes_bytes:
                texts[token_id] = f" {token}".encode()
            elif all(char in char_to_byte for char in token):
                texts[token_id] = bytes(char_to_byte[char] for char in token)
            else:
                texts[token_id] = token.encode()
        return pa.array(texts, pa.large_binary())


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and whitespace run starts. No word crosses either."""
    is_space = (data == 32) | (data - 9 < 5)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    after_letter = data[space_starts - 2] > 0xC2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts] = (
        after_letter | ~_IS_UNICODE_SPACE_LAST_BYTE[data[space_starts - 1]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    """Return the regex that matches words. A match must not extend from text into whitespace."""
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _compile_fast_pattern(pattern: str) -> re.Pattern:
    """Compile with the faster ``re`` module, expanding character classes to Unicode BMP ranges."""
    bmp_chars = "".join(map(chr, range(2**16)))

    def expand_to_ranges(character_class: re.Match) -> str:
        runs = (
            run.span() for run in regex.finditer(f"{character_class[0]}+", bmp_chars)
        )
        return (
            "["
            + "".join(rf"\u{start:04x}-\u{end - 1:04x}" for start, end in runs)
            + "]"
        )

    return re.compile(_CHARACTER_CLASS.sub(expand_to_ranges, pattern))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    normalizer = spec["normalizer"] or {"normalizers": []}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "added token": any(
            any(map(token.get, token_options)) for token in spec["added_tokens"]
        ),
        "decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        "normalizer": any(
            step["type"] not in ("NFC", "Lowercase")
            and step.get("pattern") != {"Regex": r"\s+"}
            for step in normalizer.get("normalizers", [normalizer])
        ),
    }
    if components := [
        name for name, is_unsupported in unsupported.items() if is_unsupported
    ]:
        raise ValueError(
            f"unsupported {' and '.join(components)} in the tokenizer file"
        )
