"""Test encoding and decoding against the ``tokenizers`` library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nextbuy.llm.tokenizer import ID_TYPE, Tokenizer
from nextbuy.llm.tokens import TokenCodec
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset

FRAGMENTS = [
    *"aaabet'sldmrv019.!-<|> \n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000\uffff",
    *"ÉéàßİΣς\u0301\u0327ǅЖ日本😀",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "  ",
        "'ll",
        "the",
        "aaaaaaa",
        ".....",
    ),
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    definition = read_tokenizer_definition(request.param)
    return Tokenizer(definition), tokenizers.Tokenizer.from_str(definition)


def assert_tokenizers_match(pair, texts: list[str]) -> None:
    tokenizer, reference = pair
    encoded = tokenizer.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded.to_pylist()
    ] == expected
    assert tokenizer.decode(encoded).to_pylist() == reference.decode_batch(
        expected, False
    )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5
    )
)
def test_small_batches_of_arbitrary_text(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_large_batch_of_edge_case_texts(pair):
    rng = random.Random(0)
    assert_tokenizers_match(
        pair, ["".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(4000)]
    )


def test_concatenated_vocabulary_tokens(pair):
    rng, reference = random.Random(0), pair[1]
    tokens = [
        reference.decode([token_id]).removesuffix("</w>").strip()
        for token_id in range(0, 49_000, 3)
    ]
    assert_tokenizers_match(
        pair, ["".join(rng.choices(tokens, k=3)) for _ in range(5000)]
    )


def test_code_points_across_unicode_planes(pair):
    code_points = (
        n
        for n in (*range(0x2200), *range(0x2200, 0x20000, 7))
        if not 0xD800 <= n < 0xE000
    )
    assert_tokenizers_match(
        pair, [f"a{chr(code_point)}  {chr(code_point)}1" for code_point in code_points]
    )


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(pair):
    ids = [162, 5, 10**6, 245, 300]
    decoded = pair[0].decode(pa.array([np.array(ids, ID_TYPE).tobytes()]))
    assert decoded.to_pylist() == [pair[1].decode(ids, False)]


def test_rejects_unsupported_tokenizer_definition():
    spec = json.loads(read_tokenizer_definition("byte_bpe_50k.json")) | {
        "normalizer": {"type": "Strip"}
    }
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(json.dumps(spec))


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    codec = TokenCodec("byte_bpe_50k.json")
    decoded = codec.decode(codec.encode(col("text")))
    assert to_multiset(odd_docs.select("doc_id", decoded)) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert no_docs.select(decoded).collect() == []
