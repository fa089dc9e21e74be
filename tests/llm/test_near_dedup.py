"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from functools import partial
from itertools import combinations

from nextbuy.llm import set_join
from nextbuy.llm.census import Census
from nextbuy.llm.components import connected_components
from nextbuy.llm.near_dedup import LshParams, mark_near_duplicates
from nextbuy.llm.shingles import SimilarityParams
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    words,
)


def generate_near_duplicate_corpus() -> list[tuple[int, str]]:
    # Variants near the threshold. The original is omitted so no bucket has a good representative.
    texts = [apply_random_edits(words(200, 0), 1 + n % 8, n) for n in range(120)]
    # A transitive chain whose endpoints do not overlap, and texts that share only boilerplate.
    texts += [words(600, 1)[start : start + 100] for start in range(0, 500, 12)]
    texts += [words(90, 2) + words(20, 100 + n) for n in range(40)]
    # Pairs at and just below 75% Jaccard similarity, and texts shorter than one shingle.
    texts += [words(104, 3), words(79, 3), words(104, 4), words(78, 4)]
    texts += [["A", "b"], ["a", "B"], ["b", "a"], ["É"], ["é"], *[words(30, 5)] * 60]
    ids = random.Random(0).sample(range(10_000), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts, strict=True)]


def test_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(set_join, "TILE_PROBES", 4)
    monkeypatch.setattr(set_join, "TILE_SHINGLES", 150)
    rows = generate_near_duplicate_corpus()
    assert to_multiset(
        mark_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(brute_force.find_near_duplicates(rows))


def test_shared_boilerplate_produces_no_candidates(spark):
    rows = [
        (n, n, 106, " ".join(words(90, 2) + words(20, 100 + n))) for n in range(200)
    ]
    texts_df = spark.createDataFrame(
        rows, "node long, group long, size long, text string"
    )
    assert set_join.find_prefix_candidates(texts_df, SimilarityParams()).collect() == []


def test_finds_all_similar_pairs_when_shingle_counts_are_capped(spark, monkeypatch):
    monkeypatch.setattr(set_join, "Census", partial(Census, ceiling=3))
    texts = [
        " ".join(apply_random_edits(words(200, 0), 1 + n % 8, n)) for n in range(60)
    ]
    shingles = [
        set(SimilarityParams().shingles(text.encode()).tolist()) for text in texts
    ]
    rows = [(n, n, len(shingles[n]), text) for n, text in enumerate(texts)]
    texts_df = spark.createDataFrame(
        rows, "node long, group long, size long, text string"
    )
    pairs = combinations(range(len(shingles)), 2)
    edges = {
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    }
    assert edges and edges <= set(
        to_multiset(set_join.find_prefix_candidates(texts_df, SimilarityParams()))
    )


def test_default_lsh_params_have_low_false_negative_rate():
    assert LshParams().miss_rate(0.75) < 1e-5


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path, path[1:], strict=False),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(roots_df) == to_multiset(
        [(n, 0) for n in range(1, 20)] + [(n, 100) for n in range(101, 200)]
    )


def test_edge_case_rows(odd_docs):
    assert to_multiset(mark_near_duplicates(odd_docs)) == to_multiset(
        brute_force.find_near_duplicates(EDGE_CASE_ROWS)
    )


def test_empty_table(no_docs):
    assert mark_near_duplicates(no_docs).collect() == []
