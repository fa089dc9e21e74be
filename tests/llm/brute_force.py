"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import Rows

_WHITESPACE = " \t\n\x0b\x0c\r"


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{_WHITESPACE}]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def find_exact_duplicates(rows: Rows) -> list[tuple]:
    """Return ``(doc_id, keep_id, group_size, kept)`` for each document."""
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        groups[re.sub(f"[{_WHITESPACE}]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in groups.values()
        for index, doc_id in enumerate(ids)
    ]


def find_near_duplicates(rows: Rows) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each document."""
    rows, shingle_sets = sorted(rows, key=lambda row: doc_id_sort_key(row[0])), []
    for _, text in rows:
        words = split_words(lower_ascii(text or ""))
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    roots = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right) if roots[a] != roots[b] else 0
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (rows[n][0], len(shingle_sets[n]), rows[root][0], n == root)
        for n, root in enumerate(roots)
    ]


def repeats(rows: Rows, length: int = 50) -> list[tuple]:
    """Deduplicate substrings, returning ``(doc_id, removed_spans, kept_bytes)`` per document."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(encoded_rows, key=lambda row: doc_id_sort_key(row[0])):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], doc_id_sort_key(doc_id))
    results = []
    for doc_id, text in encoded_rows:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < doc_id_sort_key(doc_id):
                mask[start : start + length] = b"x" * length
        removed_spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        kept_bytes = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        results.append((doc_id, removed_spans, kept_bytes))
    return results


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [" ".join(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = sum(count - 1 for count in Counter(lines).values())
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        n_dup_lines,
        len(repeat_indices),
    )
