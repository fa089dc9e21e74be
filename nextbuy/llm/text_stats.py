"""Lazily computed statistics for a single text."""

import string
from collections import Counter
from functools import cached_property
from itertools import islice
from operator import eq

import numpy as np

from nextbuy.llm.documents import WHITESPACE

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
_NOT_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + " "
)


class TextStats:
    """Statistics for a UTF-8 text. Words are split on ASCII whitespace and lines on ``\\n``.

    Ratios with a zero denominator are 0, so every statistic is defined for empty text.
    """

    def __init__(self, text: bytes):
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    def count(self, characters: str) -> int:
        """Count occurrences of the given ASCII characters in the text."""
        return int(self._byte_counts[list(characters.encode())].sum())

    def per_word(self, value: float) -> float:
        """Divide ``value`` by the word count."""
        return _safe_divide(value, self.n_words)

    def character_share(self, characters: str) -> float:
        """Return the fraction of characters in words that are among the given ASCII characters."""
        return _safe_divide(self.count(characters), self.word_chars)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        continuation_bytes = int(self._byte_counts[0x80:0xC0].sum())
        return len(self.text) - continuation_bytes - self.count(WHITESPACE)

    @property
    def n_symbols(self) -> int:
        """Number of characters that are in ``SYMBOLS``."""
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words in repeated ``REPEAT_WINDOW``-grams, including first occurrences."""
        shifted = (islice(self.words, shift, None) for shift in range(REPEAT_WINDOW))
        ngrams = list(zip(*shifted, strict=False))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = np.flatnonzero(
            np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
        )
        return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW

    @property
    def duplicate_line_share(self) -> float:
        """Fraction of line bytes in lines that duplicate an earlier line."""
        total_bytes = sum(map(len, self.lines))
        return _safe_divide(total_bytes - sum(map(len, set(self.lines))), total_bytes)

    @property
    def finished_line_share(self) -> float:
        """Fraction of lines that end with terminal punctuation."""
        endings = (b".", b"!", b"?", b'"')
        return _safe_divide(
            sum(line.rstrip().endswith(endings) for line in self.lines), len(self.lines)
        )

    @property
    def capital_share(self) -> float:
        """Fraction of ASCII letters that are uppercase."""
        return _safe_divide(
            self.count(string.ascii_uppercase), self.count(string.ascii_letters)
        )

    @property
    def lettered_word_share(self) -> float:
        """Fraction of words containing a letter. Non-ASCII characters count as letters."""
        return self.per_word(
            len(b" ".join(self.words).translate(None, _NOT_LETTERS).split())
        )

    @property
    def stutter_share(self) -> float:
        """Fraction of words that repeat the previous word."""
        return self.per_word(sum(map(eq, self.words, islice(self.words, 1, None))))

    @cached_property
    def word_counts(self) -> Counter:
        """Number of occurrences of each distinct word."""
        return Counter(self.words)

    @property
    def top_word_share(self) -> float:
        """Relative frequency of the most common word."""
        return self.per_word(max(self.word_counts.values(), default=0))

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.text, np.uint8), minlength=256)


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0
