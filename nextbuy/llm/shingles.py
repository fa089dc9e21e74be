"""Word shingling and exact Jaccard similarity between shingle sets."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, least
from xxhash import xxh3_64_intdigest

from nextbuy.llm.batches import run_start_mask, mix64


@dataclass(frozen=True)
class SimilarityParams:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity is 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return all distinct shingles of ``text`` as sorted 64-bit hashes.

        Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than the shingle
        size yields a single shingle of all its words, and a text with no words yields none.
        """
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = max(1, min(self.words, len(words)))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for shift in range(width):
            shingles = mix64(shingles + hashes[shift : shift + len(shingles)])
        shingles.sort()
        return shingles[run_start_mask(shingles)]

    def links(self, overlap, size, other_size):
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sizes_allow(self, size_col: str, other_size_col: str) -> Column:
        """Return a length filter that is true if sets of these sizes could meet the threshold."""
        return self.links(
            least(size_col, other_size_col), col(size_col), col(other_size_col)
        )

    def largest_partner(self, overlap: np.ndarray, size: int) -> np.ndarray:
        """Return the maximum size of a set that matches one of ``size`` with the given overlap."""
        return overlap * (100 + self.percent) // self.percent - size

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length for a set of ``size`` shingles.

        Under any global ordering, matching sets have their first common shingle within this prefix.
        """
        return size + (-size * self.percent // 100) + 1


class InvertedIndex:
    """An inverted index over a few sets, for intersecting a query set with all of them at once."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self.sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles, kind="stable")
        self._shingles = shingles[order]
        self._holders = np.repeat(np.arange(len(shingle_sets)), self.sizes)[order]

    def intersections(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of ``shingles`` with each indexed set."""
        starts = np.searchsorted(self._shingles, shingles)
        counts = np.searchsorted(self._shingles, shingles, "right") - starts
        hits = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        return np.bincount(self._holders[hits], minlength=len(self.sizes))
