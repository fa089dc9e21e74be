"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A rolling hash selects some windows of the text as *triggers*. A *phrase* runs from just after the
start of one trigger to the end of the next, so every text suffix is a phrase suffix followed by the
rest of the parse. No such phrase suffix is a prefix of another, since each contains exactly one
trigger, at its end. Suffixes can therefore be sorted by the suffix array of the *dictionary* of
distinct phrases, with ties broken by the suffix array of the parse. Duplicate text is sorted only
once, however often it occurs.

Two design choices let this run in parallel. First, triggers are closed syncmers (Edgar, 2021), so
every substring of the target length contains one. Second, only that many bytes of each suffix are
compared. Suffixes that match on those bytes end their phrase with the same trigger, so the suffixes
of each trigger can be sorted independently.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from nextbuy.llm.batches import run_start_mask, mix64

_SEED_BYTES = 4
_HASH_BASE = np.uint32(0x9E3779B1)
_SCAN_BYTES = 2**16


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for finding all duplicate substrings of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 8 <= self.length <= 500:
            raise ValueError("the length of a repeat must be from 8 to 500 bytes")

    @property
    def window(self) -> int:
        """The largest trigger size, in bytes, for which every ``length``-byte substring has one."""
        return (self.length + _SEED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """How far a ``length``-byte substring can extend past its first trigger, on either side."""
        return self.length - self.window

    @cached_property
    def context(self) -> np.dtype:
        """The record dtype for a right-aligned phrase and the left-aligned bytes that follow it.

        ``before`` and ``after`` count valid bytes on each side of the trigger; the rest are 0.
        """
        length_fields = [("before", "u1"), ("after", "u1")]
        return np.dtype(
            [
                ("phrase", "u1", self.length),
                ("sequel", "u1", self.reach),
                *length_fields,
            ]
        )

    def triggers(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows whose minimum seed hash is their first or last.

        Windows that cross a document boundary are excluded.
        """
        start_batches = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.window + 1, _SCAN_BYTES):
            start_batches.append(
                start + self._scan(data[start : start + _SCAN_BYTES + self.window - 1])
            )
        starts = np.concatenate(start_batches)
        return starts[
            starts + self.window <= offsets[np.searchsorted(offsets, starts, "right")]
        ]

    def contexts(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        triggers: np.ndarray,
        selected: np.ndarray,
    ) -> np.ndarray:
        """Build context records for the ``selected`` subset of ``triggers``."""
        gaps = np.diff(triggers, prepend=-1)[selected] - 1
        starts = triggers[selected]
        doc_end_idx = np.searchsorted(offsets, starts, "right")
        before = np.minimum(
            np.minimum(gaps, starts - offsets[doc_end_idx - 1]), self.reach
        )
        after = np.minimum(offsets[doc_end_idx] - starts - self.window, self.reach)
        windows = extract_windows(
            np.pad(data, self.reach), starts, self.length + self.reach
        )
        return self._trimmed(
            windows[:, : self.length], windows[:, self.length :], before, after
        )

    def single_suffixes(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one context per suffix in ``contexts``, and the index of its source context."""
        source_idx, lead = np.nonzero(self.suffixes(contexts))
        phrases = contexts["phrase"][source_idx]
        continuations = contexts["sequel"][source_idx]
        return (
            self._trimmed(phrases, continuations, lead, self.reach - lead),
            source_idx,
        )

    def suffixes(self, contexts: np.ndarray) -> np.ndarray:
        """Return a ``[context, lead]`` mask of the suffixes that have at least ``length`` bytes.

        A suffix's *lead* is the number of bytes from its start to the trigger.
        """
        lead = np.arange(self.reach + 1, dtype=np.uint8)
        starts_in_phrase = lead <= contexts["before"][:, None]
        return starts_in_phrase & (self.reach - lead <= contexts["after"][:, None])

    def least_owners(self, contexts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return the minimum owner among suffixes that share their first ``length`` bytes.

        The result is indexed by ``[context, lead]``.
        """
        context_idx, lead = np.nonzero(self.suffixes(contexts))
        dictionary_rank = self._dictionary_ranks(contexts["phrase"], context_idx, lead)
        parse_rank, parse_classes = self._parse_ranks(contexts["sequel"])

        order = np.argsort(dictionary_rank * len(contexts) + parse_rank[context_idx])
        context_idx = context_idx[order]
        lead = lead[order]
        continuation_class = parse_classes[parse_rank[context_idx], self.reach - lead]
        is_run_start = run_start_mask(dictionary_rank[order], continuation_class)

        min_owners = np.repeat(owners[:, None], self.reach + 1, axis=1)
        min_per_run = np.minimum.reduceat(
            owners[context_idx], np.flatnonzero(is_run_start)
        )
        min_owners[context_idx, lead] = min_per_run[np.cumsum(is_run_start) - 1]
        return min_owners

    def _scan(self, data: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(data) - _SEED_BYTES + 1, np.uint32)
        for shift in range(_SEED_BYTES):
            hashes += data[shift : shift + len(hashes)]
            hashes *= _HASH_BASE
        num_seeds = self.window - _SEED_BYTES + 1
        minima, span = hashes, 1
        while span < num_seeds:
            step = min(span, num_seeds - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return np.flatnonzero(
            (hashes[: len(minima)] == minima) | (hashes[num_seeds - 1 :] == minima)
        )

    def _trimmed(
        self, phrases, continuations, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        contexts = np.empty(len(phrases), self.context)
        # Mask row n keeps the first n of ``reach`` bytes.
        masks = np.tri(self.reach + 1, self.reach, -1, np.uint8)
        contexts["phrase"], contexts["sequel"] = phrases, continuations * masks[after]
        contexts["phrase"][:, : self.reach] *= masks[before, ::-1]
        contexts["before"], contexts["after"] = before, after
        return contexts

    def _dictionary_ranks(
        self, phrases, context_idx: np.ndarray, lead: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's rank in the dictionary suffix array. Equal suffixes share a rank."""
        unique_idx, phrase_ids = deduplicate_rows(phrases)
        in_use = np.zeros((len(unique_idx), self.reach + 1), bool)
        in_use[phrase_ids[context_idx], lead] = True
        dictionary = np.pad(phrases[unique_idx], ((0, 0), (0, self.reach)))
        suffixes = sliding_window_view(dictionary, self.length, axis=1)[:, ::-1][in_use]
        ranks = np.zeros(in_use.shape, np.int64)
        ranks[in_use] = _sort_distinct_rows(suffixes)[1]
        return ranks[phrase_ids[context_idx], lead]

    def _parse_ranks(self, continuations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parse suffix array ranks, and prefix equivalence classes by rank and depth."""
        sorted_rows, ranks = _sort_distinct_rows(continuations)
        differs = np.zeros((len(sorted_rows), self.reach + 1), bool)
        differs[1:, 1:] = np.logical_or.accumulate(
            sorted_rows[1:] != sorted_rows[:-1], axis=1
        )
        return ranks, np.cumsum(differs, axis=0, dtype=np.int32)


def extract_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of ``width`` bytes for each start offset."""
    if not len(starts):
        return np.empty((0, width), np.uint8)
    return sliding_window_view(data, width)[starts]


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes of each row or record."""
    matrix = _to_byte_matrix(rows)
    hashes = np.zeros(len(matrix), np.uint64)
    for word in np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view(np.uint64).T:
        hashes = mix64(hashes + word)
    return hashes


def deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row or record, and the inverse mapping from rows to those."""
    matrix = _to_byte_matrix(rows)
    arrow_type = pa.binary(matrix.shape[1])
    buffers = [None, pa.py_buffer(matrix.ravel())]
    encoded = pa.Array.from_buffers(
        arrow_type, len(matrix), buffers
    ).dictionary_encode()
    inverse_idx = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse_idx] = np.arange(len(matrix))
    return unique_idx, inverse_idx


def _sort_distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct byte rows in lexicographic order, and each input row's rank."""
    width = rows.shape[1]
    strings = np.ascontiguousarray(rows).view(f"S{width}").ravel()
    sorted_rows, ranks = np.unique(strings, return_inverse=True)
    return sorted_rows.view(np.uint8).reshape(-1, width), ranks


def _to_byte_matrix(rows: np.ndarray) -> np.ndarray:
    width = rows.shape[1] if rows.ndim == 2 else rows.itemsize
    return np.ascontiguousarray(rows).view(np.uint8).reshape(-1, width)
