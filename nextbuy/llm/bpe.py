"""Vectorised byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text returns the same two tokens. Each prefix of a word therefore
has a unique last token. An Aho-Corasick automaton lists the candidates from longest to shortest,
and the correct one is compatible with the last token of the preceding prefix. Backtracking through
these last tokens from the end of the word recovers its encoding without applying any merges.
"""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np

NO_TOKEN = -1
# Below this many words, a step is faster in plain Python than in NumPy.
_MIN_VECTORIZED_SIZE = 48
_NO_MERGE = (np.inf, NO_TOKEN)


class MergeTable:
    """Ranked BPE merge rules, with a compatibility check for token pairs."""

    def __init__(
        self, base_tokens: Mapping[int, int], merges: Sequence[tuple[int, int, int]]
    ):
        """Build the table from a symbol-to-token mapping and ``(left, right, merged)`` rules."""
        self._merges = {
            (left, right): (n, merged) for n, (left, right, merged) in enumerate(merges)
        }
        self._rank = dict.fromkeys(base_tokens.values(), -1)
        self._parts: dict[int, tuple[int, int]] = {}
        # Symbol sequence of each token that is reachable during encoding.
        self.spellings = {token: (symbol,) for symbol, token in base_tokens.items()}

        pending_tokens = {merged for _, _, merged in merges}
        for rank, (left, right, merged) in enumerate(merges):
            if left in pending_tokens or right in pending_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that only a later merge makes"
                )
            pending_tokens.discard(merged)
            if (
                left in self._rank
                and right in self._rank
                and self.compatible(left, right, rank)
            ):
                self._rank[merged], self._parts[merged] = rank, (left, right)
                self.spellings[merged] = self.spellings[left] + self.spellings[right]

    def compatible(self, left: int, right: int, rank_limit: float = np.inf) -> bool:
        """Return whether no merge with rank below ``rank_limit`` crosses the token boundary.

        Undoes the merges that built the two tokens in reverse order, checking whether each pair at
        the boundary would have been merged while it was adjacent.
        """
        if left == NO_TOKEN:
            return True
        while self._merges.get((left, right), _NO_MERGE)[0] >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so the boundary merge takes precedence.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class SuffixMatcher:
    """An Aho-Corasick automaton that finds the tokens ending at the current input position."""

    def __init__(self, token_symbols: Mapping[int, tuple[int, ...]]):
        self._edges: dict[tuple[int, int], int] = {}
        token_by_state, children = {}, {}
        for token, symbols in token_symbols.items():
            state = 0
            for symbol in symbols:
                if (state, symbol) not in self._edges:
                    self._edges[state, symbol] = len(self._edges) + 1
                    children.setdefault(state, []).append(symbol)
                state = self._edges[state, symbol]
            token_by_state[state] = token

        self._fallback = [0] * (len(self._edges) + 1)
        # Longest matching token for each state, and longest proper-suffix token for each token.
        self.longest = np.full(len(self._fallback), NO_TOKEN)
        self.shorter = np.full(max(token_symbols) + 1, NO_TOKEN)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol in children.get(parent, ()):
                state = self._edges[parent, symbol]
                self._fallback[state] = (
                    self.step(self._fallback[parent], symbol) if parent else 0
                )
                suffix_token = self.longest[self._fallback[state]]
                self.longest[state] = token_by_state.get(state, suffix_token)
                if state in token_by_state:
                    self.shorter[token_by_state[state]] = suffix_token
                queue.append(state)

    def step(self, state: int, symbol: int) -> int:
        """Return the next state after consuming ``symbol``."""
        while state and (state, symbol) not in self._edges:
            state = self._fallback[state]
        return self._edges.get((state, symbol), 0)


class PrefixEncoder:
    """A BPE encoder that processes a batch of words in lockstep, one symbol per step."""

    def __init__(self, merges: MergeTable):
        self._matcher = SuffixMatcher(merges.spellings)
        self._length = np.zeros(len(self._matcher.shorter), np.int64)
        self._length[list(merges.spellings)] = list(map(len, merges.spellings.values()))
        self._step = _PairCache(self._matcher.step)
        self._compatible = _PairCache(merges.compatible)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``; return tokens and per-word token offsets."""
        last_tokens = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(symbols), bool)
        starts, cursor = offsets[:-1], offsets[1:] - 1
        while (active := cursor >= starts).any():
            starts, cursor = starts[active], cursor[active]
            is_token_end[cursor] = True
            cursor = cursor - self._length[last_tokens[cursor]]
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the last token in the encoding of the word prefix ending at each position."""
        last_tokens = np.empty(len(symbols), np.int32)
        cursor, ends = offsets[:-1], offsets[1:]
        states = np.zeros(len(cursor), np.int64)
        prefix_len = 0
        while True:
            active = np.flatnonzero(cursor < ends)
            cursor = cursor[active]
            ends = ends[active]
            states = states[active]
            if len(cursor) < _MIN_VECTORIZED_SIZE:
                break
            states = self._step(states, symbols[cursor])
            prefix_len = prefix_len + 1
            positions = cursor
            tokens = self._matcher.longest[states]
            while len(positions):
                last_tokens[positions] = tokens
                lengths = self._length[tokens]
                previous = np.where(
                    lengths < prefix_len, last_tokens[positions - lengths], NO_TOKEN
                )
                incompatible = np.flatnonzero(self._compatible(previous, tokens) == 0)
                positions = positions[incompatible]
                tokens = self._matcher.shorter[tokens[incompatible]]
            cursor = cursor + 1

        for position, end, state in zip(cursor, ends, states, strict=True):
            word = slice(position - prefix_len, end)
            self._finish_word(
                symbols[word].tolist(), last_tokens[word], prefix_len, int(state)
            )
        return last_tokens

    def _finish_word(
        self, symbols: list[int], last_tokens: np.ndarray, prefix_len: int, state: int
    ) -> None:
        """Fill ``last_tokens`` for one word in plain Python, resuming at ``prefix_len``."""
        for position in range(prefix_len, len(symbols)):
            state = self._step.of_one(state, symbols[position])
            token = self._matcher.longest.item(state)
            while (prev_end := position - self._length.item(token)) >= 0:
                if self._compatible.of_one(last_tokens.item(prev_end), token):
                    break
                token = self._matcher.shorter.item(token)
            last_tokens[position] = token


class _PairCache:
    """A direct-mapped cache for applying a function of two integers element-wise to arrays."""

    _BITS = 20

    def __init__(self, func: Callable[[int, int], int]):
        self.of_one = lru_cache(2**16)(func)
        self._function = func
        self._keys = np.full(2**self._BITS, np.iinfo(np.int64).min)
        self._values = np.zeros(2**self._BITS, np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = map(
                self._function,
                (new_keys >> 32).tolist(),
                (new_keys & 0xFFFFFFFF).tolist(),
            )
            results = np.fromiter(results, np.int32, len(new_keys))
            values[misses] = results[inverse]
            slots, first_indices = np.unique(self._slots(new_keys), return_index=True)
            self._keys[slots], self._values[slots] = (
                new_keys[first_indices],
                results[first_indices],
            )
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - self._BITS)).view(np.int64)
