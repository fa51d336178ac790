"""Vectorized byte-pair encoding using speculative tokenization and verification.

Greedy longest match proposes each word's tokens. A token sequence is the correct encoding if and only if every
adjacent pair is *compatible*: encoding the pair on its own yields the same two tokens. All adjacent pairs are
verified at once, and only words with an incompatible pair fall back to the slower rank-by-rank merge.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyflow.llm.batches import run_start_mask

_NO_MERGE = 2**31 - 1
_NO_TOKEN = -1


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` ids, given as (left id, right id, merged id) in rank order.

    Words are passed as a flat array of byte-level token ids, with a parallel array of word indices.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._left, self._right, self._merged = (
            np.array(merges, dtype=np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(_pack_pair(self._left, self._right))
        ranks = np.arange(len(merges))
        self._made_at = np.full(size, -1)
        self._made_at[self._merged] = ranks
        max_child_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, of tokens that earlier merges make."
            )
        self._edges, self._token_at = self._trie(merges)

    def encode(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return the token ids and each token's word index."""
        tokens = self.propose(symbols, word_ids)
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        right_indices = np.flatnonzero(~run_start_mask(word_ids[starts]))
        incompatible = right_indices[
            ~self.compatible(
                tokens[starts[right_indices - 1]], tokens[starts[right_indices]]
            )
        ]
        needs_fallback = np.isin(word_ids, word_ids[starts[incompatible]])
        tokens[needs_fallback] = self.merge(
            symbols[needs_fallback], word_ids[needs_fallback]
        )
        return tokens[tokens != _NO_TOKEN], word_ids[tokens != _NO_TOKEN]

    def propose(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match and return the token starting at each position, or -1 if none."""
        is_word_start = np.append(run_start_mask(word_ids), True)
        longest_match = symbols.copy()
        ends = np.arange(1, len(symbols) + 1)
        starts = cursor = np.arange(len(symbols))
        node = np.zeros(len(symbols), dtype=np.int64)
        while len(starts):
            node = self._edges.get_indexer(_pack_pair(node, symbols[cursor])) + 1
            cursor = cursor + 1
            matched = self._token_at[node] != _NO_TOKEN
            longest_match[starts[matched]], ends[starts[matched]] = (
                self._token_at[node[matched]],
                cursor[matched],
            )
            active = (node > 0) & ~is_word_start[cursor]
            starts = starts[active]
            cursor = cursor[active]
            node = node[active]

        tokens = np.full(len(symbols), _NO_TOKEN)
        cursor = np.flatnonzero(is_word_start[:-1])
        while len(cursor):
            tokens[cursor] = longest_match[cursor]
            cursor = ends[cursor][~is_word_start[ends[cursor]]]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Return, for each token pair, whether no merge with a rank below ``until`` would cross its boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, a merge of the subtokens
        at the boundary must not take priority over the one just undone. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), dtype=bool)
        pending = np.arange(len(left))
        while len(pending):
            is_compatible[pending] = self._rank(left, right) >= until
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = is_compatible[pending] & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            until = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the exact BPE token starting at each position, or -1. Each pass applies each word's min-rank merge."""
        tokens = np.full(len(symbols), _NO_TOKEN)
        symbols, positions = symbols.copy(), np.arange(len(symbols))
        while len(positions):
            word_starts = np.flatnonzero(run_start_mask(word_ids[positions]))
            ranks = self._rank(symbols, np.roll(symbols, -1))
            ranks[word_starts - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(positions)),
            )
            active = min_ranks != _NO_MERGE
            tokens[positions[~active]] = symbols[~active]
            matches = np.flatnonzero(active & (ranks == min_ranks))
            # Where matches overlap, as in "aaaa", merge every other one.
            run_starts = np.maximum.accumulate(
                np.where(run_start_mask(matches - np.arange(len(matches))), matches, 0)
            )
            matches = matches[(matches - run_starts) % 2 == 0]
            symbols[matches] = self._merged[ranks[matches]]
            active[matches + 1] = False
            symbols = symbols[active]
            positions = positions[active]
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pack_pair(left, right))
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _trie(
        self, merges: Sequence[tuple[int, int, int]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the reachable tokens. Return its edges (edge n leads to node n + 1) and each node's token."""
        reachable_mask = self.compatible(
            self._left, self._right, until=np.arange(len(merges))
        )
        token_symbols = {
            int(token): (int(token),) for token in np.flatnonzero(self._made_at < 0)
        }
        edges: dict[int, int] = {}
        tokens: dict[int, int] = {}
        for (left, right, merged), reachable in zip(merges, reachable_mask):
            if reachable and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                node = 0
                for symbol in token_symbols[merged]:
                    node = edges.setdefault(_pack_pair(node, symbol), len(edges) + 1)
                tokens[node] = merged
        node_tokens = np.array(
            [tokens.get(node, _NO_TOKEN) for node in range(len(edges) + 1)]
        )
        return pd.Index(list(edges), dtype=np.int64), node_tokens


def _pack_pair(first, second):
    return first << 32 | second
