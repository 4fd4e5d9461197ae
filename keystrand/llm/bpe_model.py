"""Vectorized byte-pair encoding using speculative tokenization followed by verification.

A token sequence is the BPE output if and only if every token and every adjacent pair re-encodes to itself from its own
bytes (Berglund and van der Merwe, *Formalizing BPE tokenization*, 2023). A cheap candidate can therefore be verified.
"""

import functools
import heapq

import numpy as np
import pandas as pd

from keystrand.llm.arrays import counts_to_offsets, counts_to_parent_indices

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules ``(left, right, result)`` in rank order, over token ids below ``size``."""

    def __init__(self, rules: np.ndarray, symbols: np.ndarray, size: int):
        self._rules, self._size = rules, size
        self._pairs = pd.Index(rules[:, 0] * size + rules[:, 1])
        self._made_at = np.full(size, -1)
        self._made_at[rules[:, 2]] = ranks = np.arange(len(rules))
        if (self._made_at[rules[:, 2]] != ranks).any() or (
            self._made_at[rules[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "every token must come from one merge of tokens that were made before it"
            )
        self._build_trie(symbols)

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return each word's token ids as packed int32, given the concatenated symbols of non-empty words."""
        tokens, counts = self.propose(symbols, lengths)
        packed = tokens.astype(np.int32).tobytes()
        byte_offsets = (4 * counts_to_offsets(counts)).tolist()
        encoded = [
            packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        word_indices = counts_to_parent_indices(counts)
        starts = counts_to_offsets(lengths).tolist()
        (pair_idx,) = np.nonzero(word_indices[:-1] == word_indices[1:])
        for i in np.unique(
            word_indices[
                pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]
            ]
        ).tolist():
            exact_ids = self.merge(symbols[starts[i] : starts[i + 1]].tolist())
            encoded[i] = np.array(exact_ids, np.int32).tobytes()
        return encoded

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match. Return the concatenated tokens and the token count per word."""
        offsets = counts_to_offsets(lengths)
        word_ends = np.repeat(offsets[1:], lengths)
        tokens = symbols.copy()
        token_ends = np.arange(1, len(symbols) + 1)
        starts = ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(starts):
            nodes = self._edges.get_indexer(nodes * self._size + symbols[ends]) + 1
            ends = ends + 1
            is_token = self._token_at[nodes] >= 0
            tokens[starts[is_token]], token_ends[starts[is_token]] = (
                self._token_at[nodes[is_token]],
                ends[is_token],
            )
            is_active = (nodes > 0) & (ends < word_ends[starts])
            starts = starts[is_active]
            ends = ends[is_active]
            nodes = nodes[is_active]
        is_selected = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_selected[starts] = True
            starts = token_ends[starts[token_ends[starts] < word_ends[starts]]]
        return tokens[is_selected], np.diff(counts_to_offsets(is_selected)[offsets])

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        Merges on both sides are undone in reverse rank order. At each step, the two subtokens at the boundary must not
        have a rule that applies before either is consumed by another merge. Equal ranks apply from left to right.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            rank = self._pairs.get_indexer(left * self._size + right)
            can_merge = (rank >= 0) & (rank < rank_limit)
            is_compatible[active_pairs[can_merge]] = False
            is_active = ~can_merge & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._rules[left_rank, 1], left)
            right = np.where(undo_left, right, self._rules[right_rank, 0])
        return is_compatible

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge rules to one word's symbols, lowest rank first, breaking ties from left to right."""
        get_rule, count = self._rule_for, len(tokens)
        heap = [
            (rule, pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if (rule := get_rule(pair))
        ]
        heapq.heapify(heap)
        tokens, next_pos, prev_pos = (
            [*tokens, None],
            list(range(1, count + 2)),
            list(range(-1, count)),
        )
        while heap:
            (_, left, right, merged), pos = heapq.heappop(heap)
            if tokens[pos] == left and tokens[right_pos := next_pos[pos]] == right:
                tokens[pos], tokens[right_pos] = merged, None
                next_pos[pos] = successor = next_pos[right_pos]
                prev_pos[successor] = pos
                if rule := get_rule((tokens[prev_pos[pos]], merged)):
                    heapq.heappush(heap, (rule, prev_pos[pos]))
                if rule := get_rule((merged, tokens[successor])):
                    heapq.heappush(heap, (rule, pos))
        return [token for token in tokens if token is not None]

    @functools.cached_property
    def _rule_for(self):
        return {
            (rule[0], rule[1]): (rank, *rule)
            for rank, rule in enumerate(self._rules.tolist())
        }.get

    def _build_trie(self, symbols: np.ndarray) -> None:
        """Build a trie of the tokens that re-encode to themselves. No other token can appear in the output."""
        token_symbols = {symbol: (symbol,) for symbol in symbols.tolist()}
        is_reachable = self.compatible(
            self._rules[:, 0], self._rules[:, 1], np.arange(len(self._rules))
        )
        for left, right, merged in self._rules[is_reachable].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for sequence in token_symbols.values():
            node = 0
            for symbol in sequence:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges, self._token_at = pd.Index(list(edges)), np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(token_symbols)
