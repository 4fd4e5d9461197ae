"""Signature trees over sets, with a dual-tree traversal to find pairs that meet a Jaccard threshold."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from keystrand.llm.arrays import distinct, counts_to_parent_indices

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 17


class Nodes(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its sets' bitmaps and their minimum and maximum size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Nodes":
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum
        return Nodes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


def build_token_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, with one bit per shared token. Tokens unique to one set cannot add to an overlap."""
    _, token_idx = distinct(tokens)
    is_shared = np.bincount(token_idx) > 1
    shared_mask = is_shared[token_idx]
    num_words = int(is_shared.sum()) // 64 + 1
    bit_idx = (np.cumsum(is_shared) - 1)[token_idx[shared_mask]]
    set_idx = counts_to_parent_indices(sizes)[shared_mask]
    bitmaps = np.zeros(len(sizes) * num_words, np.uint64)
    np.add.at(
        bitmaps,
        set_idx * num_words + (bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).astype(np.uint64),
    )
    return bitmaps.reshape(len(sizes), num_words)


def common_bits(
    left: np.ndarray, one: np.ndarray, right: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[one[i]]`` and ``right[other[i]]`` for each ``i``."""
    counts = np.empty(len(one), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // left.shape[1])
    for start in range(0, len(one), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[one[batch]] & right[other[batch]]).sum(
            axis=1
        )
    return counts


def find_similar_pairs(
    tokens: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs of sets across ``left`` and ``right``, or within ``left``, with Jaccard similarity >= ``threshold``.

    Both trees are traversed together. A node pair is pruned as soon as the upper bound on its overlap, derived from
    its bitmaps and sizes, is too small. At the leaves that bound is the exact overlap. All sets must be non-empty.
    """
    right_sets = left if right is None else right
    if not len(left) or not len(right_sets):
        return left[:0], left[:0]
    bitmaps = build_token_bitmaps(tokens, sizes)
    # Similar sets tend to share their minimum token, so this order gives nodes sparse bitmaps and narrow size ranges.
    min_tokens = np.minimum.reduceat(tokens, np.cumsum(sizes) - sizes)
    left, right_sets = (
        side[np.lexsort((sizes[side], min_tokens[side]))] for side in (left, right_sets)
    )
    levels = [
        [Nodes(bitmaps[side], sizes[side], sizes[side]) for side in (left, right_sets)]
    ]
    while any(len(nodes.bitmaps) > _FAN_OUT for nodes in levels[-1]):
        levels.append([nodes.parents() for nodes in levels[-1]])

    left_idx = right_idx = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for left_nodes, right_nodes in reversed(levels):
        left_idx = (left_idx[:, None] * _FAN_OUT + left_offsets).ravel()
        right_idx = (right_idx[:, None] * _FAN_OUT + right_offsets).ravel()
        is_valid = (
            (left_idx < len(left_nodes.bitmaps))
            & (right_idx < len(right_nodes.bitmaps))
            & ((left_idx <= right_idx) | (right is not None))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        overlap = common_bits(
            left_nodes.bitmaps, left_idx, right_nodes.bitmaps, right_idx
        )
        overlap = np.minimum(
            overlap,
            np.minimum(left_nodes.largest[left_idx], right_nodes.largest[right_idx]),
        )
        union = (
            np.maximum(left_nodes.smallest[left_idx], overlap)
            + np.maximum(right_nodes.smallest[right_idx], overlap)
            - overlap
        )
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    left_idx = left[left_idx]
    right_idx = right_sets[right_idx]
    return left_idx[left_idx != right_idx], right_idx[left_idx != right_idx]
