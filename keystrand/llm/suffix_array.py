"""Suffix array construction by induced sorting (SA-IS), and the permuted longest common prefix (PLCP) array.

Vectorized implementations of Nong, Zhang and Chan, *Linear suffix array construction by almost pure induced-sorting*
(2009), and Kärkkäinen, Manzini and Puglisi, *Permuted longest-common-prefix array* (2009).
"""

import numpy as np

from keystrand.llm.arrays import sliding_uint64, counts_to_offsets, stable_argsort

_PENDING = -1
_MAX_BLOCK_SIZE = 1 << 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, indexed by text position.

    If both suffixes are preceded by the same byte, the value is reducible: ``PLCP[i] = PLCP[i - 1] - 1``. Only
    irreducible positions are compared, eight bytes at a time.
    """
    num_bytes = len(data)
    predecessors = np.full(num_bytes, num_bytes, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (np.roll(data, 1) == data[predecessors - 1])
        & (predecessors > 0)
        & (predecessors < num_bytes)
    )
    is_reducible[:1] = False
    byte_windows = sliding_uint64(data)
    match_ends = np.zeros(num_bytes, np.int32)
    for start in range(0, num_bytes, _MAX_BLOCK_SIZE):
        positions = start + np.flatnonzero(
            ~is_reducible[start : start + _MAX_BLOCK_SIZE]
        )
        offsets = positions
        prev_offsets = predecessors[positions]
        while len(positions):
            diff_bits = byte_windows[offsets] ^ byte_windows[prev_offsets]
            matched_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            matched_bytes = np.minimum(
                matched_bits // 8, num_bytes - np.maximum(offsets, prev_offsets)
            )
            match_ends[positions] = offsets + matched_bytes
            is_active = matched_bytes == 8
            positions = positions[is_active]
            offsets = offsets[is_active] + 8
            prev_offsets = prev_offsets[is_active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(num_bytes, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array with SA-IS. ``symbols`` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    bucket_offsets = counts_to_offsets(np.bincount(symbols))
    order = _induced_sort(
        symbols,
        is_s_type,
        bucket_offsets,
        lms_positions[stable_argsort(symbols[lms_positions])],
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    lms_names = _name_lms_substrings(symbols, lms_positions, order)
    if lms_names.max() + 1 < len(lms_names):
        order = _sort_suffixes(lms_names)
    return _induced_sort(symbols, is_s_type, bucket_offsets, lms_positions[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next one). A run of equal symbols takes the type of its last position."""
    is_run_end = np.append(symbols[:-1] != symbols[1:], True)
    is_ascending = np.append(symbols[:-1] < symbols[1:], True)
    return is_ascending[is_run_end][np.cumsum(is_run_end, dtype=np.int32) - is_run_end]


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign a dense rank to each leftmost S-type (LMS) substring, given their sort order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    is_new = np.ones(len(order), bool)
    candidates = 1 + np.flatnonzero(lengths[1:] == lengths[:-1])
    offset = 0
    while len(candidates):
        candidates = candidates[
            symbols[starts[candidates] + offset]
            == symbols[starts[candidates - 1] + offset]
        ]
        is_full_match = lengths[candidates] == offset
        is_new[candidates[is_full_match]] = False
        candidates = candidates[~is_full_match]
        offset = offset + 1
    lms_names = np.empty(len(order), np.int32)
    lms_names[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return lms_names


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce L-type suffixes left to right and S-type right to left."""
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_offsets) - 1)
    type_counts = np.stack(
        [np.diff(bucket_offsets) - s_type_counts, s_type_counts], axis=1
    ).ravel()
    is_s_type_slot = np.repeat(np.tile([False, True], len(s_type_counts)), type_counts)
    # Suffix 0 has no predecessor to induce, so it is a safe placeholder for slots that the first pass leaves empty.
    suffix_array = np.where(is_s_type_slot, np.int32(0), np.int32(_PENDING))
    lms_buckets = symbols[sorted_lms]
    cumulative_lms_counts = np.cumsum(
        np.bincount(lms_buckets, minlength=len(bucket_offsets) - 1)
    )
    suffix_array[
        (bucket_offsets[1:] - cumulative_lms_counts)[lms_buckets]
        + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induce_pass(
        suffix_array, bucket_offsets[:-1].copy(), np.roll(symbols * ~is_s_type, 1)
    )
    suffix_array[1:][is_s_type_slot[1:]] = _PENDING
    _induce_pass(
        suffix_array[::-1],
        len(suffix_array) - bucket_offsets[1:],
        np.roll(symbols * is_s_type, 1),
    )
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, appending each suffix's predecessor to its bucket in place. Bucket 0 means skip.

    All slots before the next pending one are final, so they are processed as one block.
    """
    cursor, block_size = 0, 64
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + block_size]
        first_pending = block.argmin()
        if block[first_pending] == _PENDING:
            block = block[:first_pending]
        cursor = cursor + len(block)
        block_size = min(2 * len(block) + 256, _MAX_BLOCK_SIZE)
        buckets = predecessor_buckets[block]
        (source_indices,) = buckets.nonzero()
        sort_keys = buckets[source_indices].astype(np.int64) << 32 | source_indices
        sort_keys.sort()
        buckets = sort_keys >> 32
        slots = (
            bucket_heads[buckets]
            + np.arange(len(sort_keys))
            - buckets.searchsorted(buckets)
        )
        suffix_array[slots] = block[sort_keys & 0xFFFFFFFF] - 1
        bucket_heads[buckets] = slots + 1
