"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np

from keystrand.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def find_word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes within a text, and the word count of each text."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    lengths = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def pack_short_strings(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight leading bytes of each span into a uint64. ``byte_windows`` comes from ``sliding_uint64``."""
    return byte_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def hash_spans(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    hashes = (
        mix64(pack_short_strings(byte_windows, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, chunk_counts)
        span_indices = np.repeat(long_spans, chunk_counts)
        chunks = pack_short_strings(
            byte_windows,
            starts[span_indices] + offsets,
            lengths[span_indices] - offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(chunk_counts)[:-1],
        )
    return hashes
