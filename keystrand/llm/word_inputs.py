"""Word and character n-gram features for text classification.

Each word and n-gram has a learned embedding and a weight of evidence, which measures its association with the positive
label in the training data. This lets a network find the few predictive words in a long text with little training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keystrand.llm.arrays import (
    distinct,
    sliding_uint64,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from keystrand.llm.words import hash_spans, pack_short_strings, find_word_spans

EMBEDDING_DIM = 8

_NGRAM_BYTES = 7
_NUM_HASH_BUCKETS = 1 << 17
_MIN_DOC_FREQUENCY = 2
_POSITIVE_PSEUDOCOUNT = 2.0
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Words:
    """Tokenized texts. ``tokens`` indexes the batch's vocabulary, stored as word hashes and character n-grams."""

    tokens: np.ndarray
    token_counts: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase alphanumeric words and extract the n-gram ending at each byte of a word."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        byte_windows = sliding_uint64(data)
        is_word_byte = _IS_WORD_BYTE[data]
        # Latin-1 symbols (C2 xx) and general punctuation (E2 80 xx) are also word delimiters.
        for prefix, char_size in ((b"\xc2", 2), (b"\xe2\x80", 3)):
            delimiter_starts = np.flatnonzero(data == prefix[0])
            delimiter_starts = delimiter_starts[
                data[delimiter_starts + len(prefix) - 1] == prefix[-1]
            ]
            is_word_byte[delimiter_starts[:, None] + np.arange(char_size)] = False
        starts, lengths, token_counts = find_word_spans(is_word_byte, offsets)
        hashes, tokens = distinct(hash_spans(byte_windows, starts, lengths))
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[tokens] = np.arange(len(tokens))
        starts = starts[representative_indices]
        lengths = lengths[representative_indices]
        ngram_ends = concat_ranges(1, lengths)
        ngram_lengths = np.minimum(ngram_ends, _NGRAM_BYTES)
        ngrams = pack_short_strings(
            byte_windows,
            np.repeat(starts, lengths) + ngram_ends - ngram_lengths,
            ngram_lengths,
        )
        return cls(
            tokens,
            token_counts,
            hashes,
            mix64(ngrams << np.uint64(1) | (ngram_ends == ngram_lengths)),
            lengths,
        )

    def label_counts(self, labels: np.ndarray) -> tuple["Counts", "Counts"]:
        """Return each word's document frequency per label, and those frequencies summed by n-gram."""
        token_doc_pairs = np.sort(
            self.tokens.astype(np.int64) << 32
            | counts_to_parent_indices(self.token_counts)
        )
        token_doc_pairs = token_doc_pairs[find_runs(token_doc_pairs)[0]]
        counts = np.bincount(
            2 * (token_doc_pairs >> 32) + labels[token_doc_pairs & 0xFFFFFFFF],
            minlength=2 * len(self.hashes),
        )
        counts = counts.reshape(-1, 2).astype(np.float32)
        return Counts(self.hashes, counts), Counts.summed(
            self.grams, np.repeat(counts, self.gram_counts, axis=0)
        )


@dataclass(frozen=True)
class Counts:
    """Distinct hashes and their frequencies for labels 0 and 1."""

    keys: np.ndarray
    by_label: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, label_counts: np.ndarray) -> "Counts":
        keys, key_indices = distinct(keys)
        return cls(
            keys,
            np.stack(
                [np.bincount(key_indices, column) for column in label_counts.T],
                axis=1,
                dtype=np.float32,
            ),
        )


@dataclass(frozen=True)
class Lexicon:
    """A fixed-size hashed embedding table for words or n-grams, with a final out-of-vocabulary bucket.

    Column 0 of ``vectors`` holds the weight of evidence; the other columns are learned.
    """

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, folds: Sequence[Counts]) -> tuple["Lexicon", list[np.ndarray]]:
        """Return a lexicon and its evidence: out-of-fold for each fold (to avoid target leakage), then over all folds."""
        merged = Counts.summed(
            np.concatenate([f.keys for f in folds]),
            np.concatenate([f.by_label for f in folds]),
        )
        label_totals = merged.by_label.sum(axis=0, dtype=np.float64) + 1
        pseudocounts = _POSITIVE_PSEUDOCOUNT * label_totals / label_totals[1]

        def compute_evidence(label_counts: np.ndarray) -> np.ndarray:
            return np.diff(np.log1p(label_counts / pseudocounts), axis=1)[:, 0].astype(
                np.float32
            )

        (frequent_indices,) = np.nonzero(
            merged.by_label.sum(axis=1) >= _MIN_DOC_FREQUENCY
        )
        # On a hash collision, the key with the highest weight of evidence is written last and keeps the bucket.
        keys = merged.keys[
            frequent_indices[
                np.argsort(
                    compute_evidence(merged.by_label[frequent_indices]), kind="stable"
                )
            ]
        ]
        lexicon = cls(
            np.zeros(_NUM_HASH_BUCKETS, np.uint64),
            np.zeros((_NUM_HASH_BUCKETS + 1, EMBEDDING_DIM), np.float32),
        )
        lexicon.keys[keys % np.uint64(_NUM_HASH_BUCKETS)] = keys
        counts = np.zeros((len(folds), _NUM_HASH_BUCKETS + 1, 2), np.float32)
        for bucket_counts, fold in zip(counts, folds):
            bucket_counts[lexicon.slots(fold.keys)] = fold.by_label
        counts[:, _NUM_HASH_BUCKETS] = 0
        return lexicon, [
            compute_evidence(counts.sum(axis=0) - held_out_counts)
            for held_out_counts in (*counts, 0)
        ]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        buckets = keys.view(np.int64) & (_NUM_HASH_BUCKETS - 1)
        return np.where(self.keys[buckets] == keys, buckets, _NUM_HASH_BUCKETS)


@dataclass(frozen=True)
class Embedder:
    words: Lexicon
    grams: Lexicon

    def embed(self, words: Words) -> np.ndarray:
        """Return a row of ``2 * EMBEDDING_DIM`` features per distinct word, plus a final zero row for padding.

        A word's n-gram embeddings are mean-pooled, and their weights of evidence are max-pooled.
        """
        embeddings = np.zeros((len(words.hashes) + 1, 2 * EMBEDDING_DIM), np.float32)
        ngram_vectors = self.grams.vectors.take(self.grams.slots(words.grams), axis=0)
        offsets = counts_to_offsets(words.gram_counts)[:-1]
        embeddings[:-1, :EMBEDDING_DIM] = self.words.vectors.take(
            self.words.slots(words.hashes), axis=0
        )
        embeddings[:-1, EMBEDDING_DIM:] = np.add.reduceat(
            ngram_vectors, offsets
        ) / words.gram_counts[:, None].astype(np.float32)
        embeddings[:-1, EMBEDDING_DIM] = np.maximum.reduceat(
            ngram_vectors[:, 0], offsets
        )
        return embeddings

    def descend(self, words: Words, tokens: np.ndarray, updates: np.ndarray) -> None:
        """Apply a gradient descent step, subtracting each row of ``updates`` from its token's word and n-gram embeddings."""
        np.subtract.at(
            self.words.vectors[:, 1:],
            self.words.slots(words.hashes[tokens]),
            updates[:, 1:EMBEDDING_DIM],
        )
        counts = words.gram_counts[tokens]
        ngrams = words.grams[
            concat_ranges(counts_to_offsets(words.gram_counts)[tokens], counts)
        ]
        ngram_updates = np.repeat(
            updates[:, EMBEDDING_DIM + 1 :] / counts[:, None].astype(np.float32),
            counts,
            axis=0,
        )
        np.subtract.at(
            self.grams.vectors[:, 1:], self.grams.slots(ngrams), ngram_updates
        )
