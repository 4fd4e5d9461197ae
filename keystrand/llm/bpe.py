"""Byte-level BPE encoding and decoding from a tokenizer file, matching the output of the tokenizers library."""

import itertools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    counts_to_offsets,
)
from keystrand.llm.bpe_model import MergeTable
from keystrand.llm.frames import with_computed_columns

_BATCH_BYTES = 2 << 20
_CACHE_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 64

# Byte-level vocabularies map these bytes to themselves and the rest to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
)


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a file on construction and then serialized with the tasks.

    Words are split by the file's own normalizer and pre-tokenizer, so Unicode edge cases match the library. They must
    split before a space and between a letter and a comma or period. This class implements merging and decoding.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._added = {
            token["content"]: np.int32(token["id"]).tobytes()
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._check_supported(config)

        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        self._symbols = np.zeros((2, max(_CODEPOINT_TO_BYTE) + 1), np.int64)
        for row, suffix in zip(self._symbols, ("", word_suffix)):
            row[list(_CODEPOINT_TO_BYTE)] = [
                vocab[chr(codepoint) + suffix] for codepoint in _CODEPOINT_TO_BYTE
            ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        rules = np.array(
            [[vocab[token] for token in (*pair, "".join(pair))] for pair in pairs],
            np.int64,
        )
        token_to_id = vocab | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        tokens = list(map(id_to_token.get, range(max(id_to_token) + 1)))
        self.merges = MergeTable(
            rules.reshape(-1, 3),
            np.unique(self._symbols[:, list(_CODEPOINT_TO_BYTE)]),
            len(tokens),
        )

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [token and to_bytes(token) for token in tokens], pa.binary()
        )
        self._chunk_ids: dict[bytes, bytes] = {}
        self._word_ids: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Texts are split into word-sized chunks, deduplicated before encoding."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded_chunks = self._encode_chunks(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, byte_offsets = flatten_bytes(
            pa.array(encoded_chunks, pa.binary()).take(chunks.indices)
        )
        return to_list_array(
            packed.view(np.int32),
            np.diff(byte_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the file defines no decoder, tokens are joined with spaces."""
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        if tokens.null_count:
            valid_offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            counts = np.diff(valid_offsets[counts_to_offsets(counts)])
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(tokens, counts), b" ").view(pa.string())
        joined = pc.binary_join(to_list_array(tokens, counts), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def symbols_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated single-byte token ids of pre-tokenized words, and the length of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        is_last = np.zeros(lengths.sum(), np.int8)
        is_last[np.cumsum(lengths) - 1] = 1
        return (
            self._symbols[
                is_last, np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
            ],
            lengths,
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        chunk_ids = self._chunk_ids
        word_ids = self._word_ids
        new_chunks = [chunk for chunk in chunks if chunk not in chunk_ids]
        parts = [self._split(chunk.decode()) for chunk in new_chunks]
        new_words = [
            word
            for word in {*itertools.chain(*parts)}
            if isinstance(word, str) and word not in word_ids
        ]
        word_ids.update(zip(new_words, self.merges.encode(*self.symbols_of(new_words))))
        chunk_ids.update(
            zip(
                new_chunks,
                (b"".join(map(word_ids.get, words, words)) for words in parts),
            )
        )
        encoded = list(map(chunk_ids.get, chunks))
        _trim_cache(chunk_ids, new_chunks)
        _trim_cache(word_ids, new_words)
        return encoded

    def _split(self, text: str) -> list[str | bytes]:
        """Split text into words, replacing each added token with its packed id."""
        parts = self._split_at_added(text)
        words = self._words(parts[0])
        for i in range(1, len(parts), 2):
            words += [self._added[parts[i]], *self._words(parts[i + 1])]
        return words

    def _words(self, text: str) -> list[str | bytes]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _check_supported(self, config: dict) -> None:
        model = config["model"]
        probe_chunks = ["It's", " a", ",", "   b", ".c\n1", " é"]
        match_flags = ("single_word", "lstrip", "rstrip", "normalized")
        violations = {
            "is no byte-level BPE": model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"]),
            "changes how merges apply": any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            ),
            "has another decoder than ByteLevel": config["decoder"]
            and config["decoder"]["type"] != "ByteLevel",
            "matches added tokens loosely": any(
                t[flag] for t in config["added_tokens"] for flag in match_flags
            ),
            "has added tokens of several words": any(
                re.search("[ ,.]", token) for token in self._added
            ),
        }
        for violation in filter(violations.get, violations):
            raise ValueError(f"the tokenizer {violation}")
        if self._words("".join(probe_chunks)) != [
            word for chunk in probe_chunks for word in self._words(chunk)
        ]:
            raise ValueError(
                "the tokenizer does not end words at blanks and punctuation"
            )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without truncation, padding or extra tokens.

    Null and empty texts produce no ids. Added tokens found in the text map to their ids, and invalid UTF-8 is treated
    as U+FFFD. Rows are encoded independently, with no row deduplication or shuffle.
    """
    text = F.make_valid_utf8(text_column)
    return with_computed_columns(
        docs,
        text,
        lambda texts: [tokenizer.encode(texts)],
        "ids array<int>",
        _BATCH_BYTES,
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "ids"
) -> DataFrame:
    """Add the ``decoded`` text, including special tokens. Null and unknown ids are skipped; a null list yields ''."""
    return with_computed_columns(
        df,
        F.col(ids_column),
        lambda ids: [tokenizer.decode(ids)],
        "decoded string",
        _BATCH_BYTES,
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF."""

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_computed_columns(
        docs,
        F.make_valid_utf8(text_column),
        encode_decode,
        "ids array<int>, decoded string",
        _BATCH_BYTES,
    )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, spaces after visible ASCII or Latin-1, and "," or "." after a letter."""
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte - np.uint8(0x21) < 0x5E) | (np.roll(data, 1)[:-1] == 0xC3)
    is_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (next_byte == ord(" ")) | is_letter & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(ord(char) in _CODEPOINT_TO_BYTE for char in token)
    return (
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


def _trim_cache(cache: dict, new_keys: list) -> None:
    """Evict oversized keys and cap the cache size. The oldest entries are kept because frequent words appear early."""
    for key in new_keys:
        if len(key) > _MAX_CACHED_LENGTH:
            del cache[key]
    while len(cache) > _CACHE_ENTRIES:
        cache.popitem()
