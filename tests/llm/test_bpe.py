import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from keystrand.llm import bpe
from keystrand.llm.bpe import Tokenizer, decode_ids, encode_texts, round_trip
from tests.llm.brute_force import generate_text
from tests.support import assert_rows

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " \n\t ",
        "a  b \n c,  d.",
        "It's they'll 'S don't.'t",
        "12,345.6",
        "a\xa0 b  c\x85 à d",
    ],
    *[
        "ΟΔΟΣ İstanbul ẞ é a ́",
        "日本語のテキスト 🙂👩‍👩‍👧",
        "\0\x1c\x7f",
        "a" * 5000,
        "=" * 999,
    ],
    *[
        "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|endoftext",
        "a.<|endoftext|>. <|endoftext|>  b",
    ],
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    ",",
    ".",
    "'s",
    "'",
    "A",
    "the",
    "ing",
    "é",
    "́",
    "1",
    "<|endoftext|>",
    "\xa0",
    "Σ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def reference_round_trip(
    reference_tokenizer: tokenizers.Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_matches_reference_tokenizer(table, both):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        generate_text(rng, 100_000),
        generate_text(rng, 3000).replace(" ", ""),
    ]
    decoded_df = decode_ids(
        encode_texts(table([(text,) for text in texts], "text string"), both[0]),
        both[0],
    )
    assert_rows(
        decoded_df, [(text, *reference_round_trip(both[1], text)) for text in texts]
    )


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_text_matches_reference_tokenizer(both, texts):
    ids = both[0].encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), both[0].decode(ids).to_pylist())) == [
        reference_round_trip(both[1], text) for text in texts
    ]


def test_only_incorrect_proposals_fall_back_to_exact_merge(both, monkeypatch):
    words = sorted(
        set(
            generate_text(random.Random(4), 3000)
            .lower()
            .encode("ascii", "ignore")
            .decode()
            .split()
        )
    )
    merges, (symbols, lengths) = both[0].merges, both[0].symbols_of(words)
    tokens, counts = merges.propose(symbols, lengths)
    proposals = [part.tolist() for part in np.split(tokens, np.cumsum(counts))]
    n_incorrect = sum(
        proposal != reference_round_trip(both[1], word)[0]
        for word, proposal in zip(words, proposals)
    )
    merge_calls, original_merge = [], merges.merge
    monkeypatch.setattr(
        merges, "merge", lambda word: merge_calls.append(word) or original_merge(word)
    )
    merges.encode(symbols, lengths)
    assert 0 < len(merge_calls) == n_incorrect < len(words)


def test_cache_overflow_does_not_affect_encoding(both, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_ENTRIES", 5)
    for seed in range(3):
        text = generate_text(random.Random(seed), 200)
        assert both[0].encode(pa.array([text])).to_pylist() == [
            reference_round_trip(both[1], text)[0]
        ]


def test_null_and_unknown_ids_are_skipped(both):
    ids = pa.array([None, [], [70, None, -1, 10**6, 71], [127]], pa.list_(pa.int32()))
    assert both[0].decode(ids).to_pylist() == [
        "",
        "",
        both[1].decode([70, 71]),
        both[1].decode([127]),
    ]


def test_encodes_invalid_utf8_as_replacement_character(spark, both):
    # The malformed string is synthetic test data.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        encode_texts(malformed_df, both[0]).first().ids
        == reference_round_trip(both[1], "a�b")[0]
    )


def test_handles_extra_columns_and_empty_input(table, both, check_extra_columns):
    texts_df = table([("a b",), (None,)], "text string")
    check_extra_columns(
        lambda df: round_trip(df, both[0]), texts_df, ["ids", "decoded"]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not end words"):
        Tokenizer(tmp_path / "changed.json")
