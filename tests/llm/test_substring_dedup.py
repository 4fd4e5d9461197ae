import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keystrand.llm.substring_dedup import remove_repeats
from keystrand.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from keystrand.workspace import Folder, get_shared_folder
from tests.llm.brute_force import (
    apply_random_edits,
    generate_text,
    remove_duplicate_substrings,
)
from tests.support import assert_rows

DOC_SCHEMA = "doc_id bigint, text string"


def make_corpus(long_text_length: int) -> list[tuple]:
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, long_text_length)
    line = "0123456789" * 4 + "abcdefghij"
    texts = [
        *(
            f"{generate_text(rng, rng.randint(0, 20))} {passage} {generate_text(rng, rng.randint(0, 20))}"
            for _ in range(15)
        ),
        *(apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(15)),
        *[
            long_text,
            f"{generate_text(rng, 30)}{long_text[-700:]}",
            generate_text(rng, 20) * 3,
        ],
        *[line, line, f"<{line[:49]}>", line[:25], line[25:], f"é{line}è", f"©{line}ê"],
        *[
            None,
            "",
            "a" * 49,
            "a" * 50,
            "a" * 700,
            "ab" * 90,
            "ba" * 80,
            "\0" * 60,
            "\0" * 55,
        ],
    ]
    docs = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    return [
        *docs,
        docs[0],
        (None, base_text),
        (docs[1][0], base_text),
        (2**63 - 1, passage),
        (-(2**63), "ab" * 30),
    ]


@pytest.mark.parametrize(
    ("length", "longest", "sizes"),
    [
        (50, 200_000, {}),
        (50, 300, {"shard_bytes": 60, "bucket_records": 256}),
        (7, 300, {"bucket_records": 16}),
        (1, 9, {}),
    ],
)
def test_substring_deduplication_matches_brute_force(table, length, longest, sizes):
    docs = make_corpus(longest)
    deduped_df = remove_repeats(table(docs, DOC_SCHEMA), length, **sizes)
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept"
    )
    assert_rows(actual_df, remove_duplicate_substrings(docs, length))


def test_spans_use_byte_offsets_and_merge_when_adjacent(table):
    docs_df = table([(1, "abcd wxyz"), (2, "é abcdwxyz - abcd")], DOC_SCHEMA)
    row = remove_repeats(docs_df, 4).where("doc_id = 2").first()
    assert [tuple(span) for span in row.spans] == [
        (3, 11),
        (14, 18),
    ] and row.kept.decode() == "é  - "


def test_only_result_table_remains_in_shared_folder(spark, table):
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_count = len(shared_folder.names(""))
    deduped_df = remove_repeats(table([(1, "x" * 60), (2, "x" * 55)], DOC_SCHEMA))
    assert len(shared_folder.names("")) == initial_count + 1
    assert_rows(deduped_df.select("doc_id", "n_removed"), [(1, 0), (2, 55)])


def test_handles_extra_columns_and_empty_input(table, check_extra_columns):
    docs_df = table([(1, "x" * 60), (2, "x" * 55 + "y"), (3, None)], DOC_SCHEMA)
    check_extra_columns(
        remove_repeats, docs_df, ["n_bytes", "n_removed", "spans", "kept"]
    )


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"a", b"b", b"\0", b"abaab"]), max_size=150).map(
        b"".join
    )
)
@example(b"ab" * 400)
@example(bytes(range(256)) + bytes(reversed(range(256))))
@settings(deadline=None, max_examples=300)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda offset: text[offset:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )
