import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keystrand.llm import signature_tree
from keystrand.llm.jaccard import drop_near_duplicates, jaccard_join, build_shingle_sets
from keystrand.llm.links import components, connect_in_tiles
from tests.llm.brute_force import (
    apply_random_edits,
    jaccard_components,
    generate_text,
    shingles,
)
from tests.support import assert_rows

DOC_SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_shingles", "n_links", "component_id"]


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 60_000)
    common_prefix = generate_text(rng, 40)
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(rng, text, 1),
            initial=generate_text(rng, 70),
        )
    )
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(60)),
        *chain,
        *(
            f"{common_prefix} {generate_text(rng, rng.randint(1, 12))}"
            for _ in range(30)
        ),
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(30)),
        *[
            long_text,
            apply_random_edits(rng, long_text, 30),
            f"{long_text[:5000]} {generate_text(rng, 4000)}",
        ],
        *[
            None,
            None,
            "",
            " \t\n",
            " \t\n",
            "one",
            "ONE\r\n",
            "One two",
            "one\vtwo",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ],
        *["x " * 9, "x " * 30, "\0", "\0\0"],
    ]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *docs,
        docs[0],
        docs[70],
        (None, base_text),
        (None, "alone with no id"),
        (docs[1][0], "the same id again"),
    ]


@pytest.mark.parametrize(
    ("words", "threshold", "sizes"),
    [
        (4, "0.85", {}),
        (5, "0.8", {"block_rows": 16, "bucket_records": 400}),
        (1, "0.5", {"block_rows": 32}),
    ],
)
def test_join_matches_brute_force(table, words, threshold, sizes):
    docs = make_corpus()
    joined_df = jaccard_join(table(docs, DOC_SCHEMA), words, float(threshold), **sizes)
    assert_rows(
        joined_df.select(RESULT_COLUMNS), jaccard_components(docs, words, threshold)
    )


@pytest.mark.parametrize("block_rows", [512, 5])
def test_components_are_the_same_without_counting_links(table, block_rows):
    docs = make_corpus()
    joined_df = jaccard_join(
        table(docs, DOC_SCHEMA), count_links=False, block_rows=block_rows
    )
    assert_rows(
        joined_df.select("doc_id", "component_id"),
        [(row[0], row[3]) for row in jaccard_components(docs, 5, "0.8")],
    )


def test_connects_large_component_with_linear_tile_count(spark, table):
    tile_count = spark.sparkContext.accumulator(0)

    def link_all_rows(tile, left, right):
        tile_count.add(1)
        yield np.zeros(len(tile) - 1, int), np.arange(1, len(tile))

    members_df = table(
        [(1, n.to_bytes(2), 1) for n in range(640)],
        "group int, node binary, copies bigint",
    )
    result_df = connect_in_tiles(members_df, F.lit(1 / 16), link_all_rows)
    assert (
        result_df.select("root").distinct().count() == 1 and tile_count.value == 40 + 39
    )


def test_similarity_threshold_is_inclusive(table):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    docs = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    joined_df = jaccard_join(table(docs, DOC_SCHEMA), 1, 0.85)
    assert_rows(
        joined_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_handles_extra_columns_and_empty_input(table, check_extra_columns):
    docs_df = table([(1, "a b"), (2, "a b"), (3, None)], DOC_SCHEMA)
    check_extra_columns(
        jaccard_join, docs_df, ["n_shingles", "n_links", "component_id", "kept"]
    )


def test_keeps_one_document_per_component(table):
    docs = [
        (2, "a b", "x"),
        (1, "A B", "y"),
        (1, "A B", "y"),
        (3, None, "z"),
        (4, "", None),
        (5, "", None),
    ]
    deduplicated_df = drop_near_duplicates(table(docs, f"{DOC_SCHEMA}, kept string"))
    assert_rows(
        deduplicated_df, [(1, "A B", "y"), (3, None, "z"), (4, "", None), (5, "", None)]
    )


@given(
    st.lists(st.none() | st.text("abAZ@[é \n\x1c", max_size=40), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashes, sizes = build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    hash_sets = [set(part.tolist()) for part in np.split(hashes, np.cumsum(sizes))[:-1]]
    for (text_a, hashes_a), (text_b, hashes_b) in itertools.product(
        zip(texts, hash_sets, strict=True), repeat=2
    ):
        assert len(hashes_a & hashes_b) == len(
            shingles(text_a, shingle_size) & shingles(text_b, shingle_size)
        )


def test_traversal_prunes_unrelated_clusters(monkeypatch):
    sets = [
        np.arange(1000 * cluster, 1000 * cluster + 50 + member)
        for cluster in range(64)
        for member in range(4)
    ]
    pair_counts = []
    original = signature_tree.common_bits
    monkeypatch.setattr(
        signature_tree,
        "common_bits",
        lambda *args: pair_counts.append(len(args[1])) or original(*args),
    )
    sizes = np.array([len(tokens) for tokens in sets])
    left, right = signature_tree.find_similar_pairs(
        np.concatenate(sets), sizes, np.arange(256), None, Fraction(4, 5)
    )
    assert len(left) == 64 * 6 and (left // 4 == right // 4).all()
    assert sum(pair_counts) < 256 * 255 / 2 / 20


def test_path_and_star_graphs_each_form_one_component(table):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(900, 1100)]
    roots = components(table(edges, "node bigint, other bigint")).collect()
    assert len(roots) == 501
    assert (
        len({(node < 900, root) for node, root in roots})
        == len({root for _, root in roots})
        == 2
    )
