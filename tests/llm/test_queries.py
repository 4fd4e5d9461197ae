"""Tests for the built-in queries on the sample tables, checked against brute-force reference implementations."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tokenizers

from keystrand.llm import queries
from tests.llm import brute_force
from tests.support import assert_rows, read_table_rows, collect_tuples


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]


@pytest.fixture(scope="module")
def embeddings(sample_dir) -> list[tuple]:
    return [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_source_mixture_matches_token_budget_and_domain_weights(
    spark, sample_dir, docs
):
    tokens_by_domain = dict(
        collect_tuples(
            queries.source_mixture(spark, sample_dir).groupBy("domain").sum("n_tokens")
        )
    )
    total_tokens = sum(len(text.split()) for _, text in docs)
    proportions = {
        domain: count / total_tokens for domain, count in tokens_by_domain.items()
    }
    assert proportions == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.01)


def test_boilerplate_removal_retains_all_pages_and_most_lines(spark, sample_dir):
    pages = queries.pages_without_boilerplate(spark, sample_dir).collect()
    assert sorted(page.page_id for page in pages) == sorted(
        row["page_id"] for row in read_table_rows(sample_dir, "pages")
    )
    assert all(
        len(page.text.split("\n")) == page.n_lines - page.n_dropped
        for page in pages
        if page.text
    )
    assert (
        0
        < sum(page.n_dropped for page in pages)
        < sum(page.n_lines for page in pages) / 2
    )


def test_embedding_neighbours_meet_recall_target(spark, sample_dir, embeddings):
    rows = [row[:2] for row in embeddings]
    expected = {
        (query, *hit)
        for query, _, *hit in brute_force.nearest(
            rows, [r for r in rows if r[0] % 20 == 0], 20
        )
    }
    actual = collect_tuples(queries.embedding_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and sum(
        (query, *hit) in expected for query, _, *hit in actual
    ) >= 0.9 * len(expected)


def test_embedding_classes_match_brute_force(spark, sample_dir, embeddings):
    assert_rows(
        queries.embedding_classes(spark, sample_dir),
        brute_force.cosine_components(embeddings, 0.93),
    )


def test_shingle_classes_match_brute_force(spark, sample_dir, docs):
    actual_df = queries.shingle_classes(spark, sample_dir).select(
        "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert_rows(actual_df, brute_force.jaccard_components(docs, 4, "0.85"))


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, docs):
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = []
    for doc_id, text in docs:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(token_ids), *(sha256(text.encode()) for text in digest_inputs))
        )
    assert_rows(queries.token_digests(spark, sample_dir), expected)


def test_repeated_passages_match_brute_force(spark, sample_dir, docs):
    expected = [
        (*fields, sha256(deduped))
        for *fields, deduped in brute_force.remove_duplicate_substrings(docs, 50)
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_shards_are_balanced_and_colocate_duplicates(spark, sample_dir, docs):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    shard_sizes = Counter()
    shards_by_checksum = defaultdict(set)
    assert_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
            for doc_id, text in docs
        ],
    )
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert sorted(shard_sizes) == list(range(40)) and all(
        len(shards) == 1 for shards in shards_by_checksum.values()
    )
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())
