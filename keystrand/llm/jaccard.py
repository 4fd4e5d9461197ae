"""Exact n-gram Jaccard self-join: prefix filtering builds candidate groups, and signature trees join each group."""

import functools
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    byte_lengths,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    find_runs,
)
from keystrand.llm.exchange import (
    PACKED_SCHEMA,
    Columns,
    CommonKeys,
    Exchange,
    group_by_key,
)
from keystrand.llm.frames import (
    join_lookup,
    fingerprint,
    temp_column_name,
    materialize,
    saved_result,
    with_computed_columns,
)
from keystrand.llm.links import (
    connect_in_tiles,
    link_in_tiles,
    build_node_clusters,
    with_cluster_columns,
)
from keystrand.llm.signature_tree import (
    common_bits,
    find_similar_pairs,
    build_token_bitmaps,
)
from keystrand.llm.words import hash_spans, find_word_spans

_BATCH_BYTES = 1 << 20
_SHINGLES_PER_BLOCK_ROW = 512
_MAX_COLLAPSED_TEXTS = 100_000


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    block_rows: int = 512,
    bucket_records: int = 1 << 20,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in
    the row's connected component) and ``kept`` (whether the row has that id). Shingles are compared by 64-bit hash;
    barring collisions, there are no false positives or false negatives.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``words`` words forms a single
    shingle. Null and blank texts have no shingles and no links. Duplicate rows link to each other and get the same
    result. A null id is the minimum only if the component has no other id.

    Identical texts are compared once. Shingles are counted in buckets of ``bucket_records``, and each task compares
    two blocks of about ``block_rows`` texts. Counting every link is quadratic in a cluster's distinct texts;
    ``count_links=False`` omits ``n_links`` and finds the same components in roughly linear time.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and threshold must lie above 0 and at most at 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    text = F.col(text_column)
    # The holder column is a compact 64-bit key for a text. Hash collisions only add candidates.
    texts = docs.select(fingerprint(text), F.xxhash64(text), text, id_column).toDF(
        "node", "holder", "text", "id"
    )
    search = link_in_tiles if count_links else connect_in_tiles
    clusters = _text_classes(
        texts, words, min_similarity, search, block_rows, bucket_records
    )
    return with_cluster_columns(
        docs,
        fingerprint(text),
        id_column,
        clusters if count_links else clusters.drop("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, deduplicated by id and text."""
    payload_column = temp_column_name("row")
    other_columns = [f"`{name}`" for name in docs.drop(text_column).columns]
    packed = docs.select(
        id_column, text_column, F.struct(*other_columns).alias(payload_column)
    )
    canonical_docs = jaccard_join(
        packed, words, threshold, id_column, text_column, count_links=False
    ).where("kept")
    deduplicated = canonical_docs.dropDuplicates([id_column, text_column]).select(
        text_column, f"{payload_column}.*"
    )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the shingle count per text."""
    data, offsets = flatten_bytes(texts)
    data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    starts, lengths, word_counts = find_word_spans(
        (data != 0x20) & (data - np.uint8(0x09) > 4), offsets
    )
    word_hashes = np.concatenate(
        [hash_spans(sliding_uint64(data), starts, lengths), np.zeros(words, np.uint64)]
    )
    counts = np.where(word_counts > 0, np.maximum(word_counts - words + 1, 1), 0)
    first_word_idx = counts_to_offsets(word_counts)[:-1]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(words):
        short_text_idx = first_word_idx[(word_counts > 0) & (word_counts <= step)]
        short_text_hashes = hashes[short_text_idx]
        hashes = (hashes ^ hashes >> np.uint64(29)) * GOLDEN_RATIO_64 + word_hashes[
            step : step + len(starts)
        ]
        hashes[short_text_idx] = short_text_hashes
    shingles = mix64(hashes[concat_ranges(first_word_idx, counts)])
    bounds = counts_to_offsets(counts).tolist()
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    unique_idx, _ = find_runs(shingles, counts_to_parent_indices(counts))
    return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, bounds))


@saved_result
def _text_classes(
    texts: DataFrame,
    words: int,
    needed: Fraction,
    search: Callable,
    block_rows: int,
    bucket_records: int,
) -> DataFrame:
    def compute_set_sizes(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(build_shingle_sets(batch, words)[1])]

    non_empty = with_computed_columns(
        texts, F.col("text"), compute_set_sizes, "n_shingles bigint", _BATCH_BYTES
    ).where("n_shingles > 0")
    counts_by_id = non_empty.groupBy("node", "holder", "n_shingles", "id").count()
    nodes = counts_by_id.groupBy("node", "holder", "n_shingles").agg(
        F.sum("count").alias("copies"),
        F.min("id").alias("first_id"),
        F.min(F.struct("id", "count")).alias("speaker"),
    )
    nodes = materialize(nodes, "distinct-texts")
    groups = materialize(
        _find_candidate_groups(
            *_collapse_exact_duplicates(texts, nodes), words, needed, bucket_records
        ),
        "groups",
    )

    def build_member_columns(match: Column) -> dict[str, Column]:
        return {name: match[name] for name in ("copies", "n_shingles", "groups")}

    candidates = nodes.join(groups, "holder").withColumnRenamed("node", "key")
    members = join_lookup(
        texts, F.col("node"), candidates, build_member_columns, "id"
    ).where(F.isnotnull("groups"))
    members = materialize(
        members.drop("holder", "id").distinct(), "candidates"
    ).withColumn("group", F.explode("groups"))
    members = members.withColumn(
        "groups", F.filter("groups", lambda group_id: group_id < F.col("group"))
    )
    load = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_BLOCK_ROW, F.lit(1)) / block_rows
    )
    tile_links = search(
        members, load, functools.partial(_find_linked_pairs, words, needed)
    )
    return build_node_clusters(nodes.drop("holder", "speaker"), tile_links)


def _collapse_exact_duplicates(
    texts: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep one id for each of the most duplicated texts. Return the remaining rows and their count per node."""
    most_duplicated = (
        nodes.where("copies > 1")
        .orderBy(F.desc("copies"), "node")
        .limit(_MAX_COLLAPSED_TEXTS)
    )
    representatives = F.broadcast(
        materialize(most_duplicated.select("node", "speaker"), "copied-texts")
    )
    remaining = texts.join(representatives, "node", "left").where(
        "speaker IS NULL OR speaker.id <=> id"
    )
    node_counts = nodes.drop("speaker").join(representatives, "node", "left")
    return remaining.select("holder", "text"), node_counts.withColumn(
        "copies", F.coalesce("speaker.count", "copies")
    )


def _find_candidate_groups(
    texts: DataFrame,
    nodes: DataFrame,
    words: int,
    needed: Fraction,
    bucket_records: int,
) -> DataFrame:
    """Return the candidate ``groups`` of each ``holder`` that may have a link. Any two linked texts share a group.

    Uses prefix filtering, with shingles ordered by ascending frequency. If a match requires an overlap of ``m``
    shingles, a text can drop its last ``m - 1`` and still share one with every match. Shingles unique to one text sort
    first and produce no candidates, which eliminates most texts. For each remaining prefix shingle, a text joins the
    group keyed by that shingle's minimum ``holder``, so near-duplicates land in a few groups, not one per shingle.
    """

    def emit_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
            shingles, sizes = build_shingle_sets(batch["text"][chunk], words)
            yield shingles, np.repeat(batch["holder"][chunk].to_numpy(), sizes)

    total_records = (
        nodes.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    hot_keys = CommonKeys.sampled(texts, emit_shingles, max(2, bucket_records // 32))
    by_shingle = Exchange.sized(
        total_records, bucket_records, "uint32", "bool", "int64"
    )
    by_holder = Exchange.sized(
        total_records, bucket_records, "int64", "int64", "int64", "int64"
    )

    def route_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            (*hot_keys.address(shingles), holders)
            for shingles, holders in emit_shingles(batch)
        )

    def count_shingles(
        bucket: int, codes: np.ndarray, is_hot_key: np.ndarray, holders: np.ndarray
    ) -> pa.Table:
        """Emit the frequency, group and record count of each shared shingle, partitioned by ``holder``."""
        records, counts = group_by_key(codes, is_hot_key, holders)
        offsets = counts_to_offsets(counts)[:-1]
        shingles = counts_to_parent_indices(counts)
        holders = holders[records]
        holders = holders[np.lexsort((holders, shingles))]
        frequencies = counts.copy()
        groups = holders[offsets]
        hot_mask = is_hot_key[records[offsets]]
        hot_key_idx = codes[records[offsets[hot_mask]]]
        frequencies[hot_mask], groups[hot_mask] = (
            hot_keys.counts[hot_key_idx],
            hot_keys.first_holders[hot_key_idx],
        )
        starts, run_lengths = find_runs(shingles, holders)
        order = np.argsort(holders[starts])
        shingles = shingles[starts[order]]
        holders = holders[starts[order]]
        return by_holder.pack(
            holders,
            [holders, frequencies[shingles], groups[shingles], run_lengths[order]],
            bucket,
        )

    def emit_suffix_lengths(batch: pa.RecordBatch) -> Iterator[Columns]:
        """Emit the number of suffix records each text may skip, using frequency 0 as a sentinel."""
        holders, sizes, copies = (column.to_numpy() for column in batch.columns)
        min_overlaps = -(-sizes * needed.numerator // needed.denominator)
        zeros = np.zeros(len(batch), np.int64)
        yield holders, holders, zeros, zeros, copies * (min_overlaps - 1)

    shingle_stats = by_shingle.deliver(
        by_shingle.send(texts, route_shingles), count_shingles, PACKED_SCHEMA
    )
    suffix_lengths = by_holder.send(
        nodes.select("holder", "n_shingles", "copies"), emit_suffix_lengths
    )
    return by_holder.deliver(
        shingle_stats.union(suffix_lengths),
        _build_prefix_groups,
        "holder bigint, groups array<bigint>",
    )


def _build_prefix_groups(
    _bucket: int,
    holders: np.ndarray,
    frequencies: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    order = np.lexsort((groups, frequencies, holders))
    holders = holders[order]
    groups = groups[order]
    counts = counts[order]
    is_sentinel = frequencies[order] == 0
    starts, lengths = find_runs(holders)
    suffix_lengths = np.where(
        np.add.reduceat(is_sentinel, starts, dtype=np.int64) == 1, counts[starts], 0
    )
    offsets = counts_to_offsets(counts)
    remaining_counts = np.repeat(offsets[starts + lengths], lengths) - offsets[:-1]
    in_prefix = ~is_sentinel & (remaining_counts > np.repeat(suffix_lengths, lengths))
    holders, groups = np.unique(
        np.stack([holders[in_prefix], groups[in_prefix]]), axis=1
    )
    starts, lengths = find_runs(holders)
    return pa.table(
        {
            "holder": holders[starts],
            "groups": to_list_array(np.ascontiguousarray(groups), lengths),
        }
    )


def _find_linked_pairs(
    words: int,
    needed: Fraction,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's linked pairs, excluding those already counted in an earlier group that both texts share."""
    src, dst = find_similar_pairs(
        *build_shingle_sets(tile["text"].combine_chunks(), words), left, right, needed
    )
    earlier_groups = build_token_bitmaps(*flatten_lists(tile["groups"]))
    is_new = common_bits(earlier_groups, src, earlier_groups, dst) == 0
    yield src[is_new], dst[is_new]
