"""Exact substring deduplication across documents, using suffix arrays over shards partitioned by content.

A suffix array finds duplicates only within its shard, so identical text windows must reach the same shard. Each
window has a minimizer, the lowest hash among its shorter substrings, and identical windows have the same minimizer.
A window whose minimizer appears in no other document cannot be a duplicate. All other windows are routed by their
minimizer, and adjacent windows with the same routing key are shuffled as one fragment.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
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
from keystrand.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from keystrand.operators.skew import lookup_join
from keystrand.session import get_shuffle_parallelism

_BATCH_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 15
# Minimizers share a route if they first appear in the same document segment and are not too frequent.
_SEGMENT_BYTES = 256
_MAX_SEGMENT_OCCURRENCES = 1024
_FRAGMENTS_SCHEMA = "key binary, id bigint, route bigint, start int, bytes binary"
_REPEATS_SCHEMA = "fragment binary, from bigint, to bigint, first_id bigint"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 20,
    bucket_records: int = 1 << 20,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller integer id.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes.
    ``kept`` is binary because a span may end mid-character. The result is exact: hashes are only used for routing.

    Text is compared as UTF-8 bytes, with null treated as empty. Matches never cross document boundaries, may overlap,
    and are evaluated on the original input. Duplicates within a document are kept. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are left intact and never matched.

    Minimizers are counted in buckets of ``bucket_records``. Each suffix array covers about ``shard_bytes`` of distinct
    fragments, and a route with more than four times that size is split into individual windows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    doc_id = F.col(id_column).cast("bigint")
    content = F.col(text_column).cast("binary")
    row_key = fingerprint(doc_id, content)
    texts = docs.where(doc_id.isNotNull()).select(
        doc_id.alias("id"), content.alias("text"), row_key.alias("key")
    )
    duplicate_spans = _covered_spans(texts, length, shard_bytes, bucket_records)

    spans_column = temp_column_name("spans")
    joined_df = join_lookup(
        docs,
        row_key,
        duplicate_spans,
        lambda match: {spans_column: match["spans"]},
        id_column,
    )
    source = F.struct(content.alias("text"), F.col(spans_column).alias("spans"))
    return with_computed_columns(
        joined_df, source, _remove_spans, _RESULT_SCHEMA, _BATCH_BYTES
    ).drop(spans_column)


def find_minimizer_runs(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizer, text index, start offset and window count of each run of windows sharing a minimizer."""
    data, offsets = flatten_bytes(texts)
    starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        min_hashes = _compute_window_min_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1], length
        )
        boundaries, _ = find_runs(min_hashes)
        starts.append(batch_start + boundaries)
        minimizers.append(min_hashes[boundaries])
    boundaries, _ = find_runs(np.concatenate(minimizers))
    starts = np.append(np.concatenate(starts)[boundaries], len(data))
    minimizers = np.concatenate(minimizers)[boundaries]
    # Drop windows that cross a text boundary.
    (text_idx,) = np.nonzero(np.diff(offsets) >= length)
    text_starts = offsets[text_idx]
    ends = offsets[text_idx + 1] - length + 1
    first_runs = np.searchsorted(starts, text_starts, "right") - 1
    counts = np.searchsorted(starts, ends) - first_runs
    run_idx, (text_idx, text_starts, ends) = concat_ranges(
        first_runs, counts
    ), np.repeat([text_idx, text_starts, ends], counts, axis=1)
    run_starts = np.maximum(starts[run_idx], text_starts)
    return (
        mix64(minimizers[run_idx]),
        text_idx,
        run_starts - text_starts,
        np.minimum(starts[run_idx + 1], ends) - run_starts,
    )


def _minimizer_length(length: int) -> int:
    """Return about half the window length: shorter minimizers match by chance, longer ones change more often."""
    return length // 16 * 8 or (length + 1) // 2


def _compute_window_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = _minimizer_length(length)
    uint64_words = np.ascontiguousarray(sliding_uint64(data))
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += uint64_words[offset : offset + len(hashes)] << np.uint64(
            8 * max(8 - width, 0)
        )
        hashes *= GOLDEN_RATIO_64
    num_covered = 1
    hashes_per_window = length - width + 1
    while num_covered < hashes_per_window:
        step = min(num_covered, hashes_per_window - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes


@saved_result
def _covered_spans(
    texts: DataFrame, length: int, shard_bytes: int, bucket_records: int
) -> DataFrame:
    """Return the ``key`` of each text with duplicates and the ``spans`` to remove from it, which may overlap."""
    routes = materialize(
        _route_windows(texts.select("id", "text"), length, bucket_records),
        "window-routes",
    )
    fragments = texts.join(routes, "id").mapInArrow(
        _extract_fragments, _FRAGMENTS_SCHEMA
    )
    fragments = _split_skewed_routes(
        materialize(fragments, "fragments"), length, 4 * shard_bytes
    )
    fragments = fragments.withColumn("fragment", fingerprint("route", "bytes"))

    first_occurrences = materialize(
        _find_first_occurrences(fragments, length, shard_bytes), "repeats"
    )
    span = F.struct(
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("start") + F.col("to")).alias("end"),
    )
    duplicates_by_key = (
        fragments.join(first_occurrences, "fragment")
        .where("first_id < id")
        .groupBy("key")
    )
    return duplicates_by_key.agg(F.collect_set(span).alias("spans"))


def _route_windows(texts: DataFrame, length: int, bucket_records: int) -> DataFrame:
    """Return the ``starts``, ``sizes`` and ``routes`` of the candidate duplicate fragments for each ``id``."""

    def extract_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
            minimizers, text_idx, run_starts, window_counts = find_minimizer_runs(
                batch["text"][chunk], length
            )
            yield minimizers, batch["id"][chunk].to_numpy()[
                text_idx
            ], run_starts.astype(np.int32), window_counts.astype(np.int32)

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected_runs = 2 * total_bytes / (length - _minimizer_length(length) + 2)
    hot_keys = CommonKeys.sampled(texts, extract_runs, max(2, bucket_records // 32))
    minimizer_exchange = Exchange.sized(
        expected_runs, bucket_records, "uint32", "bool", "int64", "int32", "int32"
    )
    document_exchange = Exchange.sized(
        expected_runs, bucket_records, "int64", "int64", "int32", "int32"
    )

    def build_shuffle_records(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            (*hot_keys.address(minimizers), *rest)
            for minimizers, *rest in extract_runs(batch)
        )

    def assign_routes(
        bucket: int, codes: np.ndarray, is_hot: np.ndarray, *run_columns: np.ndarray
    ) -> pa.Table:
        record_idx, counts = group_by_key(codes, is_hot, run_columns[0])
        ids, run_starts, window_counts = (column[record_idx] for column in run_columns)
        earliest = np.lexsort((run_starts, ids, counts_to_parent_indices(counts)))[
            counts_to_offsets(counts)[:-1]
        ]
        segment_routes = (
            mix64(ids[earliest].view(np.uint64)).view(np.int64)
            + run_starts[earliest] // _SEGMENT_BYTES
        )
        group_codes = codes[record_idx[earliest]]
        is_hot_group = is_hot[record_idx[earliest]]
        dedicated_routes = np.where(is_hot_group, 0, bucket + 1) << 32 | group_codes
        routes = np.repeat(
            np.where(
                is_hot_group | (counts > _MAX_SEGMENT_OCCURRENCES),
                dedicated_routes,
                segment_routes,
            ),
            counts,
        )
        return document_exchange.pack(
            mix64(ids.view(np.uint64)), [ids, routes, run_starts, window_counts], bucket
        )

    def merge_runs(
        _bucket: int,
        ids: np.ndarray,
        routes: np.ndarray,
        run_starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> pa.Table:
        first_idx, ends = _merge_ranges(
            run_starts, run_starts + window_counts, ids, routes
        )
        starts, counts = find_runs(ids[first_idx])
        list_columns = {
            "starts": run_starts[first_idx],
            "sizes": ends + length - 1 - run_starts[first_idx],
            "routes": routes[first_idx],
        }
        return pa.table(
            {"id": ids[first_idx][starts]}
            | {
                name: to_list_array(values, counts)
                for name, values in list_columns.items()
            }
        )

    routed_df = minimizer_exchange.deliver(
        minimizer_exchange.send(texts, build_shuffle_records),
        assign_routes,
        PACKED_SCHEMA,
    )
    return document_exchange.deliver(
        routed_df,
        merge_runs,
        "id bigint, starts array<int>, sizes array<bigint>, routes array<bigint>",
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per key. Return each merged range's first input index and end, in order."""
    order = np.lexsort((starts, *reversed(keys)))
    group_offsets = (
        counts_to_parent_indices(find_runs(*(key[order] for key in keys))[1]) << 32
    )
    max_ends = np.maximum.accumulate(group_offsets + ends[order])
    is_first = group_offsets + starts[order] > np.append(-1, max_ends)[:-1]
    return order[is_first], (max_ends - group_offsets)[np.roll(is_first, -1)]


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per fragment. Texts that share an id also get each other's ranges, which only adds candidates."""
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in chunk_by_size(byte_lengths(input_batch["text"]), _BATCH_BYTES)
    ):
        (starts, counts), (sizes, _), (routes, _) = (
            flatten_lists(batch[name]) for name in ("starts", "sizes", "routes")
        )
        texts, text_idx = batch["text"].fill_null(
            b""
        ).to_pylist(), counts_to_parent_indices(counts)
        spans = zip(text_idx.tolist(), starts.tolist(), (starts + sizes).tolist())
        fragment_bytes = pa.array(
            [texts[i][start:end] for i, start, end in spans], pa.binary()
        )
        keys = batch["key"].take(text_idx)
        ids = batch["id"].take(text_idx)
        yield pa.record_batch(
            {
                "key": keys,
                "id": ids,
                "route": routes,
                "start": starts,
                "bytes": fragment_bytes,
            }
        )


def _split_skewed_routes(
    fragments: DataFrame, length: int, max_bytes: int
) -> DataFrame:
    """Split routes whose distinct fragments exceed ``max_bytes`` by routing each window on its own hash."""
    size = F.octet_length("bytes")
    route_sizes = fragments.select(
        F.col("route").alias("key"), F.xxhash64("bytes"), size.alias("size")
    ).distinct()
    route_sizes = route_sizes.groupBy("key").agg(F.sum("size").alias("size"))
    skewed_routes = materialize(
        route_sizes.where(F.col("size") > max_bytes), "heavy-routes"
    )

    def flag_skewed(match: Column) -> dict[str, Column]:
        return {"is_heavy": match.isNotNull()}

    flagged_df = join_lookup(
        fragments.where(size >= length),
        F.col("route"),
        skewed_routes,
        flag_skewed,
        "id",
        lookup_join,
    )
    is_skewed = F.col("is_heavy")
    window = F.substring("bytes", F.col("offset") + 1, length)
    offsets = F.sequence(F.lit(0), F.when(is_skewed, size - length).otherwise(0))
    return flagged_df.withColumn("offset", F.explode(offsets)).select(
        "key",
        "id",
        F.when(is_skewed, F.xxhash64(window)).otherwise(F.col("route")).alias("route"),
        (F.col("start") + F.col("offset")).alias("start"),
        F.when(is_skewed, window).otherwise(F.col("bytes")).alias("bytes"),
    )


def _find_first_occurrences(
    fragments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Find the ``from``/``to`` ranges of each distinct ``fragment`` that first appear in document ``first_id``."""
    id_bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    distinct_df = materialize(
        fragments.groupBy("fragment", "route", "bytes").agg(*id_bounds),
        "distinct-fragments",
    )
    num_shards = math.ceil(
        (distinct_df.agg(F.sum(F.octet_length("bytes"))).first()[0] or 1) / shard_bytes
    )
    sharded_df = distinct_df.withColumn(
        "shard", F.pmod(F.xxhash64("route"), F.lit(num_shards))
    )
    # Suffix sorting is expensive relative to its input size, so Spark must not coalesce these partitions by size.
    by_shard = sharded_df.repartition(
        max(get_shuffle_parallelism(sharded_df.sparkSession), num_shards // 4), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        lambda shard: _search_shard(shard, length), _REPEATS_SCHEMA
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find duplicate windows as runs of adjacent suffix array entries with a common prefix of at least ``length``."""
    shard = shard.sort_by("first_id")
    data, offsets = flatten_bytes(shard["bytes"].combine_chunks())
    # Label each window with its fragment index, or an out-of-range sentinel if it crosses a fragment boundary.
    sentinel = len(shard)
    window_counts = np.diff(offsets) - length + 1
    labels = np.stack(
        [np.arange(sentinel), np.full(sentinel, sentinel)], axis=1
    ).astype(np.int32)
    fragment_idx = np.repeat(
        labels.ravel(),
        np.stack([window_counts, np.full(sentinel, length - 1)], axis=1).ravel(),
    )

    suffix_array = build_suffix_array(data)
    is_run_start = compute_permuted_lcp(data, suffix_array)[suffix_array] < length
    earliest = np.empty_like(fragment_idx)
    earliest_per_run = np.minimum.reduceat(
        fragment_idx[suffix_array], np.flatnonzero(is_run_start)
    )
    earliest[suffix_array] = earliest_per_run[
        np.cumsum(is_run_start, dtype=np.int32) - 1
    ]

    starts, counts = find_runs(fragment_idx, earliest)
    starts, counts = (
        starts[fragment_idx[starts] != sentinel],
        counts[fragment_idx[starts] != sentinel],
    )
    fragments = fragment_idx[starts]
    first_ids = shard["first_id"].to_numpy()[earliest[starts]]
    local_starts = starts - offsets[fragments]
    matches = {
        "fragment": shard["fragment"].take(fragments),
        "from": local_starts,
        "to": local_starts + counts + length - 1,
    }
    return pa.table(matches | {"first_id": first_ids}).filter(
        first_ids < shard["last_id"].to_numpy()[fragments]
    )


def _remove_spans(rows: pa.StructArray) -> list[pa.Array]:
    (data, offsets), duplicate_spans = flatten_bytes(rows.field("text")), rows.field(
        "spans"
    )
    text_idx = counts_to_parent_indices(
        duplicate_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (column.to_numpy() for column in duplicate_spans.flatten().flatten())
    first_idx, ends = _merge_ranges(starts, ends, text_idx)
    text_idx = text_idx[first_idx]
    starts = starts[first_idx]
    boundaries = np.concatenate(
        [[0], (offsets[text_idx] + [starts, ends]).T.ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(offsets)
    removed_sizes = np.bincount(text_idx, ends - starts, len(rows)).astype(np.int64)
    counts = np.bincount(text_idx, minlength=len(rows))
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), counts
    )
    return [
        pa.array(sizes),
        pa.array(removed_sizes),
        spans,
        to_binary_array(data[keep_mask], counts_to_offsets(sizes - removed_sizes)),
    ]
