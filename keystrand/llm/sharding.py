"""Assign indivisible groups to size-balanced shards using Karmarkar-Karp differencing."""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystrand.llm.frames import (
    join_lookup,
    fingerprint,
    hash_range_index,
    temp_column_name,
    materialize,
    saved_result,
    exclusive_running_sum,
)
from keystrand.operators.skew import null_safe_join

_BUNDLES_PER_SHARD = 4


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    id_column: str = "doc_id",
    lot_size: int = 16_384,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, keeping each ``group`` together and balancing total ``size`` per shard.

    Slots are contiguous 0-based row numbers within a shard, ordered by id hash. Null group keys form one group, and
    null and negative sizes count as 0. Duplicate rows and rows with duplicate or null ids each get their own slot.
    Ties between groups are broken by group hash, so the result does not depend on input order. A group larger than
    the average shard gets a shard to itself, and with fewer groups than shards the last shards stay empty.

    Each task holds at most about twice ``lot_size`` groups and assigns slots to at most about ``lot_size`` rows.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key, lot_size = fingerprint(group), max(lot_size, 4 * _BUNDLES_PER_SHARD * shards)
    row_sizes = rows.select(
        key.alias("key"), F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    )
    groups = row_sizes.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    assignments = _place(groups, shards, lot_size)

    row_counts = dict(assignments.groupBy("shard").agg(F.sum("rows")).collect())
    range_counts = F.lit(
        [math.ceil(row_counts.get(shard, 0) / lot_size) for shard in range(shards)]
    )
    sort_hash = F.xxhash64(id_column, key)
    location_column = temp_column_name("place")

    def build_location(match: Column) -> dict[str, Column]:
        range_idx = hash_range_index(sort_hash, F.get(range_counts, match["shard"]))
        return {
            location_column: F.struct(
                match["shard"].alias("shard"),
                range_idx.alias("range"),
                sort_hash.alias("draw"),
            )
        }

    located_df = join_lookup(
        rows, key, assignments.select("key", "shard"), build_location, id_column
    )
    return _with_slots(located_df, F.col(location_column), shards).drop(location_column)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet under ``shard=N/part=M``, with each file sorted by slot."""
    parts_df = sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)


def partition_by_differencing(sizes: list[int], num_subsets: int) -> np.ndarray:
    """Split items into ``num_subsets`` size-balanced subsets and return each item's subset id (0 is the largest).

    Each item starts as its own partial partition. The two partitions with the largest spread are merged, pairing
    the largest subset of one with the smallest of the other, until one partition remains.
    """
    parents = list(range(len(sizes)))
    # A partition lists its non-empty subsets, largest first, as (size, representative item) pairs.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for position in range(num_subsets - len(right), len(left)):
            (size, item), (right_size, right_item) = left[position], right.pop()
            left[position], parents[right_item] = (size + right_size, item), item
        subsets = sorted(left + right, reverse=True)
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == num_subsets else 0)
        heapq.heappush(heap, (-spread, tiebreaker, subsets))
    roots = np.array(parents, np.int64)
    subset_ids = np.zeros(len(sizes), np.int32)
    while not np.array_equal(roots, roots[roots]):
        roots = roots[roots]
    for _, _, subsets in heap:
        subset_ids[[item for _, item in subsets]] = range(len(subsets))
    return subset_ids[roots]


@saved_result
def _place(items: DataFrame, shards: int, lot_size: int) -> DataFrame:
    """Add ``shard`` to items by partitioning each hash bucket (``lot``) into bundles and recursing on the bundles.

    One bucket is left unbundled, so that its smaller items can correct the imbalance left by the bundles.
    """
    items = materialize(items, "shard-items")
    num_buckets = math.ceil(items.count() / lot_size)
    if num_buckets <= 2:
        return (
            _partition_buckets_by_differencing(items, 1, shards)
            .withColumnRenamed("subset", "shard")
            .drop("lot")
        )
    bundle_key = F.when(F.col("lot") == 0, fingerprint("key")).otherwise(
        fingerprint("lot", "subset")
    )
    bundled_df = _partition_buckets_by_differencing(
        items, num_buckets, _BUNDLES_PER_SHARD * shards
    ).withColumn("bundle", bundle_key)
    bundled_df = materialize(bundled_df.drop("lot", "subset"), "shard-bundles")
    bundle_sizes = bundled_df.groupBy(F.col("bundle").alias("key")).agg(
        F.sum("size").alias("size")
    )
    assignments = _place(bundle_sizes, shards, lot_size).select(
        F.col("key").alias("bundle"), "shard"
    )
    return bundled_df.join(assignments, "bundle").drop("bundle")


def _partition_buckets_by_differencing(
    items: DataFrame, num_buckets: int, num_subsets: int
) -> DataFrame:
    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("key")
        return bucket.append_column(
            "subset",
            pa.array(
                partition_by_differencing(bucket["size"].to_pylist(), num_subsets)
            ),
        )

    bucketed_df = items.withColumn("lot", F.pmod(F.xxhash64("key"), F.lit(num_buckets)))
    return bucketed_df.groupBy("lot").applyInArrow(
        partition_bucket, f"{bucketed_df.schema.toDDL()}, subset int"
    )


def _with_slots(located_df: DataFrame, location: Column, shards: int) -> DataFrame:
    """Compute ``slot`` as the row number within a hash range plus the row count of the shard's preceding ranges."""
    counts = located_df.groupBy(
        location["shard"].alias("shard"), location["range"].alias("range")
    ).count()
    offsets = counts.select(
        (F.col("range") * shards + F.col("shard")).alias("key"),
        exclusive_running_sum("count", ["shard"], ["range"]).alias("slot"),
    )
    key = location["range"] * shards + location["shard"]
    position = (
        F.row_number().over(Window.partitionBy(key).orderBy(location["draw"])) - 1
    )

    def build_output_columns(offset: Column) -> dict[str, Column]:
        return {"shard": location["shard"], "slot": offset["slot"] + position}

    return join_lookup(
        located_df,
        key,
        materialize(offsets, "shard-slots"),
        build_output_columns,
        location["draw"],
        _unsalted_join,
    )


def _unsalted_join(
    rows: DataFrame, keys: list[str], table: DataFrame, _spread_by: Column
) -> DataFrame:
    """Join without salting, since hash ranges are evenly sized."""
    return null_safe_join(rows, keys, table)
