"""Detect hot keys and distribute their rows across tasks to mitigate skew.

Range boundaries come from a bounded sample. Sampling affects only load balancing, never the results.
"""

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keystrand.session import get_shuffle_parallelism

MIN_SLICE_ROWS_SETTING = "spark.keystrand.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000
MAX_SLICES = 32_768
SLICES_PER_TASK = 16
SAMPLES_PER_SLICE = 32
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20

SLICE = "_slice"

Order = Sequence[str | Column]


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, or a constant if ``keys`` is empty."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def position(order: Order) -> Column:
    """Combine the ``order`` columns into a struct sort key that is never null."""
    columns = [F.col(column) if isinstance(column, str) else column for column in order]
    return F.struct(*[column.alias(f"by{i}") for i, column in enumerate(columns)])


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame | None:
    """Add a ``SLICE`` column that splits each hot key into contiguous slices. Return None if no key is hot.

    The slice number is non-decreasing in ``order`` within a hot key and null for all other keys. There are at
    most ``MAX_SLICES`` slices, regardless of input size.
    """
    sort_key = position([key_hash(keys), *order])
    boundaries_by_hash = _find_hot_key_boundaries(rows, sort_key)
    if not boundaries_by_hash:
        return None
    boundaries = list(itertools.chain.from_iterable(boundaries_by_hash.values()))
    return _with_range_index(
        rows,
        F.when(key_hash(keys).isin(list(boundaries_by_hash)), sort_key),
        boundaries,
        SLICE,
    )


def with_range_number(
    rows: DataFrame, order: Order, num_ranges: int, row_count: int, name: str
) -> DataFrame:
    """Add column ``name`` with a zero-based index into at most ``num_ranges`` similarly sized ranges of ``order``."""
    sort_key = position(order)
    size = min(num_ranges, MAX_SLICES) * SAMPLES_PER_SLICE
    boundaries = []
    if num_ranges > 1:
        sample = _sample_positions(
            rows, sort_key, size, rate=min(1.0, 4 * size / max(row_count, 1))
        )
        boundaries = _quantile_boundaries(
            sample.places, min(num_ranges, len(sample.places))
        )
    return _with_range_index(rows, sort_key, boundaries, name)


def null_safe_join(left: DataFrame, keys: Sequence[str], right: DataFrame) -> DataFrame:
    """Left-join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Measure whether a table is within the row and byte limits for broadcasting."""
    row_sizes_df = table.select(
        F.octet_length(F.to_json(F.struct("*"))).alias("bytes")
    ).limit(MAX_BROADCAST_ROWS + 1)
    row_count, byte_count = row_sizes_df.agg(F.count("*"), F.sum("bytes")).first()
    return row_count <= MAX_BROADCAST_ROWS and (byte_count or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, keys: Sequence[str], table: DataFrame, spread_by: str | Column
) -> DataFrame:
    """Left-join ``table``, which must have one row per key. Broadcast it if small, otherwise use ``salted_join``."""
    if fits_broadcast(table):
        return null_safe_join(rows, keys, F.broadcast(table))
    return salted_join(rows, keys, table, spread_by)


def salted_join(
    rows: DataFrame, keys: Sequence[str], table: DataFrame, spread_by: str | Column
) -> DataFrame:
    """Left-join ``table``, which must have one row per key and may be of any size. The join is null-safe.

    For batch input, hot keys are salted with the hash of ``spread_by``, and only the ``table`` rows for those
    keys are replicated.
    """
    boundaries_by_hash = (
        {}
        if rows.isStreaming
        else _find_hot_key_boundaries(rows, position([key_hash(keys)]))
    )
    if not boundaries_by_hash:
        return null_safe_join(rows, keys, table)
    num_salts = F.when(
        key_hash(keys).isin(list(boundaries_by_hash)),
        max(map(len, boundaries_by_hash.values())) + 1,
    ).otherwise(1)
    salt_col = f"_salt_of_{keys[0]}"
    salted_df = rows.withColumn(salt_col, F.pmod(F.hash(spread_by), num_salts))
    replicated_df = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, [*keys, salt_col], replicated_df).drop(salt_col)


@dataclass(frozen=True)
class _Sample:
    """Randomly sampled sort keys, sorted and JSON-encoded, with the estimated total row count."""

    places: list[str]
    row_count: float


def _sample_positions(
    rows: DataFrame, sort_key: Column, size: int, rate: float
) -> _Sample:
    """Sample rows at ``rate``, assign them to ``size`` random buckets and keep one per bucket, in a single pass."""
    buckets_df = (
        rows.sample(rate, seed=1)
        .select(sort_key.alias("place"), (F.rand(seed=1 << 32) * size).alias("draw"))
        .groupBy(F.floor("draw"))
        .agg(F.min_by("place", "draw").alias("place"), F.count("*").alias("dealt"))
    )
    buckets = (
        buckets_df.orderBy("place")
        .limit(size)
        .select(F.to_json("place").alias("place"), "dealt")
        .collect()
    )
    return _Sample(
        [bucket.place for bucket in buckets],
        sum(bucket.dealt for bucket in buckets) / rate,
    )


def _find_hot_key_boundaries(rows: DataFrame, sort_key: Column) -> dict[int, list[str]]:
    """Map each hot key's hash to its slice boundaries. The hash must be the first field of ``sort_key``.

    A key is hot if it has more than half the average number of rows per task and fills at least two slices.
    """
    num_tasks = get_shuffle_parallelism(rows.sparkSession)
    min_rows = int(
        rows.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    num_slices = min(num_tasks * SLICES_PER_TASK, MAX_SLICES)
    sample = _sample_positions(
        rows,
        sort_key,
        num_slices * SAMPLES_PER_SLICE,
        rate=min(1.0, SAMPLES_PER_SLICE / min_rows),
    )
    num_slices = min(num_slices, sample.row_count / min_rows)
    boundaries_by_hash = {}
    for hash_value, group in itertools.groupby(
        sample.places, key=lambda text: json.loads(text)["by0"]
    ):
        sort_keys = list(group)
        fraction = len(sort_keys) / len(sample.places)
        if fraction > 0.5 / num_tasks and fraction * num_slices >= 2:
            boundaries_by_hash[hash_value] = _quantile_boundaries(
                sort_keys, int(fraction * num_slices)
            )
    return boundaries_by_hash


def _quantile_boundaries(sort_keys: list[str], num_ranges: int) -> list[str]:
    return [sort_keys[i * len(sort_keys) // num_ranges] for i in range(1, num_ranges)]


def _with_range_index(
    rows: DataFrame, sort_key: Column, boundaries: list[str], name: str
) -> DataFrame:
    """Add column ``name`` counting the sorted ``boundaries`` at or below ``sort_key``, or null for a null key."""
    rows = rows.withColumn("_place", sort_key).withColumn(
        "_passed", F.when(F.col("_place").isNotNull(), 0)
    )
    array_type = ArrayType(rows.schema["_place"].dataType)
    range_index = F.col("_passed")
    # A binary search with one projection per bit supports codegen and is several times faster than a lambda loop.
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"), array_type
        )
        in_upper_half = F.get(midpoints, range_index) <= F.col("_place")
        rows = rows.withColumn(
            "_passed", 2 * range_index + F.when(in_upper_half, 1).otherwise(0)
        )
    # The explode stops Catalyst from inlining all steps into a filter, which would double in size with each step.
    return rows.withColumn(name, F.explode(F.array(range_index))).drop(
        "_place", "_passed"
    )
