"""Shuffle many small records per document as compressed arrays, which is far cheaper than one Spark row per record."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.llm.arrays import mix64, find_runs, stable_argsort

PACKED_SCHEMA = "cell bigint, count bigint, records binary"
MAX_COMMON_KEYS = 1 << 20

_FAN_OUT_BITS = 8
_RECORDS_PER_BATCH = 1 << 20
_SAMPLES_PER_COMMON_KEY = 16

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that buckets records by the leading ``bits`` bits of their 64-bit addresses.

    If a task wrote to millions of buckets, its arrays would shrink to single records. Each stage therefore partitions
    by at most eight more bits, using as many stages as needed. In intermediate stages, the remaining bits hold a
    sender-dependent salt, which keeps every cell (shuffle group) about as small as a bucket.
    """

    bits: int
    types: tuple[str, ...]

    @classmethod
    def sized(cls, num_records: float, bucket_size: int, *dtypes: str) -> "Exchange":
        """Create an exchange with up to about ``bucket_size`` records per bucket and the given NumPy column dtypes."""
        return cls(
            max(_FAN_OUT_BITS, math.ceil(math.log2(max(num_records, 1) / bucket_size))),
            dtypes,
        )

    def send(
        self, df: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterator[Columns]]
    ) -> DataFrame:
        """Apply ``map_fn`` to each batch and pack its output: addresses followed by the record columns."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for addresses, *columns in _coalesce_batches(
                chunk for batch in batches for chunk in map_fn(batch)
            ):
                yield from self.pack(
                    addresses, columns, TaskContext.get().partitionId()
                ).to_batches()

        return df.mapInArrow(pack_partition, PACKED_SCHEMA)

    def pack(self, addresses: np.ndarray, columns: Columns, salt: int) -> pa.Table:
        """Pack records into ``PACKED_SCHEMA`` rows. A retried task must use the same ``salt``."""
        buckets = (addresses.view(np.uint64) >> np.uint64(64 - self.bits)).astype(
            np.uint32
        )
        return self._pack(buckets, columns, salt, self.bits - _FAN_OUT_BITS)

    def deliver(
        self, packed_df: DataFrame, reduce_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call ``reduce_fn(bucket, *columns)`` for each non-empty bucket. Record order is not guaranteed."""
        salt_bits = self.bits - _FAN_OUT_BITS
        while salt_bits:
            packed_df = self._forward(packed_df, salt_bits)
            salt_bits = max(salt_bits - _FAN_OUT_BITS, 0)

        def reduce_bucket(cell: pa.Table) -> pa.Table:
            return reduce_fn(cell["cell"][0].as_py(), *_unpack_cell(cell, self.types))

        return _apply_per_cell(packed_df, reduce_bucket, schema)

    def _forward(self, packed_df: DataFrame, salt_bits: int) -> DataFrame:
        def repack_cell(cell: pa.Table) -> pa.Table:
            *columns, buckets = _unpack_cell(cell, (*self.types, "uint32"))
            return self._pack(
                buckets,
                columns,
                cell["cell"][0].as_py(),
                max(salt_bits - _FAN_OUT_BITS, 0),
            )

        return _apply_per_cell(packed_df, repack_cell, PACKED_SCHEMA)

    def _pack(
        self, buckets: np.ndarray, columns: Columns, salt: int, salt_bits: int
    ) -> pa.Table:
        cells = buckets >> salt_bits << salt_bits | salt % (1 << salt_bits)
        order = stable_argsort(cells)
        columns = [
            column.astype(dtype, copy=False)[order]
            for column, dtype in zip(columns, self.types, strict=True)
        ]
        columns += [buckets[order]] if salt_bits else []
        (starts, counts), codec = find_runs(cells[order]), pa.Codec("zstd", 1)
        payloads = [
            codec.compress(
                b"".join(column[start:end].data for column in columns), asbytes=True
            )
            for start, end in zip(starts.tolist(), (starts + counts).tolist())
        ]
        cell_ids = cells[order[starts]].astype(np.int64)
        return pa.table(
            {
                "cell": cell_ids,
                "count": counts,
                "records": pa.array(payloads, pa.binary()),
            }
        )


@dataclass(frozen=True)
class CommonKeys:
    """Hot keys, which occur in so many documents that their records must be spread across buckets.

    They are detected by sampling, which affects only load balancing: results are the same for any choice of keys.
    """

    keys: np.ndarray
    # Per key: the minimum id of the sampled documents that contain it, and the estimated total record count.
    first_holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def sampled(
        cls,
        docs: DataFrame,
        key_fn: Callable[[pa.RecordBatch], Iterator[Columns]],
        min_count: int,
    ) -> "CommonKeys":
        """Find up to ``MAX_COMMON_KEYS`` keys with an estimated record count of at least ``min_count``.

        ``key_fn`` yields keys and the ids of the documents that contain them.
        """
        fraction = min(1.0, _SAMPLES_PER_COMMON_KEY / min_count)

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, doc_ids, *_ in (
                chunk for batch in batches for chunk in key_fn(batch)
            ):
                yield pa.record_batch({"key": keys.view(np.int64), "holder": doc_ids})

        key_counts = (
            docs.sample(fraction, seed=1)
            .mapInArrow(extract_keys, "key bigint, holder bigint")
            .groupBy("key")
        )
        key_counts = key_counts.agg(
            F.min("holder").alias("holder"),
            F.ceil(F.count("*") / fraction).alias("count"),
        )
        hot_keys = (
            key_counts.where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "key")
            .limit(MAX_COMMON_KEYS)
        )
        return cls(
            *(column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns)
        )

    def address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's address, its 32-bit code within the bucket, and whether it is a hot key.

        A hot key's code is its index in ``self.keys``, and its address is salted with the partition id. Other keys
        collide if they share a bucket and a code, which can only produce extra candidates.
        """
        addresses = keys.copy()
        codes = keys.astype(np.uint32)
        is_hot = np.zeros(len(keys), bool)
        if len(self.keys):
            positions = np.searchsorted(self.keys, keys.view(np.int64)).clip(
                max=len(self.keys) - 1
            )
            is_hot = self.keys[positions] == keys.view(np.int64)
            codes[is_hot] = positions[is_hot]
            addresses[is_hot] = mix64(
                keys[is_hot] + np.uint64(TaskContext.get().partitionId())
            )
        return addresses, codes, is_hot


def group_by_key(
    codes: np.ndarray, is_hot: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return record indices grouped by key and per-key counts, for keys that are hot or occur in multiple documents."""
    keys = is_hot.astype(np.int64) << 32 | codes
    order = stable_argsort(keys)
    (starts, counts), doc_ids = find_runs(keys[order]), doc_ids[order]
    has_multiple_docs = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(
        doc_ids, starts
    )
    is_shared = has_multiple_docs | is_hot[order[starts]]
    return order[np.repeat(is_shared, counts)], counts[is_shared]


def _apply_per_cell(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return packed_df.groupBy("cell").applyInArrow(func, schema)


def _coalesce_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _RECORDS_PER_BATCH:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, count = [], 0
    if count:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _unpack_cell(cell: pa.Table, dtypes: Sequence[str]) -> list[np.ndarray]:
    offsets = np.cumsum([0, *(np.dtype(dtype).itemsize for dtype in dtypes)]).tolist()
    codec = pa.Codec("zstd")
    chunks = []
    for count, payload in zip(cell["count"].to_pylist(), cell["records"].to_pylist()):
        data = codec.decompress(payload, count * offsets[-1], asbytes=True)
        chunks.append(
            [
                np.frombuffer(data, dtype, count, count * offset)
                for dtype, offset in zip(dtypes, offsets)
            ]
        )
    return [np.concatenate(column) for column in zip(*chunks)]
