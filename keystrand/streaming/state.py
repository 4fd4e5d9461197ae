"""The storage layout for all Python streaming state: one entry per key, grouped into pages within hash buckets.

The overhead of each row passed to a stateful Python function, and of each state store request, far exceeds the cost of
processing one key. Rows are therefore serialized into Arrow batches per bucket, and entries are read and written a page
at a time. A micro-batch accesses only the pages for its own keys. Entries never expire.
"""

import itertools
import operator
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.shuffle import ExternalSorter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from keystrand.operators.batches import resolve_schemas, to_batches, to_values
from keystrand.operators.keyed import last_per_key
from keystrand.operators.processor_runs import KEY

# Changing this value breaks existing checkpoints. It also caps the number of tasks that can hold state.
NUM_BUCKETS = 1024
BUCKET = "_bucket"

_BYPASS_BUCKET = -1
_ENTRIES = "entries"
_HEAD_PAGE = -1
_HEAD_BYTES = 1 << 10
_PAGE_BYTES = 64 << 10
_BLOCK_BYTES = 4 << 20
_SORT_MEMORY_MB = 512
_ROWS_PER_BATCH = 1024
_BATCHES_PER_BYPASS_BUCKET = 8
_TUPLES_PER_BATCH = 8192
_RESULT_CHUNK_BYTES = 256 << 10

# The (key, rows) pairs of a bucket, with each key's rows as tuples in sort order.
Groups = Iterator[tuple[str, Iterator[tuple]]]
CompactFn = Callable[[pa.Table], pa.Table]
PassThroughFn = Callable[[pa.RecordBatch], tuple]


class BucketState:
    """Paged key-value state for one bucket.

    Keys are hashed to pages, and the page count grows with the state size. Recent updates are buffered in a small
    head page, so a batch with few keys does not rewrite any data pages.
    """

    def __init__(self, map_state: MapState):
        self._stored = map_state
        self._pages = {}
        self._is_changed = False
        self._page_count, self._bytes, self._recent = self._read(_HEAD_PAGE) or (
            1,
            0,
            {},
        )
        if self._bytes == _size(self._recent):
            # The head page holds every entry, so a small bucket avoids a second state store request.
            self._pages[0] = {}

    def get(self, key: str) -> bytes | None:
        return (
            self._recent[key]
            if key in self._recent
            else self._page(self._place(key)).get(key)
        )

    def put(self, key: str, value: bytes) -> None:
        if value != (old_value := self.get(key)):
            self._bytes += len(value) + (
                len(key) if old_value is None else -len(old_value)
            )
            self._recent[key], self._is_changed = value, True

    def save(self) -> None:
        if self._is_changed:
            if _size(self._recent) > _HEAD_BYTES:
                self._move_to_pages()
            self._write(_HEAD_PAGE, (self._page_count, self._bytes, self._recent))

    def _move_to_pages(self) -> None:
        to_flush, dirty_pages, self._recent = self._recent, set(), {}
        if self._bytes > self._page_count * _PAGE_BYTES:
            to_flush = (
                dict(
                    entry
                    for number in range(self._page_count)
                    for entry in self._page(number).items()
                )
                | to_flush
            )
            dirty_pages.update(range(self._page_count))
            self._page_count = 2 * self._bytes // _PAGE_BYTES
            self._pages = {number: {} for number in range(self._page_count)}
        for key, value in to_flush.items():
            dirty_pages.add(number := self._place(key))
            self._page(number)[key] = value
        for number in dirty_pages:
            self._write(number, self._pages[number])

    def _place(self, key: str) -> int:
        return zlib.crc32(key.encode()) % self._page_count

    def _page(self, number: int) -> dict[str, bytes]:
        if number not in self._pages:
            self._pages[number] = self._read(number) or {}
        return self._pages[number]

    def _read(self, number: int) -> object:
        row = self._stored.getValue((number,))
        return None if row is None else pickle.loads(row[0])

    def _write(self, number: int, content: object) -> None:
        self._stored.updateValue((number,), (pickle.dumps(content),))


StateUpdateFn = Callable[[BucketState, Groups], Iterable[tuple]]


def apply_with_state(
    df: DataFrame,
    order: Sequence[str],
    update_state: StateUpdateFn,
    schema: str,
    compact: CompactFn = lambda block: block,
    again: bool = True,
    hand_on: PassThroughFn | None = None,
) -> DataFrame:
    """Apply ``update_state`` to each bucket's state and micro-batch rows, grouped by ``KEY`` and sorted by ``order``.

    ``compact`` reduces any block to the rows needed, and must preserve their columns and ``BUCKET``. It runs before
    the shuffle, which ``groupBy`` cannot do statelessly, and also after it if ``again`` is set. A bucket spanning
    multiple blocks uses Spark's external sort, so the rows of a hot key need not fit in memory.

    Rows that ``compact`` flags with ``mark_bypass`` skip the state store. They are distributed across all tasks, where
    ``hand_on`` converts each Arrow batch of them into one output row.
    """
    result_schema = StructType.fromDDL(schema)
    serialized_df = _pack(
        df.withColumn(
            BUCKET, F.pmod(F.xxhash64(KEY), F.lit(NUM_BUCKETS)).cast("smallint")
        ),
        compact,
    )
    compact_after_shuffle = compact if again else lambda block: block
    processor = _Bucket(
        df.columns,
        [KEY, *order],
        compact_after_shuffle,
        update_state,
        hand_on,
        result_schema.names,
    )
    return serialized_df.groupBy("bucket").transformWithStateInPandas(
        processor, result_schema, "Update", "None"
    )


def mark_bypass(table: pa.Table) -> pa.Table:
    """Reassign all rows to the bypass bucket so that they skip the state store."""
    col_index = table.column_names.index(BUCKET)
    return table.set_column(
        col_index,
        table.field(col_index),
        pa.repeat(pa.scalar(_BYPASS_BUCKET, table.field(col_index).type), len(table)),
    )


def read_state_entries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``key`` and ``value`` of every state entry from a stopped job's checkpoint without modifying it."""
    spark_schema, arrow_schema = resolve_schemas(
        "key string, value binary, is_recent boolean"
    )

    def explode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for number, page in zip(to_values(batch["page"]), batch["value"]):
                content, is_head = pickle.loads(page.as_py()), number == _HEAD_PAGE
                yield from (
                    (*entry, is_head)
                    for entry in (content[-1] if is_head else content).items()
                )

    state_df = (
        spark.read.format("statestore")
        .option("stateVarName", _ENTRIES)
        .load(checkpoint)
    )
    pages_df = state_df.select("user_map_key.page", "user_map_value.value")
    entries_df = pages_df.mapInArrow(
        lambda batches: to_batches(explode_pages(batches), arrow_schema), spark_schema
    )
    return last_per_key(entries_df, ["key"], ["is_recent"]).drop("is_recent")


def ascending(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Convert column names to ascending Arrow sort keys."""
    return [(name, "ascending") for name in columns]


def _size(entries: dict[str, bytes]) -> int:
    return sum(map(len, entries)) + sum(map(len, entries.values()))


def _coalesce_batches_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce consecutive batches into tables of about ``_BLOCK_BYTES``, regardless of row count or width."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table

    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _BLOCK_BYTES:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


@contextmanager
def _use_system_memory_pool() -> Iterator[None]:
    """Use the system allocator, as Arrow's default retains many times a block's size per worker, even when idle."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def _pack(df: DataFrame, compact: CompactFn) -> DataFrame:
    """Serialize rows to Arrow IPC per bucket, so pandas neither conflates null with NaN nor rounds large integers."""
    spark_schema, arrow_schema = resolve_schemas(
        "bucket bigint, schema binary, pack binary"
    )

    def sort_by_bucket(block: pa.Table) -> pa.Table:
        return block.sort_by(BUCKET)

    def serialize_block(
        block: pa.Table, bypass_buckets: Iterator[int]
    ) -> Iterator[tuple]:
        schema = block.schema.serialize().to_pybytes()
        for batch in block.to_batches():
            buckets, starts = (
                array.tolist()
                for array in np.unique(batch[BUCKET].to_numpy(), return_index=True)
            )
            for bucket, start, end in zip(
                buckets, starts, [*starts[1:], batch.num_rows]
            ):
                for offset in range(start, end, _ROWS_PER_BATCH):
                    payload = (
                        batch.slice(offset, min(end - offset, _ROWS_PER_BATCH))
                        .serialize()
                        .to_pybytes()
                    )
                    yield (
                        next(bypass_buckets) if bucket == _BYPASS_BUCKET else bucket
                    ), schema, payload

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Chaining map() calls frees each intermediate block as soon as the next one is produced.
        blocks = map(
            serialize_block,
            map(sort_by_bucket, map(compact, _coalesce_batches_by_bytes(batches))),
            itertools.repeat(_generate_bypass_buckets()),
        )
        with _use_system_memory_pool():
            for chunk in _chunk_results(itertools.chain.from_iterable(blocks)):
                yield from to_batches(chunk, arrow_schema)

    return df.mapInArrow(serialize_partition, spark_schema)


def _generate_bypass_buckets() -> Iterator[int]:
    """Yield negative bucket IDs, a new one every few batches, that are unique to this task and stable on retry."""
    for bucket in itertools.count(-1 - (TaskContext.get().partitionId() << 32), -1):
        yield from itertools.repeat(bucket, _BATCHES_PER_BYPASS_BUCKET)


def _deserialize_batches(chunks: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        schema = pa.ipc.read_schema(pa.py_buffer(chunk["schema"].iat[0]))
        yield from (
            pa.ipc.read_record_batch(pa.py_buffer(payload), schema)
            for payload in chunk["pack"].tolist()
        )


def _chunk_results(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Split results into chunks limited by row count and by the size of any binary payloads in the last field."""
    chunk, chunk_bytes = [], 0
    for result in results:
        chunk.append(result)
        chunk_bytes += len(result[-1]) if isinstance(result[-1], bytes) else 0
        if len(chunk) == _ROWS_PER_BATCH or chunk_bytes >= _RESULT_CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


class _Bucket(StatefulProcessor):
    def __init__(
        self,
        columns: list[str],
        sort_columns: list[str],
        compact: CompactFn,
        update_state: StateUpdateFn,
        hand_on: PassThroughFn | None,
        output_columns: list[str],
    ):
        self._columns = columns
        self._ranks = sort_columns
        self._names = output_columns
        self._condense = compact
        self._advance = update_state
        self._hand_on = hand_on

    def init(self, handle: StatefulProcessorHandle) -> None:
        key_schema = StructType().add("page", "integer")
        value_schema = StructType().add("value", "binary")
        self._stored = handle.getMapState(_ENTRIES, key_schema, value_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        (bucket,) = key
        if bucket < 0:
            yield from self._frames(map(self._hand_on, _deserialize_batches(rows)))
            return
        bucket_state = BucketState(self._stored)
        get_key = operator.itemgetter(self._columns.index(KEY))
        yield from self._frames(
            self._advance(
                bucket_state, itertools.groupby(self._in_order(rows), get_key)
            )
        )
        bucket_state.save()

    def _frames(self, results: Iterable[tuple]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(chunk, columns=self._names, dtype=object)
            for chunk in _chunk_results(results)
        )

    def _in_order(self, chunks: Iterator[pd.DataFrame]) -> Iterable[tuple]:
        """Sort each block in Arrow, then merge the sorted runs in Python if there is more than one."""
        runs = map(
            self._sorted_run, _coalesce_batches_by_bytes(_deserialize_batches(chunks))
        )
        first_runs = list(itertools.islice(runs, 2))
        rows = itertools.chain.from_iterable(itertools.chain(first_runs, runs))
        if len(first_runs) < 2:
            return rows
        get_sort_key = operator.itemgetter(*map(self._columns.index, self._ranks))
        return ExternalSorter(_SORT_MEMORY_MB).sorted(rows, key=get_sort_key)

    def _sorted_run(self, block: pa.Table) -> Iterator[tuple]:
        sorted_block = (
            self._condense(block).select(self._columns).sort_by(ascending(self._ranks))
        )
        batches = sorted_block.to_batches(_TUPLES_PER_BATCH)
        return itertools.chain.from_iterable(
            zip(*map(to_values, batch.columns)) for batch in batches
        )
