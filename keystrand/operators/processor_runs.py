"""Run a processor over sorted records, processing slices of a hot key in parallel for a ``LookupProcessor``.

A lookup processor's writes do not depend on its state. The first pass therefore collects each slice's writes,
which are merged in order to build each slice's initial state. The second pass produces the results.
"""

import itertools
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keystrand.operators.batches import (
    Record,
    resolve_schemas,
    to_batches,
    to_records,
    to_values,
)
from keystrand.operators.processors import (
    KeyedProcessor,
    KeyedState,
    LookupProcessor,
    init_processor,
)
from keystrand.operators.skew import SLICE, slice_hot_keys

KEY, STATE = "_key", "_state"

_INTERNAL_SCHEMA = (
    StructType().add(KEY, "string").add(SLICE, "integer").add(STATE, "binary")
)

Batches = Iterator[pa.RecordBatch]


def run_processor(
    rows: DataFrame,
    processor: KeyedProcessor,
    order: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """Apply a processor to rows that have ``KEY`` and ``STATE`` columns.

    A row with a non-null state holds the pickled initial state maps for its key and is not processed as a record.
    """

    def collect_slice_writes(batches: Batches) -> Iterator[Record]:
        task_processor, state = init_processor(processor)
        for slice_key, records in _iter_slices(batches, state):
            for record in records:
                task_processor.store(record)
            yield *slice_key, pickle.dumps(state.maps)

    def process_partition(batches: Batches) -> Iterator[Record]:
        task_processor, state = init_processor(processor)
        for _, records in _iter_slices(batches, state):
            for record in records:
                yield from task_processor.process(record)

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        sort_cols = F.xxhash64(KEY, SLICE), KEY, SLICE, F.col(STATE).isNull(), *order
        return df.repartition(KEY, SLICE).sortWithinPartitions(*sort_cols)

    sliced_df = (
        slice_hot_keys(rows, [KEY], order)
        if isinstance(processor, LookupProcessor)
        else None
    )
    if sliced_df is None:
        return _map_in_arrow(
            repartition_and_sort(rows.withColumn(SLICE, F.lit(None).cast("int"))),
            process_partition,
            schema,
        )
    writes_df = _map_in_arrow(
        repartition_and_sort(sliced_df.where(F.col(SLICE).isNotNull())),
        collect_slice_writes,
        _INTERNAL_SCHEMA,
    )
    initial_states = _map_in_arrow(
        writes_df.repartition(KEY).sortWithinPartitions(KEY, SLICE),
        _compute_slice_start_states,
        _INTERNAL_SCHEMA,
    )
    return _map_in_arrow(
        repartition_and_sort(
            sliced_df.unionByName(initial_states, allowMissingColumns=True)
        ),
        process_partition,
        schema,
    )


def _map_in_arrow(
    rows: DataFrame,
    function: Callable[[Batches], Iterator[Record]],
    schema: StructType | str,
) -> DataFrame:
    spark_schema, arrow_schema = resolve_schemas(schema)
    return rows.mapInArrow(
        lambda batches: to_batches(function(batches), arrow_schema), spark_schema
    )


def _iter_slices(
    batches: Batches, state: KeyedState
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Yield ``((key, slice), records)`` pairs, loading each slice's initial ``state`` before its first record."""

    def iter_records(group: Iterator[tuple]) -> Iterator[dict]:
        state.switch_to({})
        for _, _, pickled_state, record in group:
            if pickled_state is None:
                yield record
            else:
                state.switch_to(pickle.loads(pickled_state))

    def unpack_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        internal_cols = _INTERNAL_SCHEMA.names
        return zip(
            *[to_values(batch[name]) for name in internal_cols],
            to_records(batch.drop_columns(internal_cols)),
        )

    rows = itertools.chain.from_iterable(map(unpack_batch, batches))
    return (
        (slice_key, iter_records(group))
        for slice_key, group in itertools.groupby(rows, operator.itemgetter(0, 1))
    )


def _compute_slice_start_states(batches: Batches) -> Iterator[Record]:
    rows = itertools.chain.from_iterable(map(to_records, batches))
    for key, slices in itertools.groupby(rows, operator.itemgetter(KEY)):
        state_maps = pickle.loads(next(slices)[STATE])
        for row in slices:
            yield key, row[SLICE], pickle.dumps(state_maps)
            for name, entries in pickle.loads(row[STATE]).items():
                state_maps[name].update(entries)
