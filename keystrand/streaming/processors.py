"""Run a user-defined ``KeyedProcessor`` on a stream, with its map state in Spark's state store."""

import itertools
import operator
import pickle
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keystrand.functions.text import serialize_key
from keystrand.operators.batches import (
    Record,
    check_records,
    resolve_schemas,
    to_batches,
    to_records,
    to_values,
)
from keystrand.operators.processor_runs import KEY, STATE, run_processor
from keystrand.operators.processors import (
    KeyedProcessor,
    KeyedState,
    LookupProcessor,
    init_processor,
)
from keystrand.operators.user_code import flat_map_records
from keystrand.session import get_shuffle_parallelism
from keystrand.sinks import Sink
from keystrand.streaming.runner import StreamOptions, start_stream
from keystrand.streaming.snapshots import Snapshot
from keystrand.streaming.state import (
    CompactFn,
    BucketState,
    Groups,
    ascending,
    mark_bypass,
    read_state_entries,
    apply_with_state,
)

# A snapshot has one row per key and state map, with the map's declared type and its pickled entries.
PROCESSOR_STATE_SCHEMA = "key string, name string, type string, entries binary"

_RECORDS_PER_BATCH = 4096
_KEYS_PER_CHECK = 256
_SMALL_RECORD_COUNT = 32
# A control (non-record) row restores the named map from its ``STATE``. With no map name, it marks its key as compacted.
_IS_RECORD, _MAP = "_is_record", "_map"
# A serialized batch holds either results or a compacted key's input for ``run_processor``.
_IS_RESULT, _PACK = "_is_result", "_pack"
_ROW_INDEX = "_row_in_block"
# A key is compacted when its record count exceeds this fraction of the average records per task.
_HOT_KEY_FRACTION = 0.25


def start_processor(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    processor: KeyedProcessor,
    schema: StructType | str,
    sink: Sink,
    options: StreamOptions,
    restore: Snapshot | None = None,
    may_drop: Collection[str] = (),
) -> StreamingQuery:
    """Run ``processor`` on each key's records, sorted by the non-null ``order`` columns within each micro-batch.

    Output is written to ``sink`` with the given ``schema``. State survives restarts and never expires.

    A ``LookupProcessor`` distributes hot keys across tasks, which requires ``stream`` to keep the same row order on
    task retries. Other processors handle each key sequentially in a single task, whose sort spills to disk if needed.

    With ``restore``, a new checkpoint is initialized from a snapshot of ``read_processor_state``, which may have been
    written by different code. State maps are matched by name, and new maps start empty. A saved map that the processor
    does not declare, or declares with a different type, raises ``ValueError`` unless it is listed in ``may_drop``.
    """
    map_types = _map_types(processor)
    restored_df = None
    if restore:
        stream = restore.unread(stream, options.checkpoint)
        restored_df = _read_snapshot_maps(restore, map_types, may_drop)
    keyed_df = stream.withColumn(KEY, serialize_key(keys))
    if not isinstance(processor, LookupProcessor):
        serialized_df = _process_with_map_state(
            keyed_df, order, processor, schema, restored_df
        )
        return start_stream(
            _deserialize_results(serialized_df, schema), sink.write, options
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        results_df = _deserialize_results(batch_df.where(_IS_RESULT), schema)
        deferred_df = batch_df.where(~F.col(_IS_RESULT))
        if not deferred_df.drop(_PACK).take(1):
            sink.write(results_df, label)
            return
        hot_keys_df = _deserialize_results(
            deferred_df, _schema_with_state(keyed_df.schema)
        )
        try:
            sink.write(
                results_df.union(
                    run_processor(hot_keys_df.persist(), processor, order, schema)
                ),
                label,
            )
        finally:
            hot_keys_df.unpersist()

    hot_key_threshold = _HOT_KEY_FRACTION / (
        options.state_partitions or get_shuffle_parallelism(stream.sparkSession)
    )
    keep_last_writes = partial(
        _compact_hot_keys, processor, stream.columns, order, share=hot_key_threshold
    )
    compact = partial(
        _compact_with_bypass, partial(_compact_with_markers, keep_last_writes)
    )
    serialized_df = _process_with_map_state(
        keyed_df, order, processor, schema, restored_df, compact
    )
    return start_stream(serialized_df, write_batch, options, cache=True)


def read_processor_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read any stopped processor's state maps from its checkpoint as ``PROCESSOR_STATE_SCHEMA`` rows."""

    def explode_maps(entry: dict) -> list[tuple]:
        saved_maps = pickle.loads(entry["value"])
        return [
            (entry["key"], name, map_type, pickle.dumps(entries))
            for name, (map_type, entries) in saved_maps.items()
        ]

    return flat_map_records(
        read_state_entries(spark, checkpoint), explode_maps, PROCESSOR_STATE_SCHEMA
    ).drop("emit_idx")


def _schema_with_state(keyed_schema: StructType) -> StructType:
    """Return the schema for rows that hold either a record or a key's initial state maps."""
    return StructType([*keyed_schema]).add(STATE, "binary").toNullable()


def _compact_hot_keys(
    processor: LookupProcessor,
    fields: list[str],
    order: Sequence[str],
    block: pa.Table,
    share: float = 0.0,
) -> pa.Table:
    """Compact each key exceeding ``share`` of a block to the last record to write each entry, plus its final record.

    Other keys keep all their records, so they can be processed in the task that holds their state.
    """
    key_ids = block[KEY].combine_chunks().dictionary_encode().indices.to_numpy()
    is_hot = block[_IS_RECORD].to_numpy() & (
        np.bincount(key_ids)[key_ids] > max(_SMALL_RECORD_COUNT, share * len(key_ids))
    )
    if not is_hot.any():
        return block
    hot_rows, (instance, state), last_indices = (
        block.filter(is_hot).sort_by(ascending(order)),
        init_processor(processor),
        {},
    )
    batches = hot_rows.to_batches(_RECORDS_PER_BATCH)
    records = (
        pair
        for batch in batches
        for pair in zip(to_values(batch[KEY]), to_records(batch.select(fields)))
    )
    for index, (key, record) in enumerate(records):
        instance.store(record)
        last_indices[key] = index
        for name, entries in state.maps.items():
            while entries:
                last_indices[key, name, entries.popitem()[0]] = index
    return pa.concat_tables(
        [block.filter(~is_hot), hot_rows.take(sorted(set(last_indices.values())))]
    )


def _compact_with_markers(thin: CompactFn, block: pa.Table) -> pa.Table:
    """Compact a block with ``thin`` and append a marker row for each key that had records removed."""
    compacted = thin(block)
    if len(compacted) == len(block):
        return block
    key_ids = (
        pa.concat_arrays([*compacted[KEY].chunks, *block[KEY].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    output_ids = key_ids[: len(compacted)]
    input_ids = key_ids[len(compacted) :]
    hot_indices = np.flatnonzero(
        compacted[_IS_RECORD].to_numpy()
        & (np.bincount(output_ids)[output_ids] < np.bincount(input_ids)[output_ids])
    )
    markers = compacted.take(
        hot_indices[np.unique(output_ids[hot_indices], return_index=True)[1]]
    )
    col_index = compacted.column_names.index(_IS_RECORD)
    markers = markers.set_column(
        col_index, compacted.field(col_index), pa.repeat(False, len(markers))
    )
    return pa.concat_tables([compacted, markers]).combine_chunks()


def _compact_with_bypass(thin: CompactFn, block: pa.Table) -> pa.Table:
    """Compact a block with ``thin`` and append the removed rows, marked to bypass the state store."""
    compacted = thin(
        block.append_column(_ROW_INDEX, pa.array(np.arange(len(block), dtype=np.int32)))
    )
    is_bypass = np.ones(len(block), bool)
    is_bypass[compacted[_ROW_INDEX].to_numpy()] = False
    if not is_bypass.any():
        return block
    return pa.concat_tables(
        [compacted.drop_columns(_ROW_INDEX), mark_bypass(block.filter(is_bypass))]
    )


def _process_with_map_state(
    keyed_df: DataFrame,
    order: Sequence[str],
    processor: KeyedProcessor,
    schema: StructType | str,
    restored_df: DataFrame | None,
    compact: CompactFn = lambda block: block,
) -> DataFrame:
    """Process each key's records against its state maps and return the results as serialized Arrow batches.

    For keys reduced by ``compact``, records only update state. Instead of results, such a key emits its state from
    before the micro-batch and all its records, so ``run_processor`` does not have to reread the source.
    """
    map_types = _map_types(processor)
    fields = keyed_df.drop(KEY).columns
    _, state_schema = resolve_schemas(
        ", ".join(f"`{name}` {map_type}" for name, map_type in map_types.items())
    )
    _, result_schema = resolve_schemas(schema)
    _, input_schema = resolve_schemas(_schema_with_state(keyed_df.schema))

    def store_and_forward(
        instance: LookupProcessor, state: KeyedState, key: str, rows: Iterable[tuple]
    ) -> Iterator[Record]:
        yield *[None] * len(fields), key, pickle.dumps(state.maps)
        for row in rows:
            yield *row[: len(fields)], key, None
            instance.store(dict(zip(fields, row)))

    def process_groups(
        bucket_state: BucketState, groups: Groups
    ) -> Iterator[tuple[bool, Iterable[Record]]]:
        (instance, state), unvalidated = init_processor(processor), []
        for key, rows in groups:
            saved_maps = pickle.loads(value) if (value := bucket_state.get(key)) else {}
            state.switch_to(
                {name: entries for name, (_, entries) in saved_maps.items()}
            )
            is_compacted = False
            for is_record, group in itertools.groupby(rows, operator.itemgetter(-1)):
                records = map(
                    dict,
                    map(zip, itertools.repeat(fields if is_record else columns), group),
                )
                if not is_record:
                    is_compacted = _apply_control_rows(records, state)
                elif is_compacted:
                    yield False, store_and_forward(instance, state, key, group)
                else:
                    yield True, itertools.chain.from_iterable(
                        map(instance.process, records)
                    )
            bucket_state.put(
                key,
                pickle.dumps(
                    {
                        name: (map_types[name], entries)
                        for name, entries in state.maps.items()
                    }
                ),
            )
            unvalidated.append(
                tuple([list(entries.items()) for entries in state.maps.values()])
            )
            if len(unvalidated) == _KEYS_PER_CHECK:
                check_records(unvalidated, state_schema)
                unvalidated = []
        check_records(unvalidated, state_schema)

    def process_bucket(bucket_state: BucketState, groups: Groups) -> Iterator[tuple]:
        for is_result, key_outputs in itertools.groupby(
            process_groups(bucket_state, groups), operator.itemgetter(0)
        ):
            output = itertools.chain.from_iterable(
                key_output for _, key_output in key_outputs
            )
            for batch in to_batches(
                output, result_schema if is_result else input_schema
            ):
                yield is_result, batch.serialize().to_pybytes()

    def serialize_bypass_batch(batch: pa.RecordBatch) -> tuple:
        arrays = [
            *batch.select([*fields, KEY]).columns,
            pa.nulls(len(batch), pa.binary()),
        ]
        return (
            False,
            pa.record_batch(arrays, schema=input_schema).serialize().to_pybytes(),
        )

    input_df = (
        keyed_df
        if restored_df is None
        else keyed_df.unionByName(restored_df, allowMissingColumns=True)
    )
    input_df = input_df.withColumn(
        _IS_RECORD, F.lit(True) if restored_df is None else F.col(_MAP).isNull()
    )
    columns = input_df.columns
    serialized_schema = f"{_IS_RESULT} boolean, {_PACK} binary"
    return apply_with_state(
        input_df,
        [_IS_RECORD, *order],
        process_bucket,
        serialized_schema,
        compact,
        again=False,
        hand_on=serialize_bypass_batch,
    )


def _apply_control_rows(control_rows: Iterable[dict], state: KeyedState) -> bool:
    """Restore any state maps in a key's control rows and return whether the key is marked as compacted."""
    serialized_maps = {row.get(_MAP): row.get(STATE) for row in control_rows}
    if restored_maps := {
        name: pickle.loads(entries)
        for name, entries in serialized_maps.items()
        if name is not None
    }:
        state.switch_to(restored_maps)
    return None in serialized_maps


def _map_types(processor: KeyedProcessor) -> dict[str, str]:
    declarations = init_processor(processor)[1].types.items()
    ddl_by_name = {
        name: f"array<struct<key: {key_type}, value: {value_type}>>"
        for name, (key_type, value_type) in declarations
    }
    return {
        name: StructType.fromDDL(ddl).simpleString()
        for name, ddl in ddl_by_name.items()
    }


def _read_snapshot_maps(
    snapshot: Snapshot, map_types: dict[str, str], may_drop: Collection[str]
) -> DataFrame:
    saved_types = dict(snapshot.read().select("name", "type").distinct().collect())
    compatible = [
        name
        for name, map_type in saved_types.items()
        if map_types.get(name) == map_type
    ]
    if incompatible := sorted(saved_types.keys() - {*compatible, *may_drop}):
        raise ValueError(
            f"restoring {snapshot.name} would drop the saved maps {incompatible}; name them in may_drop to do so"
        )
    return (
        snapshot.as_stream()
        .where(F.col("name").isin(compatible))
        .select("key", "name", "entries")
        .toDF(KEY, _MAP, STATE)
    )


def _deserialize_results(
    serialized_df: DataFrame, schema: StructType | str
) -> DataFrame:
    spark_schema, arrow_schema = resolve_schemas(schema)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.ipc.read_record_batch(payload, arrow_schema)
            for batch in batches
            for payload in to_values(batch[_PACK])
        )

    return serialized_df.select(_PACK).mapInArrow(deserialize, spark_schema)
