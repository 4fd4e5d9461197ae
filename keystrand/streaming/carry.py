"""Streaming state that lets the batch operators continue across micro-batches.

Passing every row through a stateful Python function would send a hot key to a single task, so input rows bypass
the state store. It only receives a pre-aggregated summary per key, and emits one *state row* that represents the
key's earlier batches. Each micro-batch is then the union of its new rows and those state rows, distinguished by
``is_new``, and a regular ``scan`` computes the result. State never expires, and late rows are never dropped.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from keystrand.functions.text import serialize_key
from keystrand.operators.keyed import SumColumn
from keystrand.operators.processor_runs import KEY
from keystrand.operators.scan import scan, sum_over_key, cumulative_sum
from keystrand.streaming.state import (
    BucketState,
    Groups,
    ascending,
    read_state_entries,
    apply_with_state,
)

IS_NEW = "is_new"

# A summary row's role is the operation it performs on state. Only the last row per key and role is kept.
_RESTORES, _READS, _STORES = 0, 1, 2
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_KEY_PART_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|null')


def state_first_order(order: Sequence[str]) -> list[str]:
    """Return sort columns that put state rows before new rows, regardless of their ``order`` values."""
    return [IS_NEW, *order]


def attach_latest_state(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    *,
    stores: Column | None = None,
    reads: Column | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add a state row for each key in a micro-batch, with the keys and ``value_cols`` of its last stored row.

    order: non-null columns that order a key's rows within a micro-batch.
    stores: predicate for rows that are written to state; defaults to all.
    reads: predicate for other rows that need their key's state row; defaults to none.
    initial: a stream of initial state with one row per key, all of which arrives in the first micro-batch.
    """
    state_schema = stream.select(*keys, *value_cols).schema
    # String keys are already encoded in ``KEY``, so they are only added to the payload when it is stored.
    implied = (
        keys
        if all(
            isinstance(field.dataType, StringType)
            for field in state_schema.fields[: len(keys)]
        )
        else ()
    )
    payload_cols = [*keys, *value_cols][len(implied) :]

    def build_summaries(df: DataFrame, role: Column, order: Sequence[str]) -> DataFrame:
        # Serialize as JSON so that stored rows can be read back without a Python worker.
        payload = F.to_json(F.struct(*payload_cols), _LOSSLESS_JSON_OPTIONS).cast(
            "binary"
        )
        sort_cols = [
            role.cast("tinyint").alias("role"),
            *(F.col(name).alias(f"by{i}") for i, name in enumerate(order)),
        ]
        return df.select(
            serialize_key(keys).alias(KEY), payload.alias("row"), *sort_cols
        ).where(F.col("role").isNotNull())

    role = F.when(F.lit(True) if stores is None else stores, _STORES)
    summaries = build_summaries(
        stream, role if reads is None else role.when(reads, _READS), order
    )
    if initial is not None:
        summaries = summaries.unionByName(
            build_summaries(initial, F.lit(_RESTORES), ()), allowMissingColumns=True
        )
    sort_cols = summaries.drop(KEY, "row").columns
    deduplicate = partial(_last_of_each, [KEY, "role"], sort_cols[1:] or sort_cols)
    serialized_df = apply_with_state(
        summaries,
        sort_cols,
        partial(_get_and_update_rows, implied),
        "value binary",
        deduplicate,
    )
    return _union_state_rows(stream, _deserialize_rows(serialized_df, state_schema))


def read_latest_state(
    spark: SparkSession, checkpoint: str, schema: StructType | str
) -> DataFrame:
    """Read the rows stored by ``attach_latest_state`` from a job's checkpoint, without modifying it."""
    return _deserialize_rows(read_state_entries(spark, checkpoint), schema)


def attach_entries_state(
    stream: DataFrame, key: str, order: str, entries: str
) -> DataFrame:
    """Add a state row for each key in a micro-batch, with the entries accumulated in earlier batches.

    Each row upserts the ``(tag, val)`` pairs in ``entries``, and the latest value per tag wins. A row whose list is
    null only reads state. The state row has the ``order`` value of the last row that wrote an entry.
    """
    updates = stream.select(
        key, order, F.posexplode_outer(entries).alias("pos", "entry")
    ).select(
        serialize_key([key]).alias(KEY),
        "entry.tag",
        "entry.val",
        F.col(order).alias("at"),
        F.zeroifnull("pos").alias("pos"),
    )
    sort_cols = ["at", "pos"]
    serialized_df = apply_with_state(
        updates,
        sort_cols,
        _get_and_update_entries,
        "value string",
        partial(_last_of_each, [KEY, "tag"], sort_cols),
    )
    state_df = _deserialize_rows(
        serialized_df,
        stream.select(key, order, entries).toDF("key", "at", "entries").schema,
    )
    return _union_state_rows(stream, state_df.toDF(key, order, entries))


def attach_totals_state(
    stream: DataFrame, keys: Sequence[str], value: str, initial: DataFrame | None = None
) -> DataFrame:
    """Add per-key totals to each micro-batch for ``compute_running_totals``. This state needs no Python worker.

    initial: a stream of each key's starting total in ``value``, all of which arrives in the first micro-batch.
    """
    if not isinstance(stream.schema[value].dataType, (IntegralType, DecimalType)):
        raise TypeError(
            f"{value} must be an integer or a decimal, or its totals would depend on batch boundaries"
        )
    values_df = stream.select(*keys, value)
    if initial is not None:
        values_df = values_df.unionByName(initial.select(*keys, value))
    totals = values_df.groupBy(*keys).agg(
        F.sum(SumColumn(stream, value).value).alias("_closing_sum"),
        F.count(value).alias("_closing_count"),
    )
    return _union_state_rows(stream, totals)


def read_totals_state(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """Read the totals checkpointed by ``attach_totals_state``. ``schema`` lists the keys, then the total."""
    state_df = spark.read.format("statestore").load(checkpoint)
    fields = StructType.fromDDL(schema)
    totals = state_df.select(
        "key.*", F.when(F.col("value.count") > 0, F.col("value.sum"))
    ).toDF(*fields.names)
    return totals.select(*[F.col(field.name).cast(field.dataType) for field in fields])


def compute_running_totals(
    batch_df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return the new rows of an ``attach_totals_state`` micro-batch with their running ``total`` over all batches."""
    sum_col = SumColumn(batch_df, value)
    is_new = F.col(IS_NEW)
    # The streaming aggregate includes the current batch, so subtract the batch to get the opening total.
    aggregates = {
        "total": cumulative_sum(sum_col.value),
        "_opening_sum": sum_over_key(
            F.when(is_new, -sum_col.value).otherwise(F.col("_closing_sum"))
        ),
        "_opening_count": sum_over_key(
            F.when(F.col(value).isNotNull(), -1).otherwise(F.col("_closing_count"))
        ),
    }
    opening_total = F.when(F.col("_opening_count") > 0, F.col("_opening_sum"))
    return (
        scan(batch_df, keys, state_first_order(order), aggregates)
        .where(is_new)
        .withColumn(
            "total",
            sum_col.result(
                F.coalesce(opening_total + F.col("total"), opening_total, "total")
            ),
        )
        .drop(
            IS_NEW, "_closing_sum", "_closing_count", "_opening_sum", "_opening_count"
        )
    )


def attach_first_seen_state(
    stream: DataFrame, dedup_cols: Sequence[str], order: str
) -> DataFrame:
    """Add the earliest ``order`` seen for each ``dedup_cols`` value in a micro-batch, for ``first_copies``.

    State holds a SHA-256 digest per distinct value rather than the value itself, and duplicates are combined
    map-side before the shuffle.
    """
    hashed_df = stream.withColumn(
        "_digest",
        F.unhex(F.sha2(F.to_json(F.struct(*dedup_cols), _LOSSLESS_JSON_OPTIONS), 256)),
    )
    return _union_state_rows(
        hashed_df, hashed_df.groupBy("_digest").agg(F.min(order).alias(order))
    )


def first_copies(batch_df: DataFrame, order: str) -> DataFrame:
    """Deduplicate an ``attach_first_seen_state`` micro-batch, keeping only first occurrences across all batches."""
    first_seen_df = batch_df.where(~F.col(IS_NEW)).select("_digest", order)
    return (
        batch_df.where(IS_NEW)
        .join(first_seen_df, ["_digest", order], "semi")
        .select(*batch_df.drop(IS_NEW, "_digest").columns)
    )


def _union_state_rows(stream: DataFrame, state_df: DataFrame) -> DataFrame:
    return stream.withColumn(IS_NEW, F.lit(True)).unionByName(
        state_df.withColumn(IS_NEW, F.lit(False)), allowMissingColumns=True
    )


def _deserialize_rows(serialized_df: DataFrame, schema: StructType | str) -> DataFrame:
    return serialized_df.select(
        F.from_json(
            F.col("value").cast("string"), schema, _LOSSLESS_JSON_OPTIONS
        ).alias("row")
    ).select("row.*")


def _last_of_each(
    groups: Sequence[str], order: Sequence[str], block: pa.Table
) -> pa.Table:
    desc_indices = pc.sort_indices(block, ascending(order)).to_numpy()[::-1]
    group_ids = np.zeros(block.num_rows, np.int64)
    for name in groups:
        encoded = block[name].combine_chunks().dictionary_encode(null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    return block.take(
        desc_indices[np.unique(group_ids[desc_indices], return_index=True)[1]]
    )


def _get_and_update_rows(
    implied: Sequence[str], entries: BucketState, groups: Groups
) -> Iterator[tuple]:
    """Emit the previously stored row for each key in a micro-batch, and store the key's latest row.

    The fields named in ``implied`` are omitted from incoming rows and restored from the serialized key.
    """
    field_prefixes = [f"{json.dumps(name)}:" for name in implied]

    def add_key_fields(key: str, row: bytes | None) -> bytes | None:
        if not (row and field_prefixes):
            return row
        key_fields = ",".join(
            map(str.__add__, field_prefixes, _KEY_PART_PATTERN.findall(key))
        ).encode()
        return (
            b"{%b}" % key_fields if row == b"{}" else b"{%b,%b" % (key_fields, row[1:])
        )

    for key, summaries in groups:
        last_by_role = {role: row for _, row, role, *_ in summaries}
        initial_row = last_by_role.pop(_RESTORES, None)
        previous_row = entries.get(key) or add_key_fields(key, initial_row)
        if latest_row := add_key_fields(key, last_by_role.get(_STORES)) or previous_row:
            entries.put(key, latest_row)
        if previous_row and last_by_role:
            yield (previous_row,)


def _get_and_update_entries(entries: BucketState, groups: Groups) -> Iterator[tuple]:
    """Emit each key's stored entries, then upsert the micro-batch's entries into state."""
    for key, rows in groups:
        if state_json := entries.get(key):
            yield (state_json.decode(),)
        if updates := [
            (order_value, {"tag": tag, "val": value})
            for _, tag, value, order_value, _ in rows
            if tag is not None
        ]:
            previous_entries = json.loads(state_json)["entries"] if state_json else []
            latest_by_tag = {
                entry["tag"]: entry
                for entry in (*previous_entries, *(entry for _, entry in updates))
            }
            order_value, _ = updates[-1]
            entries.put(
                key,
                json.dumps(
                    {
                        "key": json.loads(key)[0],
                        "at": order_value,
                        "entries": [*latest_by_tag.values()],
                    }
                ).encode(),
            )
