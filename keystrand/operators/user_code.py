"""Apply user-defined, record-at-a-time Python functions to batch or streaming DataFrames.

Prefer column expressions where possible; these operators are for Python-only logic. User code receives each
record as a dict and returns dicts or tuples. Results that do not match the declared schema fail the job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from keystrand.functions.text import serialize_key
from keystrand.operators.batches import (
    Record,
    as_tuple,
    resolve_schemas,
    to_batches,
    to_records,
)
from keystrand.operators.processor_runs import KEY, STATE, run_processor
from keystrand.operators.processors import KeyedProcessor


def map_records(
    df: DataFrame, function: Callable[[dict], Record], schema: StructType | str
) -> DataFrame:
    """Map each record to ``function(record)``."""
    output_schema, arrow_schema = resolve_schemas(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (function(record) for batch in batches for record in to_records(batch)),
            arrow_schema,
        )

    return df.mapInArrow(map_batches, output_schema)


def flat_map_records(
    df: DataFrame,
    function: Callable[[dict], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Emit one row per result of ``function(record)``, with its zero-based index in ``emit_idx``."""
    user_schema, _ = resolve_schemas(schema)
    output_schema, arrow_schema = resolve_schemas(
        StructType([*user_schema, StructField("emit_idx", IntegerType())])
    )
    field_names = user_schema.names

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (*as_tuple(result, field_names), index)
            for batch in batches
            for record in to_records(batch)
            for index, result in enumerate(function(record))
        )
        return to_batches(results, arrow_schema)

    return df.mapInArrow(flat_map_batches, output_schema)


def process_keyed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    processor: KeyedProcessor,
    schema: StructType | str,
) -> DataFrame:
    """Run ``processor`` over each key's records, sorted by ``order``, and return its output.

    Spark sorts the records and passes them to Python in small batches, so no key has to fit in memory. For
    streaming input, use ``streaming.processors.start_processor``.
    """
    keyed_df = df.withColumns(
        {KEY: serialize_key(keys), STATE: F.lit(None).cast("binary")}
    )
    return run_processor(keyed_df, processor, order, schema)
