"""Convert between Arrow batches and Python records within a task, preserving null, NaN and 64-bit integers."""

import datetime
import decimal
import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = Mapping[str, object] | Sequence[object]

_OUTPUT_BATCH_ROWS = 4096
# Python types accepted for each Arrow type. Without this check, Arrow would truncate 1.5 to an integer.
_ACCEPTED_TYPES = (
    (pa.types.is_boolean, (bool,)),
    (pa.types.is_integer, (int,)),
    (pa.types.is_floating, (float, int)),
    (pa.types.is_decimal, (decimal.Decimal, int)),
    (pa.types.is_string, (str,)),
    (pa.types.is_binary, (bytes, bytearray)),
    (pa.types.is_timestamp, (datetime.datetime,)),
    (pa.types.is_date, (datetime.date,)),
    (pa.types.is_list, (list, tuple)),
    (pa.types.is_map, (dict,)),
    (pa.types.is_struct, (dict, tuple)),
)


def resolve_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow schemas for a DDL string or ``StructType``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def to_records(batch: pa.RecordBatch) -> list[dict]:
    """Convert a batch to a list of dicts, one per row."""
    names = batch.schema.names
    return [dict(zip(names, row)) for row in zip(*map(to_values, batch.columns))]


def to_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Primitive types are converted via NumPy, which is several times faster."""
    if (
        pa.types.is_string(column.type)
        or pa.types.is_binary(column.type)
        or pa.types.is_boolean(column.type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    if pa.types.is_list(column.type):
        items = iter(to_values(column.flatten()))
        return [
            None if n is None else list(itertools.islice(items, n))
            for n in to_values(column.value_lengths())
        ]
    return column.to_pylist(maps_as_pydicts="strict")


def to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert dicts or tuples to Arrow batches. Raise ``TypeError`` if a record does not match ``schema``."""
    for chunk in itertools.batched(records, _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(
            list(map(_to_array, _columns(chunk, schema.names), schema)), schema=schema
        )


def check_records(records: Sequence[Record], schema: pa.Schema) -> None:
    """Validate records against ``schema``, raising ``TypeError`` on a mismatch."""
    for values, field in zip(_columns(records, schema.names), schema):
        _to_array(values, field)


def as_tuple(record: Record, field_names: Sequence[str]) -> tuple:
    """Return a record's values in ``field_names`` order. The record must have exactly those fields."""
    if isinstance(record, (tuple, list)) and len(record) == len(field_names):
        return tuple(record)
    if isinstance(record, Mapping) and record.keys() == set(field_names):
        return tuple(map(record.__getitem__, field_names))
    raise TypeError(
        f"expected a record with the fields {list(field_names)}, got {record!r}"
    )


def _columns(records: Sequence[Record], field_names: Sequence[str]) -> Iterator[tuple]:
    are_valid_tuples = set(map(type, records)) == {tuple} and set(
        map(len, records)
    ) == {len(field_names)}
    return zip(
        *(
            records
            if are_valid_tuples
            else [as_tuple(record, field_names) for record in records]
        )
    )


def _to_array(values: Sequence, field: pa.Field) -> pa.Array:
    _check_field_values(values, field)
    try:
        return pa.array(values, field.type)
    except (pa.ArrowException, OverflowError) as error:
        raise TypeError(
            f"a value of {field.name!r} does not fit {field.type}: {error}"
        ) from error


def _check_field_values(values: Sequence, field: pa.Field) -> None:
    accepted_types = next(
        (types for predicate, types in _ACCEPTED_TYPES if predicate(field.type)),
        (object,),
    )
    for actual_type in set(map(type, values)):
        if actual_type is type(None):
            is_valid = field.nullable
        else:
            is_valid = (
                bool in accepted_types
                if actual_type is bool
                else issubclass(actual_type, accepted_types)
            )
        if not is_valid:
            raise TypeError(
                f"{field.name!r} is declared as {field.type} but got {actual_type.__name__}"
            )
    if not pa.types.is_nested(field.type):
        return
    non_null_values = [value for value in values if value is not None]
    if pa.types.is_map(field.type):
        _check_field_values(
            [key for value in non_null_values for key in value], field.type.key_field
        )
        _check_field_values(
            [item for value in non_null_values for item in value.values()],
            field.type.item_field,
        )
    elif pa.types.is_list(field.type):
        _check_field_values(
            [item for value in non_null_values for item in value],
            field.type.value_field,
        )
    else:
        for child_values, child_field in zip(
            _columns(non_null_values, field.type.names), field.type
        ):
            _check_field_values(child_values, child_field)
