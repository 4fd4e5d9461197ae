"""Conversions between bytes, typed values and strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StructType

# Java 17 emits extra digits for some very large and very small doubles. The Jackson formatter bundled
# with Spark does not.
_SHORTEST_DOUBLE_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, returning null if it is null or malformed."""
    return F.try_validate_utf8(payload.cast("string"))


def serialize_key(key_cols: Sequence[str]) -> Column:
    """Serialize a composite key to a single string, keeping null distinct from all other values."""
    return F.to_json(
        F.array(*[F.col(key).cast("string") for key in key_cols]).cast("array<string>")
    )


def format_double(value: Column) -> Column:
    """Format a double as Python does, using the shortest round-trip representation, e.g. 20.0, 5e-05 or nan."""
    magnitude = F.abs(value)
    shortest = F.reflect(
        F.lit(_SHORTEST_DOUBLE_PRINTER), F.lit("toString"), value, F.lit(True)
    )
    fixed_point = F.regexp_replace(
        shortest.try_cast("decimal(38,21)").cast("string"), r"(?<=\d)0+$", ""
    )
    one_digit_scientific = F.format_string("%.0e", value)
    scientific = F.lower(
        F.regexp_replace(
            F.regexp_replace(shortest, r"E(?=\d)", "E+"), r"E-(?=\d$)", "E-0"
        )
    )
    return (
        F.when(
            value.isNull()
            | (magnitude == 0)
            | ((magnitude >= 1e-3) & (magnitude < 1e7)),
            value.cast("string"),
        )
        .when(F.isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .when(one_digit_scientific.try_cast("double") == value, one_digit_scientific)
        .otherwise(scientific)
    )


def value_text(value: Column, data_type: DataType) -> Column:
    """Format a scalar as Python does: null becomes ``None`` and booleans become ``True`` or ``False``."""
    if isinstance(data_type, (DoubleType, FloatType)):
        text = format_double(value.cast("double"))
    elif isinstance(data_type, BooleanType):
        text = F.initcap(value.cast("string"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("None"))


def format_record(
    schema: StructType, fields: Mapping[str, str] | None = None
) -> Column:
    """Format a row as pipe-delimited ``name=value`` pairs, without escaping.

    ``fields`` maps output names to columns of ``schema``. By default, every column is included under its own name.
    """
    fields = {name: name for name in schema.names} if fields is None else fields
    pairs = [
        F.concat(F.lit(f"{name}="), value_text(F.col(column), schema[column].dataType))
        for name, column in fields.items()
    ]
    return F.concat_ws("|", *pairs)
