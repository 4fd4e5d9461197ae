"""DataFrames built from in-memory values, such as settings and examples, and from generated ranges."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from keystrand.operators.batches import Record, as_tuple, resolve_schemas, to_batches
from keystrand.sources.tables import SCHEMAS


def from_rows(
    spark: SparkSession,
    rows: Iterable[Record],
    schema: StructType | str | Sequence[str],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, inferring types if ``schema`` only lists column names.

    Rows are converted through Arrow so that Spark knows the table's size and needs no Python worker to read it.
    """
    if isinstance(schema, (str, StructType)):
        spark_schema, arrow_schema = resolve_schemas(schema)
        return spark.createDataFrame(
            pa.Table.from_batches(to_batches(rows, arrow_schema), arrow_schema),
            spark_schema,
        )
    records = [dict(zip(schema, as_tuple(row, schema))) for row in rows]
    if not records:
        raise ValueError("types cannot be inferred without rows; pass a schema")
    return spark.createDataFrame(pa.Table.from_pylist(records))


def from_sequence(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, recording their order in a zero-based ``seq`` column."""
    record_schema, _ = resolve_schemas(schema)
    indexed_rows = [
        (seq, *as_tuple(record, record_schema.names))
        for seq, record in enumerate(records)
    ]
    return from_rows(
        spark,
        indexed_rows,
        StructType([StructField("seq", LongType()), *record_schema]),
    )


def from_messages(
    spark: SparkSession, messages: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Create a DataFrame of tagged messages from dicts, preserving both message and entry order."""
    indexed_rows = [
        (seq, list(message.items())) for seq, message in enumerate(messages)
    ]
    return from_rows(spark, indexed_rows, SCHEMAS["tagged_messages"])


def from_range(spark: SparkSession, count: int, col_name: str) -> DataFrame:
    """Generate the integers from 0 to ``count - 1`` on the executors, as both ``seq`` and ``col_name``."""
    range_df = spark.range(count)
    return range_df.select(range_df["id"].alias("seq"), range_df["id"].alias(col_name))
