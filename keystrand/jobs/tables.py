"""Jobs that load sink tables: fan-out copies, typed order inserts, encoded line exports and item upserts."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keystrand.connectors.kinesis import ShardedStream
from keystrand.functions.numbers import is_finite
from keystrand.functions.tags import is_complete
from keystrand.operators.items import ITEM_COLUMNS, has_item_key, with_item_key
from keystrand.operators.messages import Dialect, parse_orders, with_encoded_line
from keystrand.operators.readings import parse_payloads
from keystrand.operators.shards import sequence_key
from keystrand.sinks import Sink
from keystrand.sinks.catalog import CatalogTable
from keystrand.sinks.fan_out import run_concurrently, write_all
from keystrand.streaming.runner import StreamOptions, start_stream

# Source view and sink table names for the fan-out job, and schemas for the declared sinks.
SOURCE_VIEW = "simple_source"
SINK_TABLES = ("first_sink_table", "second_sink_table")
SINK_SCHEMA = "id bigint, data string"
ORDER_SCHEMA = "seq bigint, sender string, quantity bigint, price decimal(12,2)"

log = logging.getLogger(__name__)


def run_fan_out(
    source: DataFrame, first_table: CatalogTable, second_table: CatalogTable
) -> StructType:
    """Append ``source`` to two tables concurrently, via the DataFrame API and SQL, and return the view's schema."""
    spark = source.sparkSession
    source.createOrReplaceTempView(SOURCE_VIEW)
    schema = spark.table(SOURCE_VIEW).schema
    log.info("%s has the schema %s", SOURCE_VIEW, schema.simpleString())
    insert_sql = f"INSERT INTO IDENTIFIER(:sink) BY NAME SELECT * FROM {SOURCE_VIEW}"
    run_concurrently(
        spark,
        [
            lambda: first_table.write(source),
            lambda: spark.sql(insert_sql, {"sink": second_table.name}),
        ],
    )
    return schema


def start_fan_out(
    df: DataFrame, sinks: Sequence[Sink], options: StreamOptions
) -> StreamingQuery:
    """Read a stream once and write each micro-batch to every sink sequentially.

    Writes are not atomic across sinks. If one fails, the batch is replayed, and sinks that already committed it
    detect the duplicate by its label.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        for sink in sinks:
            sink.write(batch_df, label)

    return start_stream(df, process_batch, options, cache=True)


@dataclass(frozen=True)
class Insert:
    """An insert that applies ``select`` (identity by default) to a view and appends the result to table ``sink``."""

    sink: str
    select: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def from_sql(cls, statement: str) -> "Insert":
        """Parse ``INSERT INTO table query``. The query reads the view and must output the table's column names."""
        if not (
            match := re.fullmatch(
                r"(?is)\s*insert\s+into\s+(?:table\s+)?`?([\w.]+)`?\s+(.*)", statement
            )
        ):
            raise ValueError(f"expected INSERT INTO table query, got {statement!r}")
        return cls(match[1], lambda df: df.sparkSession.sql(match[2]))


def start_inserts(
    df: DataFrame,
    tables: Mapping[str, Sink],
    inserts: Sequence[Insert | str],
    options: StreamOptions,
    view: str = SOURCE_VIEW,
) -> StreamingQuery:
    """Register each micro-batch as the temp view ``view`` and run all ``inserts`` against it concurrently.

    An insert sees one batch at a time, so it should only project and filter. Multiple inserts may target one table.
    """
    inserts = [
        Insert.from_sql(insert) if isinstance(insert, str) else insert
        for insert in inserts
    ]
    if undeclared_tables := {insert.sink for insert in inserts} - tables.keys():
        raise ValueError(f"the tables {sorted(undeclared_tables)} are not declared")
    df.createOrReplaceTempView(view)
    log.info("%s has the schema %s", view, df.schema.simpleString())
    for insert in inserts:
        log.info("%s gets %s", insert.sink, insert.select(df).schema.simpleString())

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df.createOrReplaceTempView(view)
        writes = [
            partial(tables[insert.sink].write, insert.select(batch_df), f"{label}-{i}")
            for i, insert in enumerate(inserts)
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return start_stream(df, process_batch, options, cache=True)


def run_typed_insert(
    messages: DataFrame, table: Sink, quarantine: Sink, dialect: Dialect = Dialect()
) -> None:
    """Append orders that conform to ``ORDER_SCHEMA`` to ``table`` and quarantine the rest with their ``bad_tag``."""
    orders = parse_orders(messages, dialect)
    is_valid = F.col("bad_tag").isNull()
    valid_orders = orders.where(is_valid).select("seq", "sender", "quantity", "price")
    write_all(
        [
            (table, valid_orders),
            (quarantine, orders.where(~is_valid).select("seq", "bad_tag", "tags")),
        ]
    )


def run_line_export(messages: DataFrame, sink: Sink, quarantine: Sink) -> None:
    """Deliver ``seq`` and ``line`` of every message, and set aside those that cannot be encoded."""
    encoded = with_encoded_line(messages)
    is_encodable = is_complete(F.col("tags"))
    write_all(
        [
            (sink, encoded.where(is_encodable).select("seq", "line")),
            (quarantine, messages.where(~is_encodable)),
        ]
    )


def run_reading_upsert(readings: DataFrame, table: Sink, quarantine: Sink) -> None:
    """Upsert readings into a table keyed by ``ITEM_KEY`` and versioned by ``seq``. Reruns are idempotent.

    NaN and infinite values are written as null because many databases reject them. Rows without a key are quarantined.
    """
    keyed = with_item_key(readings)
    reading = F.col("reading")
    upserts = keyed.where(has_item_key()).withColumn(
        "reading", F.when(is_finite(reading), reading)
    )
    write_all(
        [
            (table, upserts.select(*ITEM_COLUMNS, "seq")),
            (quarantine, keyed.where(~has_item_key()).drop("ts_key")),
        ]
    )


def start_shard_to_items(
    source: ShardedStream, table: Sink, quarantine: Sink, options: StreamOptions
) -> StreamingQuery:
    """Upsert JSON readings into a table keyed by ``ITEM_KEY`` and versioned by ``sequence_key``.

    Records that are not JSON objects, or lack an ID or timestamp, are written to ``quarantine``.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        items = batch_df.where(has_item_key()).select(
            *ITEM_COLUMNS, sequence_key().alias("sequence_key")
        )
        invalid = batch_df.where(~has_item_key()).select(
            "shard_id", "sequence_number", "payload"
        )
        write_all([(table, items), (quarantine, invalid)], label)

    def start_query(records: DataFrame, options: StreamOptions) -> StreamingQuery:
        parsed = parse_payloads(
            records.select("shard_id", "sequence_number", "payload")
        )
        return start_stream(parsed, process_batch, options, cache=True)

    return source.start(start_query, options)
