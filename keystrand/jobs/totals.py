"""Jobs that emit a per-key running total for each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.kafka import Topic
from keystrand.functions.tags import parse_strict_integer
from keystrand.operators.keyed import final_totals, running_total
from keystrand.operators.messages import Dialect, from_line, with_payload_line
from keystrand.sinks import Sink
from keystrand.streaming.carry import (
    attach_totals_state,
    compute_running_totals,
    read_totals_state,
)
from keystrand.streaming.runner import StreamOptions, start_stream
from keystrand.streaming.snapshots import Snapshot, resolve_restore_inputs

TOTALS_STATE_SCHEMA = "amount_key string, amount bigint"


def run_totals(
    amounts: DataFrame, sink: Sink, snapshot: Snapshot | None = None
) -> None:
    """Write each amount with the running ``total`` for its key.

    If ``snapshot`` is given, save the final totals to it so that a stream can use them as its initial state.
    """
    sink.write(running_total(amounts, ["amount_key"], ["seq"], "amount"))
    if snapshot:
        snapshot.save(final_totals(amounts, ["amount_key"], "amount"))


def start_totals(
    amounts: DataFrame,
    sink: Sink,
    options: StreamOptions,
    restore: Snapshot | None = None,
    keys: Sequence[str] = ("amount_key",),
    order: Sequence[str] = ("seq",),
    value: str = "amount",
) -> StreamingQuery:
    """Stream each amount to ``sink`` with the running ``total`` for its key.

    If ``restore`` is given, a new checkpoint initializes its state from the totals saved by ``run_totals``, or from
    a snapshot of ``saved_totals``, in which case it skips the files the snapshot covers. Pass the same snapshot
    whenever resuming from that checkpoint.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.write(compute_running_totals(batch_df, keys, order, value), label)

    amounts, initial_state = resolve_restore_inputs(
        restore, amounts, options.checkpoint
    )
    return start_stream(
        attach_totals_state(amounts, keys, value, initial_state),
        process_batch,
        options,
        cache=True,
    )


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the total for each key from a stopped stream's checkpoint, as ``TOTALS_STATE_SCHEMA``."""
    return read_totals_state(spark, checkpoint, TOTALS_STATE_SCHEMA)


def start_quantity_totals(
    topic: Topic, sink: Sink, options: StreamOptions, dialect: Dialect = Dialect()
) -> StreamingQuery:
    """Write the running total quantity per sender and symbol for each order message on a topic.

    Offsets order records only within a partition, so totals are computed per partition.
    """
    orders = (
        with_payload_line(topic.read_stream())
        .select(
            "partition_no",
            "record_offset",
            from_line(dialect.sender_tag).alias("sender"),
            from_line(dialect.symbol_tag).alias("symbol"),
            parse_strict_integer(from_line(dialect.quantity_tag)).alias("quantity"),
        )
        .where(F.col("quantity").isNotNull())
    )
    keys = ["partition_no", "sender", "symbol"]
    return start_totals(
        orders, sink, options, keys=keys, order=["record_offset"], value="quantity"
    )
