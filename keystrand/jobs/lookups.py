"""Jobs that resolve probes against each sender's lookup table, for batch, streaming and topic sources.

Offsets order records only within a partition, so topic jobs keep one lookup table per sender and partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.kafka import Topic
from keystrand.operators.lookups import (
    resolve_probe_lookups,
    join_probes_to_tables,
    with_probe_numbers,
    select_table_events,
)
from keystrand.operators.messages import (
    Dialect,
    explode_lines,
    from_line,
    with_encoded_line,
    with_header,
    with_payload_line,
)
from keystrand.sinks import Sink
from keystrand.sinks.fan_out import write_all
from keystrand.streaming.carry import (
    IS_NEW,
    state_first_order,
    attach_entries_state,
    attach_latest_state,
    read_latest_state,
)
from keystrand.streaming.runner import StreamOptions, start_stream
from keystrand.streaming.snapshots import Snapshot, resolve_restore_inputs
from keystrand.workspace import materialize

RECORD_KEY = ("partition_no", "record_offset")
SENDER_TABLE_KEY = ("partition_no", "sender", "tag")
LOOKUP_STATE_SCHEMA = "sender string, stores string, seq bigint"


def run_lookups(
    messages: DataFrame, sink: Sink, quarantine: Sink, dialect: Dialect = Dialect()
) -> DataFrame:
    """Write and return each message encoded as a ``line``, with the resolved ``lookup`` value for probes.

    Messages that cannot be encoded are written to ``quarantine`` and do not update any lookup table.
    """
    encoded = materialize(_encode_messages(messages, dialect), "encoded-messages")
    is_encoded = F.col("line").isNotNull()
    resolved = resolve_probe_lookups(encoded.where(is_encoded), dialect).select(
        "seq", "sender", "msg_type", "lookup", "line"
    )
    write_all(
        [
            (sink, resolved),
            (quarantine, encoded.where(~is_encoded).select("seq", "tags")),
        ]
    )
    return resolved


def start_lookups(
    messages: DataFrame,
    sink: Sink,
    quarantine: Sink,
    options: StreamOptions,
    dialect: Dialect = Dialect(),
    restore: Snapshot | None = None,
) -> StreamingQuery:
    """Start the streaming equivalent of ``run_lookups``. Probes also get the ``update_seq`` of the matched update.

    If ``restore`` is given, a new checkpoint initializes its state from that snapshot of ``saved_lookups`` and
    skips the files the snapshot covers. Pass the same snapshot whenever resuming from that checkpoint.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_invalid = F.col(IS_NEW) & F.col("line").isNull()
        resolved = resolve_probe_lookups(
            batch_df.where(~is_invalid), dialect, order=state_first_order(["seq"])
        ).where(IS_NEW)
        lines = resolved.select(
            "seq", "sender", "msg_type", "lookup", "line", "update_seq"
        )
        write_all(
            [
                (sink, lines),
                (quarantine, batch_df.where(is_invalid).select("seq", "tags")),
            ],
            label,
        )

    messages, initial_state = resolve_restore_inputs(
        restore, messages, options.checkpoint
    )
    with_state = _forward_fill_lookups(
        _encode_messages(messages, dialect), ["sender"], "seq", dialect, initial_state
    )
    return start_stream(with_state, process_batch, options, cache=True)


def saved_lookups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each sender's current lookup value from a stopped stream's checkpoint, as ``LOOKUP_STATE_SCHEMA``."""
    return read_latest_state(spark, checkpoint, LOOKUP_STATE_SCHEMA)


def start_whole_table_lookups(
    messages: DataFrame,
    sink: Sink,
    options: StreamOptions,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Stream each probe to ``sink`` with its sender's full lookup table. The state holds all tags, not just one."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.write(
            join_probes_to_tables(
                with_probe_numbers(batch_df, state_first_order(["seq"])), dialect
            ),
            label,
        )

    with_state = attach_entries_state(
        select_table_events(messages, dialect), "sender", "seq", "tags"
    )
    return start_stream(with_state, process_batch, options, cache=True)


def start_topic_to_database(
    topic: Topic,
    recipients: Sequence[str],
    table: Sink,
    quarantine: Sink,
    options: StreamOptions,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Upsert the messages for ``recipients``, with their lookup values, into a table keyed by ``RECORD_KEY``.

    Messages for other recipients are ignored. Null or non-UTF-8 payloads are written to ``quarantine``.
    """
    keys = ["partition_no", "sender"]
    is_undecodable = F.col("line").isNull()
    lines = with_payload_line(topic.read_stream())
    filtered = lines.where(
        is_undecodable | from_line(dialect.recipient_tag).isin(list(recipients))
    )
    records = with_header(filtered, dialect, from_line).select(
        *RECORD_KEY,
        "sender",
        "msg_type",
        "stores",
        "line",
        F.when(is_undecodable, F.col("payload")).alias("payload")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_invalid = F.col(IS_NEW) & is_undecodable
        resolved = resolve_probe_lookups(
            batch_df.where(~is_invalid),
            dialect,
            keys,
            state_first_order(["record_offset"]),
        )
        messages = resolved.where(IS_NEW).select(
            *RECORD_KEY, "sender", "msg_type", "lookup", "line"
        )
        write_all(
            [
                (table, messages),
                (quarantine, batch_df.where(is_invalid).select(*RECORD_KEY, "payload")),
            ],
            label,
        )

    return start_stream(
        _forward_fill_lookups(records, keys, "record_offset", dialect),
        process_batch,
        options,
        cache=True,
    )


def start_sender_tables(
    topic: Topic, table: Sink, options: StreamOptions, dialect: Dialect = Dialect()
) -> StreamingQuery:
    """Upsert every tag of every update into a table keyed by ``SENDER_TABLE_KEY`` and versioned by offset."""
    updates = with_header(
        with_payload_line(topic.read_stream()), dialect, from_line
    ).where(dialect.is_update())
    upserts = explode_lines(updates, [*RECORD_KEY, "sender"]).select(
        *SENDER_TABLE_KEY, "val", "record_offset"
    )
    return start_stream(upserts, table.write, options)


def _encode_messages(messages: DataFrame, dialect: Dialect) -> DataFrame:
    """Add the header columns and the encoded ``line``. Set ``tags`` to null unless encoding failed."""
    encoded = with_header(with_encoded_line(messages), dialect)
    return encoded.withColumn("tags", F.when(F.col("line").isNull(), F.col("tags")))


def _forward_fill_lookups(
    messages: DataFrame,
    keys: Sequence[str],
    order_column: str,
    dialect: Dialect,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    updates_state = F.col("stores").isNotNull() & F.col("line").isNotNull()
    reads_state = dialect.is_probe()
    return attach_latest_state(
        messages,
        keys,
        [order_column],
        ["stores", order_column],
        stores=updates_state,
        reads=reads_state,
        initial=initial_state,
    )
