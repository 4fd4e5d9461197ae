"""Jump alert jobs for uploaded files, reading streams and sharded streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.kinesis import ShardedStream
from keystrand.functions.text import format_record
from keystrand.operators.alerts import (
    ALERT_FIELDS,
    ARRIVAL_ORDER,
    SERIES_KEY,
    JumpRule,
    alerts_and_readings,
    jump_alerts,
    with_formatted_line,
)
from keystrand.operators.readings import READING_COLUMNS, parse_payloads, parse_uploads
from keystrand.operators.shards import sequence_key
from keystrand.sinks import Sink
from keystrand.sinks.fan_out import write_all
from keystrand.sources.uploads import UploadSource
from keystrand.streaming.carry import (
    IS_NEW,
    state_first_order,
    attach_latest_state,
    read_latest_state,
)
from keystrand.streaming.runner import StreamOptions, start_stream
from keystrand.streaming.snapshots import Snapshot, resolve_restore_inputs
from keystrand.workspace import materialize

FILE_LINE_ORDER = ("file_id", "pos", "emit_idx")
ALERT_STATE_SCHEMA = "sensor_id string, kind string, reading double"


def run_file_alerts(
    uploads: UploadSource, sink: Sink, quarantine: Sink, rule: JumpRule = JumpRule()
) -> DataFrame:
    """Write and return a formatted ``line`` for each reading in the JSON array files and each alert it triggers.

    A series can span multiple files. Unreadable files and non-object array elements are written to ``quarantine``.
    """
    parsed = materialize(parse_uploads(uploads.read()), "parsed-uploads")
    is_reading = F.col("problem").isNull()
    readings = parsed.where(is_reading).select("file_id", "pos", *READING_COLUMNS)
    lines = with_formatted_line(
        alerts_and_readings(readings, rule, ["file_id", "pos"])
    ).select(*FILE_LINE_ORDER, "line")
    write_all(
        [(sink, lines), (quarantine, parsed.where(~is_reading).drop(*READING_COLUMNS))]
    )
    return lines


def start_file_alerts(
    uploads: DataFrame,
    sink: Sink,
    quarantine: Sink,
    options: StreamOptions,
    rule: JumpRule = JumpRule(),
) -> StreamingQuery:
    """Start the streaming equivalent of ``run_file_alerts`` on a stream of uploaded files."""
    order_by = ["file_id", "pos"]
    is_reading = F.col("problem").isNull()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        events = alerts_and_readings(
            batch_df.where(is_reading), rule, state_first_order(order_by)
        ).where(IS_NEW)
        lines = with_formatted_line(events).select(*FILE_LINE_ORDER, "line")
        write_all(
            [
                (sink, lines),
                (
                    quarantine,
                    batch_df.where(~is_reading).drop(IS_NEW, *READING_COLUMNS),
                ),
            ],
            label,
        )

    parsed = parse_uploads(uploads)
    with_state = attach_latest_state(
        parsed, SERIES_KEY, order_by, ["reading"], stores=is_reading
    )
    return start_stream(with_state, process_batch, options, cache=True)


def start_alerts(
    readings: DataFrame,
    sink: Sink,
    options: StreamOptions,
    rule: JumpRule = JumpRule(),
    restore: Snapshot | None = None,
    only_alerts: bool = False,
) -> StreamingQuery:
    """Stream the output of ``alerts_and_readings`` to ``sink``, or of ``jump_alerts`` if ``only_alerts`` is set.

    If ``restore`` is given, a new checkpoint initializes its state from that snapshot of ``saved_readings`` and
    skips the files the snapshot covers. Pass the same snapshot whenever resuming from that checkpoint.
    """
    build_events = jump_alerts if only_alerts else alerts_and_readings

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.write(
            build_events(batch_df, rule, state_first_order(ARRIVAL_ORDER))
            .where(IS_NEW)
            .drop(IS_NEW),
            label,
        )

    readings, initial_state = resolve_restore_inputs(
        restore, readings, options.checkpoint
    )
    with_state = attach_latest_state(
        readings, SERIES_KEY, ARRIVAL_ORDER, ["reading"], initial=initial_state
    )
    return start_stream(with_state, process_batch, options, cache=True)


def saved_readings(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the latest ``reading`` for each series from the checkpoint of a stopped alert stream."""
    return read_latest_state(spark, checkpoint, ALERT_STATE_SCHEMA)


def start_shard_alerts(
    source: ShardedStream,
    sink: Sink,
    quarantine: Sink,
    options: StreamOptions,
    rule: JumpRule = JumpRule(),
) -> StreamingQuery:
    """Publish a formatted alert as ``payload`` for each jump in the JSON readings of a sharded stream.

    Payloads that are not JSON objects are written to ``quarantine``.
    """
    order_by = ["generation", "sequence_key"]
    is_reading = F.col("is_reading")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_malformed = F.col(IS_NEW) & ~is_reading
        alerts = jump_alerts(
            batch_df.where(~is_malformed), rule, state_first_order(order_by)
        )
        lines = alerts.select(
            format_record(alerts.schema, ALERT_FIELDS).alias("payload")
        )
        malformed = batch_df.where(is_malformed).select(
            "shard_id", "sequence_number", "payload"
        )
        write_all([(sink, lines), (quarantine, malformed)], label)

    def start_query(records: DataFrame, options: StreamOptions) -> StreamingQuery:
        parsed = parse_payloads(records).withColumns(
            {
                "sequence_key": sequence_key(),
                "payload": F.when(~is_reading, F.col("payload")),
            }
        )
        projected = parsed.select(
            *order_by,
            "shard_id",
            "sequence_number",
            "is_reading",
            *SERIES_KEY,
            "reading",
            "payload"
        )
        with_state = attach_latest_state(
            projected, SERIES_KEY, order_by, ["reading"], stores=is_reading
        )
        return start_stream(with_state, process_batch, options, cache=True)

    return source.start(start_query, options)
