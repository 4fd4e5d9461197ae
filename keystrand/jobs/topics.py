"""Jobs that relay, replay, route, deduplicate and archive raw topic records."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.kafka import Topic
from keystrand.functions.numbers import utc_date
from keystrand.operators.messages import Dialect, from_line, with_payload_line
from keystrand.sinks import Sink
from keystrand.sinks.fan_out import write_all
from keystrand.sources.tables import SCHEMAS
from keystrand.streaming.carry import attach_first_seen_state, first_copies
from keystrand.streaming.runner import (
    StreamOptions,
    is_first_batch,
    start_stream,
    start_writer,
)

# Default topics and consumer group for the relay job.
INPUT_TOPIC = "input_topic"
OUTPUT_TOPIC = "output_topic"
RELAY_GROUP = "stream_example"
ROUTES = ("updates", "probes", "others", "dead_letters")


def start_relay(
    source: Topic, sink: Sink, options: StreamOptions, group: str = RELAY_GROUP
) -> StreamingQuery:
    """Forward non-null payloads unchanged, with at-least-once delivery. Offsets are tracked per consumer ``group``."""
    payloads = (
        source.read_stream(group).where(F.col("payload").isNotNull()).select("payload")
    )
    return start_stream(
        payloads,
        sink.write,
        replace(
            options, checkpoint=get_relay_checkpoint_path(options.checkpoint, group)
        ),
    )


def get_relay_checkpoint_path(checkpoint: str, group: str = RELAY_GROUP) -> str:
    """Return the checkpoint path where the relay stores a consumer group's offsets."""
    return f"{checkpoint}/{group}"


def start_replay_since(
    source: Topic,
    start_time: datetime,
    sink: Sink,
    offsets_sink: Sink,
    options: StreamOptions,
) -> StreamingQuery:
    """Replay a topic from ``start_time``.

    The first batch also writes each partition's starting offset to ``offsets_sink``.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if is_first_batch(label):
            offsets_sink.write(source.start_offsets(options.checkpoint), label)
        sink.write(batch_df, label)

    return start_stream(
        source.read_stream_since(start_time, options.checkpoint), process_batch, options
    )


def start_routing(
    source: Topic,
    sinks: Mapping[str, Sink],
    options: StreamOptions,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Route each record, unchanged, to one of the ``ROUTES`` based on its message type.

    Payloads that are null, are not valid UTF-8 or contain no ``=`` go to the dead-letter sink.
    """
    line = F.col("line")
    msg_type = from_line(dialect.type_tag)
    route = (
        F.when(line.isNull() | ~line.contains("="), "dead_letters")
        .when(msg_type == dialect.update_type, "updates")
        .when(msg_type == dialect.probe_type, "probes")
        .otherwise("others")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        write_all(
            [
                (sinks[name], batch_df.where(F.col("route") == name).drop("route"))
                for name in ROUTES
            ],
            label,
        )

    routed = (
        with_payload_line(source.read_stream()).withColumn("route", route).drop("line")
    )
    return start_stream(routed, process_batch, options, cache=True)


def start_deduplication(
    source: Topic, sink: Sink, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate records within each partition by key, payload and timestamp, keeping the first occurrence.

    These duplicates come from producer retries. They are detected no matter how late they arrive.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.write(first_copies(batch_df, "record_offset"), label)

    dedup_keys = ["topic", "partition_no", "record_key", "payload", "record_ts"]
    return start_stream(
        attach_first_seen_state(source.read_stream(), dedup_keys, "record_offset"),
        process_batch,
        options,
        cache=True,
    )


def start_archive(source: Topic, path: str, options: StreamOptions) -> StreamingQuery:
    """Archive each record exactly once, partitioned by ``topic`` and ``day`` (the UTC date of the record timestamp)."""
    records = source.read_stream().withColumns(
        {
            "exact_topic": F.col("topic"),
            "topic": _sanitize_topic_name(F.col("topic")),
            "day": utc_date(F.col("record_ts")),
        }
    )
    writer = (
        records.writeStream.format("parquet")
        .partitionBy("topic", "day")
        .option("path", path)
    )
    return start_writer(records, writer, options)


def read_archive(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Read archived records. Passing ``topic`` or filtering on ``day`` enables partition pruning."""
    records = spark.read.schema(
        f"{SCHEMAS['topic_records']}, exact_topic string, day date"
    ).parquet(path)
    if topic is not None:
        records = records.where(F.col("topic") == _sanitize_topic_name(F.lit(topic)))
    return records.drop("topic").withColumnRenamed("exact_topic", "topic")


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the record count, total payload bytes and offset range per topic, day and partition."""
    return archive.groupBy("topic", "day", "partition_no").agg(
        F.count("*").alias("records"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )


def _sanitize_topic_name(topic: Column) -> Column:
    """Return ``topic`` if it is a valid Kafka topic name, otherwise its SHA-256 digest."""
    return F.when(topic.rlike(r"\A[A-Za-z0-9._-]{1,249}\z"), topic).otherwise(
        F.sha2(topic, 256)
    )
