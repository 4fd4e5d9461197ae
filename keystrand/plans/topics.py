"""Kafka jobs, run against a directory that simulates the broker."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.connectors.kafka import TopicFolder
from keystrand.jobs import topics as jobs
from keystrand.jobs.lookups import (
    RECORD_KEY,
    SENDER_TABLE_KEY,
    start_sender_tables,
    start_topic_to_database,
)
from keystrand.jobs.totals import start_quantity_totals
from keystrand.operators.messages import explode_lines, inspect_payloads
from keystrand.plans.common import labelled_union, create_table
from keystrand.plans.messages import RECIPIENTS
from keystrand.sinks.folders import UpsertTable
from keystrand.sources.tables import table_glob, load
from keystrand.streaming.replay import Replay
from keystrand.streaming.runner import StreamOptions
from keystrand.workspace import new_folder_path

REPLAY_SINCE = datetime(2025, 3, 6, 12, tzinfo=UTC)


def payload_text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid UTF-8 payloads to text and return the bytes to forward for every record, valid or not."""
    decoded_df = inspect_payloads(load(spark, data_dir, "topic_records"))
    return decoded_df.select("topic", *RECORD_KEY, "is_utf8", "text", "n_chars", "wire")


def decode_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line on the input topic into one row per tag."""
    return explode_lines(input_records(spark, data_dir), RECORD_KEY)


def topic_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay every record value, restarting mid-run, and return the output topic's contents."""
    replay, source = replay_topic(spark, data_dir)
    sink = TopicFolder(spark, new_folder_path(spark, "topic"), jobs.OUTPUT_TOPIC)
    replay.run(lambda: jobs.start_relay(source, sink, replay.options))
    return sink.read().select("topic", "record_key", "payload")


def topic_replay_from_time(
    spark: SparkSession, data_dir: str, since: datetime = REPLAY_SINCE
) -> DataFrame:
    """Return the records consumed after seeking to the timestamp ``since``. The starting offsets are saved."""
    source = TopicFolder(spark, table_glob(data_dir, "topic_records"), jobs.INPUT_TOPIC)
    sink = create_table(spark, "replayed")
    options = StreamOptions(new_folder_path(spark, "checkpoint"), drain=True)
    jobs.start_replay_since(
        source, since, sink, create_table(spark, "start-offsets"), options
    ).awaitTermination()
    return sink.read().select(*RECORD_KEY, "payload")


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into an archive, restarting mid-run, and return a summary of the archive."""
    replay, source = replay_topic(spark, data_dir, topic=None)
    archive_dir = new_folder_path(spark, "archive")
    replay.run(lambda: jobs.start_archive(source, archive_dir, replay.options))
    return jobs.summarize_archive(jobs.read_archive(spark, archive_dir))


def topic_route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the single sink it was routed to: updates, probes, others or dead letters."""
    replay, source = replay_topic(spark, data_dir)
    sinks = {name: create_table(spark, name) for name in jobs.ROUTES}
    replay.run(lambda: jobs.start_routing(source, sinks, replay.options))
    routed_df = labelled_union(
        "sink", {name: sink.read() for name, sink in sinks.items()}
    )
    return routed_df.select(*RECORD_KEY, "sink", "payload")


def topic_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's records after dropping duplicates caused by producer retries."""
    replay, source = replay_topic(spark, data_dir)
    sink = create_table(spark, "first-copies")
    replay.run(lambda: jobs.start_deduplication(source, sink, replay.options))
    return sink.read().select(*RECORD_KEY, "payload")


def topic_running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total quantity per sender, symbol and partition after each order message."""
    replay, source = replay_topic(spark, data_dir)
    sink = create_table(spark, "quantities")
    replay.run(lambda: start_quantity_totals(source, sink, replay.options))
    return sink.read()


def topic_to_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages for ``RECIPIENTS``, including each probe's lookup result, and return the table."""
    replay, source = replay_topic(spark, data_dir)
    table = UpsertTable(
        spark,
        new_folder_path(spark, "messages"),
        RECORD_KEY,
        ["record_offset"],
        unique_batches=True,
    )
    quarantine = create_table(spark, "quarantine")
    replay.run(
        lambda: start_topic_to_database(
            source, RECIPIENTS, table, quarantine, replay.options
        )
    )
    return table.read()


def sender_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sender's latest tag values per partition from a stream and return the table."""
    replay, source = replay_topic(spark, data_dir, min_batches=3)
    table = UpsertTable(
        spark,
        new_folder_path(spark, "sender-tables"),
        SENDER_TABLE_KEY,
        version=["record_offset"],
    )
    replay.run(lambda: start_sender_tables(source, table, replay.options))
    return table.read()


def input_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored records of the input topic."""
    return load(spark, data_dir, "topic_records").where(
        F.col("topic") == jobs.INPUT_TOPIC
    )


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = jobs.INPUT_TOPIC,
    min_batches: int = 2,
) -> tuple[Replay, TopicFolder]:
    """Create a replay of the stored records in offset order and a topic source that reads from its directory."""
    records = load(spark, data_dir, "topic_records")
    replay = Replay(
        records.where(F.col("topic") == topic) if topic else records,
        ["record_offset"],
        min_batches,
    )
    return replay, TopicFolder(spark, replay.inbox, topic)
