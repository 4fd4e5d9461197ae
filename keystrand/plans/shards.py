"""Kinesis jobs, run against directories that simulate the streams."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.connectors.kafka import TopicFolder
from keystrand.connectors.kinesis import (
    OutputShardFolder,
    Position,
    ShardFolder,
    ShardTable,
)
from keystrand.jobs import shards as jobs
from keystrand.jobs.alerts import start_shard_alerts
from keystrand.jobs.tables import start_shard_to_items
from keystrand.jobs.topics import OUTPUT_TOPIC
from keystrand.operators.items import ITEM_COLUMNS, ITEM_KEY
from keystrand.operators.shards import sequence_key, with_generation
from keystrand.plans.common import create_table
from keystrand.sinks.folders import UpsertTable
from keystrand.sources.tables import load
from keystrand.streaming.replay import Replay
from keystrand.streaming.runner import StreamOptions
from keystrand.workspace import new_folder_path

ATTACH_AT = datetime(2025, 3, 6, 12, tzinfo=UTC)


def shard_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of a relay that starts before the first record arrives and is restarted mid-run."""
    replay = replay_in_sequence(spark, data_dir)
    source = ShardFolder(
        spark, replay.inbox, Position.LATEST, load(spark, data_dir, "stream_shards")
    )
    sink = OutputShardFolder(
        spark, new_folder_path(spark, "stream"), jobs.OUTPUT_STREAM
    )
    replay.run(lambda: jobs.start_relay(source, sink, replay.options))
    return sink.read()


def shard_read_from_latest(
    spark: SparkSession, data_dir: str, attach_at: datetime = ATTACH_AT
) -> DataFrame:
    """Return the records read by a consumer that starts from ``LATEST`` at ``attach_at`` and is restarted mid-run."""
    records = load(spark, data_dir, "shard_records")
    is_backlog = F.col("arrived_at") < F.lit(attach_at)
    replay = Replay(records.where(~is_backlog), ["arrived_at"])
    records.where(is_backlog).write.parquet(f"{replay.inbox}/retained")
    source = ShardFolder(spark, replay.inbox, Position.LATEST)
    sink = create_table(spark, "records")
    replay.run(lambda: jobs.start_copy(source, sink, replay.options))
    return sink.read().select("shard_id", "sequence_number", "payload")


def shard_read_across_resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parent shards first and return each record's shard generation and position within its partition key."""
    replay = replay_by_lineage(spark, data_dir)
    sink = create_table(spark, "records")
    source = ShardFolder(
        spark,
        replay.inbox,
        Position.TRIM_HORIZON,
        load(spark, data_dir, "stream_shards"),
    )
    replay.run(
        lambda: jobs.start_ordered_read(source, sink, replay.options), restart=False
    )
    return sink.read().select(
        "shard_id", "sequence_number", "partition_key", "generation", "key_pos"
    )


def shard_backlog_drain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog at most 10% per batch, restarting mid-run, and return each record with its batch number."""
    records = load(spark, data_dir, "shard_records")
    sink = create_table(spark, "records")
    source = ShardTable(
        spark,
        records,
        math.ceil(records.count() / 10) or 1,
        load(spark, data_dir, "stream_shards"),
    )
    options = StreamOptions(new_folder_path(spark, "checkpoint"), drain=True)
    jobs.start_copy(source, sink, options).stop_after(batches=3)
    jobs.start_copy(source, sink, options).awaitTermination()
    return sink.read().select("shard_id", "sequence_number", "payload", "batch_no")


def shard_put_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table's strings with retries to a stream that rejects one record in 50, and return its contents."""
    payloads = (
        load(spark, data_dir, "source_rows")
        .select(F.col("row_data").alias("payload"))
        .dropna()
    )
    sink = OutputShardFolder(
        spark, new_folder_path(spark, "stream"), jobs.OUTPUT_STREAM, refuse_every=50
    )
    sink.write(payloads)
    return sink.read().select(
        "partition_key", F.col("payload").cast("string").alias("data")
    )


def shard_to_item_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream's valid JSON readings into the item table, restarting mid-run, and return the table."""
    table = UpsertTable(
        spark, new_folder_path(spark, "items"), ITEM_KEY, version=["sequence_key"]
    )
    table.write(
        load(spark, data_dir, "stored_readings").withColumn(
            "sequence_key", F.lit(None).cast("string")
        )
    )
    replay = replay_in_sequence(spark, data_dir)
    source = ShardFolder(spark, replay.inbox, Position.TRIM_HORIZON)
    quarantine = create_table(spark, "quarantine")
    replay.run(lambda: start_shard_to_items(source, table, quarantine, replay.options))
    return table.read().select(*ITEM_COLUMNS)


def shard_alerts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all JSON readings, restarting mid-run, and return the alert lines published to the output topic."""
    replay = replay_in_sequence(spark, data_dir)
    source = ShardFolder(spark, replay.inbox, Position.TRIM_HORIZON)
    quarantine = create_table(spark, "quarantine")
    sink = TopicFolder(spark, new_folder_path(spark, "topic"), OUTPUT_TOPIC)
    replay.run(lambda: start_shard_alerts(source, sink, quarantine, replay.options))
    return sink.read().select("topic", F.col("payload").cast("string").alias("line"))


def replay_in_sequence(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of the stored records ordered by sequence number."""
    return Replay(load(spark, data_dir, "shard_records"), [sequence_key()])


def replay_by_lineage(
    spark: SparkSession, data_dir: str, min_batches: int = 2
) -> Replay:
    """Create a replay in which a shard's records never arrive before those of its ancestor shards."""
    records = with_generation(
        load(spark, data_dir, "shard_records"), load(spark, data_dir, "stream_shards")
    )
    return Replay(records, ["generation", sequence_key()], min_batches)
