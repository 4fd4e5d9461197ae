"""Duplicate delivery and consumer lag reports for crashed or stopped relays."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.connectors.kafka import TopicFolder
from keystrand.connectors.kinesis import OutputShardFolder, Position, ShardFolder
from keystrand.jobs import shards, topics
from keystrand.jobs.lag import compute_shard_lag, compute_topic_lag
from keystrand.operators.reconcile import delivery_counts
from keystrand.operators.scan import cumulative, scan
from keystrand.operators.shards import sequence_key
from keystrand.plans.common import labelled_union, stored
from keystrand.plans.topics import input_records, replay_topic
from keystrand.sources.tables import load
from keystrand.streaming.replay import FailOnceSink, Replay
from keystrand.workspace import materialize, new_folder_path

STOP_AT = datetime(2025, 3, 6, 12, tzinfo=UTC)


def topic_relay_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per value when the relay fails once between writing a batch and committing its offsets."""
    replay, source = replay_topic(spark, data_dir, min_batches=3)
    sink = TopicFolder(spark, new_folder_path(spark, "topic"), topics.OUTPUT_TOPIC)
    failing_sink = FailOnceSink(sink, after_write=True)
    replay.run(
        lambda: topics.start_relay(source, failing_sink, replay.options), restart=False
    )
    return delivery_counts(input_records(spark, data_dir), sink.read())


def consumer_lag_report(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Report consumer lag per Kafka partition and Kinesis shard after stopping both relays at ``stop_at``."""
    kafka_replay = _create_replay_split_at(
        input_records(spark, data_dir),
        "partition_no",
        "record_offset",
        "record_ts",
        stop_at,
    )
    kafka_source = TopicFolder(spark, kafka_replay.inbox)
    kafka_sink = TopicFolder(
        spark, new_folder_path(spark, "topic"), topics.OUTPUT_TOPIC
    )
    kafka_replay.run(
        lambda: topics.start_relay(kafka_source, kafka_sink, kafka_replay.options),
        restart=False,
        last_stage=0,
    )
    kafka_replay.release_rest()

    kinesis_replay = _create_replay_split_at(
        load(spark, data_dir, "shard_records"),
        "shard_id",
        sequence_key(),
        "arrived_at",
        stop_at,
    )
    kinesis_source = ShardFolder(
        spark,
        kinesis_replay.inbox,
        Position.TRIM_HORIZON,
        load(spark, data_dir, "stream_shards"),
    )
    kinesis_sink = OutputShardFolder(
        spark, new_folder_path(spark, "stream"), shards.OUTPUT_STREAM
    )
    kinesis_replay.run(
        lambda: shards.start_relay(
            kinesis_source, kinesis_sink, kinesis_replay.options
        ),
        restart=False,
        last_stage=0,
    )
    kinesis_replay.release_rest()

    lag_by_source = {
        topics.INPUT_TOPIC: compute_topic_lag(
            kafka_source,
            topics.get_relay_checkpoint_path(kafka_replay.options.checkpoint),
        ),
        shards.INPUT_STREAM: compute_shard_lag(
            kinesis_source, kinesis_replay.options.checkpoint
        ),
    }
    report = stored(labelled_union("source", lag_by_source), "lag-report")
    kafka_replay.discard()
    kinesis_replay.discard()
    return report


def _create_replay_split_at(
    records: DataFrame,
    partition_col: str,
    position_col: str | Column,
    timestamp_col: str,
    cutoff: datetime,
) -> Replay:
    """Create a replay whose second stage starts at each partition's first record timestamped at or after ``cutoff``."""
    reached_cutoff = (F.col(timestamp_col) >= F.lit(cutoff)).cast("int")
    stage_agg = {"stage": cumulative(reached_cutoff, F.max, F.greatest)}
    staged_df = materialize(
        scan(records, [partition_col], [position_col], stage_agg), "staged-records"
    )
    return Replay(
        staged_df, ["stage", position_col], min_batches=1, stage=F.col("stage")
    )
