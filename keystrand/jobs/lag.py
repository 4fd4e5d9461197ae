"""Consumer lag of stopped jobs, computed from their checkpointed positions. Checkpoints are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.connectors.kafka import Topic
from keystrand.connectors.kinesis import ShardedStream


def compute_topic_lag(topic: Topic, checkpoint: str) -> DataFrame:
    """Return the consumer lag of each partition, identified by ``split_id``.

    Each row has the ``last_position`` read and the count, total bytes and earliest timestamp of the unread records.
    """
    return _compute_lag(
        *topic.backlog(checkpoint), split="partition_no", time="record_ts"
    )


def compute_shard_lag(stream: ShardedStream, checkpoint: str) -> DataFrame:
    """Return the consumer lag of each shard, with the same columns as ``compute_topic_lag``."""
    return _compute_lag(
        *stream.backlog(checkpoint), split="shard_id", time="arrived_at"
    )


def _compute_lag(
    positions: DataFrame, unread: DataFrame, split: str, time: str
) -> DataFrame:
    backlog_stats = unread.groupBy(split).agg(
        F.count("*").alias("pending"),
        F.sum(F.octet_length("payload")).alias("pending_bytes"),
        F.min(time).alias("oldest_pending"),
    )
    position_columns = [
        F.col(split).cast("string").alias("split_id"),
        F.col("last_position").cast("string"),
    ]
    return (
        positions.join(backlog_stats, split, "full")
        .select(*position_columns, *backlog_stats.drop(split).columns)
        .fillna(0)
    )
