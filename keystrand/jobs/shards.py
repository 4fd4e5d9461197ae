"""Relay, copy and ordered-read jobs for sharded streams."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.kinesis import ShardedStream
from keystrand.operators.shards import sequence_key
from keystrand.sinks import Sink
from keystrand.streaming.carry import attach_totals_state, compute_running_totals
from keystrand.streaming.runner import StreamOptions, start_stream

# Default stream names for the relay job.
INPUT_STREAM = "input_stream"
OUTPUT_STREAM = "output_stream"


def start_relay(
    source: ShardedStream, sink: Sink, options: StreamOptions
) -> StreamingQuery:
    """Forward each payload unchanged, with at-least-once delivery. Record order is preserved within each task."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.write(
            batch_df.sortWithinPartitions("generation", sequence_key()).select(
                "payload"
            ),
            label,
        )

    return source.start(
        lambda records, options: start_stream(records, process_batch, options), options
    )


def start_copy(
    source: ShardedStream, sink: Sink, options: StreamOptions
) -> StreamingQuery:
    """Copy each record to ``sink`` unchanged, preserving the source's batch boundaries."""
    return source.start(
        lambda records, options: start_stream(records, sink.write, options), options
    )


def start_ordered_read(
    source: ShardedStream, sink: Sink, options: StreamOptions
) -> StreamingQuery:
    """Write each record with ``key_pos``, its 1-based position among records with the same partition key.

    A shard split or merge moves keys to a new shard, so records from ancestor shards are numbered first and
    reach the sink in an earlier write.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        running_counts = compute_running_totals(
            batch_df, ["partition_key"], ["generation", "sequence_key"], "one"
        )
        numbered = running_counts.withColumnRenamed("total", "key_pos").drop(
            "sequence_key", "one"
        )
        for generation, generation_df in _split_by_generation(numbered):
            sink.write(generation_df, f"{label}-{generation}")

    def start_query(records: DataFrame, options: StreamOptions) -> StreamingQuery:
        keyed = records.withColumns({"sequence_key": sequence_key(), "one": F.lit(1)})
        return start_stream(
            attach_totals_state(keyed, ["partition_key"], "one"),
            process_batch,
            options,
            cache=True,
        )

    return source.start(start_query, options)


def _split_by_generation(batch_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    try:
        generations = sorted(
            row.generation
            for row in batch_df.persist().select("generation").distinct().collect()
        )
        for generation in generations or [0]:
            yield generation, batch_df.where(F.col("generation") == generation)
    finally:
        batch_df.unpersist()
