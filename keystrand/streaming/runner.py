"""Start streaming queries with a checkpoint, a state store and labelled micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keystrand.session import overriding, get_shuffle_parallelism

# State never expires, so it is stored off-heap in RocksDB unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Rows containing serialized batches are wide, and a Python worker holds several copies of each input Arrow batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
# A micro-batch is cached too briefly to justify the cost of compression.
_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    checkpoint: a shared directory for offsets and state. Restarting with the same checkpoint resumes the job.
    drain: process the currently available input and stop, instead of running indefinitely.
    interval: the trigger interval, or minimum time between micro-batches, such as ``"30 seconds"``.
    state_partitions: the number of state partitions, by default the session's shuffle partitions. It is fixed on
        the first run; to change it, restore a snapshot into a new checkpoint.
    poll_s: the polling interval in seconds for a pull-based source, such as Kinesis, once it has caught up.
    before_batch: called before each micro-batch is delivered, while no source is polling for input.
    """

    checkpoint: str
    drain: bool = False
    interval: str = "0 seconds"
    state_partitions: int | None = None
    poll_s: float = 2.0
    before_batch: Callable[[], None] | None = None


def start_stream(
    stream: DataFrame,
    deliver: Callable[[DataFrame, str], None],
    options: StreamOptions,
    cache: bool = False,
) -> StreamingQuery:
    """Call ``deliver(batch_df, label)`` for every micro-batch, committing offsets only after it returns.

    The label is unique per query and batch, and stable when a batch is retried after a failure. Set ``cache``
    if ``deliver`` reads the batch more than once, for example in a ``scan`` or to write to a second sink.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if options.before_batch:
            options.before_batch()
        try:
            if cache:
                # Materialize the cache first so that concurrent readers do not each recompute the batch.
                batch_df.persist().select().write.format("noop").mode("append").save()
            # Spark disables adaptive query execution for stateful streams. It is safe downstream of the stateful
            # operator, and without it all work upstream of a broadcast counts against the broadcast timeout.
            # Downstream work also need not use the state partition count, which may be lower than the core count.
            shuffle_partitions = get_shuffle_parallelism(batch_df.sparkSession)
            conf = {
                "spark.sql.adaptive.enabled": True,
                "spark.sql.shuffle.partitions": shuffle_partitions,
            }
            with overriding(batch_df.sparkSession, conf):
                deliver(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    return start_writer(
        stream,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        options,
    )


def is_first_batch(label: str) -> bool:
    return label.endswith("-0")


def batch_number(label: str) -> int:
    return int(label.rpartition("-")[2])


def start_writer(
    stream: DataFrame, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    """Start a preconfigured writer for ``stream`` with the given ``options``."""
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    defaults = _STATE_STORE_CONF | _ARROW_BATCH_CONF | _CACHE_CONF
    conf = {
        name: stream.sparkSession.conf.get(name, default)
        for name, default in defaults.items()
    }
    if options.state_partitions:
        conf["spark.sql.shuffle.partitions"] = options.state_partitions
    # A streaming query copies the session configuration at startup.
    with overriding(stream.sparkSession, conf):
        return (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )
