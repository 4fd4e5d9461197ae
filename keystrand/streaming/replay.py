"""Replay a stored table through a streaming job, to backfill history or to test restarts and failure recovery."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.operators.skew import MAX_SLICES, Order, position, with_range_number
from keystrand.sinks import Sink
from keystrand.sources.tables import read_parquet_stream
from keystrand.streaming.runner import StreamOptions
from keystrand.streaming.supervisor import Supervisor
from keystrand.workspace import Folder, Scratch, new_folder_path, get_shared_folder

BATCH_ROWS_PER_CORE = 500_000

_PART, _TASK = "replay_part", "replay_task"
# Below this fraction of a full batch's rows per core, a separate file and task are not worth the overhead.
_MIN_FILE_FRACTION = 0.02


class PlannedFailure(Exception):
    """The failure injected by ``FailOnceSink``."""


class FailOnceSink:
    """A sink wrapper that fails on its second batch, just before or just after writing it."""

    def __init__(self, sink: Sink, after_write: bool):
        self._sink, self._after_write = sink, after_write
        self._batches = 0

    def write(self, df: DataFrame, batch_label: str | None = None) -> None:
        self._batches += 1
        should_fail = self._batches == 2
        if self._after_write or not should_fail:
            self._sink.write(df, batch_label)
        if should_fail:
            raise PlannedFailure(f"rehearsing a failure in batch {batch_label}")


class Replay:
    """Range-partitions a table by ``order`` and moves the partitions into the ``inbox`` directory one at a time.

    Each partition becomes one micro-batch, split evenly into at most one file per core. Given enough rows, there are
    at least ``min_batches`` batches, and more if needed to keep each near ``batch_rows``. To stop at exact points, use
    ``stage`` to assign each row a zero-based stage number, which must be non-decreasing in ``order``.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Order = (),
        min_batches: int = 2,
        batch_rows: int | None = None,
        stage: Column | int = 0,
    ):
        self._spark, self._rows = df.sparkSession, df
        self._scratch = Scratch(self._spark, f"{get_shared_folder(self._spark)}/replay")
        self.inbox = f"{self._scratch.path}/inbox"
        num_cores = self._spark.sparkContext.defaultParallelism
        row_count = df.count()
        self.options = StreamOptions(
            new_folder_path(self._spark, "checkpoint"), state_partitions=num_cores
        )
        batch_rows = batch_rows or num_cores * BATCH_ROWS_PER_CORE
        num_batches = min(
            max(min_batches, math.ceil(row_count / batch_rows)), MAX_SLICES
        )
        files_per_batch = (
            min(
                math.ceil(
                    row_count
                    / num_batches
                    / (_MIN_FILE_FRACTION * batch_rows / num_cores)
                ),
                num_cores,
            )
            or 1
        )
        if order:
            batched_df = with_range_number(df, order, num_batches, row_count, _PART)
            row_hash = F.xxhash64(position(order))
        else:
            batched_df = df.withColumn(
                _PART, F.monotonically_increasing_id() % num_batches
            )
            row_hash = F.xxhash64(F.monotonically_increasing_id())
        # Assign files by hash, not by input split: a sorted table holds an entire batch in one or two splits.
        partition_id = (
            F.col(_PART) * files_per_batch + F.pmod(row_hash, F.lit(files_per_batch))
        ).cast("int")
        repartitioned_df = (
            batched_df.withColumn(_TASK, partition_id)
            .repartitionById(num_batches * files_per_batch, _TASK)
            .drop(_TASK)
        )
        self._pending = self._stage(
            repartitioned_df.withColumn(_PART, F.col(_PART) + stage * MAX_SLICES)
        )

    def redeployed(self) -> StreamOptions:
        """Return options with a new checkpoint and a different state parallelism from ``options``."""
        parallelism = self.options.state_partitions // 2 or 2
        return StreamOptions(
            new_folder_path(self._spark, "checkpoint"), state_partitions=parallelism
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the current and future contents of ``inbox``."""
        return read_parquet_stream(self._spark, self.inbox, self._rows.schema)

    def run(
        self,
        start_query: Callable[[], StreamingQuery],
        restart: bool = True,
        last_stage: int | None = None,
    ) -> int:
        """Replay the pending batches through the query created by ``start_query``, then stop it.

        With ``restart``, the query is stopped halfway and restarted after more rows have arrived. It is also
        restarted after every ``PlannedFailure``. Returns the number of such failures.

        With ``last_stage``, later stages remain pending for another run. Otherwise, the staged data is deleted.
        """
        supervisor = Supervisor(
            start_query,
            first_pause_s=0,
            is_transient=lambda error: PlannedFailure.__name__ in str(error),
        )
        partitions = [
            partition
            for partition in self._pending
            if last_stage is None or partition // MAX_SLICES <= last_stage
        ]
        try:
            supervisor.catch_up()
            for index, partition in enumerate(partitions):
                if restart and index == len(partitions) // 2:
                    supervisor.stop()
                self._release(partition)
                supervisor.catch_up()
        finally:
            supervisor.stop()
            if last_stage is None:
                self.discard()
        return supervisor.failures

    def release_rest(self) -> None:
        """Move all pending partitions into ``inbox``. Call this while no query is running."""
        for partition in list(self._pending):
            self._release(partition)

    def discard(self) -> None:
        self._scratch.remove()

    def _release(self, partition: int) -> None:
        self._pending.pop(partition).move_to(
            Folder(self._spark, f"{self.inbox}/part-{partition}")
        )

    def _stage(self, batched_df: DataFrame) -> dict[int, Folder]:
        staging_path = f"{self._scratch.path}/pending"
        batched_df.write.partitionBy(_PART).parquet(staging_path)
        Folder(self._spark, self.inbox).create()
        partitions = sorted(
            int(name.removeprefix(f"{_PART}="))
            for name in Folder(self._spark, staging_path).names(_PART)
        )
        if not partitions:
            # An empty table still produces one micro-batch, so that the job initializes its state and sinks.
            self._rows.write.parquet(f"{staging_path}/{_PART}=0")
        return {
            partition: Folder(self._spark, f"{staging_path}/{_PART}={partition}")
            for partition in partitions or [0]
        }
